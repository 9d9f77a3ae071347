"""Group spelling variants: frequent words one edit apart, by products of letter counts.

Words are dealt into blocks of adjacent lengths that share a half.  In a block,
one product of the matrix of letter counts with itself gives the squared
distances of all its words: one edit moves the counts by at most two.  Only
those pairs are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import bound_batches
from storeledger.session import materialize

#: Letters of words: ASCII and Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Words in a block, about; a block of more than twice as many is split.
BLOCK = 2048
#: Rows of a distance matrix held at a time.
STRIPE = 512


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n): runs of at least ``shortest`` letters that occur ``least`` times or more.

    Only A to Z are lower-cased.  Null texts have no words.
    """
    bound_batches(docs.sparkSession)
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(run.findall(text.as_py() or ""))
            words = [w.translate(ASCII_LOWER) for w in found]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])

    return (docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def one_edit_apart(codes: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` differ by one letter; b is as long as a or one longer.

    ``codes`` has a word's letters in each row, filled up with zeros.
    """
    x, y = codes[a], codes[b]
    differ = x != y
    replaced = (lengths[a] == lengths[b]) & (differ.sum(1) == 1)
    # Without the letter where b first differs, the rest of b must be that of a.
    shifted = x[:, :-1] != y[:, 1:]
    inserted = (lengths[a] < lengths[b]) & ~(shifted & (np.arange(shifted.shape[1]) >= differ.argmax(1)[:, None])).any(1)
    return replaced | inserted


def pairs_in_block(words: np.ndarray, short: int, first: bool, tiles: np.ndarray,
                   across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words in a block whose words have ``short`` letters or one more.

    A pair is reported where its first halves are equal if ``first`` is set,
    else where they are not, so that no pair is found twice.  With ``across``,
    only pairs from different tiles count.
    """
    codes = words.astype(f"<U{short + 1}").view(np.uint32).reshape(len(words), short + 1)
    lengths = short + (codes[:, short] != 0)
    letters, at = np.unique(codes, return_inverse=True)
    size = len(letters)
    counts = np.bincount((np.arange(len(words))[:, None] * size + at.reshape(codes.shape)).ravel(),
                         minlength=len(words) * size).reshape(-1, size)
    # The zeros after a word are no letters; single precision is exact up to 2**24.
    counts = counts[:, letters != 0].astype(np.float32 if short < 2000 else np.float64)
    squares = (counts * counts).sum(1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for top in range(0, len(words), STRIPE):
        stripe = slice(top, top + STRIPE)
        distances = squares[stripe, None] + squares - 2 * (counts[stripe] @ counts.T)
        a, b = np.nonzero(distances <= 2)
        a += top
        # Each pair once, shorter word first; two longer words belong to the next block.
        keep = (lengths[a] == short) & ((lengths[b] > short) | (a < b))
        if across:
            keep &= tiles[a] != tiles[b]
        a, b = a[keep], b[keep]
        for part in range(0, len(a), 1 << 16):
            x, y = a[part:part + (1 << 16)], b[part:part + (1 << 16)]
            half = short // 2
            near = one_edit_apart(codes, lengths, x, y) & ((codes[x, :half] == codes[y, :half]).all(1) == first)
            found.append((x[near], y[near]))
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` (word, n) that are one edit apart, both ways.

    One edit leaves the first or the last half of a word as it is.  So each
    word goes to the blocks of both halves, once among words of its length and
    once among those one shorter.
    """
    blocks = 4 * words.count() // BLOCK + 1
    places = F.explode(F.array(*[F.struct((F.length("word") - less).alias("short"), F.lit(first).alias("first"))
                                 for less in (0, 1) for first in (True, False)]))
    half = F.when(F.col("first"), F.expr("left(word, short div 2)")).otherwise(F.expr("right(word, short div 2)"))
    placed = (words.select("word", "n", places.alias("place")).select("word", "n", "place.*")
              .withColumn("block", F.pmod(F.xxhash64("short", "first", half), F.lit(blocks))))
    # A block of many words is cut into tiles, and every two tiles meet in a cell of their own.
    large = (placed.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).alias("tiles")).where("tiles > 2"))
    cells = (placed.join(large, "block", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")))
             .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
             .select("word", "n", "short", "first", "tile", "block",
                     F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        part = rows["short"].to_numpy() * 2 + rows["first"].to_numpy()
        order = np.argsort(part, kind="stable")
        found = []
        for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            code = int(part[at[0]])
            a, b = pairs_in_block(rows["word"].to_numpy()[at], code // 2, code % 2 == 1,
                                  rows["tile"].to_numpy()[at], key[1] != key[2])
            found += [(at[a], at[b]), (at[b], at[a])]
        a, b = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"word": rows["word"].to_numpy()[a], "near": rows["word"].to_numpy()[b],
                             "near_n": rows["n"].to_numpy()[b]})

    return cells.groupBy("block", "low", "high").applyInPandas(compare, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5,
                      factor: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each frequent word of the texts.

    Two words are near if one inserted, deleted or replaced letter tells them
    apart.  A word's form is its commonest near word (of equally common ones
    the first in code-point order) if that is at least ``factor`` times as
    common, else null; root is the form that has none, reached from form to
    form.  Repeated rows count as often as they occur.  Null and empty texts
    have no words, and tables without frequent words give no rows.
    """
    words = materialize(count_words(docs, text_col, shortest, least), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    clear = -F.col("best.less") >= factor * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(clear, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, -F.col("best.less")).alias("form_n")), "forms")
    # Each turn doubles the steps taken; forms grow commoner by the factor, so there are few.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if not moved.where("moved").head(1):
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
