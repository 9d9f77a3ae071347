"""Identify the language of texts with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import bound_batches

BITS = 15
#: Characters looked at together; longer texts are counted piece by piece.
PIECE = 1 << 19
#: Log-probabilities kept at a time while a batch is scored.
GRAMS = 1 << 20


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character pairs and triples of the lower-cased text, in pieces."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded) - 1, PIECE):
        # Two more characters, so that no triple is lost between pieces.
        codes = np.frombuffer(padded[start:start + PIECE + 2].encode("utf-32-le"), np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F) + np.uint32(1)
        grams = np.concatenate([pairs[:PIECE], triples])
        yield ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)


@dataclass
class LanguageModel:
    """Languages and, for each bucket, the log-probability under each of them."""

    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability.

        A null text, one without a letter and any text under a model that has
        learned nothing get ``und`` and 0.
        """
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return names, scores
        rows: list[int] = []
        grams: list[np.ndarray] = []
        totals = np.tile(self.prior, (len(texts), 1))

        def flush() -> None:
            if grams:
                starts = np.cumsum([0, *map(len, grams[:-1])])
                sums = np.add.reduceat(self.log_probability[np.concatenate(grams)], starts, axis=0, dtype=np.float64)
                np.add.at(totals, rows, sums)
            rows.clear()
            grams.clear()

        waiting, lettered = 0, []
        for i, text in enumerate(texts):
            if text is None or not any(map(str.isalpha, text)):
                continue
            lettered.append(i)
            for piece in gram_buckets(text):
                rows.append(i)
                grams.append(piece)
                waiting += len(piece)
                if waiting >= GRAMS:
                    flush()
                    waiting = 0
        flush()
        likelihood = np.exp(totals - totals.max(axis=1, keepdims=True))
        posterior = likelihood / likelihood.sum(axis=1, keepdims=True)
        best = posterior.argmax(axis=1)
        for i in lettered:
            names[i], scores[i] = self.languages[best[i]], float(posterior[i, best[i]])
        return names, scores


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = 4000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``labelled``; null texts and null languages are left out.

    Of each language about ``texts_per_language`` texts are drawn at random,
    which bounds the work and memory of learning at any corpus size.  The
    model holds one row of 2**15 numbers per language.
    """
    bound_batches(labelled.sparkSession)
    known = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(0), np.zeros((1 << BITS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    drawn = known.where(F.rand(7) < share[F.col("lang")]).repartition("lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                held = seen.setdefault(lang, np.zeros(1 << BITS))
                for piece in gram_buckets(text):
                    held += np.bincount(piece, minlength=1 << BITS)
        for lang, held in seen.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [held.tobytes()]})

    rows = {r["lang"]: np.frombuffer(r["counts"]) for r in drawn.mapInArrow(count, "lang string, counts binary").collect()}
    languages = sorted(rows)
    table = np.array([rows[x] for x in languages]).T + smoothing if languages else np.zeros((1 << BITS, 0))
    prior = np.log([counts[x] for x in languages])
    return LanguageModel(languages, prior, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` without its text, with the predicted language and its probability.

    Equally named columns are replaced.  The model is broadcast; its size is
    set by the number of languages, not by the corpus.
    """
    bound_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text_col, lang_col, score_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    wanted = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*kept, lang_col, score_col])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit("").alias(lang_col), F.lit(0.0).alias(score_col)).schema
    return wanted.mapInArrow(score, schema)


def fold(id_col: Column, folds: int) -> Column:
    """A stable fold number of an id, from the checksum of its decimal text."""
    return F.crc32(id_col.cast("string")) % folds
