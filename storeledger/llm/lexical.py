"""Rank documents for queries by the words they share, without scoring every document for each.

Each document's term weights are folded into a sketch: coordinate h keeps the
largest weight among the terms that hash to h.  Looking a query's terms up in
the sketch gives at least the document's score.  Documents are then scored
exactly, highest bound first, until no bound reaches the last of the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storeledger.llm.batches import bound_batches
from storeledger.llm.hashing import PartHashes, mixed

#: Coordinates of a sketch.
SKETCH = 4096
#: Queries ranked in one pass over the documents.
QUERIES = 1024
#: Documents scored exactly at a time.
STEP = 64
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
            *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def term_hashes(text: str) -> np.ndarray:
    """A hash for each term of the text, in order; only A to Z are lower-cased."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    inside = np.concatenate([[False], TERM_BYTES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return PartHashes(data).of(edges[::2], edges[1::2]) if len(edges) else np.zeros(0, np.uint64)


def batches_of_terms(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, terms, terms in each row) for runs of rows with about ``most`` terms together."""
    first, held, total = 0, [], 0
    for row, text in enumerate(column):
        held.append(term_hashes(text.as_py() or ""))
        total += len(held[-1])
        if total >= most or row + 1 == len(column):
            yield first, np.concatenate(held), np.array([len(t) for t in held])
            first, held, total = row + 1, [], 0


@dataclass
class Corpus:
    """What a score needs to know of all documents: how many have terms, and how many terms they have."""

    documents: int
    terms: int

    def length_factor(self, n: np.ndarray) -> np.ndarray:
        """100 for a document of mean length, 50 for an empty one, growing with the number of terms."""
        return 50 + 50 * n * self.documents // max(self.terms, 1)

    def weight(self, holding: int) -> int:
        """How much a term counts that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight in a document that holds it so many times."""
    return 1_000_000_000 * times // (1000 * times + 20 * factor)


def count_terms(docs: DataFrame, text_col: str, wanted: np.ndarray) -> tuple[Corpus, np.ndarray]:
    """Totals of all documents, and how many of them hold each of the ``wanted`` terms (sorted hashes)."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, holding = shared.value, np.zeros(len(shared.value), np.int64)
        documents = total = 0
        for batch in batches:
            for _, found, sizes in batches_of_terms(batch.column(0)):
                documents += int((sizes > 0).sum())
                total += len(found)
                place, known = find(terms, found)
                owner = np.repeat(np.arange(len(sizes)), sizes)[known]
                once = np.unique(owner * len(terms) + place[known])
                holding += np.bincount(once % max(len(terms), 1), minlength=len(terms))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], held]).astype(np.int64)),
                                          pa.array(np.concatenate([[documents, total], holding[held]]))],
                                         names=["term", "n"])

    rows = (docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())  # a row for each wanted term at most
    totals = dict(zip(rows["term"], rows["n"]))
    return (Corpus(int(totals.get(-2, 0)), int(totals.get(-1, 0))),
            np.array([totals.get(i, 0) for i in range(len(wanted))], np.int64))


def find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in ``ordered``, and whether it is there at all."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return place, ordered[place] == values


class Sketches:
    """The terms of some documents and a sketch for each."""

    def __init__(self, found: np.ndarray, sizes: np.ndarray, corpus: Corpus) -> None:
        self.factor = corpus.length_factor(sizes)
        owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        # One number for a term in a document, so that one search finds it.
        keys, first, self.times = np.unique(self.keys(owner, found), return_index=True, return_counts=True)
        self.terms = keys
        owner = owner[first].astype(np.int64)
        self.values = np.zeros((len(sizes), SKETCH), np.float32)
        np.maximum.at(self.values.reshape(-1), owner * SKETCH + (found[first] % np.uint64(SKETCH)).astype(np.int64),
                      impacts(self.times, self.factor[owner]).astype(np.float32))

    @staticmethod
    def keys(owner: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return mixed(terms + owner * np.uint64(0x9E3779B97F4A7C15))

    def scores(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of documents ``rows`` for the terms of one query."""
        place, known = find(self.terms, self.keys(rows.astype(np.uint64)[:, None], terms))
        return (known * weights * impacts(self.times[place], self.factor[rows][:, None])).sum(1)


class Best:
    """The highest-scoring documents seen for a query, equal scores by rising id."""

    def __init__(self, top: int) -> None:
        self.top, self.ids, self.scores = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document must reach."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least()
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[:self.top]
        self.ids, self.scores = ids[order], scores[order]


def rank_block(docs: DataFrame, numbers: range, queries: list[str | None], top: int, id_col: str,
               text_col: str) -> DataFrame:
    """(query, doc_id, score): the best documents that each task finds for ``queries`` with these numbers."""
    terms = [np.unique(term_hashes(text or "")) for text in queries]
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    corpus, holding = count_terms(docs, text_col, wanted)
    weight_of = np.array([corpus.weight(int(n)) for n in holding], np.int64)
    weights = [weight_of[np.searchsorted(wanted, t)] for t in terms]
    lookup = np.zeros((SKETCH, len(queries)), np.float32)
    for i, (own, weight) in enumerate(zip(terms, weights)):
        np.add.at(lookup[:, i], (own % np.uint64(SKETCH)).astype(np.int64), weight.astype(np.float32))
    shared = docs.sparkSession.sparkContext.broadcast((corpus, terms, weights, lookup))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, terms, weights, lookup = shared.value
        best = [Best(top) for _ in terms]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, found, sizes in batches_of_terms(batch.column(1), 1 << 19):
                for part in range(0, len(sizes), 1024):
                    own = sizes[part:part + 1024]
                    start = int(sizes[:part].sum())
                    sketches = Sketches(found[start:start + int(own.sum())], own, corpus)
                    # Single precision may round down a little; the bounds must not.
                    bounds = (sketches.values @ lookup) * np.float32(1.0001)
                    for i, kept in enumerate(best):
                        rows = np.flatnonzero(bounds[:, i] >= kept.least())
                        rows = rows[np.argsort(-bounds[rows, i])]
                        for step in range(0, len(rows), STEP):
                            some = rows[step:step + STEP]
                            if bounds[some[0], i] < kept.least():
                                break
                            kept.add(ids[first + part + some], sketches.scores(some, terms[i], weights[i]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(numbers, np.int64), [len(b.ids) for b in best])),
             pa.array(np.concatenate([b.ids for b in best]).astype(np.int64)),
             pa.array(np.concatenate([b.scores for b in best]).astype(np.int64))], names=["query", "doc_id", "score"])

    return (docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`"))
            .mapInArrow(rank, "query long, doc_id long, score long"))


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each query, best first.

    The more of a query's terms a document holds, the rarer they are and the
    oftener it holds them for its length, the higher its score.  Equal scores
    rank by rising id.  Documents with no term in common are left out.  Null
    and empty texts have no terms; documents without an id count in the
    statistics but aren't listed; repeated rows are ranked one by one, queries
    too.  Queries are read in blocks, each with a pass of its own over the
    documents.
    """
    bound_batches(docs.sparkSession)
    wanted = queries.select(F.col(f"`{query_id_col}`").alias("item_id"), F.col(f"`{query_text_col}`").alias("text"))
    rows, ranked, first = wanted.toLocalIterator(), None, 0
    while block := list(islice(rows, QUERIES)):
        numbers = range(first, first + len(block))
        named = docs.sparkSession.createDataFrame(
            [(i, row["item_id"]) for i, row in zip(numbers, block)],
            StructType([StructField("query", LongType()), wanted.schema["item_id"]]))
        found = rank_block(docs, numbers, [row["text"] for row in block], top, id_col, text_col).join(
            F.broadcast(named), "query")  # QUERIES rows at most
        ranked = found if ranked is None else ranked.union(found)
        first += len(block)
    if ranked is None:
        return wanted.select("item_id", *(F.lit(0).cast(kind).alias(name) for name, kind in
                                          (("rank", "int"), ("doc_id", "long"), ("score", "long"))))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
