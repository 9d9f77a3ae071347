"""Nearest neighbours by cosine with a vantage-point tree per shard of the vectors.

A tree splits its points by their distance to a vantage point.  The triangle
inequality then rules out sides that can't hold a nearer point than those
found.  ``relax`` widens what is ruled out: at one the search is exact, above
one it is faster and may miss neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF = 128
SLACK = 1e-9


class VantageTree:
    """Unit vectors in a tree; ids decide between equally near points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], vectors[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) > LEAF:
            vantage = self.points[rows[len(rows) // 2]]
            away = np.linalg.norm(self.points[rows] - vantage, axis=1)
            radius = np.median(away)
            inside = away <= radius
            if 0 < inside.sum() < len(rows):
                return vantage, radius, self._build(rows[inside]), self._build(rows[~inside])
        return rows  # a leaf; also for many copies of one point

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids and cosines of the k nearest points of each query but its own; -1 where there are fewer."""
        ids = np.full((len(queries), k), -1, np.int64)
        near = np.full((len(queries), k), -np.inf)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                # Rounded, so that copies of a point tie whatever the order of summation.
                for rows in np.array_split(node, max(1, len(node) // 1024)):
                    cosines = np.round(queries[active] @ self.points[rows].T, 13)
                    cosines[own[active][:, None] == self.ids[rows]] = -np.inf
                    best = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
                    all_near = np.concatenate([near[active], np.take_along_axis(cosines, best, 1)], axis=1)
                    all_ids = np.concatenate([ids[active], self.ids[rows][best]], axis=1)
                    all_ids[np.isneginf(all_near)] = -1
                    chosen = np.lexsort((all_ids, -all_near), axis=1)[:, :k]
                    near[active] = np.take_along_axis(all_near, chosen, 1)
                    ids[active] = np.take_along_axis(all_ids, chosen, 1)
                return
            vantage, radius, inner, outer = node
            away = np.linalg.norm(queries[active] - vantage, axis=1)
            inside = away <= radius
            visit(inner, active[inside])
            visit(outer, active[~inside])
            # The distance of the k-th nearest so far, from its cosine.
            reach = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(near[active, -1], -1)))
            reach[np.isneginf(near[active, -1])] = np.inf
            open_ = relax * np.abs(away - radius) <= reach + SLACK
            visit(outer, active[inside & open_])
            visit(inner, active[~inside & open_])

        visit(self.root, np.arange(len(queries)))
        return ids, near


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) in double precision, of finite vectors without nulls that aren't all zero."""
    v = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                           F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, relax: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding",
                       shard_rows: int = 20000, block_rows: int = 5000) -> DataFrame:
    """The k nearest other rows of each row that ``queries`` selects.

    Returns (query_id, rank, vec_id, score), nearest first; score is the
    cosine, and the smaller id wins ties.  Rows whose vector is null, all
    zero, or holds nulls or non-finite numbers take no part, nor do vectors of
    another length than the query's.

    Vectors are dealt at random over shards of about ``shard_rows`` and queries
    over blocks of about ``block_rows``; each task searches one shard for one
    block, so its memory is bounded at any table size and no key is hot.
    """
    usable = usable_vectors(vectors, id_col, vector_col)
    asked = usable_vectors(vectors.where(queries), id_col, vector_col)
    shards = max(1, -(-usable.count() // shard_rows))
    blocks = max(1, -(-asked.count() // block_rows))
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    points = usable.select("id", "vector", size, place(shards, 1).alias("shard"), every(blocks).alias("block"))
    lookups = asked.select("id", "vector", size, place(blocks, 2).alias("block"), every(shards).alias("shard"))

    def search(points: pd.DataFrame, lookups: pd.DataFrame) -> pd.DataFrame:
        if points.empty or lookups.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own, asked_for = lookups["id"].to_numpy(), np.stack(lookups["vector"])
        ids, vectors = points["id"].to_numpy(), np.stack(points["vector"])
        unit = lambda x: x / np.abs(x).max(axis=1, keepdims=True) / np.linalg.norm(
            x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True)
        tree = VantageTree(ids, unit(vectors))
        found, _ = tree.search(own, unit(asked_for), k, relax)
        query, rank = np.nonzero(found >= 0) if (ids >= 0).all() else np.nonzero(found != -1)
        order = np.argsort(ids, kind="stable")
        rows = order[np.searchsorted(ids[order], found[query, rank])]
        a, b = unit(asked_for)[query], unit(vectors)[rows]
        return pd.DataFrame({"query_id": own[query], "vec_id": ids[rows], "score": (a * b).sum(axis=1)})

    found = (points.groupBy("shard", "block", "size").cogroup(lookups.groupBy("shard", "block", "size"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    # Each shard gives at most k rows for a query; only the best k stay.
    best = found.groupBy("query_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("away"), "vec_id"))).alias("best"))
    return (best.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.away")).alias("score")))
