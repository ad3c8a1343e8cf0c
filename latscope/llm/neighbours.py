"""Approximate nearest vectors by collision counting.

Every vector is projected on ``PROJECTIONS`` random lines, and each line's
projections are kept as a sorted array.  A query opens a window around its own
projection on every line and widens all windows step by step; a vector that
lies in the windows of enough lines is verified with its exact distance.
Widening stops when the nearest found lie so close that a vector outside the
windows is unlikely to be nearer, or when the windows hold all.

Vectors are dealt evenly over blocks and queries over groups; each pair of
block and group is one task of bounded size with its own sorted arrays, and a
task returns only its best ``k`` for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 48
BLOCK = 16_384
QUERIES = 2_048
#: Share of the lines on which a vector must collide with the query.
THRESHOLD = 0.75
#: Half window widths, as multiples of a distance; a projection differs by less
#: than 1.15 times the distance on 3 of 4 lines.
SURE = 1.35
STEPS = 1.3


class CollisionIndex:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 3):
        self.ids, self.vectors = ids, vectors
        lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], PROJECTIONS))
        self.lines = lines
        projected = vectors @ lines
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.sort(projected, axis=0).T.copy()

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` nearest (ids, distances), nearest first, without the query's own row."""
        n = len(self.ids)
        at = query @ self.lines
        counts, done = np.zeros(n, np.int32), np.zeros(n, bool)
        low = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, at)])
        high = low.copy()
        spread = float((self.sorted[:, -1] - self.sorted[:, 0]).max()) or 1.0
        width = spread / 16
        distance = np.full(n, np.inf)
        need = int(np.ceil(THRESHOLD * PROJECTIONS))
        while True:
            fresh = []
            for j in range(PROJECTIONS):
                a, b = np.searchsorted(self.sorted[j], (at[j] - width, at[j] + width))
                a, b = min(a, low[j]), max(b, high[j])
                fresh += [self.order[j, a:low[j]], self.order[j, high[j]:b]]
                low[j], high[j] = a, b
            counts += np.bincount(np.concatenate(fresh), minlength=n).astype(np.int32)
            new = np.flatnonzero((counts >= need) & ~done)
            done[new] = True
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(1))
            distance[self.ids == query_id] = np.inf
            finite = np.isfinite(distance).sum()
            if (low == 0).all() and (high == n).all():
                break
            if finite >= k and width >= SURE * np.partition(distance, k - 1)[k - 1]:
                break
            width *= STEPS
        best = np.lexsort((self.ids, distance))[:min(k, finite)]
        return self.ids[best], distance[best]


def usable(vector: str | Column) -> Column:
    """Whether a vector takes part: not null or empty, all finite, not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vector_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score (the distance).  Equal
    distances go by the smaller id.  Unusable vectors neither ask nor answer,
    and vectors are compared only with others of their length.
    """
    rows = vectors.where(usable(vector)).select(
        F.col(vector_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        is_query.alias("asks"))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    blocks, groups = -(-max(1, total["rows"]) // BLOCK), -(-max(1, total["queries"]) // QUERIES)
    draw = F.xxhash64("vec_id", "vector")
    size = F.size("vector")
    stored_side = rows.select("vec_id", "vector", size.alias("size"), F.pmod(draw, F.lit(blocks)).cast("int").alias("block"),
                              F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asking_side = rows.where("asks").select("vec_id", "vector").distinct().select(
        "vec_id", "vector", size.alias("size"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(draw, F.lit(groups)).cast("int").alias("group"))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asking):
            index = CollisionIndex(block["vec_id"].to_numpy(), np.stack(block["vector"].to_numpy()))
            for query_id, query in zip(asking["vec_id"], asking["vector"]):
                ids, distances = index.search(query_id, np.asarray(query), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": distances}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "block", "group"]
    found = stored_side.groupBy(*keys).cogroup(asking_side.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
