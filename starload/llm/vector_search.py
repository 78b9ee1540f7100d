"""Exact top-k search by inner product over KD-trees, one per shard.

Candidates are hashed into shards of bounded size and queries into blocks; every
(shard, block) pair is one task-sized unit of work. A shard's tree splits at medians
and keeps the tight bounding box of each node. A query visits nodes best-first by the
largest inner product that their box allows, and stops when none can reach its k-th
score. That score is first found on one shard and then carried to all others, so most
of them start with a tight limit.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_QUERIES = 2_048
LEAF_ROWS = 512
LONG = 2**63 - 1


def quantise(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers: floor(scale * x), x taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_usable(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Both sides at equal width, as doubles or, where doubles could not hold a score
    exactly, as Python ints."""
    sides = [column.to_pylist() for column in columns]
    width = max(len(row) for rows in sides for row in rows)
    whole = [np.array([row + [0] * (width - len(row)) for row in rows], dtype=np.int64).reshape(len(rows), width)
             for rows in sides]
    largest = math.prod(max(1.0, np.abs(m.astype(float)).max(initial=0)) for m in whole) * width
    return [m.astype(float if largest < 2**52 else object) for m in whole]


class Tree:
    """Points split at the median of their widest dimension, with tight boxes."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.low, self.high, self.rows, self.children = [], [], [], []
        self._add(points, 0, len(points))
        self.points = points[self.order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _add(self, points: np.ndarray, begin: int, end: int) -> int:
        mine = points[self.order[begin:end]]
        node, low, high = len(self.rows), mine.min(axis=0), mine.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.rows.append((begin, end))
        self.children.append(())
        if end - begin > LEAF_ROWS and (low < high).any():
            middle = (end - begin) // 2
            split = np.argsort(mine[:, int(np.argmax(high - low))], kind="stable")
            self.order[begin:end] = self.order[begin:end][split]
            self.children[node] = (self._add(points, begin, begin + middle), self._add(points, begin + middle, end))
        return node

    def search(self, queries: np.ndarray, own: np.ndarray, limits: np.ndarray, ids: np.ndarray,
               k: int) -> Iterator[tuple[int, int, int]]:
        """(query's index, score, candidate ID) of each query's k best, all at or above its limit."""
        ids = ids[self.order]
        reach = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for i, query in enumerate(queries):
            best: list[tuple[int, int]] = []  # (-score, ID), best first
            limit, ahead = limits[i], [(-reach[i, 0], 0)]
            while ahead and -ahead[0][0] >= limit:
                node = heapq.heappop(ahead)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(ahead, (-reach[i, child], child))
                    continue
                begin, end = self.rows[node]
                scores = self.points[begin:end] @ query
                good = np.flatnonzero((scores >= limit) & (ids[begin:end] != own[i]))
                if len(good):
                    best = heapq.nsmallest(k, [*best, *zip((-scores[good]).tolist(), ids[begin:end][good].tolist(), strict=True)])
                    if len(best) == k:
                        limit = max(limit, -best[-1][0])
            for score, one in best:
                yield i, int(-score), one


def _search(k: int):
    def work(key, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        own = np.array(queries["query_id"].to_pylist(), dtype=np.int64)
        if candidates.num_rows and queries.num_rows:
            points, asked = _matrices(candidates["vector"], queries["query"])
            ids = np.array(candidates["vec_id"].to_pylist(), dtype=np.int64)
            limits = [-math.inf if x is None else x for x in queries["limit"].to_pylist()]
            found = list(Tree(points).search(asked, own, limits, ids, k))
        clamp = [max(-LONG - 1, min(LONG, score)) for _, score, _ in found]
        return pa.table({"query_id": pa.array([int(own[i]) for i, _, _ in found], pa.int64()),
                         "vec_id": pa.array([one for _, _, one in found], pa.int64()),
                         "score": pa.array(clamp, pa.int64())})
    return work


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both sides have vec_id and ``vector`` (array<long>, see ``quantise``); a query never
    finds its own ID. Equal scores go to the smaller vec_id. A query with fewer than
    ``k`` candidates gets all of them; vectors of different length are compared as if
    the shorter one ended in zeros; scores beyond 64 bits are clamped and tie in no
    fixed order. Rows with a null
    ID or vector take no part. Returns query_id, rank (from 1), vec_id, score.
    """
    candidates = candidates.select("vec_id", "vector").dropna()
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).dropna()
    shards = math.ceil(candidates.count() / SHARD_ROWS) or 1
    blocks = math.ceil(queries.count() / BLOCK_QUERIES) or 1

    def dealt(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = candidates.withColumn("shard", dealt("vec_id", shards))
    asked = queries.withColumn("block", dealt("query_id", blocks))
    home = F.pmod("block", F.lit(shards))
    schema = "query_id long, vec_id long, score long"

    def matched(points: DataFrame, asked: DataFrame) -> DataFrame:
        return points.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_search(k), schema)

    near = matched(points.withColumn("block", every(blocks)).where(F.col("shard") == home),
                   asked.withColumn("shard", home).withColumn("limit", F.lit(None).cast("long")))
    found = near
    if shards > 1:
        kth = near.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).alias("limit"))
        rest = (asked.join(kth, "query_id", "left").withColumn("shard", every(shards))
                .where(F.col("shard") != home).select("query_id", "query", "block", "shard", "limit"))
        found = near.unionByName(matched(points.withColumn("block", every(blocks)).where(F.col("shard") != home), rest))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
