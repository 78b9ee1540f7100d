"""Exact search compared with brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starload.llm import vector_search


def brute(rows, k):
    out = {}
    for q, v in rows:
        if q % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_matches_brute_force_over_shards_blocks_ties_and_copies(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    random = np.random.default_rng(1)
    rows = [(i, random.integers(-4, 5, 4).tolist()) for i in range(400)]
    rows += [(i, [3, 3, 3, 3]) for i in range(400, 500)]
    rows += [(500, [1, 2]), (510, [2**56, -5, 2**55, 1])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, vector array<long>, limit string")
    found = vector_search.top_k(table.where("vec_id % 10 = 0"), table, 3)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == {q: b for q, b in brute(
        [(i, v + [0] * (4 - len(v))) for i, v in rows], 3).items()}


def test_few_or_no_candidates_and_unusable_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(0, [0.5]), (1, [0.1]), (2, None), (3, [float("nan")]), (4, [None]), (5, [float("inf")])]
    table = spark.createDataFrame(rows, schema).where(vector_search.is_usable(F.col("embedding"))) \
        .select("vec_id", vector_search.quantise(F.col("embedding")).alias("vector"))
    got = [tuple(r) for r in vector_search.top_k(table, table).orderBy("query_id").collect()]
    assert got == [(0, 1, 1, 128 * 25), (1, 1, 0, 128 * 25)]
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0
