"""Exact kNN join: both physical strategies against a numpy brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecloom.operators import knn


def _frames(spark, rng, metric):
    # Small made-up collections; ids interleave so that ties by id are exercised.
    base_rows, query_rows = [], []
    for coll, n, d in (("a", 300, 8), ("b", 57, 5)):
        mat = rng.integers(0, 4, size=(n, d)).astype(np.float32)  # many equal distances
        for i in range(n):
            base_rows.append((coll, 1000 + 2 * i + (coll == "b"), mat[i].tolist()))
        for j in range(13):
            query_rows.append((coll, 10 * j + (coll == "b"), int(rng.choice([1, 5, 10])), metric,
                               rng.integers(0, 4, size=d).astype(np.float32).tolist()))
    base = spark.createDataFrame(base_rows, "collection string, vector_id long, vector array<float>")
    queries = spark.createDataFrame(query_rows, "collection string, query_id long, k int, metric string, vector array<float>")
    return base, queries, base_rows, query_rows


def _brute(base_rows, query_rows):
    want = []
    for coll, qid, k, metric, qv in query_rows:
        q = np.array(qv, dtype=np.float64)
        cands = []
        for c, vid, bv in base_rows:
            if c != coll:
                continue
            b = np.array(bv, dtype=np.float64)
            s = float(q @ b) if metric == "innerproduct" else float(((q - b) ** 2).sum())
            cands.append((-s if metric == "innerproduct" else s, vid, s))
        cands.sort()
        want += [(qid, r + 1, vid, s) for r, (_key, vid, s) in enumerate(cands[:k])]
    return sorted(want)


@pytest.mark.parametrize("metric", ["l2", "innerproduct"])
@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 0])
def test_exact_knn_strategies_match_brute_force(spark, metric, broadcast_bytes):
    rng = np.random.default_rng(7)
    base, queries, base_rows, query_rows = _frames(spark, rng, metric)
    got = knn.exact_knn(queries, base, broadcast_bytes=broadcast_bytes, query_block=4, base_block=50)
    rows = sorted((r.query_id, r.rank, r.vector_id, r.score) for r in got.collect())
    want = _brute(base_rows, query_rows)
    assert [r[:3] for r in rows] == [w[:3] for w in want]
    assert np.allclose([r[3] for r in rows], [w[3] for w in want])


def test_neighbor_lists_pad_to_k(spark):
    hits = spark.createDataFrame([(1, 1, 5, 0.5), (1, 2, 7, 0.9)], "query_id long, rank int, vector_id long, score double")
    queries = spark.createDataFrame([(1, 4), (2, 2)], "query_id long, k int")
    out = {r.query_id: r for r in knn.neighbor_lists(hits, queries).collect()}
    assert out[1].neighbors == [5, 7, -1, -1]
    assert out[2].neighbors == [-1, -1]
    assert np.isnan(out[1].scores[2])


def test_exclude_self(spark):
    rows = [("c", i, [float(i), 0.0]) for i in range(20)]
    base = spark.createDataFrame(rows, "collection string, vector_id long, vector array<float>")
    q = base.select("collection", F.col("vector_id").alias("query_id"), F.lit(2).alias("k"),
                    F.lit("l2").alias("metric"), "vector")
    got = knn.exact_knn(q, base, exclude_self=True)
    first = {r.query_id: r.vector_id for r in got.where("rank = 1").collect()}
    assert first[0] == 1 and first[19] == 18
    assert all(first[i] != i for i in first)


def test_large_search_gives_k_candidates_per_query(spark):
    # Made-up vectors without clusters: a block of all of them is no reason for more candidates.
    rng = np.random.default_rng(3)
    rows = [("c", i, v.tolist()) for i, v in enumerate(rng.normal(size=(5000, 12)).astype(np.float32))]
    base = spark.createDataFrame(rows, "collection string, vector_id long, vector array<float>")
    queries = base.select("collection", F.col("vector_id").alias("query_id"), F.lit(6).alias("k"), F.lit("l2").alias("metric"), "vector")
    candidates, _ = knn.knn_candidates(queries, base, exclude_self=True, broadcast_bytes=0)
    assert candidates.count() == 6 * 5000


def test_large_search_of_very_many_collections(spark):
    ids = spark.range(6000)
    base = ids.select((F.col("id") % 3000).cast("string").alias("collection"), F.col("id").alias("vector_id"), F.array(F.col("id").cast("float")).alias("vector"))
    queries = base.select("collection", F.col("vector_id").alias("query_id"), F.lit(1).alias("k"), F.lit("l2").alias("metric"), "vector")
    found = knn.exact_knn(queries, base, exclude_self=True, broadcast_bytes=0)
    assert found.where("abs(query_id - vector_id) = 3000 AND score = 9000000").count() == 6000
