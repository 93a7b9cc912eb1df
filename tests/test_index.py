"""IVF and PQ indexes: laws of training, exact assignment and encoding, search quality."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from vecloom.operators import ivf, knn
from vecloom.plans.inputs import vector_inputs


def _base_matrices(spark, tables):
    vi = vector_inputs(spark, tables, need_queries=False)
    mats = {}
    for r in vi.base.select("collection", "vector_id", "vector").collect():
        mats.setdefault(r.collection, []).append((r.vector_id, r.vector))
    return {c: (np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32)) for c, rows in mats.items()}


def _sse(x, c):
    d = ((x[:, None, :].astype(np.float64) - c[None, :, :].astype(np.float64)) ** 2).sum(-1)
    return d.min(1).mean()


def test_lloyd_recovers_separated_clusters(spark):
    # Made-up points around four well separated centres.
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=np.float32)
    pts = np.concatenate([c + rng.normal(0, 0.1, size=(50, 2)) for c in centres]).astype(np.float32)
    df = spark.createDataFrame([("c", i, p.tolist()) for i, p in enumerate(pts)], "collection string, vector_id long, vector array<float>")
    cents = ivf.train_coarse(df, n_lists=4)["c"]
    found = sorted(map(tuple, np.round(cents).astype(int)))
    assert found == sorted(map(tuple, centres.astype(int)))


def test_search_reads_only_probed_lists(spark, scratch_dir):
    # Made-up vectors in 64 clusters; three queries probe at most 12 of 64 lists.
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(64, 8)) * 20
    points = (centres[np.arange(4000) % 64] + rng.normal(size=(4000, 8))).astype(np.float32)
    base = spark.createDataFrame([("c", i, p.tolist()) for i, p in enumerate(points)], "collection string, vector_id long, vector array<float>")
    cents = ivf.train_coarse(base, n_lists=64)
    assigned = ivf.assign_lists(base, cents).checkpoint()
    books = ivf.train_pq(assigned.select("collection", "vector_id", F.col("residual").alias("vector")), {"c": 8})
    ivf.by_list(ivf.encode(assigned, books)).write.parquet(f"{scratch_dir}/codes")
    codes = spark.read.parquet(f"{scratch_dir}/codes")
    queries = base.where("vector_id < 3").select("collection", F.col("vector_id").alias("query_id"), F.lit(10).alias("k"), F.lit("l2").alias("metric"), "vector")
    found, kmax = ivf.search(queries, codes, cents, books, n_probes=4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "list_id" in plan.split("PushedFilters: [")[1].split("ReadSchema")[0]
    hits = {(r.query_id, r.vector_id) for r in knn.merge_topk(found, kmax).collect()}
    truth = {(r.query_id, r.vector_id) for r in knn.exact_knn(queries, base).collect()}
    assert len(hits) == 30 and len(hits & truth) >= 24
    stored = spark.read.parquet(f"{scratch_dir}/codes").select("list_id", F.input_file_name()).distinct()
    assert stored.groupBy("list_id").count().where("count > 1").isEmpty()


def test_nearest_holds_few_scores_at_once():
    rng = np.random.default_rng(4)
    x, c = rng.normal(size=(20_000, 4)), rng.normal(size=(1_000, 4)).astype(np.float32)
    c[500:600] = c[:100]  # level centroids: the first one counts
    tracemalloc.start()
    index, distance = ivf.nearest(x, c)
    assert tracemalloc.get_traced_memory()[1] < 32 << 20
    tracemalloc.stop()
    every = ((x[:500, None] - c[None].astype(np.float64)) ** 2).sum(axis=2)
    assert (index[:500] == every.argmin(axis=1)).all() and np.allclose(distance[:500], every.min(axis=1))


def test_training_sends_one_row_per_subspace():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(500, 6)).astype(np.float32)
    books = [x[:40, i: i + 2].copy() for i in (0, 2, 4)]
    batch = pa.RecordBatch.from_arrays([pa.array(["c"] * 500), pa.array(list(x))], ["collection", "vector"])
    (out,) = ivf._train_kernel([batch.slice(0, 200), batch.slice(200)], SimpleNamespace(value={"c": (2, books)}))
    assert out.column("subspace").to_pylist() == [0, 1, 2]
    for s, book in enumerate(books):
        part = x[:, 2 * s: 2 * s + 2].astype(np.float64)
        code = ((part[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
        sums = np.array(out.column("sums")[s].as_py()).reshape(40, 4)
        assert np.array_equal(sums[:, 0], np.bincount(code, minlength=40))
        assert np.allclose(sums[:, 2:], [part[code == c].sum(axis=0) for c in range(40)])


def test_codes_in_training_equal_exact_ones():
    rng = np.random.default_rng(9)
    for x in (rng.normal(size=(4000, 2)), rng.integers(0, 9, size=(4000, 3)) + 1e6, rng.normal(size=(4000, 2)) * 1e25, rng.normal(size=(4000, 2)) * 1e-30):
        x = x.astype(np.float32).astype(np.float64)
        codes = np.concatenate([x[:150], x[:50]]).astype(np.float32)
        for got, want in zip(ivf.nearest_code(x, codes), ivf.nearest(x, codes)):
            assert np.allclose(got, want, rtol=1e-12, atol=0)
