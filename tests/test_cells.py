"""Exact search by cells: the same rows as a full comparison, far fewer pairs of query and cell on clustered vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecloom.operators import cells, knn
from vecloom.operators.ivf import pick_seeds


def _vectors(spark, metric):
    # Made-up vectors: far clusters, many copies of one vector, and a collection smaller than k.
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 6)) * 50
    rows = [("far", i, (centres[i % 30] + rng.normal(size=6)).astype(np.float32).tolist()) for i in range(3000)]
    rows += [("far", 4000 + i, centres[0].astype(np.float32).tolist()) for i in range(400)]
    rows += [("few", 5000 + i, [float(i), 1.0]) for i in range(5)]
    return spark.createDataFrame(rows, "collection string, vector_id long, vector array<float>").withColumn("metric", F.lit(metric))


@pytest.mark.parametrize("exclude_self", [False, True])
@pytest.mark.parametrize("metric", ["l2", "innerproduct"])
def test_same_rows_as_a_full_comparison(spark, metric, exclude_self):
    base = _vectors(spark, metric)
    queries = base.select("collection", F.col("vector_id").alias("query_id"), F.when(F.col("vector_id") % 2 == 0, 10).otherwise(3).alias("k"), "metric", "vector")
    got = knn.exact_knn(queries, base, exclude_self=exclude_self, broadcast_bytes=0, query_block=500, base_block=200).checkpoint()
    want = knn.exact_knn(queries, base, exclude_self=exclude_self).checkpoint()
    assert got.count() == want.count()
    assert got.join(want, ["query_id", "rank", "vector_id", "score"]).count() == want.count()


@pytest.mark.parametrize("metric", ["l2", "innerproduct"])
def test_cells_on_request(spark, metric):
    base = _vectors(spark, metric)
    queries = base.select("collection", F.col("vector_id").alias("query_id"), F.lit(7).alias("k"), "metric", "vector")
    got = knn.exact_knn(queries, base, exclude_self=True, broadcast_bytes=0, query_block=500, base_block=200, clustered=True).checkpoint()
    want = knn.exact_knn(queries, base, exclude_self=True).checkpoint()
    assert got.join(want, ["query_id", "rank", "vector_id", "score"]).count() == want.count() == got.count()


def test_far_cells_are_skipped(spark):
    base = _vectors(spark, "l2").where("collection = 'far'")
    pivots = pick_seeds(base, {"far": 60})
    placed = cells.place(base, pivots).checkpoint()
    queries = base.select("collection", F.col("vector_id").alias("query_id"), F.lit(5).alias("k"), "metric", "vector").join(
        knn.exact_knn(base.select("collection", F.col("vector_id").alias("query_id"), F.lit(5).alias("k"), "metric", "vector"), base)
        .where("rank = 5").select("query_id", F.col("score").alias("bound")), "query_id")
    known = cells.cells_of(placed, pivots)
    first = cells.probes(queries.withColumn("bound", F.lit(None).cast("double")), known).count()
    assert first + cells.probes(queries, known).count() < 3400 * 60 / 5


def test_no_vectors_give_no_neighbours(spark):
    base = _vectors(spark, "l2")
    queries = base.select("collection", F.col("vector_id").alias("query_id"), F.lit(2).alias("k"), "metric", "vector").limit(3)
    assert knn.exact_knn(queries, base.where("false"), broadcast_bytes=0).isEmpty()
