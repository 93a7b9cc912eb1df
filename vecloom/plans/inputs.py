"""Shared inputs of the vector jobs: valid base vectors and valid queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecloom.operators.validate import (
    attach_metric,
    collection_dims,
    collection_metrics,
    valid_vectors,
)
from vecloom.tables import read_table

DEFAULT_K = 100


@dataclass
class VectorInputs:
    base: DataFrame  # vector_id, collection, vector, dim, metric
    queries: DataFrame  # query_id, collection, k, vector, dim, metric
    all_queries: DataFrame  # query_id, collection, k (every row, valid or not)
    dims: DataFrame  # collection, dim
    metrics: DataFrame  # collection, metric


def vector_inputs(spark: SparkSession, tables_dir: str, *, need_queries: bool = True) -> VectorInputs:
    raw_base = read_table(spark, tables_dir, "base_vectors").select("vector_id", "collection", "vector")
    dims = collection_dims(raw_base)
    metrics = collection_metrics(read_table(spark, tables_dir, "workloads"))
    base = attach_metric(valid_vectors(raw_base, dims), metrics)
    queries = all_queries = None
    if need_queries:
        raw_q = read_table(spark, tables_dir, "query_vectors").select(
            "query_id", "collection", F.coalesce(F.col("k"), F.lit(DEFAULT_K)).cast("int").alias("k"), "vector"
        )
        all_queries = raw_q.select("query_id", "collection", "k")
        queries = attach_metric(valid_vectors(raw_q, dims), metrics)
    return VectorInputs(base, queries, all_queries, dims, metrics)


# Reference SQL (DuckDB) for the shared inputs: each collection's dimension, its
# metric, and the valid base vectors (vb) and valid queries (vq).
VALID_INPUTS_SQL = """
WITH dims AS (
  SELECT collection, arg_max(d, (cnt, -d)) AS dim
  FROM (SELECT collection, len(vector) AS d, count(*) AS cnt
        FROM base_vectors WHERE vector IS NOT NULL GROUP BY ALL)
  GROUP BY collection),
metrics AS (
  SELECT dataset_name AS collection, arg_min(space_type, workload_name) AS metric
  FROM workloads WHERE space_type IS NOT NULL GROUP BY 1),
vb AS (
  SELECT b.vector_id, b.collection, b.vector, coalesce(m.metric, 'l2') AS metric
  FROM base_vectors b JOIN dims d USING (collection) LEFT JOIN metrics m USING (collection)
  WHERE b.vector IS NOT NULL AND len(b.vector) = d.dim
    AND NOT coalesce(list_bool_or(list_transform(b.vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false)),
vq AS (
  SELECT q.query_id, q.collection, coalesce(q.k, 100) AS k, q.vector, coalesce(m.metric, 'l2') AS metric
  FROM query_vectors q JOIN dims d USING (collection) LEFT JOIN metrics m USING (collection)
  WHERE q.vector IS NOT NULL AND len(q.vector) = d.dim
    AND NOT coalesce(list_bool_or(list_transform(q.vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false))
"""

# Reference SQL score of a query q against a base vector b under q.metric.
PAIR_SCORE_SQL = """CASE WHEN q.metric = 'innerproduct'
      THEN list_sum(list_transform(range(1, len(q.vector) + 1), lambda i: q.vector[i]::DOUBLE * b.vector[i]::DOUBLE))
      ELSE list_sum(list_transform(range(1, len(q.vector) + 1), lambda i: (q.vector[i]::DOUBLE - b.vector[i]::DOUBLE) ^ 2)) END"""
