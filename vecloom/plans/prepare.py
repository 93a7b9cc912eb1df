"""Dataset preparation jobs: validation, profiling, ingest, positions, normalisation, samples."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecloom.operators import generate as G
from vecloom.operators import knn
from vecloom.operators import prepare as P
from vecloom.operators.validate import (
    collection_dims,
    collection_profile as _profile,
    valid_vectors,
    validation_report,
    with_outcome,
)
from vecloom.session import work_dir
from vecloom.tables import read_table


def _base(spark, tables_dir):
    return read_table(spark, tables_dir, "base_vectors")


def vector_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per collection and validation outcome, with the dimension and first id."""
    return validation_report(_base(spark, tables_dir).select("vector_id", "collection", "vector"))


def collection_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: rows, non-null vectors, dimension range, float32 bytes, segments."""
    return _profile(_base(spark, tables_dir).select("collection", "segment", "vector"))


def _stable_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    tag = hashlib.sha256(tables_dir.encode()).hexdigest()[:12]
    return work_dir(spark, job, tag, fresh=False)


def vector_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw base vectors, quarantine bad rows, write the clean table by collection.

    Both tables are written with overwrite under ``out_dir`` (by default a folder
    derived from the input below the checkpoint root), so a rerun, or a run after
    a stop, leaves the same tables. Quarantined rows carry one reason:
    null_vector, wrong_dimension or bad_value. Returns the clean table as written.
    """
    out = out_dir or _stable_dir(spark, "vector_ingest", tables_dir)
    rows = with_outcome(_base(spark, tables_dir))
    clean = rows.where(F.col("outcome") == "ok").select("vector_id", "collection", "vector", "ingested_at")
    bad = rows.where(F.col("outcome") != "ok").select(
        "vector_id", "collection", "segment", "seg_row", "vector", "ingested_at", F.col("outcome").alias("reason")
    )
    clean.write.mode("overwrite").partitionBy("collection").parquet(f"{out}/clean")
    bad.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select("vector_id", "collection", "vector", "ingested_at")


def prepare_vectors(spark: SparkSession, tables_dir: str, collection: str | None = None, limit=None) -> DataFrame:
    """Valid vectors of a collection (all collections when None), first ``limit`` by id."""
    raw = _base(spark, tables_dir).select("vector_id", "collection", "vector")
    v = valid_vectors(raw, collection_dims(raw))
    if collection is not None:
        v = v.where(F.col("collection") == collection)
    v = v.withColumn("vector", F.col("vector").cast("array<float>"))
    return P.first_rows_by_id(v, limit).select("vector_id", "vector")


def dense_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based row numbers per collection in file order (segment, then seg_row)."""
    b = _base(spark, tables_dir).select("vector_id", "collection", "segment", "seg_row")
    return P.dense_positions(b, "collection", ["segment", "seg_row"]).select("vector_id", "collection", "row_no")


def _valid(spark, tables_dir):
    raw = _base(spark, tables_dir).select("vector_id", "collection", "vector")
    return valid_vectors(raw, collection_dims(raw)).drop("dim")


def normalize_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid vectors divided by the norm of their collection's whole matrix."""
    return P.normalize_global(_valid(spark, tables_dir)).select("vector_id", "vector")


def normalize_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid vectors scaled to unit length (zero vectors stay zero)."""
    return P.normalize_rows(_valid(spark, tables_dir)).select("vector_id", "vector")


def trainset_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """The reproducible training sample of each collection's valid vectors."""
    return P.train_sample(_valid(spark, tables_dir), fraction, seed).select("vector_id", "collection")


def collection_shape(spark: SparkSession, tables_dir: str, collection: str | None) -> tuple[str, int, int]:
    """(collection, rows, dimension); by default the first collection by name."""
    raw = _base(spark, tables_dir).select("collection", "vector")
    if collection is None:
        collection = raw.agg(F.min("collection")).collect()[0][0]
    sub = raw.where(F.col("collection") == collection)
    n = sub.count()
    dims = collection_dims(sub).collect()
    d = int(dims[0]["dim"]) if dims else 0
    return collection, n, d


def random_vectors(spark: SparkSession, tables_dir: str, collection: str | None = None, seed: int = 0) -> DataFrame:
    """Uniform [0, 1) float32 vectors with the collection's row count and dimension."""
    _c, n, d = collection_shape(spark, tables_dir, collection)
    return G.random_vectors(spark, n, d, seed)


def ramp_vectors(spark: SparkSession, tables_dir: str, collection: str | None = None) -> DataFrame:
    """The ramp matrix with the collection's row count and dimension."""
    _c, n, d = collection_shape(spark, tables_dir, collection)
    return G.ramp_vectors(spark, n, d)


def ramp_knn_check(spark: SparkSession, tables_dir: str, collection: str | None = None, k: int = 2,
                   starts=(90,)) -> DataFrame:
    """Exact L2 search of the ramp matrix for ramp queries: the search path's smoke test."""
    _c, n, d = collection_shape(spark, tables_dir, collection)
    base = G.ramp_vectors(spark, n, d).select(F.lit("ramp").alias("collection"), F.col("id").alias("vector_id"), "vector")
    q = G.ramp_queries(spark, starts, d).select(
        F.lit("ramp").alias("collection"), F.col("start").alias("query_id"), F.lit(k).alias("k"),
        F.lit("l2").alias("metric"), "vector",
    )
    hits = knn.exact_knn(q, base)
    return hits.select(F.col("query_id").alias("start"), "rank", F.col("vector_id").alias("id"), "score")


# Reference SQL (DuckDB): rows per collection and validation outcome.
VALIDATION_REPORT_SQL = """
WITH dims AS (
  SELECT collection, arg_max(d, (cnt, -d)) AS dim
  FROM (SELECT collection, len(vector) AS d, count(*) AS cnt
        FROM base_vectors WHERE vector IS NOT NULL GROUP BY ALL)
  GROUP BY collection),
o AS (
  SELECT b.collection, b.vector_id, d.dim,
    CASE WHEN b.vector IS NULL THEN 'null_vector'
         WHEN d.dim IS NULL OR len(b.vector) <> d.dim THEN 'wrong_dimension'
         WHEN coalesce(list_bool_or(list_transform(b.vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false) THEN 'bad_value'
         ELSE 'ok' END AS outcome
  FROM base_vectors b LEFT JOIN dims d USING (collection))
SELECT collection, outcome, any_value(dim)::INT AS dimension, count(*) AS rows, min(vector_id) AS first_id
FROM o GROUP BY collection, outcome
"""

# Reference SQL (DuckDB): collection profile.
COLLECTION_PROFILE_SQL = """
SELECT collection, count(*) AS rows, count(vector) AS vectors,
  min(len(vector))::INT AS min_dim, max(len(vector))::INT AS max_dim,
  coalesce(sum(len(vector)), 0)::BIGINT * 4 AS bytes, count(DISTINCT segment) AS segments
FROM base_vectors GROUP BY collection
"""

_VALID_BASE_SQL = """
WITH dims AS (
  SELECT collection, arg_max(d, (cnt, -d)) AS dim
  FROM (SELECT collection, len(vector) AS d, count(*) AS cnt
        FROM base_vectors WHERE vector IS NOT NULL GROUP BY ALL)
  GROUP BY collection),
vb AS (
  SELECT b.* FROM base_vectors b JOIN dims d USING (collection)
  WHERE b.vector IS NOT NULL AND len(b.vector) = d.dim
    AND NOT coalesce(list_bool_or(list_transform(b.vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false))
"""

# Reference SQL (DuckDB): the clean table of the ingest job.
VECTOR_INGEST_SQL = _VALID_BASE_SQL + "SELECT vector_id, collection, vector, ingested_at FROM vb"

# Reference SQL (DuckDB): all valid vectors (no collection filter, no limit).
PREPARE_VECTORS_SQL = _VALID_BASE_SQL + "SELECT vector_id, vector FROM vb"

# Reference SQL (DuckDB): dense positions in file order.
DENSE_ROW_IDS_SQL = """
SELECT vector_id, collection,
  (row_number() OVER (PARTITION BY collection ORDER BY segment, seg_row) - 1)::BIGINT AS row_no
FROM base_vectors
"""

# Reference SQL (DuckDB): division by the collection matrix norm.
NORMALIZE_GLOBAL_SQL = _VALID_BASE_SQL + """,
f AS (
  SELECT collection, sqrt(sum(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE)))) AS f
  FROM vb GROUP BY collection)
SELECT vector_id, list_transform(vector, lambda x: (x::DOUBLE / CASE WHEN f.f > 0 THEN f.f ELSE 1 END)::FLOAT) AS vector
FROM vb JOIN f USING (collection)
"""

# Reference SQL (DuckDB): unit-length rows.
NORMALIZE_ROWS_SQL = _VALID_BASE_SQL + """,
n AS (SELECT *, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) AS len FROM vb)
SELECT vector_id, CASE WHEN len > 0 THEN list_transform(vector, lambda x: (x::DOUBLE / len)::FLOAT) ELSE vector END AS vector
FROM n
"""

# Reference SQL (DuckDB): the hash-based training sample (fraction 0.5, seed 0).
TRAINSET_SAMPLE_SQL = _VALID_BASE_SQL + """
SELECT vector_id, collection FROM vb
WHERE ('0x' || substr(md5('0|' || vector_id::VARCHAR), 1, 13))::BIGINT::DOUBLE / 4503599627370496.0 < 0.5
"""
