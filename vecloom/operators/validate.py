"""Vector validation: each collection's dimension, per-row outcomes, valid rows.

A collection's dimension is the most common length among its non-null vectors
(ties go to the smaller length). A row is valid when its vector is non-null, has
that length and holds only finite, non-null values. Every check is a built-in
expression or a partial aggregation, so validation is one pass plus a small
per-collection table that AQE broadcasts at run time when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecloom.functions.vectors import bad_value

OUTCOMES = ("null_vector", "wrong_dimension", "bad_value", "ok")


def collection_dims(vectors: DataFrame, key: str = "collection") -> DataFrame:
    """(collection, dim): the most common non-null vector length, ties to the smaller."""
    lengths = (
        vectors.where(F.col("vector").isNotNull())
        .groupBy(key, F.size("vector").alias("dim"))
        .count()
    )
    return lengths.groupBy(key).agg(
        F.max_by("dim", F.struct(F.col("count"), -F.col("dim"))).alias("dim")
    )


def with_outcome(vectors: DataFrame, dims: DataFrame | None = None, key: str = "collection") -> DataFrame:
    """Adds ``dim`` and ``outcome`` (null_vector, wrong_dimension, bad_value, ok)."""
    if dims is None:
        dims = collection_dims(vectors, key)
    joined = vectors.join(dims, key, "left")
    outcome = (
        F.when(F.col("vector").isNull(), "null_vector")
        .when(F.col("dim").isNull() | (F.size("vector") != F.col("dim")), "wrong_dimension")
        .when(bad_value("vector"), "bad_value")
        .otherwise("ok")
    )
    return joined.withColumn("outcome", outcome)


def valid_vectors(vectors: DataFrame, dims: DataFrame | None = None, key: str = "collection") -> DataFrame:
    """Only the valid rows, with the collection's ``dim`` added."""
    return with_outcome(vectors, dims, key).where(F.col("outcome") == "ok").drop("outcome")


def collection_metrics(workloads: DataFrame) -> DataFrame:
    """(collection, metric): the workloads' non-null space_type, first by workload name.

    Collections without a workload, or with no space type set, use ``l2``.
    """
    return (
        workloads.where(F.col("space_type").isNotNull())
        .groupBy(F.col("dataset_name").alias("collection"))
        .agg(F.min_by("space_type", "workload_name").alias("metric"))
    )


def attach_metric(df: DataFrame, metrics: DataFrame) -> DataFrame:
    return df.join(metrics, "collection", "left").withColumn(
        "metric", F.coalesce(F.col("metric"), F.lit("l2"))
    )


def validation_report(vectors: DataFrame) -> DataFrame:
    """One row per collection and outcome: dimension, row count, smallest vector_id."""
    return (
        with_outcome(vectors)
        .groupBy("collection", "outcome")
        .agg(
            F.first("dim").alias("dimension"),
            F.count(F.lit(1)).alias("rows"),
            F.min("vector_id").alias("first_id"),
        )
        .select("collection", "outcome", F.col("dimension").cast("int"), "rows", "first_id")
    )


def collection_profile(vectors: DataFrame) -> DataFrame:
    """Row and vector counts, dimension range, float32 bytes and segments per collection."""
    nn = F.col("vector").isNotNull()
    return vectors.groupBy("collection").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("vector").alias("vectors"),
        F.min(F.when(nn, F.size("vector"))).cast("int").alias("min_dim"),
        F.max(F.when(nn, F.size("vector"))).cast("int").alias("max_dim"),
        (F.coalesce(F.sum(F.when(nn, F.size("vector")).cast("long")), F.lit(0)) * 4).alias("bytes"),
        F.countDistinct("segment").alias("segments"),
    )
