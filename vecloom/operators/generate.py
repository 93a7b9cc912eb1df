"""Generated vector matrices shaped like a collection: uniform random and ramp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecloom.functions.vectors import unit_hash

FLOAT_STEPS = float(1 << 24)


def random_vectors(spark: SparkSession, n: int, d: int, seed: int) -> DataFrame:
    """Rows (id, vector) for ids 0..n-1 with d values in [0, 1).

    Each value depends only on (seed, id, position) through MD5, so any cluster
    and any partitioning give the same rows. Values are multiples of 2^-24, which
    float32 holds exactly, so none rounds up to 1.
    """
    if n <= 0 or d <= 0:
        return spark.createDataFrame([], "id long, vector array<float>")

    def value(j):
        return (F.floor(unit_hash(F.lit(seed), F.col("id"), j) * FLOAT_STEPS) / FLOAT_STEPS).cast("float")

    return spark.range(n).select(
        F.col("id"), F.transform(F.sequence(F.lit(0), F.lit(d - 1)), value).alias("vector")
    )


def ramp_vectors(spark: SparkSession, n: int, d: int) -> DataFrame:
    """Rows (id, vector): row i holds i, i+1, ..., i+d-1 with id n - i."""
    if n <= 0 or d <= 0:
        return spark.createDataFrame([], "id long, vector array<float>")
    i = F.col("id")
    return spark.range(n).select(
        (F.lit(n) - i).alias("id"),
        F.transform(F.sequence(i, i + F.lit(d - 1)), lambda x: x.cast("float")).alias("vector"),
    )


def ramp_queries(spark: SparkSession, starts, d: int) -> DataFrame:
    """Ramp queries: query s is [s, s+1, ..., s+d-1]."""
    rows = [(int(s),) for s in starts]
    df = spark.createDataFrame(rows, "start long")
    return df.select(
        "start",
        F.transform(F.sequence(F.col("start"), F.col("start") + F.lit(d - 1)), lambda x: x.cast("float")).alias("vector"),
    )
