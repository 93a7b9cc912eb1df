"""Preparing vectors for indexing: positions, prefixes, normalisation, training samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecloom.functions.vectors import norm, scale, sum_squares, unit_hash
from vecloom.session import ship_package


def _number_rows(batches, offsets_bc, key_col, out_col):
    pid = TaskContext.get().partitionId()
    offsets = offsets_bc.value
    seen: dict = {}
    for batch in batches:
        keys = batch.column(key_col).to_numpy(zero_copy_only=False)
        out = np.empty(batch.num_rows, dtype=np.int64)
        if batch.num_rows:
            # rows arrive sorted by key, then by the order columns
            bounds = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, batch.num_rows]
            for s, e in zip(bounds[:-1], bounds[1:]):
                k = keys[s]
                start = offsets.get((pid, k), 0) + seen.get(k, 0)
                out[s:e] = np.arange(start, start + (e - s))
                seen[k] = seen.get(k, 0) + (e - s)
        yield batch.append_column(out_col, pa.array(out, pa.int64()))


def dense_positions(df: DataFrame, key: str, order: list[str], out_col: str = "row_no",
                    partitions: int | None = None) -> DataFrame:
    """Dense 0-based positions within each ``key`` value, in ``order``.

    A distributed zip-with-index: rows are range partitioned on (key, order) and
    sorted within partitions, the partition contents are fixed by a reliable
    checkpoint, per-(partition, key) counts (a table of about partitions + keys
    rows) give each partition's starting offsets, and one narrow pass numbers
    the rows. No key value is ever gathered into one task, however large.
    """
    spark = df.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order).checkpoint(eager=True)
    counts = (
        ranged.groupBy(F.spark_partition_id().alias("pid"), F.col(key).alias("k"))
        .count()
        .collect()
    )
    counts.sort(key=lambda r: r["pid"])
    running: dict = {}
    offsets: dict = {}
    for r in counts:
        offsets[(r["pid"], r["k"])] = running.get(r["k"], 0)
        running[r["k"]] = running.get(r["k"], 0) + r["count"]
    bc = spark.sparkContext.broadcast(offsets)
    schema = T.StructType(ranged.schema.fields + [T.StructField(out_col, T.LongType(), False)])
    return ranged.mapInArrow(lambda it: _number_rows(it, bc, key, out_col), schema)


def limit_column(limit, key: str = "collection"):
    """A column with each row's limit (None for all rows) from an int or a dict by key."""
    if limit is None:
        return F.lit(None).cast("long")
    if isinstance(limit, dict):
        expr = None
        for k, v in limit.items():
            val = None if v is None or v < 0 else int(v)
            cond = F.col(key) == F.lit(k)
            expr = F.when(cond, F.lit(val).cast("long")) if expr is None else expr.when(cond, F.lit(val).cast("long"))
        return expr.otherwise(F.lit(None).cast("long")) if expr is not None else F.lit(None).cast("long")
    return F.lit(None if limit < 0 else int(limit)).cast("long")


def first_rows_by_id(vectors: DataFrame, limit, key: str = "collection", id_col: str = "vector_id") -> DataFrame:
    """The ``limit`` rows of each collection with the smallest ids (-1 or None: all)."""
    if limit is None or (isinstance(limit, int) and limit < 0):
        return vectors
    if isinstance(limit, dict) and all(v is None or v < 0 for v in limit.values()):
        return vectors
    numbered = dense_positions(vectors, key, [id_col], out_col="_pos")
    lim = limit_column(limit, key)
    return numbered.where(lim.isNull() | (F.col("_pos") < lim)).drop("_pos")


def normalize_global(vectors: DataFrame, key: str = "collection") -> DataFrame:
    """Divide every value by the norm of its collection's whole matrix (1 if all zero).

    One partial aggregation gives a scalar per collection; it changes no ranking.
    """
    factors = vectors.groupBy(key).agg(F.sqrt(F.sum(sum_squares("vector"))).alias("_f"))
    factors = factors.select(key, F.when(F.col("_f") > 0, F.col("_f")).otherwise(F.lit(1.0)).alias("_f"))
    return vectors.join(factors, key).withColumn("vector", scale("vector", F.col("_f"))).drop("_f")


def normalize_rows(vectors: DataFrame) -> DataFrame:
    """Scale each vector to unit length; a zero vector stays zero."""
    # The length is a column of its own: inside the division it would be summed up again for every element.
    n = F.col("_norm")
    return vectors.withColumn("_norm", norm("vector")).withColumn("vector", F.when(n > 0, scale("vector", n)).otherwise(F.col("vector"))).drop("_norm")


def train_sample(vectors: DataFrame, fraction: float = 0.5, seed: int = 0, id_col: str = "vector_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, by a hash of (seed, id).

    The same parameters keep the same rows on any cluster and partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return vectors.where(unit_hash(F.lit(seed), F.col(id_col)) < F.lit(float(fraction)))
