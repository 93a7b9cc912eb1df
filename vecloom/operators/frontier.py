"""Rows that no other row of their group beats in two measures at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frontier(rows: DataFrame, group: str, first: str, second: str) -> DataFrame:
    """``rows`` without those that another row of the group equals or exceeds in both measures and exceeds in one.

    Higher is better; rows with a null measure are left out and equal rows all stay. Each task
    drops what its own rows beat already, so few rows meet in the final comparison.
    """
    place = [rows.columns.index(c) for c in (group, first, second)]

    def thin(batches):
        best: dict[object, np.ndarray] = {}
        for batch in batches:
            names, a, b = batch.column(place[0]).to_pylist(), *(batch.column(i).to_numpy(zero_copy_only=False) for i in place[1:])
            keep = np.ones(len(names), bool)
            for i, name in enumerate(names):
                have = best.get(name, np.zeros((0, 2)))
                if ((have[:, 0] >= a[i]) & (have[:, 1] >= b[i]) & ((have[:, 0] > a[i]) | (have[:, 1] > b[i]))).any():
                    keep[i] = False
                else:  # points that the new one equals or beats have nothing more to tell
                    best[name] = np.vstack([have[(have[:, 0] > a[i]) | (have[:, 1] > b[i])], [[a[i], b[i]]]])
            yield batch.filter(pa.array(keep))

    left = rows.where(F.col(first).isNotNull() & F.col(second).isNotNull()).mapInArrow(thin, rows.schema)
    steps = left.groupBy(F.col(group).alias("_group"), F.col(second).alias("_second")).agg(F.max(first).alias("_best"))
    higher = Window.partitionBy("_group").orderBy(F.desc("_second")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_above", F.max("_best").over(higher)).where("_above IS NULL OR _best > _above")
    on = F.col(group).eqNullSafe(F.col("_group")) & (F.col(second) == F.col("_second")) & (F.col(first) == F.col("_best"))
    return left.join(steps, on, "left_semi")
