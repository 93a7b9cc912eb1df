"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from every node of ``edges`` (a, b) but the smallest itself.

    Each pass hangs all neighbours of a node below the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left. Minima are
    aggregated before the shuffle, and each pass is checkpointed below
    ``spark.checkpoint.dir``. An empty edge list gives an empty result.
    """
    def seal(found: DataFrame):
        sealed = found.where("a != b").distinct().checkpoint()
        return sealed, sealed.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    stars, state = seal(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("b"))
        smaller = larger.join(least.withColumnRenamed("b", "m"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars, after = seal(smaller.unionByName(least))
        if after == state:
            break
        state = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` rows reachable from each over the links (a, b) of one task."""
    group = np.arange(n)
    while True:
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
        group = group[group]
        if (group == before).all():
            return group
