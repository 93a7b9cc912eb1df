"""Unbeaten rows against all pairs."""

from __future__ import annotations

import random
from vecloom.operators.frontier import frontier


def unbeaten(rows):
    beats = lambda x, y: x[1] >= y[1] and x[2] >= y[2] and (x[1] > y[1] or x[2] > y[2])
    whole = [r for r in rows if None not in r[1:3]]
    return sorted((r for r in whole if not any(o[0] == r[0] and beats(o, r) for o in whole)), key=str)


def test_unbeaten_rows_stay_with_their_ties(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *range(8)]), rng.choice([None, *range(8)]), i) for i in range(400)]
    rows = [(g, None if x is None else x / 4, None if y is None else y / 4, i) for g, x, y, i in rows]
    df = spark.createDataFrame(rows, "name string, x double, y double, i int").repartition(4)
    assert sorted(map(tuple, frontier(df, "name", "x", "y").collect()), key=str) == unbeaten(rows)
    assert frontier(df.limit(0), "name", "x", "y").count() == 0
