"""Preparing vectors for indexing."""

from __future__ import annotations

from vecloom.operators.prepare import normalize_rows


def test_a_length_is_summed_once_per_vector(spark):
    unit = normalize_rows(spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, None)], "vector_id long, vector array<float>"))
    assert unit._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
    rows = {r.vector_id: r.vector for r in unit.collect()}
    assert [round(x, 6) for x in rows[1]] == [0.6, 0.8] and rows[2] == [0.0, 0.0] and rows[3] is None
