"""Benchmark datasets: how many vectors are held out, exact neighbours, and what is written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import arrow_rows, data_dir, duck_con
from vecloom.plans import datasets
from vecloom.plans.inputs import vector_inputs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbours_of_held_out_vectors_are_exact(spark, scratch_dir, folder):
    tables = data_dir(folder)
    got = datasets.benchmark_dataset_build(spark, tables, out_dir=scratch_dir).toArrow()
    test, train = (spark.read.parquet(f"{scratch_dir}/{part}") for part in ("test", "train"))
    sizes = {r.collection: r["count"] for r in vector_inputs(spark, tables, need_queries=False).base.groupBy("collection").count().collect()}
    held = {r.collection: r["count"] for r in test.groupBy("collection").count().collect()}
    assert held == {c: -(-(n - 1) // 100) for c, n in sizes.items() if n > 1}
    assert test.join(train, "vector_id").isEmpty() and test.count() + train.count() == sum(sizes.values())
    con = duck_con(tables)
    con.register("held", test.select("vector_id").toArrow())
    want = con.sql(datasets.DATASET_NEIGHBORS_SQL).to_arrow_table()
    assert got.column_names == want.column_names
    assert arrow_rows(got) == arrow_rows(want)


def test_choice_does_not_depend_on_row_order(spark):
    # Made-up ids, one collection with a single vector.
    rows = [("a", i) for i in range(1001)] + [("one", 5000)]
    df = spark.createDataFrame(rows, "collection string, vector_id long")
    held = lambda d, seed=0: {r.vector_id for r in datasets.hold_out(d, seed).where("held_out").collect()}
    first = held(df)
    assert len(first) == 10 and first == held(df.orderBy(F.desc("vector_id")).repartition(5))
    assert first != held(df, seed=1)
