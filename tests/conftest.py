"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = [
    "base_vectors", "query_vectors", "search_hits", "build_requests", "job_events", "workloads",
    "run_metrics", "resource_samples", "device_lines", "endpoint_metrics",
]


def data_dir(name: str) -> str:
    """A folder of input tables below ``TEST_DATA_DIR`` (sf0.001, sf0.01, odd, ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vecloom-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("vecloom-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="vecloom-case-")


def duck_con(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), 6) + 0.0
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v).hex()
    return v


def arrow_rows(table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return sorted((tuple(_norm(c[i]) for c in cols) for i in range(table.num_rows)), key=repr)


def assert_matches_sql(df, tables_dir: str, sql: str) -> int:
    """Assert the DataFrame holds exactly the rows of ``sql`` over the same tables (any order)."""
    got = df.toArrow()
    want = duck_con(tables_dir).sql(sql).to_arrow_table()
    assert list(got.column_names) == list(want.column_names)
    a, b = arrow_rows(got), arrow_rows(want)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(a)
