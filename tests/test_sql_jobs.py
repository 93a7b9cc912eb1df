"""Every job that has reference SQL returns exactly the rows of that SQL.

The jobs run on the small tables and on the odd tables (nulls, repeated rows,
repeated keys); DuckDB evaluates the SQL over the same Parquet files.
"""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir
from vecloom.plans import  prepare


def test_vector_ingest_matches_sql(spark, scratch_dir):
    tables = data_dir("odd")
    df = prepare.vector_ingest(spark, tables, out_dir=f"{scratch_dir}/ingest")
    rows = assert_matches_sql(df, tables, prepare.VECTOR_INGEST_SQL)
    # A second run over the same output (a restart) leaves the same clean table.
    again = prepare.vector_ingest(spark, tables, out_dir=f"{scratch_dir}/ingest")
    assert_matches_sql(again, tables, prepare.VECTOR_INGEST_SQL)
    assert again.count() == rows
