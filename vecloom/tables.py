"""Reading the input tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "base_vectors",
    "query_vectors",
    "search_hits",
    "build_requests",
    "job_events",
    "workloads",
    "run_metrics",
    "resource_samples",
    "device_lines",
    "endpoint_metrics",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
