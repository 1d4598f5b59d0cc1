"""Loading the input tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Reads go through the Parquet
source, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "datasets",
    "bin_files",
    "segments",
    "messages",
    "readings",
    "partial_summaries",
    "range_requests",
    "gen_specs",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(tables_dir, name))
