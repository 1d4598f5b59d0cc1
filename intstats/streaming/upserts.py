"""Batch-by-batch merges of new reports and new segments.

Every batch is appended to a plain Parquet table, and the current rows are
derived from all of it by the rules of the full recomputation: the latest
report of a block, the latest slice of a byte.  Exact repeats change nothing,
so a batch may be merged again after a failure, and any batching gives the
same result.  Both functions that merge fit ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intstats.operators.segments import DEFAULT_PAGE_BYTES, page_records, resolve_pieces, segment_pieces
from intstats.plans.summaries import latest_block_reports, merge_block_reports

REPORT_COLUMNS = "dataset_id BIGINT, block BIGINT, reported_at TIMESTAMP, summary_id BIGINT, total DECIMAL(38,0), min_value BIGINT, max_value BIGINT"
PIECE_COLUMNS = "file_id BIGINT, page BIGINT, start INT, end INT, received_at TIMESTAMP, segment_id BIGINT, bytes BINARY"


def merge_reports(batch: DataFrame, path: str) -> None:
    """Append a batch of partial summaries to the reports at ``path``."""
    columns = ["dataset_id", "block", "reported_at", "summary_id", "total", "min_value", "max_value"]
    batch.select(columns).write.mode("append").parquet(path)


def merged_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per dataset from the latest report of each block at ``path``."""
    return merge_block_reports(latest_block_reports(spark.read.schema(REPORT_COLUMNS).parquet(path)))


def merge_segments(batch: DataFrame, path: str, page_bytes: int = DEFAULT_PAGE_BYTES) -> None:
    """Append a batch of segments, cut at page boundaries, to the pieces at ``path``.

    ``page_bytes`` must stay the same for the life of the table.
    """
    segment_pieces(batch, page_bytes).write.mode("append").parquet(path)


def merged_records(spark: SparkSession, path: str, page_bytes: int = DEFAULT_PAGE_BYTES) -> DataFrame:
    """Every record of every file from the latest bytes at ``path``."""
    return page_records(resolve_pieces(spark.read.schema(PIECE_COLUMNS).parquet(path)), page_bytes)
