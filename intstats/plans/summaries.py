"""Jobs over stored ``partial_summaries``: merging without rescanning values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intstats.operators.aggregates import merge_summaries as merge
from intstats.operators.latest import latest_by
from intstats.sources.tables import load

BLOCK_KEY = ["dataset_id", "block"]
REPORT_ORDER = ["reported_at", "summary_id"]

# Latest report per (dataset, block), merged per dataset.
MERGED_DATASET_SUMMARIES_SQL = """
WITH latest AS (
  SELECT dataset_id, block, total, min_value, max_value FROM partial_summaries
  QUALIFY row_number() OVER (PARTITION BY dataset_id, block ORDER BY reported_at DESC, summary_id DESC) = 1)
SELECT dataset_id, count(*) AS n_blocks, CAST(coalesce(sum(total), 0) AS VARCHAR) AS total,
       min(min_value) AS min_value, max(max_value) AS max_value
FROM latest GROUP BY dataset_id
"""


# Blocks whose distinct reports disagree on (total, min_value, max_value).
CONFLICTING_BLOCK_REPORTS_SQL = """
SELECT dataset_id, block, count(DISTINCT summary_id) AS n_reports,
       count(DISTINCT (total, min_value, max_value)) AS n_versions,
       arg_max(summary_id, (reported_at, summary_id)) AS latest_summary_id
FROM partial_summaries GROUP BY dataset_id, block
HAVING count(DISTINCT (total, min_value, max_value)) > 1
"""


def latest_block_reports(reports: DataFrame) -> DataFrame:
    """One report per (dataset_id, block): the latest, ties by higher summary_id."""
    cols = ["dataset_id", "block", "reported_at", "summary_id", "total", "min_value", "max_value"]
    return latest_by(reports.select(*cols), BLOCK_KEY, REPORT_ORDER)


def merge_block_reports(latest: DataFrame) -> DataFrame:
    """``dataset_id, n_blocks, total, min_value, max_value`` from one report per block."""
    counted = latest.withColumn("n_blocks", F.lit(1))
    return merge(counted, keys=["dataset_id"], count_name="n_blocks")


def merge_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine each dataset's stored block summaries into one exact summary."""
    return merge_block_reports(latest_block_reports(load(spark, tables_dir, "partial_summaries")))


def conflicting_block_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks reported more than once with different summaries: an audit of remote workers.

    ``dataset_id, block, n_reports`` (distinct reports), ``n_versions``
    (distinct ``(total, min_value, max_value)``) and the report that
    :func:`merge_summaries` keeps.  Exact repeats of a report count once.
    """
    r = load(spark, tables_dir, "partial_summaries")
    g = r.groupBy(*BLOCK_KEY).agg(
        F.countDistinct("summary_id").alias("n_reports"),
        F.countDistinct(F.struct("total", "min_value", "max_value")).alias("n_versions"),
        F.max_by("summary_id", F.struct(*REPORT_ORDER)).alias("latest_summary_id"),
    )
    return g.where(F.col("n_versions") > 1)
