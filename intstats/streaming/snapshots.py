"""Publishing a streaming aggregate as a table, micro-batch by micro-batch.

In update mode ``foreachBatch`` receives only the rows whose value changed in
that micro-batch.  They are appended to a log, one folder per batch and
attempt (``batch_id=<n>/attempt=<id>``); the table is the latest row per key
over the log.  A micro-batch replayed after a failure writes the same values
again under the same batch id, so the table is unchanged; an attempt that
failed midway leaves only Spark's hidden temporary files.  Nothing is
removed, and each batch writes only what changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intstats.operators.latest import latest_by
from intstats.sources.binary import filesystem


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's changed rows to the log at ``root``."""
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}")


def read_latest(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The table: per key, the row of the latest micro-batch that changed it."""
    from pyarrow import fs as pafs

    empty = spark.createDataFrame([], schema)
    fs, p = filesystem(root)
    if fs.get_file_info(p).type != pafs.FileType.Directory:
        return empty
    log = spark.read.option("basePath", root).parquet(root)
    cols = empty.columns
    latest = latest_by(log.select(*cols, F.col("batch_id").cast("bigint").alias("batch_id")), keys, ["batch_id"])
    return latest.select(*cols)
