"""Summaries of binary files on storage, read back by record-aligned byte ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intstats.functions.summary import summary_aggs, with_identity
from intstats.sources import binary


def summarize_binary_folder(
    spark: SparkSession, root: str, range_bytes: int = 1 << 20, strict: bool = False
) -> DataFrame:
    """Per child of ``root`` (a file or a folder of parts): ``name, n_records, total, min_value, max_value``.

    The files are read in ranges of ``range_bytes`` (rounded to whole records)
    and the partial summaries merged per file, so the result is the same for
    every range size.  A task reads many ranges, so small ones do not multiply
    the tasks.  Stray trailing bytes are dropped,
    or, with ``strict``, refused with an error naming the file.  A missing
    ``root`` fails with an error naming it; a file with no record gives
    ``(0, 0, 4294967296, 0)``.
    """
    binary.register(spark)
    names = [n for n, _ in binary.children(root)]
    df = (
        spark.read.format(binary.FORMAT_NAME)
        .option("perChild", True)
        .option("withSource", True)
        .option("mode", "FAILFAST" if strict else "DROPMALFORMED")
        .option("splitBytes", max(int(range_bytes), binary.DEFAULT_SPLIT_BYTES))
        .option("batchRecords", min(max(1, int(range_bytes) // binary.RECORD_BYTES), binary.DEFAULT_BATCH_RECORDS))
        .load(root)
    )
    per = df.groupBy(F.col("source").alias("name")).agg(*summary_aggs("value", count_name="n_records", uint32=True))
    listed = spark.createDataFrame([(n,) for n in names], "name STRING")
    return listed.join(per, "name", "left").select(
        "name", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"), *with_identity()
    )


GIB = float(1 << 30)


def binary_file_sizes(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """``path, n_bytes, n_records, size_gib`` of the files under ``root``.

    Uses Spark's ``binaryFile`` source with only ``path`` and ``length``
    selected, so no file content is read; listing is recursive.  Zero-byte
    files are not listed by that source.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "length")
    )
    return files.select(
        "path",
        F.col("length").alias("n_bytes"),
        F.floor(F.col("length") / 4).cast("bigint").alias("n_records"),
        (F.col("length") / F.lit(GIB)).alias("size_gib"),
    )
