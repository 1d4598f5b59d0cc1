"""Reproducible uniform unsigned 32-bit values, generated in parallel.

A value is ``xxhash64(seed, pos) & 0xFFFFFFFF``: a function of the seed and
the record position only, so the same seed and count give the same rows for
any partitioning or cluster size (``rand(seed)`` would change with the
partition count).  Requests are cut into chunks of ``chunk_records`` which
are spread over tasks before the positions are expanded, so one large
request is generated by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CHUNK_RECORDS = 1 << 20
PARTITION_RECORDS = 1 << 23  # about 32 MiB of output records per task
RECORD_BYTES = 4
GIB = 1 << 30
DEFAULT_SEED = 0


def uniform_uint32(seed, pos) -> F.Column:
    """The generated value at ``pos`` for ``seed`` (columns)."""
    return F.xxhash64(seed, pos).bitwiseAND(F.lit(0xFFFFFFFF)).cast("bigint")


def spec_counts(specs: DataFrame) -> DataFrame:
    """Record count and rejection reason of each generation request.

    ``count`` = ``n_records`` when given, else ``floor(size_gb * 2^30 / 4)``
    (``size_gb`` is in GiB).  ``reason`` is ``'no_size'`` when neither is
    given, ``'negative'`` when the count is below 0, else null.
    """
    by_size = F.floor(F.col("size_gb") * F.lit(float(GIB)) / F.lit(float(RECORD_BYTES))).cast("bigint")
    count = F.when(F.col("n_records").isNotNull(), F.col("n_records")).otherwise(by_size)
    reason = (
        F.when(F.col("n_records").isNull() & F.col("size_gb").isNull(), F.lit("no_size"))
        .when(F.col("count") < 0, F.lit("negative"))
    )
    return specs.withColumn("count", count).withColumn("reason", reason)


def _parallelism(spark: SparkSession, total_chunks: int) -> int:
    return max(1, min(max(total_chunks, 1), max(spark.sparkContext.defaultParallelism, math.ceil(total_chunks / 8))))


def chunked_records(
    requests: DataFrame,
    key: str = "spec_id",
    chunk_records: int = DEFAULT_CHUNK_RECORDS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``<key>, *carry, pos, value`` for requests with columns ``<key>, seed, count``.

    ``carry`` names request columns copied onto every generated row, so that
    nothing has to be joined back to the (much larger) generated records.
    Records come in the order of ``carry``, ``key`` and ``pos``: the small
    chunk rows are range-partitioned and sorted before they are expanded.
    """
    C = int(chunk_records)
    carry = tuple(carry)
    valid = requests.where(F.col("count") > 0).select(
        key, *carry, F.coalesce(F.col("seed"), F.lit(DEFAULT_SEED)).alias("seed"), "count"
    )
    chunks = valid.select(
        key,
        *carry,
        "seed",
        "count",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("count") - 1) / C).cast("bigint"))).alias("chunk"),
    )
    spark = requests.sparkSession
    total = chunks.agg(F.count(F.lit(1))).first()[0] or 0
    order = [*carry, key, "chunk"]
    spread = chunks.repartitionByRange(_parallelism(spark, int(total)), *order).sortWithinPartitions(*order)
    lo = F.col("chunk") * C
    hi = F.least((F.col("chunk") + 1) * C, F.col("count")) - 1
    recs = spread.select(key, *carry, "seed", F.explode(F.sequence(lo, hi)).alias("pos"))
    return recs.select(key, *carry, "pos", uniform_uint32(F.col("seed"), F.col("pos")).alias("value"))


def generate_uint32(
    spark: SparkSession,
    n: int | None = None,
    size_gb: float | None = None,
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """``pos, value`` for ``n`` records (or ``size_gb`` GiB of them), ordered by ``pos``."""
    if n is None:
        if size_gb is None:
            raise ValueError("give n or size_gb")
        n = math.floor(size_gb * GIB / RECORD_BYTES)
    if n < 0:
        raise ValueError(f"record count must not be negative, got {n}")
    parts = num_partitions or max(1, math.ceil(n / PARTITION_RECORDS))
    return spark.range(0, n, 1, parts).select(
        F.col("id").alias("pos"), uniform_uint32(F.lit(seed).cast("bigint"), F.col("id")).alias("value")
    )
