"""Running offsets (exclusive prefix sums) within groups, without one task per group.

``Window.partitionBy(group)`` would put every row of a group in one task; a
group holding a large share of the rows then overloads it.  Here the rows are
range-partitioned on ``(group, order)``, which splits a large group across
tasks; each task computes offsets within its slice, the per-slice totals (at
most one row per slice and group) are prefix-summed, and the two are added.
The sliced rows are written to the shared folder first: a range partitioning
samples its bounds anew each time it runs, so rows and totals must come from
one run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intstats.session import fresh_dir


def running_offsets(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    size: str,
    out: str = "offset",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``size`` over earlier rows of the same group.

    ``order`` must make rows unique within a group.
    """
    group, order = list(group), list(order)
    n = num_slices or max(1, df.sparkSession.sparkContext.defaultParallelism)
    sliced = df.repartitionByRange(n, *group, *order).withColumn("_slice", F.spark_partition_id())
    path = fresh_dir(df.sparkSession, "running_offsets")
    sliced.write.parquet(path)
    sliced = df.sparkSession.read.schema(sliced.schema).parquet(path)
    before = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum(size).over(before), F.lit(0)))
    totals = sliced.groupBy("_slice", *group).agg(F.sum(size).alias("_slice_total"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_base = totals.select(
        "_slice", *group, F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)).alias("_base")
    )
    joined = local.join(slice_base, ["_slice", *group])
    return joined.withColumn(out, (F.col("_base") + F.col("_local")).cast("bigint")).drop("_slice", "_local", "_base")
