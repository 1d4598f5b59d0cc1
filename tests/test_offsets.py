"""Running offsets within groups, computed over range partitions, against a plain prefix sum."""

from __future__ import annotations

import random

import pytest

from intstats.operators.offsets import running_offsets


@pytest.mark.parametrize("slices", [1, 3, 7, 16])
def test_running_offsets_match_prefix_sums(spark, slices):
    rnd = random.Random(slices)
    rows = [(1, f"p{i:05d}", i, rnd.randrange(0, 50)) for i in range(3000)]  # one hot group across slices
    rows += [(g, f"q{i:03d}", i, rnd.randrange(0, 9)) for g in range(2, 30) for i in range(rnd.randrange(0, 6))]
    rows += [(31, "same", 2, 5), (31, "same", 1, 7)]  # ties on the first order column
    df = spark.createDataFrame(rows, "g long, path string, fid long, size long").repartition(5)
    got = {(r.g, r.path, r.fid): r.offset for r in running_offsets(df, ["g"], ["path", "fid"], "size", num_slices=slices).collect()}
    want, acc = {}, {}
    for g, path, fid, size in sorted(rows):
        want[(g, path, fid)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + size
    assert got == want


def test_offsets_with_a_carried_column_and_no_shared_exchange(spark):
    from pyspark.sql import functions as F

    from intstats.operators.offsets import running_offsets

    rows = spark.range(400_000).select(
        (F.col("id") % 3).alias("g"), "id", (F.col("id") % 7).alias("size"), F.col("id").cast("string").alias("note")
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = running_offsets(rows, ["g"], ["id"], "size", num_slices=8).toPandas().sort_values(["g", "id"])
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = got.groupby("g")["size"].cumsum() - got["size"]
    assert len(got) == 400_000 and (got["offset"] == want).all() and (got["note"] == got["id"].astype(str)).all()
