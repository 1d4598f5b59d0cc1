"""Generator properties and plan shapes of the core operators."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F
from intstats.operators import segments as S
from intstats.operators.generate import chunked_records, generate_uint32, spec_counts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generator_count_range_and_mean(spark):
    n = 200000
    df = generate_uint32(spark, n=n, seed=7)
    row = df.agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"), F.avg("value").alias("m")).first()
    assert row.n == n and 0 <= row.lo and row.hi <= 4294967295
    se = math.sqrt((2.0**64 - 1) / 12.0 / n)
    assert abs(row.m - 2147483647.5) <= 5 * se


def test_generator_same_rows_for_any_partitioning(spark):
    a = generate_uint32(spark, n=50000, seed=3, num_partitions=1).collect()
    b = generate_uint32(spark, n=50000, seed=3, num_partitions=13).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(generate_uint32(spark, n=50000, seed=4).collect())


def test_generator_by_size_and_rejections(spark):
    assert generate_uint32(spark, size_gb=1 / 1024 / 1024).count() == 256
    specs = spark.createDataFrame(
        [(1, 10, None, 5), (2, None, 2.0 / 1024 / 1024 / 1024 * 4 * 3, None), (3, -1, 1.0, 1), (4, None, None, 1), (5, None, -0.5, 2), (6, 0, None, 1)],
        "spec_id long, n_records long, size_gb double, seed long",
    )
    counted = {r.spec_id: (r["count"], r.reason) for r in spec_counts(specs).collect()}
    assert counted == {1: (10, None), 2: (6, None), 3: (-1, "negative"), 4: (None, "no_size"), 5: (-134217728, "negative"), 6: (0, None)}
    recs = chunked_records(spec_counts(specs).where("reason IS NULL"), chunk_records=4)
    got = sorted((r.spec_id, r.pos) for r in recs.collect())
    assert got == [(1, p) for p in range(10)] + [(2, p) for p in range(6)]


def test_chunked_generation_matches_single_request(spark):
    specs = spark.createDataFrame([(1, 12345, 9)], "spec_id long, count long, seed long")
    chunked = chunked_records(specs, chunk_records=1000).select("pos", "value")
    single = generate_uint32(spark, n=12345, seed=9)
    assert chunked.exceptAll(single).count() == 0 and single.exceptAll(chunked).count() == 0


def test_file_rebuild_plan_shuffles_once_by_page(spark):
    seg = spark.createDataFrame(
        [(1, 7, 0, bytearray(b"\x00\x00\x00\x01\x00\x00\x00\x02"), "2026-03-01 00:00:00")],
        "segment_id long, file_id long, byte_offset long, payload binary, received_at string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    plan = _plan(S.file_records(seg))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_collect_set" in plan
    assert "Python" not in plan
