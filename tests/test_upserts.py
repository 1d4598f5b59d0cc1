"""Incremental merges: any batching, any order and reruns give the full recomputation."""

from __future__ import annotations

import datetime
import decimal
import os
import random

from pyspark.sql import functions as F

from intstats.operators.segments import file_records
from intstats.plans.summaries import latest_block_reports, merge_block_reports
from intstats.streaming import upserts
from tests.oracle import rows

T0 = datetime.datetime(2026, 6, 1)


def _reports(spark):
    rnd = random.Random(21)
    out, sid = [], 0
    for ds in (1, 2, 3):
        for block in range(12):
            for k in range(rnd.choice([1, 1, 2, 3])):
                sid += 1
                total = None if rnd.random() < 0.05 else rnd.randrange(0, 10**15)
                lo, hi = rnd.randrange(0, 1000), rnd.randrange(10**9, 4 * 10**9)
                if rnd.random() < 0.1:  # an empty block reported as the fold's start values
                    total, lo, hi = 0, 4294967296, 0
                out.append((sid, ds, f"w{k}", block, None if total is None else decimal.Decimal(total), lo, hi, T0 + datetime.timedelta(hours=sid % 17, seconds=sid)))
    out += out[:5]  # exact repeats
    return spark.createDataFrame(
        out,
        "summary_id long, dataset_id long, worker string, block long, total decimal(38,0), min_value long, max_value long, reported_at timestamp",
    )


def test_report_merges_equal_full_merge(spark, scratch):
    reports = _reports(spark)
    want = rows(merge_block_reports(latest_block_reports(reports)).collect())
    hours = F.hour("reported_at")
    for name, cuts in (("in_order", [(0, 6), (6, 12), (12, 24)]), ("reversed", [(12, 24), (0, 6), (6, 12)])):
        root = os.path.join(scratch, name)
        for lo, hi in cuts:
            upserts.merge_reports(reports.where((hours >= lo) & (hours < hi)), root)
        assert rows(upserts.merged_summaries(spark, root).collect()) == want
        for again in (hours < 6, hours >= 12):  # a rerun changes nothing
            upserts.merge_reports(reports.where(again), root)
            assert rows(upserts.merged_summaries(spark, root).collect()) == want


def test_first_report_batch_may_be_empty(spark, scratch):
    reports = _reports(spark)
    upserts.merge_reports(reports.limit(0), scratch)
    assert upserts.merged_summaries(spark, scratch).isEmpty()
    upserts.merge_reports(reports, scratch)
    assert rows(upserts.merged_summaries(spark, scratch).collect()) == rows(merge_block_reports(latest_block_reports(reports)).collect())


def _segments(spark):
    rnd = random.Random(8)
    segs, sid = [], 0
    for f in (1, 2):
        off = 0
        while off < 20000:
            sid += 1
            n = rnd.randrange(300, 3000)
            segs.append((sid, f, off + rnd.choice([0, 0, 1]), bytes(rnd.randrange(256) for _ in range(n)), T0 + datetime.timedelta(minutes=sid)))
            off += n
    segs += [(900 + i, s[1], s[2], bytes(rnd.randrange(256) for _ in range(len(s[3]))), T0 + datetime.timedelta(days=2, minutes=i)) for i, s in enumerate(segs[::5])]
    segs += [segs[3], (999, 3, 0, None, T0)]
    return spark.createDataFrame(segs, "segment_id long, file_id long, byte_offset long, payload binary, received_at timestamp")


def test_segment_merges_equal_full_rebuild(spark, scratch):
    segs = _segments(spark)
    want = rows(file_records(segs).collect())
    day = F.dayofmonth("received_at")
    root = os.path.join(scratch, "records")
    for d in sorted({r[0] for r in segs.select(day).distinct().collect()}):
        upserts.merge_segments(segs.where(day == d), root, page_bytes=4096)
    assert rows(upserts.merged_records(spark, root, page_bytes=4096).collect()) == want
    for again in (1, 3):
        upserts.merge_segments(segs.where(day == again), root, page_bytes=4096)
        assert rows(upserts.merged_records(spark, root, page_bytes=4096).collect()) == want


def test_reports_merge_from_a_stream(spark, scratch):
    reports = _reports(spark)
    landing, stored = os.path.join(scratch, "landing"), os.path.join(scratch, "stored")
    reports.repartition(4).write.parquet(landing)
    stream = spark.readStream.schema(reports.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    merge = stream.writeStream.foreachBatch(lambda batch, _: upserts.merge_reports(batch, stored))
    merge.option("checkpointLocation", os.path.join(scratch, "progress")).trigger(availableNow=True).start().awaitTermination()
    want = merge_block_reports(latest_block_reports(reports))
    assert rows(upserts.merged_summaries(spark, stored).collect()) == rows(want.collect())
