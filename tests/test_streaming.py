"""Streaming jobs over small landing folders, with a stop and restart between waves."""

from __future__ import annotations

import datetime
import os
import random

import numpy as np
import pytest

from intstats.operators.messages import message_values
from intstats.operators.segments import file_summaries
from intstats.streaming import files as stream_files
from intstats.streaming import messages as stream_messages
from tests.oracle import rows

T0 = datetime.datetime(2026, 5, 1)


def _land(spark, df, folder, name, when):
    """Write one landing file and give it an increasing modification time."""
    tmp = os.path.join(folder, "_staging", name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    dest = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(tmp, part), dest)
    os.utime(dest, (when, when))


def _made_up_messages():
    """Made-up bus messages: redeliveries with other spelling, exact repeats, bad frames."""
    rnd = random.Random(5)
    out, mid = [], 0
    for seq in range(1, 60):
        for ds, prod in ((1, "Meter-A"), (2, "meter-b")):
            mid += 1
            frame = rnd.randrange(1 << 32).to_bytes(4, "big")
            sent = T0 + datetime.timedelta(minutes=seq)
            out.append((mid, ds, prod, seq, frame, sent, sent + datetime.timedelta(seconds=5)))
            if seq % 7 == 0:
                mid += 1
                out.append((mid, ds, prod.upper() + " ", seq, frame, sent, sent + datetime.timedelta(hours=3)))
            if seq % 11 == 0:
                out.append(out[-1])
            if seq % 13 == 0:
                mid += 1
                out.append((mid, ds, prod, 1000 + seq, frame[:3], sent, sent + datetime.timedelta(seconds=9)))
    return sorted(out, key=lambda r: (r[6], r[0]))


def test_page_overlay_matches_brute_force():
    rnd = random.Random(3)
    for _ in range(50):
        n = rnd.randrange(1, 6)
        starts = [rnd.randrange(0, 40) for _ in range(n)]
        blobs = [bytes(rnd.randrange(256) for _ in range(rnd.randrange(1, 30))) for _ in range(n)]
        rx = [rnd.randrange(0, 5) for _ in range(n)]
        sids = list(range(n))
        buf, covered, _ = stream_files.overlay_page(starts, rx, sids, blobs)
        ref, cov = {}, set()
        for i in sorted(range(n), key=lambda i: (rx[i], sids[i])):
            for j, b in enumerate(blobs[i]):
                ref[starts[i] + j] = b
                cov.add(starts[i] + j)
        assert set(np.nonzero(covered)[0].tolist()) == cov
        assert all(buf[p] == ref[p] for p in cov)
        vals = [
            int.from_bytes(bytes(ref[4 * k + j] for j in range(4)), "big")
            for k in range(len(buf) // 4)
            if all(4 * k + j in cov for j in range(4))
        ]
        got = stream_files.page_summary(buf, covered)
        assert got == ((len(vals), sum(vals), min(vals), max(vals)) if vals else (0, 0, None, None))


@pytest.fixture()
def landing(spark, scratch):
    msgs = spark.createDataFrame(_made_up_messages(), stream_messages.MESSAGE_SCHEMA)
    return msgs, scratch


def test_value_ingest_survives_restart(spark, landing):
    msgs, root = landing
    land, out, ckpt = (os.path.join(root, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(land)
    ordered = msgs.orderBy("received_at", "msg_id").collect()
    cuts = [0, len(ordered) // 3, 2 * len(ordered) // 3, len(ordered)]
    for i in range(3):
        part = spark.createDataFrame(ordered[cuts[i] : cuts[i + 1]], msgs.schema)
        _land(spark, part, land, f"m{i}", 1_000_000 + i)
        for q in stream_messages.start_value_ingest(spark, land, out, ckpt):
            q.awaitTermination()
        q = stream_messages.start_dataset_summary(spark, out, ckpt)
        q.awaitTermination()
    values = spark.read.parquet(os.path.join(out, "values"))
    assert rows(values.collect()) == rows(message_values(msgs).collect())
    faults = spark.read.parquet(os.path.join(out, "quarantine"))
    assert faults.count() == faults.select("msg_id").distinct().count() > 0
    summary = stream_messages.read_dataset_summary(spark, out)
    by_ds = {r.dataset_id: r.n_values for r in summary.collect()}
    assert by_ds == {r.dataset_id: r["count"] for r in message_values(msgs).groupBy("dataset_id").count().collect()}


def test_value_ingest_remembers_keys_without_a_python_call_for_each(spark, scratch):
    def msg(mid, seq, received):
        return (mid, 1, "gauge", seq, mid.to_bytes(4, "big"), T0, T0 + datetime.timedelta(seconds=received))

    # made-up messages: copies in one file out of order and with equal times, then a copy in a later file
    first = [msg(9, 1, 30), msg(8, 1, 20), msg(7, 1, 20), msg(6, 1, 40), msg(5, 2, 50)]
    second = [msg(1, 1, 60), msg(2, 3, 70), msg(3, 2, 80)]
    land, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(land)
    for i, part in enumerate((first, second)):
        _land(spark, spark.createDataFrame(part, stream_messages.MESSAGE_SCHEMA), land, f"k{i}", 4_000_000 + i)
        values, faults = stream_messages.start_value_ingest(spark, land, out, ckpt)
        for q in (values, faults):
            q.awaitTermination()
        state = values.lastProgress["stateOperators"][0]
        assert state["operatorName"] == "dedupe"
        assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    kept = spark.read.parquet(os.path.join(out, "values")).collect()
    assert sorted((r.seq, r.msg_id, r.value) for r in kept) == [(1, 7, 7), (2, 5, 5), (3, 2, 2)]


def test_value_ingest_takes_small_files_together(spark, scratch):
    def msg(mid, seq, received):
        return (mid, 1, "gauge", seq, mid.to_bytes(4, "big"), T0, T0 + datetime.timedelta(seconds=received))

    # made-up messages: the copies of a key lie in different files
    parts = [[msg(4, 1, 10), msg(5, 2, 11)], [msg(3, 1, 20), msg(6, 3, 21)], [msg(1, 3, 30), msg(2, 2, 31)]]
    land, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(land)
    for i, part in enumerate(parts):
        _land(spark, spark.createDataFrame(part, stream_messages.MESSAGE_SCHEMA), land, f"t{i}", 5_000_000 + i)
    for q in stream_messages.start_value_ingest(spark, land, out, ckpt):
        q.awaitTermination()
        assert [p["batchId"] for p in q.recentProgress if p["numInputRows"]] == [0]
    kept = spark.read.parquet(os.path.join(out, "values")).collect()
    assert sorted((r.seq, r.msg_id) for r in kept) == [(1, 4), (2, 5), (3, 6)]


def test_watermarked_hours_drop_messages_past_the_allowance(spark, scratch):
    def msg(mid, minute, received_minute, seq):
        sent = T0 + datetime.timedelta(minutes=minute)
        got = T0 + datetime.timedelta(minutes=received_minute)
        return (mid, 7, "gauge", seq, (1000 + mid).to_bytes(4, "big"), sent, got)

    # made-up messages: two on time in the 09:00 hour, one far ahead, then a late one for 09:00
    first = [msg(1, 9 * 60 + 10, 9 * 60 + 11, 1), msg(2, 9 * 60 + 20, 9 * 60 + 21, 2), msg(3, 16 * 60, 16 * 60 + 1, 3)]
    second = [msg(4, 9 * 60 + 40, 17 * 60, 4), msg(5, 20 * 60, 20 * 60 + 1, 5)]
    land, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(land)
    for i, part in enumerate((first, second)):
        _land(spark, spark.createDataFrame(part, stream_messages.MESSAGE_SCHEMA), land, f"w{i}", 3_000_000 + i)
        stream_messages.start_hourly_watermarked(spark, land, out, ckpt, lateness="6 hours").awaitTermination()
    hours = {
        (r.window_start, r.n_values, int(r.total))
        for r in spark.read.parquet(os.path.join(out, "hourly_watermarked")).collect()
    }
    nine = T0 + datetime.timedelta(hours=9)
    assert (nine, 2, 1001 + 1002) in hours
    assert all(w != nine or n == 2 for w, n, _ in hours)
