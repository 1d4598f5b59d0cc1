"""Hot keys: one file holding most slices, one slice copied many times, one position reloaded many times."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from intstats.operators import segments as S


def _brute(rows):
    files = {}
    for sid, fid, off, payload, rx in rows:
        if payload is None or off < 0:
            continue
        files.setdefault(fid, {})[sid] = (rx, sid, off, payload)
    out = {}
    for fid, segs in files.items():
        buf, cov = {}, set()
        for rx, sid, off, payload in sorted(segs.values()):
            for i, b in enumerate(payload):
                buf[off + i] = b
                cov.add(off + i)
        for k in range((max(cov) + 1) // 4 if cov else 0):
            if all(4 * k + j in cov for j in range(4)):
                out[(fid, k)] = int.from_bytes(bytes(buf[4 * k + j] for j in range(4)), "big")
    return out


def test_hot_file_and_copied_slice(spark):
    rnd = random.Random(11)
    t0 = datetime.datetime(2026, 3, 1)
    rows = []
    sid = 0
    # made-up slices: a hot file of 300 contiguous 1000-byte slices (unaligned sizes)
    for i in range(300):
        sid += 1
        rows.append((sid, 1, i * 1000, bytes(rnd.randrange(256) for _ in range(1000)), t0 + datetime.timedelta(seconds=i)))
    hot = rows[17]
    rows += [hot] * 500  # one slice delivered 500 times (exact copies)
    for j in range(40):  # re-sent slices with new ids, some with corrected bytes, later
        sid += 1
        base = rows[rnd.randrange(300)]
        payload = base[3] if j % 3 else bytes(rnd.randrange(256) for _ in range(len(base[3])))
        rows.append((sid, 1, base[2] + rnd.choice([0, 1, 3]), payload, t0 + datetime.timedelta(days=1, seconds=j)))
    for f in range(2, 6):  # a few small files, one with a null payload and one with a negative offset
        sid += 1
        rows.append((sid, f, 0, bytes(rnd.randrange(256) for _ in range(37)), t0))
    rows.append((sid + 1, 7, 0, None, t0))
    rows.append((sid + 2, 8, -4, b"\x00\x00\x00\x01", t0))
    df = spark.createDataFrame(rows, "segment_id long, file_id long, byte_offset long, payload binary, received_at timestamp").repartition(8)
    got = {(r.file_id, r.pos): r.value for r in S.file_records(df, page_bytes=4096).collect()}
    assert got == _brute(rows)
    pieces = (
        S.segment_pieces(df, 4096)
        .groupBy("file_id", "page")
        .agg(F.countDistinct("segment_id").alias("distinct_slices"), F.count(F.lit(1)).alias("rows"))
    )
    grouped = (
        S.segment_pieces(df, 4096)
        .select("file_id", "page", F.struct("received_at", "segment_id", "start", "bytes").alias("p"))
        .groupBy("file_id", "page")
        .agg(F.size(F.collect_set("p")).alias("in_group"))
    )
    check = pieces.join(grouped, ["file_id", "page"]).collect()
    assert max(r.rows for r in check) > 500
    assert all(r.in_group == r.distinct_slices for r in check)


def test_missing_ranges_do_not_depend_on_blocks(spark):
    rows = [(1, 0, b"abcd"), (1, 4, b"ab"), (1, 9, b"abcdefg"), (1, 9, b"abcdefg"), (1, 12, b"abcdefghi"), (2, 3, b"a"), (3, -4, b"abcd"), (3, 0, None)]
    segments = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "segment_id long, file_id long, byte_offset long, payload binary")
    files = spark.createDataFrame([(1, 30), (2, None), (3, 6), (4, 0), (5, None)], "file_id long, declared_bytes long")
    for block in (1, 5, 1 << 26):
        runs = sorted(map(tuple, S.covered_runs(segments, block).collect()))
        assert runs == [(1, 0, 6), (1, 9, 21), (2, 3, 4)]
    assert sorted(map(tuple, S.missing_ranges(files, segments).collect())) == [(1, 4, 12), (1, 20, 30), (2, 0, 4), (3, 0, 6)]
