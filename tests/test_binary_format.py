"""The uint32be source and sink on byte fixtures written straight from hex."""

from __future__ import annotations

import json
import os
import pathlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from intstats.plans.binary_files import summarize_binary_folder
from intstats.sources import binary

FIXTURES = {
    "basic": ("00000001 00000002 00000003 00000004", (10, 1, 4)),
    "endian": ("01020304", (16909060, 16909060, 16909060)),
    "bounds": ("00000000 7FFFFFFF 80000000 FFFFFFFF", (8589934590, 0, 4294967295)),
    "uneven": ("00000001 00000002 00000003 00000004 00000005 00000006 00000007", (28, 1, 7)),
    "empty": ("", (0, None, None)),
}


def write_hex(folder: str, name: str, hexstr: str) -> str:
    path = os.path.join(folder, f"{name}.bin")
    with open(path, "wb") as f:
        f.write(bytes.fromhex(hexstr.replace(" ", "")))
    return path


def read(spark, path, **opts):
    r = spark.read.format("uint32be")
    for k, v in opts.items():
        r = r.option(k, v)
    return r.load(path)


@pytest.mark.parametrize(
    "start,end,values",
    [(4, 12, [2, 3]), (4, 10, [2, 3]), (8, 8, []), (24, 100, [7]), (0, None, [1, 2, 3, 4, 5, 6, 7])],
)
def test_byte_ranges(spark, scratch, start, end, values):
    path = write_hex(scratch, "uneven", FIXTURES["uneven"][0])
    opts = {"start": start, "splitBytes": 8}
    if end is not None:
        opts["end"] = end
    df = read(spark, path, withPosition=True, **opts)
    got = sorted(df.collect())
    assert [r.value for r in got] == values
    assert [r.pos for r in got] == [v - 1 for v in values]


def test_unaligned_start_rejected(spark, scratch):
    path = write_hex(scratch, "uneven", FIXTURES["uneven"][0])
    with pytest.raises(Exception, match="multiple of 4"):
        read(spark, path, start=1, end=9).count()


def test_missing_path_named(spark, scratch):
    missing = os.path.join(scratch, "nowhere")
    with pytest.raises(Exception, match="nowhere"):
        read(spark, missing).count()


def test_write_bytes_are_big_endian(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([(0, 1), (1, 4294967295), (2, 16909060)], "pos long, value long").coalesce(1)
    df.write.format("uint32be").mode("overwrite").save(out)
    parts = binary.sequence_files(out)
    data = b"".join(open(p, "rb").read() for p, _ in parts)
    assert data == bytes.fromhex("00000001FFFFFFFF01020304")


def test_write_order_and_position_round_trip(spark, scratch):
    out = os.path.join(scratch, "seq")
    src = spark.range(0, 5000, 1, 7).select(F.col("id").alias("pos"), ((F.col("id") * 2654435761) % 4294967296).alias("value"))
    src.repartitionByRange(5, "pos").sortWithinPartitions("pos").write.format("uint32be").mode("overwrite").save(out)
    back = read(spark, out, withPosition=True, splitBytes=4096)
    assert sorted(back.collect()) == sorted(src.collect())


def test_overwrite_replaces_and_append_adds(spark, scratch):
    out = os.path.join(scratch, "seq")
    spark.range(0, 100, 1, 5).select(F.col("id").alias("value")).write.format("uint32be").mode("overwrite").save(out)
    spark.range(0, 10, 1, 2).select(F.col("id").alias("value")).write.format("uint32be").mode("overwrite").save(out)
    assert read(spark, out).count() == 10
    spark.range(10, 15, 1, 1).select(F.col("id").alias("value")).write.format("uint32be").mode("append").save(out)
    back = read(spark, out, withPosition=True).orderBy("pos").collect()
    assert [r.value for r in back] == list(range(15))


@pytest.mark.parametrize("bad", [-1, 4294967296, None])
def test_write_refuses_bad_values(spark, scratch, bad):
    out = os.path.join(scratch, "bad")
    df = spark.createDataFrame([(1,), (bad,)], "value long")
    with pytest.raises(Exception, match="refusing"):
        df.write.format("uint32be").mode("overwrite").save(out)
    assert not binary.sequence_files(out) if os.path.isdir(out) else True


def test_partition_column_writes_one_folder_per_key(spark, scratch):
    out = os.path.join(scratch, "by")
    df = spark.createDataFrame([(1, 0, 5), (1, 1, 6), (2, 0, 7)], "k long, pos long, value long")
    df.repartitionByRange(2, "k", "pos").sortWithinPartitions("k", "pos").write.format("uint32be").option(
        "partitionColumn", "k"
    ).mode("overwrite").save(out)
    back = read(spark, out, perChild=True, withSource=True, withPosition=True)
    assert sorted((r.source, r.pos, r.value) for r in back.collect()) == [("k=1", 0, 5), ("k=1", 1, 6), ("k=2", 0, 7)]


def plain_bytes(folder) -> bytes:
    """All files in a folder joined in name order, as any program would read them."""
    return b"".join(p.read_bytes() for p in sorted(folder.iterdir()) if p.is_file() and p.name[0] not in "_.")


def test_rewrite_leaves_exactly_the_new_bytes_for_any_reader(spark, scratch):
    target = pathlib.Path(scratch) / "rewritten"
    write = lambda n, parts, mode="overwrite": spark.range(0, n, 1, parts).selectExpr("id AS value").write.format("uint32be").mode(mode).save(str(target))
    records = lambda *counts: b"".join(i.to_bytes(4, "big") for n in counts for i in range(n))
    for n, parts in ((50, 5), (10, 2), (0, 1), (30, 4)):
        write(n, parts)
        assert plain_bytes(target) == records(n)
        assert sorted(r.value for r in read(spark, str(target)).collect()) == list(range(n))
    write(10, 2)
    write(7, 3, "append")
    assert plain_bytes(target) == records(10, 7) and read(spark, str(target)).count() == 17


def test_overwrite_spares_files_of_others_and_readers_refuse_half_replaced_folders(spark, scratch):
    target = pathlib.Path(scratch) / "mixed"
    target.mkdir()
    (target / "notes.txt").write_text("not ours")
    values = spark.range(3).selectExpr("id AS value").write.format("uint32be").mode("overwrite")
    with pytest.raises(Exception, match="notes.txt"):
        values.save(str(target))
    assert (target / "notes.txt").read_text() == "not ours"

    target = pathlib.Path(scratch) / "broken"
    values.save(str(target))
    manifest = target / binary.MANIFEST
    manifest.write_text(json.dumps(json.loads(manifest.read_text()) | {"replacing": True}))
    with pytest.raises(Exception, match="broke off"):
        read(spark, str(target)).count()
    values.save(str(target))
    assert read(spark, str(target)).count() == 3


def test_small_ranges_share_tasks(spark, scratch):
    values = np.arange(1, 1601, dtype=np.int64) * 2_000_003
    os.makedirs(os.path.join(scratch, "one"))
    with open(os.path.join(scratch, "one", "a.bin"), "wb") as f:
        f.write(values.astype(">u4").tobytes() + b"\x01")
    spark.sparkContext.setJobGroup("small ranges", "ranges of 16 bytes")
    try:
        got = summarize_binary_folder(spark, scratch, range_bytes=16).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [tuple(r) for r in got] == [("one", 1600, int(values.sum()), int(values.min()), int(values.max()))]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("small ranges") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 100
