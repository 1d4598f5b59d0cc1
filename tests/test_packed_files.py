"""Packed files: bytes at their places whatever task writes them, ranges read back, earlier files replaced."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from intstats.sources import packed


def test_pieces_from_many_tasks_make_one_file(spark, scratch, monkeypatch):
    monkeypatch.setattr(packed, "READ_BYTES", 40)
    record = F.unhex(F.lpad(F.hex("id"), 8, "0"))
    pieces = lambda n: spark.range(0, n, 1, 7).select(F.concat(F.lit("f"), F.col("id") % 2).alias("name"), (F.floor(F.col("id") / 2) * 4).alias("place"), record.alias("bytes"))
    for n in (1000, 300):  # the second, shorter files replace the first
        assert sorted(packed.write_packed(pieces(n).orderBy(F.rand(3)), scratch)) == ["f0", "f1"]
        files = {p.name: p.read_bytes() for p in pathlib.Path(scratch).iterdir()}
        assert files == {f"f{k}": b"".join(i.to_bytes(4, "big") for i in range(k, n, 2)) for k in (0, 1)}

    ranges = spark.createDataFrame([(1, "f0", 0, 600), (2, "f1", 8, 12), (3, "f1", 100, 100)], "id int, name string, start_byte bigint, end_byte bigint")
    got = {r.id: (r.total, r.min_value, r.max_value) for r in packed.summarize_ranges(ranges, scratch, ["id"]).collect()}
    assert got == {1: (sum(range(0, 300, 2)), 0, 298), 2: (5, 5, 5)}
    with pytest.raises(Exception, match="ends before"):
        packed.summarize_ranges(ranges.withColumn("end_byte", F.lit(4000)), scratch, ["id"]).collect()


def test_packing_refuses_stores_without_writes_in_place(monkeypatch):
    from pyarrow import fs

    monkeypatch.setattr(packed, "filesystem", lambda path: (fs.SubTreeFileSystem("/", fs.LocalFileSystem()), path))
    with pytest.raises(ValueError, match="mounted"):
        packed._mounted("store://bucket/folder")
