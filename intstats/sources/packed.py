"""Many byte sequences packed into one physical file, written by many tasks at once.

Every task writes its bytes at their final places, so no task handles a whole
file, and a repeated task writes the same bytes again.  That takes a folder in
a file system which every executor has mounted and which lets files be
written at any place; object stores do not.  The file gets its name when all
of it is written, in one step that also replaces an earlier one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intstats.functions.summary import merge_aggs
from intstats.session import ship_package
from intstats.sources.binary import RECORD_BYTES, filesystem

#: Bytes that are read at once to summarize a range.
READ_BYTES = 1 << 22


def _mounted(path: str) -> str:
    from pyarrow import fs as pafs

    fs, inner = filesystem(path)
    if not isinstance(fs, pafs.LocalFileSystem):
        raise ValueError(f"packed files need a mounted file system that takes writes at any place, not {path}")
    return inner


def write_packed(pieces: DataFrame, folder: str) -> list[str]:
    """Write ``name, place, bytes`` to the files ``folder/<name>``; pieces must not overlap.

    Returns the names written.  ``place`` is the byte at which a piece begins.
    """
    root, run = _mounted(folder), uuid.uuid4().hex
    ship_package(pieces.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[str, int] = {}
        try:
            for rows in batches:
                for name, place, piece in zip(*rows.columns, strict=True):
                    name, place, view = name.as_py(), place.as_py(), memoryview(piece.as_buffer())
                    if name not in files:
                        files[name] = os.open(os.path.join(root, f"_{name}.{run}"), os.O_CREAT | os.O_WRONLY, 0o644)
                    while len(view):
                        written = os.pwrite(files[name], view, place)
                        place, view = place + written, view[written:]
            for file in files.values():
                os.fsync(file)
        finally:
            for file in files.values():
                os.close(file)
        yield pa.RecordBatch.from_pydict({"name": pa.array(list(files), pa.string())})

    os.makedirs(root, exist_ok=True)
    names = [r.name for r in pieces.select("name", "place", "bytes").mapInArrow(write, "name string").distinct().collect()]
    for name in names:
        os.replace(os.path.join(root, f"_{name}.{run}"), os.path.join(root, name))
    return names


def summarize_ranges(ranges: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Exact ``total, min_value, max_value`` of the records in each range ``name, start_byte, end_byte``.

    Long ranges are read by several tasks.  Ranges hold whole records; ``keys``
    name each range.
    """
    ship_package(ranges.sparkSession)
    cuts = F.sequence("start_byte", F.col("end_byte") - 1, F.lit(READ_BYTES).cast("bigint"))
    chunks = ranges.where("start_byte < end_byte").select(*keys, "name", "end_byte", F.explode(cuts).alias("first"))
    chunks = chunks.select(*keys, "name", "first", (F.least("end_byte", F.col("first") + READ_BYTES) - F.col("first")).alias("size"))
    kinds = ", ".join(f"`{k}` {ranges.schema[k].dataType.simpleString()}" for k in keys)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        for rows in batches:
            found = []
            for name, first, size in zip(*(rows.column(c).to_pylist() for c in ("name", "first", "size")), strict=True):
                with fs.open_input_file(f"{root}/{name}") as f:
                    values = np.frombuffer(f.read_at(size, first), ">u4")
                if len(values) * RECORD_BYTES != size:
                    raise OSError(f"{folder}/{name} ends before byte {first + size}")
                found.append((int(values.sum(dtype=np.uint64)), int(values.min()), int(values.max())))
            sums = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*(rows.column(k) for k in keys), *sums], [*keys, "total", "min_value", "max_value"])

    dealt = chunks.repartition("name", "first")
    return dealt.mapInArrow(read, f"{kinds}, total bigint, min_value bigint, max_value bigint").groupBy(*keys).agg(*merge_aggs())
