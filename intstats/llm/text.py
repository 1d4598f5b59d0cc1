"""Helpers shared by the text operators: words, hashes and slices of Arrow text columns.

A *word* is a maximal run of characters other than space and the control
characters tab to carriage return.  All functions here work on the UTF-8
bytes of many texts at once; a null text counts as empty.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intstats.session import fresh_dir, ship_package

WORD = r"[^\x20\x09-\x0D]+"

#: Text handled at once inside a task, in bytes; a longer text is handled alone.
SLICE_BYTES = 1 << 20
#: Bytes of one Arrow batch.  Spark would cut batches by rows, and rows with texts or shingle sets can be large.
BATCH_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """The words of several texts: byte bounds of each word, the text it is in, words per text."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    per_row: np.ndarray


_kept: dict[str, dict] = {}


def kept_for(module: str) -> dict:
    """What a Python worker keeps for later tasks of a module; it goes once a task of another module runs there."""
    return _kept.setdefault(module, {})


def forget_others(module: str) -> None:
    """Drop what this worker keeps for tasks of other modules."""
    others = _kept.keys() - {module}
    for other in others:
        del _kept[other]
    if others:
        gc.collect()
        return_memory()


def return_memory() -> None:
    """Give freed memory back to the system: workers outlive their tasks, and an executor has several."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def in_tasks(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition, with this package at hand.

    After each task its worker keeps no more memory than it needs.
    """
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    module = function.__module__

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(module)
        try:
            yield from function(batches)
        finally:
            return_memory()

    return df.mapInArrow(task, schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs no more than the tasks it ran.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: Column | str, buckets: int) -> Column:
    """Stable bucket of a document: CRC-32 of its id as text, modulo ``buckets``."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(c.cast("string").cast("binary")) % buckets


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows whose texts hold ``limit`` bytes at most, or one row.

    Yields the rows, the bytes of their texts end to end, and the bounds of
    each text within them (one more than there are rows).
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, side="right")) - 1)
            yield batch.slice(i, j - i), data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
            i = j


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of texts that lie end to end in ``data``."""
    inside = ~IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    per_row = np.diff(np.searchsorted(start, bounds))
    return Words(start, end, np.repeat(np.arange(len(per_row)), per_row), per_row)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes wherever they stand.

    Differences of one running polynomial sum, so the cost is per byte and
    not per span.
    """
    power = np.full(len(data) + 1, _BASE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:-1], out=total[1:])
    back = np.full(len(data) + 1, _BASE_INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes (``len(words) - n + 1`` of them)."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= _BASE
        out += words[k : k + count]
    return mixed(out + np.uint64(n))


def batch_of(**columns) -> pa.RecordBatch:
    """A record batch from NumPy or Arrow columns."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))
