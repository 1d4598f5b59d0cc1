"""Per-file exact summaries kept current as file segments stream in.

Segments land as Parquet files in arrival order.  Each slice is cut at page
boundaries (as in :mod:`intstats.operators.segments`); the state of a
``(file_id, page)`` key holds the page's pieces, so a re-sent slice replaces
exactly the bytes it covers.  Whenever a page changes its summary is
re-computed and appended, with a version number, to a page log through the
file sink (exactly-once across restarts).  The per-file summary is the merge
of the latest version of every page, which :func:`refresh_file_summaries`
publishes as a snapshot table.

State per page is bounded by the page size times the number of slices that
still own a byte of it: pieces entirely overwritten by later ones are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from intstats.functions.summary import TOTAL_TYPE, with_identity
from intstats.operators.latest import latest_by
from intstats.operators.segments import DEFAULT_PAGE_BYTES, segment_pieces
from intstats.session import ship_package
from intstats.sources import versioned

SEGMENT_SCHEMA = "segment_id BIGINT, file_id BIGINT, byte_offset BIGINT, payload BINARY, received_at TIMESTAMP"
PAGE_LOG_SCHEMA = "file_id BIGINT, page BIGINT, version BIGINT, n_records BIGINT, total BIGINT, min_value BIGINT, max_value BIGINT"
PAGE_STATE_SCHEMA = "starts ARRAY<INT>, rx ARRAY<BIGINT>, sids ARRAY<BIGINT>, blobs ARRAY<BINARY>, version BIGINT"
FILE_SUMMARY_SCHEMA = "file_id BIGINT, total DECIMAL(38,0), min_value BIGINT, max_value BIGINT"


def segment_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The landing folder as a stream of segments, oldest files first."""
    r = spark.readStream.schema(SEGMENT_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(landing)


def overlay_page(starts, rx, sids, blobs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlay pieces in (received, segment_id) order: bytes, coverage, owning piece per byte."""
    order = sorted(range(len(starts)), key=lambda i: (rx[i], sids[i]))
    size = max((int(starts[i]) + len(blobs[i]) for i in order), default=0)
    buf = np.zeros(size, dtype=np.uint8)
    owner = np.full(size, -1, dtype=np.int64)
    for i in order:
        s = int(starts[i])
        b = np.frombuffer(bytes(blobs[i]), dtype=np.uint8)
        buf[s : s + len(b)] = b
        owner[s : s + len(b)] = i
    return buf, owner >= 0, owner


def page_summary(buf: np.ndarray, covered: np.ndarray) -> tuple[int, int, int | None, int | None]:
    """(n, total, min, max) of the page's fully covered 4-byte records."""
    n = len(buf) // 4
    if n == 0:
        return 0, 0, None, None
    whole = covered[: 4 * n].reshape(n, 4).all(axis=1)
    vals = buf[: 4 * n].view(">u4")[whole].astype(np.int64)
    if not len(vals):
        return 0, 0, None, None
    return int(len(vals)), int(vals.sum()), int(vals.min()), int(vals.max())


def _page_update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    file_id, page = int(key[0]), int(key[1])
    new = pd.concat([b for b in batches if len(b)], ignore_index=True)
    if state.exists:
        starts, rx, sids, blobs, version = state.get
        starts, rx, sids, blobs = list(starts), list(rx), list(sids), list(blobs)
    else:
        starts, rx, sids, blobs, version = [], [], [], [], 0
    seen = set(sids)
    for r in new.itertuples(index=False):
        if int(r.segment_id) in seen:
            continue
        seen.add(int(r.segment_id))
        starts.append(int(r.start))
        rx.append(int(r.rx))
        sids.append(int(r.segment_id))
        blobs.append(bytes(r.bytes))
    buf, covered, owner = overlay_page(starts, rx, sids, blobs)
    keep = sorted(set(owner[owner >= 0].tolist()))
    version = int(version) + 1
    state.update(
        ([starts[i] for i in keep], [rx[i] for i in keep], [sids[i] for i in keep], [blobs[i] for i in keep], version)
    )
    n, total, lo, hi = page_summary(buf, covered)
    yield pd.DataFrame(
        {
            "file_id": [file_id],
            "page": [page],
            "version": [version],
            "n_records": [n],
            "total": [total],
            "min_value": pd.array([lo], dtype="Int64"),
            "max_value": pd.array([hi], dtype="Int64"),
        }
    )


def page_updates(segments: DataFrame, page_bytes: int = DEFAULT_PAGE_BYTES) -> DataFrame:
    """Streaming: a new page summary row each time a page's content changes (append)."""
    pieces = segment_pieces(segments, page_bytes).select(
        "file_id", "page", "start", F.unix_micros("received_at").alias("rx"), "segment_id", "bytes"
    )
    return pieces.groupBy("file_id", "page").applyInPandasWithState(
        _page_update, PAGE_LOG_SCHEMA, PAGE_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_file_summaries(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint_dir: str,
    page_bytes: int = DEFAULT_PAGE_BYTES,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the page-log stream and the stream of seen file ids."""
    ship_package(spark)
    stream = segment_stream(spark, landing)
    pages = page_updates(stream, page_bytes).writeStream.format("parquet").option(
        "checkpointLocation", f"{checkpoint_dir}/pages"
    ).outputMode("append")
    files = stream.select("file_id").dropDuplicates(["file_id"]).writeStream.format("parquet").option(
        "checkpointLocation", f"{checkpoint_dir}/files"
    ).outputMode("append")
    if available_now:
        pages, files = pages.trigger(availableNow=True), files.trigger(availableNow=True)
    return [pages.start(f"{out_dir}/pages"), files.start(f"{out_dir}/files")]


def file_summaries_from_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per seen file: merge of the latest summary of each of its pages."""
    log = spark.read.schema(PAGE_LOG_SCHEMA).parquet(f"{out_dir}/pages")
    latest = latest_by(log, ["file_id", "page"], ["version"])
    per_file = latest.groupBy("file_id").agg(
        F.sum(F.col("total").cast(TOTAL_TYPE)).alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    seen = spark.read.schema("file_id BIGINT").parquet(f"{out_dir}/files").distinct()
    return seen.join(per_file, "file_id", "left").select("file_id", *with_identity())


def refresh_file_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Publish the current per-file summaries as a new snapshot version and return it."""
    versioned.publish(file_summaries_from_log(spark, out_dir), f"{out_dir}/file_summaries")
    return versioned.read_current(spark, f"{out_dir}/file_summaries")
