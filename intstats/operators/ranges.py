"""Byte-range reads over reconstructed files, as bucketed range joins.

A request ``[start_byte, end_byte)`` of a file covers record ``k`` when
``start_byte <= 4k < end_byte`` (a null end means end of file).  Joining
requests to records on ``file_id`` alone would pair every request with every
record of its file; instead each request is exploded over the pages of the
file it touches (in two stages, so a huge range is expanded by many tasks), the
join runs on ``(file_id, page)``, and only the requested records of a page are
decoded.  A bucket is the records of one page.
Summaries of a request need no per-bucket rows at all: the fully covered
buckets are tiled by aligned blocks of a multi-level summary (each level
merging 16 blocks of the one below), and only the two edge buckets are read
record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intstats.functions.summary import TOTAL_TYPE, summary_aggs
from intstats.operators.aggregates import block_summaries
from intstats.operators.segments import DEFAULT_PAGE_BYTES, page_records


def request_ranges(requests: DataFrame, lengths: DataFrame, known_files: DataFrame) -> DataFrame:
    """Per distinct request: ``request_id, file_id, status, first, stop``.

    ``status`` is ``'rejected'`` for a negative or unaligned start, else
    ``'unknown_file'`` when no segment names the file, else ``'ok'``.  For
    ``'ok'``, records ``first <= k < stop`` are covered (clipped to the file).
    """
    req = requests.select("request_id", "file_id", "start_byte", "end_byte").dropDuplicates(["request_id"])
    known = known_files.select("file_id", F.lit(True).alias("_known"))
    joined = req.join(known, "file_id", "left").join(lengths, "file_id", "left")
    L = F.coalesce(F.col("file_length"), F.lit(0))
    end = F.least(F.coalesce(F.col("end_byte"), L), L)
    status = (
        F.when((F.col("start_byte") < 0) | (F.pmod(F.col("start_byte"), F.lit(4)) != 0), F.lit("rejected"))
        .when(F.col("_known").isNull(), F.lit("unknown_file"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        "file_id",
        status.alias("status"),
        F.floor(F.col("start_byte") / 4).cast("bigint").alias("first"),
        F.floor((end + 3) / 4).cast("bigint").alias("stop"),
    )


DEFAULT_FANOUT = 16
DEFAULT_LEVELS = 8  # top blocks hold 16384 * 16^7 records (16 TiB): a request needs at most ~250 blocks
CHUNK_BUCKETS = 256  # buckets per chunk when a request is exploded in two stages


def _seq(lo: F.Column, hi: F.Column) -> F.Column:
    """``[lo, hi)`` as an array (empty when ``lo >= hi``)."""
    return F.when(lo < hi, F.sequence(lo, hi - 1)).otherwise(F.array().cast("array<bigint>"))


def _ceil_div(a: F.Column, b: int) -> F.Column:
    return F.floor((a + (b - 1)) / F.lit(b)).cast("bigint")


def _floor_div(a: F.Column, b: int) -> F.Column:
    return F.floor(a / F.lit(b)).cast("bigint")


def _request_buckets(ranges: DataFrame, bucket_records: int) -> DataFrame:
    """``request_id, file_id, first, stop, bucket`` for every bucket a request touches.

    Exploded in two stages: first into chunks of ``CHUNK_BUCKETS`` buckets,
    which are spread over tasks, then into buckets, so one request over a huge
    range is not expanded by a single task.
    """
    B = bucket_records
    C = B * CHUNK_BUCKETS
    ok = ranges.where((F.col("status") == "ok") & (F.col("first") < F.col("stop")))
    chunks = ok.select(
        "request_id",
        "file_id",
        "first",
        "stop",
        F.explode(F.sequence(_floor_div(F.col("first"), C), _floor_div(F.col("stop") - 1, C))).alias("chunk"),
    ).repartition("request_id", "chunk")
    lo = F.greatest(_floor_div(F.col("first"), B), F.col("chunk") * CHUNK_BUCKETS)
    hi = F.least(_floor_div(F.col("stop") - 1, B), (F.col("chunk") + 1) * CHUNK_BUCKETS - 1)
    return chunks.select("request_id", "file_id", "first", "stop", F.explode(F.sequence(lo, hi)).alias("bucket"))


def _records_in_pages(requests: DataFrame, pages: DataFrame, page_bytes: int) -> DataFrame:
    """``request_id, pos, value`` for requests cut by page (``request_id, file_id, first, stop, bucket``).

    The requests meet whole pages, which are already distributed by
    ``(file_id, page)``, and only requested records are decoded.  The request
    side grows with the requested lengths, not with the requests table Spark's
    size estimate sees, so the join is pinned to a sort-merge join (with skew
    splitting) rather than a broadcast.
    """
    met = requests.withColumnRenamed("bucket", "page").hint("merge").join(pages, ["file_id", "page"])
    return page_records(met, page_bytes, ("request_id",), F.col("first"), F.col("stop")).drop("file_id")


def requested_records(ranges: DataFrame, pages: DataFrame, page_bytes: int = DEFAULT_PAGE_BYTES) -> DataFrame:
    """``request_id, pos, value`` for every present record a request covers, from resolved pages."""
    return _records_in_pages(_request_buckets(ranges, page_bytes // 4), pages, page_bytes)


def level_summaries(records: DataFrame, bucket_records: int, fanout: int, levels: int) -> DataFrame:
    """``file_id, level, block, n_records, total, min_value, max_value`` for every level.

    Level 0 blocks hold ``bucket_records`` records; a level ``j`` block merges
    ``fanout^j`` level-0 blocks.  Each level-0 summary is exploded into its
    ancestor at every level and all levels are merged in one aggregation, so
    the whole pyramid costs one extra shuffle of a table 1/``bucket_records``
    the size of the records.
    """
    base = block_summaries(records, bucket_records, keys=["file_id"], uint32=True)
    lv = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    up = base.select("*", lv).withColumn(
        "block", F.floor(F.col("block") / F.pow(F.lit(fanout), F.col("level"))).cast("bigint")
    )
    return up.groupBy("file_id", "level", "block").agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _tag(level: int):
    """Lambda for ``transform``: block number -> ``(level, block)``."""

    def tag(x: F.Column) -> F.Column:
        return F.struct(F.lit(level).alias("level"), x.alias("block"))

    return tag


def _cover(ranges: DataFrame, bucket_records: int, fanout: int, levels: int) -> DataFrame:
    """Aligned blocks (``request_id, file_id, level, block``) that exactly tile each request's full buckets.

    Bottom-up decomposition: at each level the blocks left over at both ends
    (at most ``fanout - 1`` each) are emitted and the rest is passed up; the
    top level takes what remains.  Per request this is O(levels * fanout)
    rows plus the top-level blocks, instead of one row per bucket.  Each
    level's bounds are materialized as columns so the expressions stay linear
    in the number of levels.
    """
    B = bucket_records
    df = ranges.where((F.col("status") == "ok") & (F.col("first") < F.col("stop"))).select(
        "request_id", "file_id", _ceil_div(F.col("first"), B).alias("_a0"), _floor_div(F.col("stop"), B).alias("_b0")
    )
    parts = []
    for lv in range(levels):
        a, b = F.col(f"_a{lv}"), F.col(f"_b{lv}")
        if lv == levels - 1:
            parts.append(F.transform(_seq(a, b), _tag(lv)))
            break
        na, nb = _ceil_div(a, fanout), _floor_div(b, fanout)
        passes = na < nb
        here = F.when(passes, F.concat(_seq(a, na * fanout), _seq(nb * fanout, b))).otherwise(_seq(a, b))
        df = df.withColumn(f"_h{lv}", F.transform(here, _tag(lv)))
        df = df.withColumn(f"_a{lv + 1}", F.when(passes, na).otherwise(F.lit(0).cast("bigint")))
        df = df.withColumn(f"_b{lv + 1}", F.when(passes, nb).otherwise(F.lit(0).cast("bigint")))
        parts.append(F.col(f"_h{lv}"))
    return df.select("request_id", "file_id", F.explode(F.concat(*parts)).alias("n")).select(
        "request_id", "file_id", F.col("n.level").alias("level"), F.col("n.block").alias("block")
    )


def request_summaries(
    ranges: DataFrame,
    pages: DataFrame,
    page_bytes: int = DEFAULT_PAGE_BYTES,
    fanout: int = DEFAULT_FANOUT,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Per request: ``request_id, file_id, status, n_records, total, min_value, max_value``.

    Fully covered buckets come from multi-level block summaries (a handful of
    rows per request whatever its length); only the records of the at most two
    partly covered edge buckets are read.  For ``'ok'`` requests with no
    covered record: ``(0, 0, 4294967296, 0)``; other statuses give nulls.
    """
    B = page_bytes // 4
    blocks = level_summaries(page_records(pages, page_bytes), B, fanout, levels)
    from_full = _cover(ranges, B, fanout, levels).join(blocks, ["file_id", "level", "block"]).select(
        "request_id", "n_records", "total", "min_value", "max_value"
    )
    ok = ranges.where((F.col("status") == "ok") & (F.col("first") < F.col("stop")))
    fb = _floor_div(F.col("first"), B)
    lb = _floor_div(F.col("stop") - 1, B)
    first_partial = F.pmod(F.col("first"), F.lit(B)) != 0
    last_partial = F.pmod(F.col("stop"), F.lit(B)) != 0
    edge_buckets = F.array_distinct(
        F.concat(
            F.when(first_partial, F.array(fb)).otherwise(F.array().cast("array<bigint>")),
            F.when(last_partial, F.array(lb)).otherwise(F.array().cast("array<bigint>")),
        )
    )
    edges = ok.select("request_id", "file_id", "first", "stop", F.explode(edge_buckets).alias("bucket"))
    from_edges = _records_in_pages(edges, pages, page_bytes).groupBy("request_id").agg(*summary_aggs("value", count_name="n_records", uint32=True))
    parts = from_full.unionByName(from_edges.select("request_id", "n_records", "total", "min_value", "max_value"))
    merged = parts.groupBy("request_id").agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    ok_status = F.col("status") == "ok"
    out = ranges.join(merged, "request_id", "left")
    return out.select(
        "request_id",
        "file_id",
        "status",
        F.when(ok_status, F.coalesce("n_records", F.lit(0))).cast("bigint").alias("n_records"),
        F.when(ok_status, F.coalesce("total", F.lit(0).cast(TOTAL_TYPE))).cast(TOTAL_TYPE).alias("total"),
        F.when(ok_status, F.coalesce("min_value", F.lit(4294967296))).cast("bigint").alias("min_value"),
        F.when(ok_status, F.coalesce("max_value", F.lit(0))).cast("bigint").alias("max_value"),
    )


def quarter_ranges(lengths: DataFrame) -> DataFrame:
    """The four-way split of each file: ``file_id, file_length, chunk, n_ranges``.

    ``chunk`` is a quarter of the length rounded down to a multiple of 4;
    ranges ``[i, min(i + chunk, L))`` for ``i = 0, chunk, ...`` below ``L``.
    A file shorter than 16 bytes (``chunk`` 0) is one range over the whole file;
    an empty file has none.
    """
    L = F.col("file_length")
    chunk = F.floor(F.floor(L / 4) / 4) * 4
    n = F.when(L == 0, F.lit(0)).when(F.col("chunk") == 0, F.lit(1)).otherwise(F.ceil(L / F.col("chunk")))
    return lengths.withColumn("chunk", chunk.cast("bigint")).withColumn("n_ranges", n.cast("int"))


def range_index(pos: str = "pos") -> F.Column:
    """Which quarter range a record falls in, given ``chunk`` on the row."""
    return F.when(F.col("chunk") == 0, F.lit(0)).otherwise(F.floor(F.col(pos) * 4 / F.col("chunk"))).cast("bigint")
