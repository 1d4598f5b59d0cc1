"""Rebuild file contents from raw, dirty byte segments.

A file arrives as slices ``(file_id, byte_offset, payload, received_at)``.
Slices can repeat, overlap, be re-sent with corrected bytes, leave gaps, or
start at unaligned offsets.  Each byte position of a file takes its byte from
the covering slice received last (ties: higher ``segment_id``).  Record ``k``
is bytes ``[4k, 4k+4)`` read big-endian, present only when all four bytes are
covered; the file length is the highest covered byte plus one and the last
``length mod 4`` bytes are stray.

Plan: every slice is cut at fixed page boundaries (``page_bytes``, a multiple
of 4, so records never straddle pages) into pieces.  Pieces are grouped by
``(file_id, page)`` with ``collect_set``, whose partial aggregation drops exact
copies map-side, so even a slice repeated a huge number of times reaches the
reducer at most once per map task.  A page group holds only the pieces that
overlap that page, so its size is bounded by the page size times the number of
re-sends, however large the file.  Within a group the pieces are overlaid in
``(received_at, segment_id)`` order with ``overlay`` inside an ``aggregate``
higher-order function, together with a coverage mask, and the page's whole
records are decoded.  One shuffle of the payload bytes, JVM-side throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intstats.functions.summary import summary_aggs, with_identity

DEFAULT_PAGE_BYTES = 65536


def _check_page(page_bytes: int) -> int:
    if page_bytes <= 0 or page_bytes % 4:
        raise ValueError("page_bytes must be a positive multiple of 4")
    return int(page_bytes)


def usable_segments(segments: DataFrame) -> DataFrame:
    """Segments that can contribute bytes: non-null payload, non-negative offset."""
    return segments.where(F.col("payload").isNotNull() & (F.col("byte_offset") >= 0))


def _cut(segments: DataFrame, page_bytes: int, with_bytes: bool) -> DataFrame:
    """One row per (slice, page it overlaps) with the piece's span inside the page."""
    P = _check_page(page_bytes)
    seg = usable_segments(segments).select(
        "file_id",
        "segment_id",
        "received_at",
        "byte_offset",
        *(["payload"] if with_bytes else []),
        F.length("payload").cast("bigint").alias("_n"),
    ).where(F.col("_n") > 0)
    first = F.floor(F.col("byte_offset") / P)
    last = F.floor((F.col("byte_offset") + F.col("_n") - 1) / P)
    cut = seg.withColumn("page", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))))
    lo = F.greatest(F.col("byte_offset"), F.col("page") * P)
    hi = F.least(F.col("byte_offset") + F.col("_n"), (F.col("page") + 1) * P)
    cut = cut.withColumn("_lo", lo).withColumn("_hi", hi)
    cols = [
        "file_id",
        "page",
        (F.col("_lo") - F.col("page") * P).cast("int").alias("start"),
        (F.col("_hi") - F.col("page") * P).cast("int").alias("end"),
    ]
    if with_bytes:
        piece = F.col("payload").substr(
            (F.col("_lo") - F.col("byte_offset") + 1).cast("int"), (F.col("_hi") - F.col("_lo")).cast("int")
        )
        cols += ["received_at", "segment_id", piece.alias("bytes")]
    return cut.select(*cols)


def segment_pieces(segments: DataFrame, page_bytes: int = DEFAULT_PAGE_BYTES) -> DataFrame:
    """``file_id, page, start, end, received_at, segment_id, bytes`` per slice and page."""
    return _cut(segments, page_bytes, with_bytes=True)


def resolve_pages(segments: DataFrame, page_bytes: int = DEFAULT_PAGE_BYTES) -> DataFrame:
    """Resolved content of every touched page.

    Columns: ``file_id, page, size, buf, mask`` where ``size`` is the page's
    covered extent (bytes from the page start to its last covered byte + 1),
    ``buf`` the winning bytes and ``mask`` a binary of the same length holding
    1 for covered and 0 for uncovered bytes (binary, so ``substring`` is O(1)).
    """
    return resolve_pieces(segment_pieces(segments, page_bytes))


def resolve_pieces(pieces: DataFrame) -> DataFrame:
    """:func:`resolve_pages` from already cut pieces (for example stored ones)."""
    packed = pieces.select(
        "file_id", "page", F.struct("received_at", "segment_id", "start", "bytes").alias("piece")
    )
    grouped = packed.groupBy("file_id", "page").agg(F.collect_set("piece").alias("pieces"))
    ordered = grouped.select(
        "file_id",
        "page",
        # struct order is (received_at, segment_id, ...): later slices overlay earlier ones
        F.array_sort("pieces").alias("pieces"),
    ).withColumn("size", F.expr("aggregate(pieces, 0, (a, p) -> greatest(a, p.start + length(p.bytes)))"))
    return ordered.select(
        "file_id",
        "page",
        "size",
        F.expr(
            "aggregate(pieces, unhex(repeat('00', size)), (acc, p) -> overlay(acc placing p.bytes from p.start + 1))"
        ).alias("buf"),
        F.expr(
            "aggregate(pieces, unhex(repeat('00', size)), "
            "(acc, p) -> overlay(acc placing unhex(repeat('01', length(p.bytes))) from p.start + 1))"
        ).alias("mask"),
    )


def page_records(
    pages: DataFrame,
    page_bytes: int = DEFAULT_PAGE_BYTES,
    carry: tuple[str, ...] = (),
    first: Column | None = None,
    stop: Column | None = None,
) -> DataFrame:
    """Present records of resolved pages: ``file_id, *carry, pos, value``.

    ``carry`` names columns of ``pages`` to copy onto every record, so that
    nothing has to be joined to the decoded records; with ``first`` and
    ``stop`` only records ``first <= pos < stop`` are decoded.

    A record is emitted only when its four bytes are covered.  Record indices
    are exploded first and decoded by ordinary expressions, so the explode,
    the coverage test and the decoding run in one whole-stage-codegen span
    (the page buffer is referenced, not copied, per generated row).  The
    coverage test is wrapped in ``coalesce`` so that Catalyst does not infer
    a not-null filter on the mask and evaluate the mask fold twice.
    """
    begin = F.col("page") * (_check_page(page_bytes) // 4)
    low, high = F.lit(0).cast("bigint"), F.expr("size div 4")
    if first is not None:
        low = F.greatest(first - begin, low)
    if stop is not None:
        high = F.least(stop - begin, high)
    inside = F.when(low < high, F.sequence(low.cast("int"), (high - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    covered = F.coalesce(F.expr("substring(mask, 4 * i + 1, 4) = X'01010101'"), F.lit(False))
    return (
        pages.select("file_id", "page", *carry, "buf", "mask", F.explode(inside).alias("i"))
        .where(covered)
        .select(
            "file_id",
            *carry,
            (begin + F.col("i")).cast("bigint").alias("pos"),
            F.expr("cast(conv(hex(substring(buf, 4 * i + 1, 4)), 16, 10) as bigint)").alias("value"),
        )
    )


def file_records(segments: DataFrame, page_bytes: int = DEFAULT_PAGE_BYTES) -> DataFrame:
    """Every present record of every file: ``file_id, pos, value``."""
    return page_records(resolve_pages(segments, page_bytes), page_bytes)


def file_ids(segments: DataFrame) -> DataFrame:
    """Every file_id that appears in the segments, usable or not."""
    return segments.select("file_id").distinct()


def covered_extents(segments: DataFrame) -> DataFrame:
    """``file_id, file_length`` for files with at least one covered byte.

    The length is the highest covered byte + 1; only lengths of payloads are
    read, nothing is shuffled but one partial row per file and task.
    """
    n = F.length("payload").cast("bigint")
    return (
        usable_segments(segments)
        .where(n > 0)
        .groupBy("file_id")
        .agg(F.max(F.col("byte_offset") + n).alias("file_length"))
    )


def file_lengths(segments: DataFrame) -> DataFrame:
    """``file_id, file_length`` for every file_id in the segments (0 when nothing is covered)."""
    return file_ids(segments).join(covered_extents(segments), "file_id", "left").select(
        "file_id", F.coalesce("file_length", F.lit(0)).cast("bigint").alias("file_length")
    )


def page_extents(pages: DataFrame, page_bytes: int = DEFAULT_PAGE_BYTES) -> DataFrame:
    """``file_id, file_length`` from resolved pages, with no further read of the payloads."""
    P = _check_page(page_bytes)
    return pages.groupBy("file_id").agg((F.max(F.col("page") * P + F.col("size"))).cast("bigint").alias("file_length"))


def with_all_files(segments: DataFrame, extents: DataFrame) -> DataFrame:
    """``file_id, file_length`` for every file_id in the segments (0 when nothing is covered)."""
    return file_ids(segments).join(extents, "file_id", "left").select(
        "file_id", F.coalesce("file_length", F.lit(0)).cast("bigint").alias("file_length")
    )


def file_coverage(segments: DataFrame, page_bytes: int = DEFAULT_PAGE_BYTES) -> DataFrame:
    """``file_id, file_length, received_bytes`` for files with a covered byte, in one pass.

    Both come from the spans of the pieces (no payload bytes move): per page the
    union length of the spans and their furthest end, then per file the sum
    and the maximum.
    """
    P = _check_page(page_bytes)
    spans = _cut(segments, page_bytes, with_bytes=False)
    per_page = spans.groupBy("file_id", "page").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.max("end").alias("reach")
    )
    union = F.expr(
        "aggregate(array_sort(spans), named_struct('covered', 0L, 'reach', 0L),"
        " (a, s) -> named_struct('covered', a.covered + greatest(0L, s.end - greatest(cast(s.start as bigint), a.reach)),"
        "                        'reach', greatest(a.reach, cast(s.end as bigint)))).covered"
    )
    return (
        per_page.select("file_id", "page", "reach", union.alias("covered"))
        .groupBy("file_id")
        .agg(
            F.max(F.col("page") * P + F.col("reach")).cast("bigint").alias("file_length"),
            F.sum("covered").cast("bigint").alias("received_bytes"),
        )
    )


def _join_touching(runs: DataFrame, *keys: Column | str) -> DataFrame:
    """Join the runs ``[start, stop)`` of a group that overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("start")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = runs.withColumn("opens", F.when(F.coalesce(F.col("start") > reach, F.lit(True)), F.col("start")))
    first = F.max("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = opened.withColumn("first", first).groupBy("file_id", "first").agg(F.max("stop").alias("stop"))
    return joined.select("file_id", F.col("first").alias("start"), "stop")


def covered_runs(segments: DataFrame, block_bytes: int = 1 << 26) -> DataFrame:
    """``file_id, start, stop``: the longest unbroken runs of arrived bytes, ``stop`` exclusive.

    Only offsets and lengths move.  Runs are joined within blocks of a file
    first, so that no task sorts all segments of a huge file; what is left
    for the whole file is about one run per block and gap.
    """
    stop = F.col("byte_offset") + F.length("payload")
    spans = usable_segments(segments).where(F.length("payload") > 0).select("file_id", F.col("byte_offset").alias("start"), stop.alias("stop"))
    spans = spans.groupBy("file_id", "start").agg(F.max("stop").alias("stop"))
    blocks = _join_touching(spans, "file_id", F.floor(F.col("start") / block_bytes))
    return _join_touching(blocks, "file_id")


def missing_ranges(files: DataFrame, segments: DataFrame) -> DataFrame:
    """``file_id, start_byte, end_byte``: what has to be sent again of each file in ``files``.

    ``files`` has ``file_id`` and ``declared_bytes`` (null: unknown).  A file
    should be as long as declared, or as its furthest arrived byte if that is
    more.  A 4-byte record that lacks any byte is missing whole; ranges are as
    long as possible, start at a record and end with the file at the latest.
    """
    runs = covered_runs(segments)
    reach = runs.groupBy("file_id").agg(F.max("stop").alias("reach"))
    length = F.greatest(F.coalesce("declared_bytes", F.lit(0)), F.coalesce("reach", F.lit(0))).cast("bigint")
    lengths = files.join(reach, "file_id", "left").select("file_id", length.alias("length"))
    # whole records of each run; a shorter last record is whole if the file ends there
    last = F.when(F.col("stop") == F.col("length"), F.expr("(stop + 3) div 4")).otherwise(F.expr("stop div 4"))
    whole = runs.join(lengths, "file_id").select("file_id", "length", F.expr("(start + 3) div 4").alias("first"), last.alias("last"))
    ends = lengths.select("file_id", "length", F.expr("(length + 3) div 4").alias("first"), F.lit(None).cast("bigint").alias("last"))
    before = F.lag("last", 1, 0).over(Window.partitionBy("file_id").orderBy("first", F.col("last").asc_nulls_last()))
    gaps = whole.where("first < last").union(ends).withColumn("before", before).where("before < first")
    return gaps.select("file_id", (4 * F.col("before")).alias("start_byte"), F.least(4 * F.col("first"), "length").alias("end_byte"))


def file_summaries(
    segments: DataFrame, page_bytes: int = DEFAULT_PAGE_BYTES, records: DataFrame | None = None
) -> DataFrame:
    """Per file in the segments: ``file_id, n_records, total, min_value, max_value``.

    A file with no present record gives ``(0, 0, 4294967296, 0)``.  The sum is
    partial-aggregated per task before the shuffle on ``file_id``, so a file
    holding a large share of all records does not overload one task.
    """
    recs = records if records is not None else file_records(segments, page_bytes)
    per_file = recs.groupBy("file_id").agg(*summary_aggs("value", count_name="n_records", uint32=True))
    return file_ids(segments).join(per_file, "file_id", "left").select(
        "file_id", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"), *with_identity()
    )
