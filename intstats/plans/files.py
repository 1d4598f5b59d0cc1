"""Jobs over delivered file segments: scans, sizes, per-file and per-dataset summaries.

All of them rebuild file contents with :mod:`intstats.operators.segments`
(one shuffle of payload bytes keyed by file page) or, when only lengths are
needed, aggregate payload lengths without moving any bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intstats.functions.summary import TOTAL_TYPE, merge_aggs, summary_aggs, with_identity
from intstats.operators import ranges as R
from intstats.operators import segments as S
from intstats.operators.aggregates import block_summaries as block_summaries_of
from intstats.operators.offsets import running_offsets
from intstats.session import fresh_dir
from intstats.sources import packed, versioned
from intstats.sources.tables import load

GIB = float(1 << 30)
BLOCK_RECORDS = 4096

# DuckDB SQL stating each file's content byte by byte: every covered byte
# position takes the byte of the last-received covering segment (ties: higher
# segment_id); a record exists where all four of its bytes are covered.
FILE_BYTES_SQL = """
WITH seg AS (
  SELECT DISTINCT segment_id, file_id, byte_offset, payload, received_at FROM segments
  WHERE payload IS NOT NULL AND byte_offset >= 0 AND octet_length(payload) > 0),
each_byte AS (
  SELECT file_id, segment_id, received_at, byte_offset,
         unnest(regexp_extract_all(hex(payload), '..')) AS h,
         unnest(generate_series(0, octet_length(payload) - 1)) AS i
  FROM seg)
SELECT file_id, byte_offset + i AS bpos, arg_max(h, (received_at, segment_id)) AS h
FROM each_byte GROUP BY 1, 2
"""

FILE_RECORDS_SQL = f"""
SELECT file_id, pos, ('0x' || hx)::UBIGINT::BIGINT AS value FROM (
  SELECT file_id, bpos // 4 AS pos, count(*) AS nb, string_agg(h, '' ORDER BY bpos) AS hx
  FROM ({FILE_BYTES_SQL}) b GROUP BY 1, 2) r
WHERE nb = 4
"""

FILE_LENGTHS_SQL = """
SELECT f.file_id, coalesce(max(s.byte_offset + octet_length(s.payload))
         FILTER (WHERE s.payload IS NOT NULL AND s.byte_offset >= 0 AND octet_length(s.payload) > 0), 0) AS file_length
FROM (SELECT DISTINCT file_id FROM segments) f LEFT JOIN segments s USING (file_id)
GROUP BY f.file_id
"""

BLOCK_SUMMARIES_SQL = f"""
SELECT file_id, pos // 4096 AS block, count(*) AS n_records,
       CAST(sum(value) AS VARCHAR) AS total, min(value) AS min_value, max(value) AS max_value
FROM ({FILE_RECORDS_SQL}) r GROUP BY 1, 2
"""

FILE_SUMMARIES_SQL = f"""
SELECT l.file_id, count(r.value) AS n_records, CAST(coalesce(sum(r.value), 0) AS VARCHAR) AS total,
       coalesce(min(r.value), 4294967296) AS min_value, coalesce(max(r.value), 0) AS max_value,
       any_value(l.file_length) AS file_length
FROM ({FILE_LENGTHS_SQL}) l LEFT JOIN ({FILE_RECORDS_SQL}) r USING (file_id)
GROUP BY l.file_id
"""

PARALLEL_FILE_SUMMARIES_SQL = f"""
SELECT file_id, total, min_value, max_value FROM ({FILE_SUMMARIES_SQL}) s
"""

SEQUENTIAL_FILE_SUMMARIES_SQL = f"""
SELECT file_id, CASE WHEN file_length % 4 <> 0 THEN 'truncated' ELSE 'ok' END AS status,
       CASE WHEN file_length % 4 = 0 THEN total END AS total,
       CASE WHEN file_length % 4 = 0 THEN min_value END AS min_value,
       CASE WHEN file_length % 4 = 0 THEN max_value END AS max_value
FROM ({FILE_SUMMARIES_SQL}) s
"""

TRUNCATED_FILES_SQL = f"""
SELECT file_id, file_length, CAST(file_length % 4 AS INTEGER) AS stray_bytes, n_records
FROM ({FILE_SUMMARIES_SQL}) s WHERE file_length % 4 <> 0
"""

FILE_SIZES_SQL = f"""
SELECT file_id, file_length AS n_bytes, file_length // 4 AS n_records, file_length / 1073741824.0 AS size_gib
FROM ({FILE_LENGTHS_SQL}) l
"""

DATASET_SIZES_SQL = f"""
SELECT b.dataset_id, count(*) AS n_files, sum(coalesce(l.file_length, 0)) AS n_bytes,
       sum(coalesce(l.file_length, 0) // 4) AS n_records,
       sum(coalesce(l.file_length, 0)) / 1073741824.0 AS size_gib, sum(b.declared_bytes) AS declared_bytes
FROM bin_files b LEFT JOIN ({FILE_LENGTHS_SQL}) l USING (file_id)
GROUP BY b.dataset_id
"""

DATASET_SUMMARIES_SQL = f"""
SELECT b.dataset_id, count(DISTINCT b.file_id) AS n_files, count(r.value) AS n_records,
       CAST(coalesce(sum(r.value), 0) AS VARCHAR) AS total,
       coalesce(min(r.value), 4294967296) AS min_value, coalesce(max(r.value), 0) AS max_value
FROM bin_files b LEFT JOIN ({FILE_RECORDS_SQL}) r USING (file_id)
GROUP BY b.dataset_id
"""

SEGMENT_FAULTS_SQL = """
SELECT DISTINCT s.segment_id, s.file_id, s.byte_offset,
       CASE WHEN s.payload IS NULL THEN 'null_payload' WHEN s.byte_offset < 0 THEN 'negative_offset'
            ELSE 'unknown_file' END AS reason
FROM segments s
WHERE s.payload IS NULL OR s.byte_offset < 0 OR s.file_id NOT IN (SELECT file_id FROM bin_files)
"""

FILE_COMPLETENESS_SQL = f"""
WITH c AS (
  SELECT b.file_id, b.declared_bytes, coalesce(max(x.bpos) + 1, 0) AS file_length, count(x.bpos) AS received_bytes
  FROM bin_files b LEFT JOIN ({FILE_BYTES_SQL}) x USING (file_id) GROUP BY b.file_id, b.declared_bytes)
SELECT file_id, declared_bytes, file_length, received_bytes, file_length - received_bytes AS missing_bytes,
       CAST(file_length % 4 AS INTEGER) AS stray_bytes,
       CASE WHEN received_bytes = 0 AND (declared_bytes IS NULL OR declared_bytes <> 0) THEN 'no_data'
            WHEN file_length - received_bytes > 0 THEN 'gap'
            WHEN declared_bytes IS NOT NULL AND declared_bytes <> file_length THEN 'mismatch'
            WHEN file_length % 4 <> 0 THEN 'truncated' ELSE 'ok' END AS status
FROM c
"""

MISSING_RANGES_SQL = f"""
WITH arrived AS ({FILE_BYTES_SQL}),
reach AS (SELECT file_id, max(bpos) + 1 AS reach FROM arrived GROUP BY 1),
lengths AS (SELECT file_id, greatest(coalesce(declared_bytes, 0), coalesce(reach, 0)) AS n FROM bin_files LEFT JOIN reach USING (file_id)),
slots AS (SELECT file_id, n, unnest(generate_series(0, (n + 3) // 4 - 1)) AS k FROM lengths),
got AS (SELECT file_id, bpos // 4 AS k, count(*) AS bytes FROM arrived GROUP BY 1, 2),
missing AS (
  SELECT file_id, n, k, k - row_number() OVER (PARTITION BY file_id ORDER BY k) AS run
  FROM slots LEFT JOIN got USING (file_id, k) WHERE coalesce(bytes, 0) < least(4, n - 4 * k))
SELECT file_id, 4 * min(k) AS start_byte, least(4 * max(k) + 4, any_value(n)) AS end_byte FROM missing GROUP BY file_id, run
"""

# Gap-free files with a record, one after the other by path in their dataset's packed file.
PACKED_FILES_SQL = f"""
SELECT dataset_id, file_id, end_byte - size AS start_byte, end_byte, total, min_value, max_value FROM (
  SELECT b.dataset_id, b.file_id, c.file_length // 4 * 4 AS size, s.total, s.min_value, s.max_value,
         sum(c.file_length // 4 * 4) OVER (PARTITION BY b.dataset_id ORDER BY b.path, b.file_id ROWS UNBOUNDED PRECEDING) AS end_byte
  FROM bin_files b JOIN ({FILE_COMPLETENESS_SQL}) c USING (file_id) JOIN ({FILE_SUMMARIES_SQL}) s USING (file_id)
  WHERE c.missing_bytes = 0 AND c.file_length >= 4) packed
"""

SCAN_DATASET_SQL = f"""
WITH f AS (
  SELECT b.dataset_id, b.file_id, b.path, coalesce(l.file_length, 0) // 4 AS slots
  FROM bin_files b LEFT JOIN ({FILE_LENGTHS_SQL}) l USING (file_id)),
o AS (
  SELECT dataset_id, file_id,
         coalesce(sum(slots) OVER (PARTITION BY dataset_id ORDER BY path, file_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
  FROM f)
SELECT o.dataset_id, o.base + r.pos AS pos, r.file_id, r.value
FROM ({FILE_RECORDS_SQL}) r JOIN o USING (file_id)
"""

REQUEST_RANGES_SQL = f"""
SELECT q.request_id, q.file_id,
       CASE WHEN q.start_byte < 0 OR q.start_byte % 4 <> 0 THEN 'rejected'
            WHEN q.file_id NOT IN (SELECT file_id FROM segments) THEN 'unknown_file' ELSE 'ok' END AS status,
       q.start_byte, coalesce(q.end_byte, l.file_length) AS end_byte
FROM (SELECT DISTINCT request_id, file_id, start_byte, end_byte FROM range_requests) q
LEFT JOIN ({FILE_LENGTHS_SQL}) l USING (file_id)
"""

REQUESTED_RECORDS_SQL = f"""
SELECT q.request_id, r.pos, r.value
FROM ({REQUEST_RANGES_SQL}) q JOIN ({FILE_RECORDS_SQL}) r USING (file_id)
WHERE q.status = 'ok' AND q.start_byte <= 4 * r.pos AND 4 * r.pos < q.end_byte
"""

REQUEST_SUMMARIES_SQL = f"""
SELECT q.request_id, q.file_id, q.status,
       CASE WHEN q.status = 'ok' THEN count(x.value) END AS n_records,
       CASE WHEN q.status = 'ok' THEN CAST(coalesce(sum(x.value), 0) AS VARCHAR) END AS total,
       CASE WHEN q.status = 'ok' THEN coalesce(min(x.value), 4294967296) END AS min_value,
       CASE WHEN q.status = 'ok' THEN coalesce(max(x.value), 0) END AS max_value
FROM ({REQUEST_RANGES_SQL}) q LEFT JOIN ({REQUESTED_RECORDS_SQL}) x USING (request_id)
GROUP BY q.request_id, q.file_id, q.status
"""

SPLIT_INVARIANCE_SQL = f"""
WITH l AS (SELECT file_id, file_length, (file_length // 4) // 4 * 4 AS chunk FROM ({FILE_LENGTHS_SQL}) x),
rr AS (
  SELECT l.file_id, CASE WHEN l.chunk = 0 THEN 0 ELSE 4 * r.pos // l.chunk END AS rng, r.value
  FROM l JOIN ({FILE_RECORDS_SQL}) r USING (file_id)),
per AS (SELECT file_id, rng, sum(value) AS t, min(value) AS mn, max(value) AS mx FROM rr GROUP BY 1, 2),
m AS (SELECT file_id, sum(t) AS t, min(mn) AS mn, max(mx) AS mx FROM per GROUP BY 1)
SELECT l.file_id,
       CAST(CASE WHEN l.file_length = 0 THEN 0 WHEN l.chunk = 0 THEN 1
                 ELSE (l.file_length + l.chunk - 1) // l.chunk END AS INTEGER) AS n_ranges,
       CAST(coalesce(m.t, 0) AS VARCHAR) AS total, coalesce(m.mn, 4294967296) AS min_value,
       coalesce(m.mx, 0) AS max_value, true AS agrees
FROM l LEFT JOIN m USING (file_id)
"""


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "segments")


def scan_binary(spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES) -> DataFrame:
    """Every present record of every delivered file: ``file_id, pos, value``."""
    return S.file_records(_segments(spark, tables_dir), page_bytes)


def block_summaries(
    spark: SparkSession, tables_dir: str, block_records: int = BLOCK_RECORDS, page_bytes: int = S.DEFAULT_PAGE_BYTES
) -> DataFrame:
    """Per file and block of ``block_records`` positions: count, exact sum, min, max."""
    recs = S.file_records(_segments(spark, tables_dir), page_bytes)
    return block_summaries_of(recs, block_records, keys=["file_id"], uint32=True).select(
        "file_id", "block", F.col("n_records").cast("bigint"), "total", "min_value", "max_value"
    )


def file_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: bytes (highest covered byte + 1), record slots and GiB."""
    L = S.file_lengths(_segments(spark, tables_dir))
    return L.select(
        "file_id",
        F.col("file_length").alias("n_bytes"),
        F.floor(F.col("file_length") / 4).cast("bigint").alias("n_records"),
        (F.col("file_length") / F.lit(GIB)).alias("size_gib"),
    )


def dataset_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: catalogued files, bytes, record slots, GiB and declared bytes."""
    files = load(spark, tables_dir, "bin_files").select("dataset_id", "file_id", "declared_bytes")
    L = S.covered_extents(_segments(spark, tables_dir))
    per_file = files.join(L, "file_id", "left").withColumn("n_bytes", F.coalesce("file_length", F.lit(0)))
    return per_file.groupBy("dataset_id").agg(
        F.count("file_id").alias("n_files"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
        F.sum(F.floor(F.col("n_bytes") / 4)).cast("bigint").alias("n_records"),
        (F.sum("n_bytes") / F.lit(GIB)).alias("size_gib"),
        F.sum("declared_bytes").cast("bigint").alias("declared_bytes"),
    )


def scan_truncated(spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES) -> DataFrame:
    """Files whose content ends in a partial record: length, stray bytes, whole records.

    Lengths come from payload lengths alone; only the segments of truncated
    files (a small share) are rebuilt to count their records.
    """
    seg = _segments(spark, tables_dir)
    L = S.file_lengths(seg).where(F.pmod("file_length", F.lit(4)) != 0)
    truncated_seg = seg.join(L.select("file_id"), "file_id", "left_semi")
    counts = S.file_records(truncated_seg, page_bytes).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))
    return L.join(counts, "file_id", "left").select(
        "file_id",
        "file_length",
        F.pmod("file_length", F.lit(4)).cast("int").alias("stray_bytes"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
    )


def summarize_files_parallel(
    spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES
) -> DataFrame:
    """Per file: exact sum, min and max of its whole records; stray bytes dropped."""
    return S.file_summaries(_segments(spark, tables_dir), page_bytes).select(
        "file_id", "total", "min_value", "max_value"
    )


def summarize_files_sequential(
    spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES
) -> DataFrame:
    """Per file: the summary, or status ``'truncated'`` (and nulls) when it has stray bytes."""
    seg = _segments(spark, tables_dir)
    pages = S.resolve_pages(seg, page_bytes)
    summ = S.file_summaries(seg, page_bytes, records=S.page_records(pages, page_bytes))
    L = S.with_all_files(seg, S.page_extents(pages, page_bytes))
    bad = F.pmod(F.col("file_length"), F.lit(4)) != 0
    j = summ.join(L, "file_id")
    return j.select(
        "file_id",
        F.when(bad, F.lit("truncated")).otherwise(F.lit("ok")).alias("status"),
        F.when(~bad, F.col("total")).cast(TOTAL_TYPE).alias("total"),
        F.when(~bad, F.col("min_value")).alias("min_value"),
        F.when(~bad, F.col("max_value")).alias("max_value"),
    )


def segment_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments that cannot contribute bytes to a catalogued file, with the first reason."""
    seg = _segments(spark, tables_dir).select(
        "segment_id", "file_id", "byte_offset", F.col("payload").isNull().alias("_null")
    )
    catalog = load(spark, tables_dir, "bin_files").select("file_id", F.lit(True).alias("_catalogued"))
    j = seg.join(catalog, "file_id", "left")
    reason = (
        F.when(F.col("_null"), F.lit("null_payload"))
        .when(F.col("byte_offset") < 0, F.lit("negative_offset"))
        .when(F.col("_catalogued").isNull(), F.lit("unknown_file"))
    )
    faulty = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return faulty.select("segment_id", "file_id", "byte_offset", "reason").dropDuplicates(["segment_id"])


def ingest_segments(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, page_bytes: int = S.DEFAULT_PAGE_BYTES
) -> DataFrame:
    """Write the decoded records table and the segment quarantine; return the records.

    Both are published as new versions, so a rerun replaces, never duplicates.
    """
    out = out_dir or fresh_dir(spark, "ingest_segments")
    versioned.publish(S.file_records(_segments(spark, tables_dir), page_bytes), f"{out}/records")
    versioned.publish(segment_faults(spark, tables_dir), f"{out}/quarantine")
    return versioned.read_current(spark, f"{out}/records")


def file_completeness(spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES) -> DataFrame:
    """Per catalogued file: length, received and missing bytes, stray bytes and a status."""
    seg = _segments(spark, tables_dir)
    files = load(spark, tables_dir, "bin_files").select("file_id", "declared_bytes")
    j = files.join(S.file_coverage(seg, page_bytes), "file_id", "left")
    L = F.coalesce("file_length", F.lit(0)).cast("bigint")
    got = F.coalesce("received_bytes", F.lit(0)).cast("bigint")
    t = j.select("file_id", "declared_bytes", L.alias("file_length"), got.alias("received_bytes"))
    t = t.withColumn("missing_bytes", F.col("file_length") - F.col("received_bytes")).withColumn(
        "stray_bytes", F.pmod("file_length", F.lit(4)).cast("int")
    )
    status = (
        F.when((F.col("received_bytes") == 0) & ~F.coalesce(F.col("declared_bytes") == 0, F.lit(False)), F.lit("no_data"))
        .when(F.col("missing_bytes") > 0, F.lit("gap"))
        .when(F.col("declared_bytes").isNotNull() & (F.col("declared_bytes") != F.col("file_length")), F.lit("mismatch"))
        .when(F.col("stray_bytes") > 0, F.lit("truncated"))
        .otherwise(F.lit("ok"))
    )
    return t.withColumn("status", status).select(
        "file_id", "declared_bytes", "file_length", "received_bytes", "missing_bytes", "stray_bytes", "status"
    )


def missing_byte_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte ranges of each catalogued file that never arrived, ready to be requested again."""
    return S.missing_ranges(load(spark, tables_dir, "bin_files"), _segments(spark, tables_dir))


def dataset_summaries(spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES) -> DataFrame:
    """Per dataset: catalogued files, present records, exact sum, min and max over its files."""
    recs = S.file_records(_segments(spark, tables_dir), page_bytes)
    per_file = recs.groupBy("file_id").agg(*summary_aggs("value", count_name="n_records", uint32=True))
    files = load(spark, tables_dir, "bin_files").select("dataset_id", "file_id")
    j = files.join(per_file, "file_id", "left")
    agg = j.groupBy("dataset_id").agg(
        F.count("file_id").alias("n_files"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        *merge_aggs(),
    )
    return agg.select("dataset_id", "n_files", "n_records", *with_identity())


def scan_dataset(spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES) -> DataFrame:
    """Each dataset as one sequence: files in path order, positions across the concatenation.

    A file takes ``file_length div 4`` record slots, so gaps keep their slots
    and stray bytes are dropped.  File offsets are running sums over the
    catalogue computed without one task per dataset.
    """
    seg = _segments(spark, tables_dir)
    files = load(spark, tables_dir, "bin_files").select("dataset_id", "file_id", "path")
    pages = S.resolve_pages(seg, page_bytes)
    L = S.page_extents(pages, page_bytes)
    slots = files.join(L, "file_id", "left").select(
        "dataset_id", "file_id", "path", F.floor(F.coalesce("file_length", F.lit(0)) / 4).cast("bigint").alias("slots")
    )
    based = running_offsets(slots, ["dataset_id"], ["path", "file_id"], "slots", out="base")
    placed = pages.join(based.select("file_id", "dataset_id", "base"), "file_id")
    return S.page_records(placed, page_bytes, ("dataset_id", "base")).select("dataset_id", (F.col("base") + F.col("pos")).alias("pos"), "file_id", "value")


def compact_dataset_files(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, page_bytes: int = S.DEFAULT_PAGE_BYTES
) -> DataFrame:
    """Pack each dataset's delivered files into one physical file and summarize them from it.

    ``out_dir`` gets ``dataset_id=<id>.bin``: the whole records of the
    dataset's gap-free files, by path.  Table ``_index`` beside it has the byte
    range of each file, and ``_left_out`` the catalogued files that are not
    packed and why.  Returns the index with each range's exact sum, minimum
    and maximum, computed from the packed bytes.
    """
    out = out_dir or fresh_dir(spark, "compact_dataset_files")
    segments = _segments(spark, tables_dir)
    files = load(spark, tables_dir, "bin_files").select("dataset_id", "file_id", "path").join(S.file_coverage(segments, page_bytes), "file_id", "left")
    reason = F.when(F.coalesce("file_length", F.lit(0)) < 4, "no_record").when(F.col("received_bytes") < F.col("file_length"), "gap")
    files = files.withColumn("reason", reason)
    versioned.publish(files.where("reason IS NOT NULL").select("dataset_id", "file_id", "reason"), f"{out}/_left_out")
    sizes = files.where("reason IS NULL").select("dataset_id", "file_id", "path", F.expr("file_length div 4 * 4").alias("size"))
    index = running_offsets(sizes, ["dataset_id"], ["path", "file_id"], "size", out="start_byte")
    name = F.concat(F.lit("dataset_id="), F.col("dataset_id").cast("string"), F.lit(".bin")).alias("name")
    end = (F.col("start_byte") + F.col("size")).alias("end_byte")
    versioned.publish(index.select("dataset_id", "file_id", name, "start_byte", end), f"{out}/_index")
    index = versioned.read_current(spark, f"{out}/_index")

    place = F.col("start_byte") + F.col("page") * page_bytes
    placed = S.resolve_pages(segments, page_bytes).join(index, "file_id").withColumn("place", place).where("place < end_byte")
    piece = F.col("buf").substr(F.lit(1), F.least(F.col("size"), F.col("end_byte") - F.col("place")).cast("int"))
    packed.write_packed(placed.select("name", "place", piece.alias("bytes")), out)
    return packed.summarize_ranges(index, out, ["dataset_id", "file_id", "start_byte", "end_byte"])


def _requested(spark: SparkSession, tables_dir: str, page_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Request ranges and the resolved pages of the files valid requests name.

    Only those files are rebuilt, and their lengths come from the rebuilt
    pages, so the payloads are read once.
    """
    seg = _segments(spark, tables_dir)
    requests = load(spark, tables_dir, "range_requests")
    aligned = (F.col("start_byte") >= 0) & (F.pmod(F.col("start_byte"), F.lit(4)) == 0)
    wanted = requests.where(aligned).select("file_id").distinct()
    pages = S.resolve_pages(seg.join(wanted, "file_id", "left_semi"), page_bytes)
    ranges = R.request_ranges(requests, S.page_extents(pages, page_bytes), S.file_ids(seg))
    return ranges, pages


def scan_byte_range(spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES) -> DataFrame:
    """Per byte-range request: the records of its file starting inside the range."""
    ranges, pages = _requested(spark, tables_dir, page_bytes)
    return R.requested_records(ranges, pages, page_bytes)


def range_request_summaries(
    spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES
) -> DataFrame:
    """Per byte-range request: status and the exact summary of the records it covers."""
    ranges, pages = _requested(spark, tables_dir, page_bytes)
    return R.request_summaries(ranges, pages, page_bytes)


def verify_split_invariance(
    spark: SparkSession, tables_dir: str, page_bytes: int = S.DEFAULT_PAGE_BYTES
) -> DataFrame:
    """Per file: merge summaries of the four-way byte-range split and compare with the whole file."""
    seg = _segments(spark, tables_dir)
    pages = S.resolve_pages(seg, page_bytes)
    split = R.quarter_ranges(S.with_all_files(seg, S.page_extents(pages, page_bytes)))
    recs = S.page_records(pages.join(split.select("file_id", "chunk"), "file_id"), page_bytes, ("chunk",))
    per_range = (
        recs.withColumn("range", R.range_index())
        .groupBy("file_id", "range")
        .agg(*summary_aggs("value", uint32=True))
    )
    merged = per_range.groupBy("file_id").agg(*merge_aggs())
    whole = S.file_summaries(seg, page_bytes, records=recs).select(
        "file_id",
        F.col("total").alias("w_total"),
        F.col("min_value").alias("w_min"),
        F.col("max_value").alias("w_max"),
    )
    j = split.select("file_id", "n_ranges").join(merged, "file_id", "left").select(
        "file_id", "n_ranges", *with_identity()
    )
    j = j.join(whole, "file_id", "left")
    agrees = (
        (F.col("total") == F.col("w_total"))
        & (F.col("min_value") == F.col("w_min"))
        & (F.col("max_value") == F.col("w_max"))
    )
    return j.select(
        "file_id", "n_ranges", "total", "min_value", "max_value", F.coalesce(agrees, F.lit(False)).alias("agrees")
    )


__all__ = [
    "block_summaries",
    "dataset_sizes",
    "dataset_summaries",
    "file_completeness",
    "file_sizes",
    "ingest_segments",
    "range_request_summaries",
    "scan_binary",
    "scan_byte_range",
    "scan_dataset",
    "scan_truncated",
    "segment_faults",
    "summarize_files_parallel",
    "summarize_files_sequential",
    "verify_split_invariance",
]
