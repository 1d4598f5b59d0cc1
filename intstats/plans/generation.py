"""Jobs over ``gen_specs``: validate requests, generate values, write and summarize files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intstats.functions.summary import summary_aggs, with_identity
from intstats.operators.generate import chunked_records, spec_counts
from intstats.operators.latest import latest_by
from intstats.session import fresh_dir
from intstats.sources import binary, versioned
from intstats.sources.tables import load

GIB = float(1 << 30)

# Requests rejected before writing: neither size nor count, or a negative count.
GEN_SPEC_FAULTS_SQL = """
SELECT spec_id, target_path,
       CASE WHEN n_records IS NULL AND size_gb IS NULL THEN 'no_size' ELSE 'negative' END AS reason
FROM gen_specs
WHERE (n_records IS NULL AND size_gb IS NULL)
   OR coalesce(n_records, CAST(floor(size_gb * 1073741824 / 4) AS BIGINT)) < 0
"""


# What the generator reports for each accepted request.
GENERATED_FILE_SIZES_SQL = """
SELECT spec_id, target_path, cnt AS n_records, 4 * cnt AS n_bytes, 4 * cnt / 1073741824.0 AS size_gib
FROM (SELECT *, coalesce(n_records, CAST(floor(size_gb * 1073741824 / 4) AS BIGINT)) AS cnt FROM gen_specs) s
WHERE NOT (n_records IS NULL AND size_gb IS NULL) AND cnt >= 0
"""


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spec_counts(load(spark, tables_dir, "gen_specs"))


def accepted_specs(specs: DataFrame) -> DataFrame:
    """Requests with a valid record count (zero allowed)."""
    return specs.where(F.col("reason").isNull())


def gen_spec_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation requests to reject before writing, with the reason."""
    return _specs(spark, tables_dir).where(F.col("reason").isNotNull()).select("spec_id", "target_path", "reason")


def generate_uint32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``spec_id, pos, value`` for every accepted request, without writing files."""
    return chunked_records(accepted_specs(_specs(spark, tables_dir)))


def resolve_target(target: F.Column, storage_root: str | None) -> F.Column:
    """Where a target is written: ``scheme://a/b`` maps to ``<root>/scheme/a/b`` under a storage root."""
    if not storage_root:
        return target
    return F.concat(F.lit(storage_root.rstrip("/") + "/"), F.regexp_replace(target, r"^([A-Za-z][A-Za-z0-9+.-]*)://", "$1/"))


def write_generated(specs: DataFrame, storage_root: str | None = None) -> DataFrame:
    """Write one uint32be sequence per target and return what each accepted request reports.

    When several accepted requests share a target, the latest (ties: higher
    ``spec_id``) is the one written, as if each had replaced the previous.
    Rejected requests write nothing.
    """
    spark = specs.sparkSession
    binary.register(spark)
    ok = accepted_specs(specs).withColumn("target_dir", resolve_target(F.col("target_path"), storage_root))
    winners = latest_by(ok.select("target_dir", "requested_at", "spec_id", "seed", "count"), ["target_dir"], ["requested_at", "spec_id"])
    rows = chunked_records(winners.select("spec_id", "target_dir", "seed", "count"), carry=("target_dir",))
    rows.select("target_dir", "value").write.format(binary.FORMAT_NAME).option("targetColumn", "target_dir").mode("overwrite").save()
    for r in winners.where(F.col("count") == 0).select("target_dir").toLocalIterator():
        binary.write_empty_sequence(r.target_dir)
    return ok.select(
        "spec_id",
        "target_path",
        F.col("count").alias("n_records"),
        (F.col("count") * 4).alias("n_bytes"),
        (F.col("count") * 4 / F.lit(GIB)).alias("size_gib"),
    )


def generate_dataset(spark: SparkSession, tables_dir: str, storage_root: str | None = None) -> DataFrame:
    """The generator end to end: reject bad requests, write each target, report sizes.

    Rejected requests and their reasons are published as a table in
    ``_rejected`` beside the targets.

    ``storage_root`` maps URI targets into a real folder; by default a fresh
    folder under the session's shared folder.
    """
    root = storage_root or fresh_dir(spark, "generate_dataset")
    versioned.publish(gen_spec_faults(spark, tables_dir), f"{root.rstrip('/')}/_rejected")
    return write_generated(_specs(spark, tables_dir), root)


def generate_then_summarize(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate each accepted request's file, write it, read it back and summarize it."""
    binary.register(spark)
    out = out_dir or fresh_dir(spark, "generate_then_summarize")
    ok = accepted_specs(_specs(spark, tables_dir)).select("spec_id", "seed", "count")
    recs = chunked_records(ok)
    binary.ensure_folder(out)
    recs.select("spec_id", "value").write.format(binary.FORMAT_NAME).option("partitionColumn", "spec_id").mode("overwrite").save(out)
    back = spark.read.format(binary.FORMAT_NAME).option("perChild", True).option("withSource", True).load(out)
    per_spec = back.select(
        F.regexp_extract("source", r"^spec_id=(-?\d+)$", 1).cast("bigint").alias("spec_id"), "value"
    ).groupBy("spec_id").agg(*summary_aggs("value", uint32=True))
    return ok.join(per_spec, "spec_id", "left").select(
        "spec_id", F.col("count").alias("n_records"), *with_identity()
    )
