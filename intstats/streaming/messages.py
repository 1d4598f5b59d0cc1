"""Structured Streaming jobs over the message bus.

Messages land as Parquet files in a landing folder, in arrival order; the
jobs read it with the file source, one or more files per micro-batch.  Value
ingest takes small files together, as each micro-batch has a cost of its own.

* :func:`start_value_ingest` keeps, per value key (dataset, producer key,
  seq), only the first-received 4-byte frame.  Each micro-batch is reduced to
  the earliest message of every key, and Spark's streaming deduplication
  remembers on disk which keys were emitted; output goes to Spark's file sink
  in append mode, whose commit log makes every micro-batch exactly-once across
  stops, restarts and retries.  Bad frames go to a deduplicated quarantine.
* :func:`start_dataset_summary` and :func:`start_hourly_summary` read the
  values table as a stream (the file source follows the sink's commit log)
  and keep running exact summaries in the state store; each micro-batch
  appends only the rows it changed to a log read as the latest row per key.
* :func:`start_hourly_watermarked` closes each event-time hour after a
  lateness allowance and drops later messages, emitting only final rows.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intstats.functions.summary import summary_aggs
from intstats.session import ship_package
from intstats.operators.messages import VALUE_KEY, decodable
from intstats.streaming.snapshots import append_batch, read_latest

MESSAGE_SCHEMA = (
    "msg_id BIGINT, dataset_id BIGINT, producer STRING, seq BIGINT, encoded BINARY, "
    "sent_at TIMESTAMP, received_at TIMESTAMP"
)
VALUE_SCHEMA = (
    "dataset_id BIGINT, producer STRING, seq BIGINT, msg_id BIGINT, sent_at TIMESTAMP, "
    "received_at TIMESTAMP, value BIGINT"
)
FAULT_SCHEMA = "msg_id BIGINT, dataset_id BIGINT, reason STRING, byte_length INT"


#: Landing files that value ingest takes in one micro-batch have so many bytes at most; a larger file is taken alone.
BATCH_BYTES = 128 << 20


def message_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """The landing folder as a stream of messages, oldest files first; a limit in bytes replaces that in files."""
    r = spark.readStream.schema(MESSAGE_SCHEMA)
    if bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", bytes_per_trigger)
    elif files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(landing)


def _earliest_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest message of each key, from a task that holds all of the key's messages."""
    found = list(batches)
    if not found:
        return
    rows = pa.Table.from_batches(found)
    order = pc.sort_indices(rows, [("received_at", "ascending"), ("msg_id", "ascending")])
    keys = rows.select(VALUE_KEY).take(order).append_column("place", pa.array(np.arange(len(order))))
    first = keys.group_by(VALUE_KEY, use_threads=False).aggregate([("place", "min")])["place_min"]
    yield from rows.take(order.take(first)).to_batches()


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Streaming: one row per value key from its first-received 4-byte frame (append)."""
    earliest = decodable(messages).repartition(*VALUE_KEY).mapInArrow(_earliest_of_keys, VALUE_SCHEMA)
    return earliest.dropDuplicates(VALUE_KEY)


def bad_frames(messages: DataFrame) -> DataFrame:
    """Streaming quarantine: distinct messages whose frame is null or not 4 bytes."""
    n = F.length("encoded")
    bad = messages.where(F.col("encoded").isNull() | (n != 4)).select(
        "msg_id",
        "dataset_id",
        F.when(F.col("encoded").isNull(), F.lit("null")).otherwise(F.lit("length")).alias("reason"),
        n.cast("int").alias("byte_length"),
    )
    return bad.dropDuplicates(["msg_id"])


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # counting the rows takes one more lookup for every key written
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # a micro-batch uploads what it changed, not new database files from every partition
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextlib.contextmanager
def _state_on_disk(spark: SparkSession):
    """Start streams whose state may outgrow memory; a session's own choice of state store stays."""
    changed = {} if spark.conf.get(_STATE_STORE, None) else {k: spark.conf.get(k, None) for k in _ON_DISK}
    for k in changed:
        spark.conf.set(k, _ON_DISK[k])
    try:
        yield
    finally:
        for k, old in changed.items():
            spark.conf.unset(k) if old is None else spark.conf.set(k, old)


def start_value_ingest(
    spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the values and quarantine streams writing under ``out_dir``."""
    ship_package(spark)
    stream = message_stream(spark, landing, bytes_per_trigger=BATCH_BYTES)
    values = _trigger(
        first_arrivals(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/values")
        .outputMode("append"),
        available_now,
    )
    with _state_on_disk(spark):
        values = values.start(f"{out_dir}/values")
    faults = _trigger(
        bad_frames(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append"),
        available_now,
    ).start(f"{out_dir}/quarantine")
    return [values, faults]


def values_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested values table as a stream (committed files only)."""
    return spark.readStream.schema(VALUE_SCHEMA).parquet(f"{out_dir}/values")


def dataset_summary(values: DataFrame) -> DataFrame:
    """Running per-dataset count, exact sum, minimum, maximum and last arrival."""
    return values.groupBy("dataset_id").agg(
        *summary_aggs("value", count_name="n_values", uint32=True), F.max("received_at").alias("last_received_at")
    )


def hourly_summary(values: DataFrame) -> DataFrame:
    """Running summary per dataset and event-time hour of the chosen message's ``sent_at``."""
    hour = F.window("sent_at", "1 hour").start.alias("window_start")
    return values.groupBy("dataset_id", hour).agg(*summary_aggs("value", count_name="n_values", uint32=True))


DATASET_SUMMARY_SCHEMA = (
    "dataset_id BIGINT, n_values BIGINT, total DECIMAL(38,0), min_value BIGINT, max_value BIGINT, "
    "last_received_at TIMESTAMP"
)
HOURLY_SUMMARY_SCHEMA = (
    "dataset_id BIGINT, window_start TIMESTAMP, n_values BIGINT, total DECIMAL(38,0), min_value BIGINT, max_value BIGINT"
)


def _start_log(agg: DataFrame, root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run an aggregate in update mode, appending each batch's changed rows to a log."""
    w = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: append_batch(df, root, batch_id))
    )
    return _trigger(w, available_now).start()


def read_dataset_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running per-dataset summary table published under ``out_dir``."""
    return read_latest(spark, f"{out_dir}/dataset_summary", ["dataset_id"], DATASET_SUMMARY_SCHEMA)


def read_hourly_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly per-dataset summary table published under ``out_dir``."""
    return read_latest(spark, f"{out_dir}/hourly_summary", ["dataset_id", "window_start"], HOURLY_SUMMARY_SCHEMA)


def start_dataset_summary(
    spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``out_dir/dataset_summary`` current from the values table."""
    agg = dataset_summary(values_stream(spark, out_dir)).select(
        "dataset_id", "n_values", "total", "min_value", "max_value", "last_received_at"
    )
    return _start_log(agg, f"{out_dir}/dataset_summary", f"{checkpoint_dir}/dataset_summary", available_now)


def start_hourly_summary(
    spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``out_dir/hourly_summary`` current from the values table; late values update their hour."""
    agg = hourly_summary(values_stream(spark, out_dir)).select(
        "dataset_id", "window_start", "n_values", "total", "min_value", "max_value"
    )
    return _start_log(agg, f"{out_dir}/hourly_summary", f"{checkpoint_dir}/hourly_summary", available_now)


def hourly_watermarked(messages: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Hourly per-dataset summary that finalizes an hour once the watermark passes it.

    Duplicates are dropped while the watermark still covers them; messages
    whose ``sent_at`` is older than the watermark when they arrive are dropped.
    """
    keyed = decodable(messages).withWatermark("sent_at", lateness).dropDuplicatesWithinWatermark(VALUE_KEY)
    agg = keyed.groupBy(F.window("sent_at", "1 hour").alias("w"), "dataset_id").agg(
        *summary_aggs("value", count_name="n_values", uint32=True)
    )
    return agg.select(
        "dataset_id",
        F.col("w.start").alias("window_start"),
        "n_values",
        "total",
        "min_value",
        "max_value",
    )


def start_hourly_watermarked(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "6 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Append finalized hours to ``out_dir/hourly_watermarked`` through the file sink."""
    w = (
        hourly_watermarked(message_stream(spark, landing), lateness)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/hourly_watermarked")
        .outputMode("append")
    )
    return _trigger(w, available_now).start(f"{out_dir}/hourly_watermarked")
