"""Single values sent over a message bus: decoding, deduplication, quarantine.

A value is identified by ``(dataset_id, producer key, seq)``.  Redeliveries
carry a new ``msg_id`` and may spell the producer with other case or a
trailing space; exact repeats carry the same ``msg_id``.  Of a key's messages
with a 4-byte frame, the one received first (ties: lower ``msg_id``) is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intstats.functions.codec import decode_uint32, producer_key
from intstats.operators.latest import earliest_by

VALUE_KEY = ["dataset_id", "producer", "seq"]
VALUE_COLUMNS = ["dataset_id", "producer", "seq", "msg_id", "sent_at", "received_at", "value"]


def decodable(messages: DataFrame) -> DataFrame:
    """Messages whose frame is exactly 4 bytes, keyed and decoded.

    Columns: ``dataset_id, producer`` (the key), ``seq, msg_id, sent_at,
    received_at, value``.
    """
    return messages.where(F.length("encoded") == 4).select(
        "dataset_id",
        producer_key("producer").alias("producer"),
        "seq",
        "msg_id",
        "sent_at",
        "received_at",
        decode_uint32("encoded").alias("value"),
    )


def message_values(messages: DataFrame) -> DataFrame:
    """One row per value key from its first-received decodable message."""
    return earliest_by(decodable(messages), VALUE_KEY, ["received_at", "msg_id"]).select(*VALUE_COLUMNS)


def decoded_messages(messages: DataFrame) -> DataFrame:
    """``msg_id, value`` for every message row; null value for unusable frames."""
    return messages.select("msg_id", decode_uint32("encoded").alias("value"))


def message_faults(messages: DataFrame) -> DataFrame:
    """``msg_id, dataset_id, reason, byte_length`` per distinct msg_id with a bad frame.

    ``reason`` is ``'null'`` for a null frame and ``'length'`` for a frame that
    is not exactly 4 bytes; frames are never padded or cut.
    """
    n = F.length("encoded")
    bad = messages.where(F.col("encoded").isNull() | (n != 4)).select(
        "msg_id",
        "dataset_id",
        F.when(F.col("encoded").isNull(), F.lit("null")).otherwise(F.lit("length")).alias("reason"),
        n.cast("int").alias("byte_length"),
    )
    return bad.dropDuplicates(["msg_id"])
