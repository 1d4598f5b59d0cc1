"""Jobs over bus ``messages``: decoding, deduplicated values, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intstats.operators.messages import decoded_messages, message_faults, message_values
from intstats.session import fresh_dir
from intstats.sources import versioned
from intstats.sources.tables import load

# One value per (dataset, producer key, seq) from its first-received 4-byte frame.
MESSAGE_VALUES_SQL = """
SELECT dataset_id, lower(trim(producer)) AS producer, seq,
       arg_min(msg_id, (received_at, msg_id)) AS msg_id,
       timezone('UTC', arg_min(sent_at, (received_at, msg_id))) AS sent_at,
       timezone('UTC', min(received_at)) AS received_at,
       arg_min(('0x' || hex(encoded))::UBIGINT::BIGINT, (received_at, msg_id)) AS value
FROM messages WHERE octet_length(encoded) = 4
GROUP BY 1, 2, 3
"""

MESSAGE_FAULTS_SQL = """
SELECT DISTINCT msg_id, dataset_id,
       CASE WHEN encoded IS NULL THEN 'null' ELSE 'length' END AS reason,
       CAST(octet_length(encoded) AS INTEGER) AS byte_length
FROM messages WHERE encoded IS NULL OR octet_length(encoded) <> 4
"""

DECODED_MESSAGES_SQL = """
SELECT msg_id,
       CASE WHEN octet_length(encoded) = 4 THEN ('0x' || hex(encoded))::UBIGINT::BIGINT END AS value
FROM messages
"""


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "messages")


def decode_uint32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, value`` for every message row: 4-byte frames decoded, others null."""
    return decoded_messages(_messages(spark, tables_dir))


def message_values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated values table, computed but not written."""
    return message_values(_messages(spark, tables_dir))


def message_faults_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages whose frame is null or not exactly 4 bytes, with the reason."""
    return message_faults(_messages(spark, tables_dir))


def ingest_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated values table and the frame quarantine; return the values.

    Both are published as new versions, so a rerun replaces, never duplicates.
    """
    out = out_dir or fresh_dir(spark, "ingest_messages")
    m = _messages(spark, tables_dir)
    versioned.publish(message_values(m), f"{out}/values")
    versioned.publish(message_faults(m), f"{out}/quarantine")
    return versioned.read_current(spark, f"{out}/values")
