"""Parsing of fetched email. Each payload is a tag-wrapped JSON object whose `result` is a text batch of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, get, lit, posexplode, split, substring_index

from tallybrook.functions.text import trim
from tallybrook.operators.keyed import first_per_key
from tallybrook.sources.quarantine import build_quarantine_rows

# Delimiters for a message and its body.
MESSAGE_START = "\n\nMessage ID: "
BODY_START = "--- BODY ---"
BODY_END = "---\n\n"


def _parse_payloads(batches: DataFrame) -> DataFrame:
    """Add the `result` column. The JSON parser ignores any text after the first complete object."""
    first_object_sql = "try_parse_json(substr(payload, nullif(instr(payload, '{'), 0)))"
    result_sql = (
        f"cast(try_variant_get({first_object_sql}, '$.result', 'binary') AS string)"
    )
    return batches.selectExpr("*", f"{result_sql} AS result")


def quarantine_invalid_batches(batches: DataFrame) -> DataFrame:
    """Build quarantine rows for payloads with no parseable `result` text."""
    invalid = (
        _parse_payloads(batches).filter("result IS NULL").dropDuplicates(["batch_id"])
    )
    return build_quarantine_rows(
        invalid.withColumn("problem", lit("unreadable")),
        "mail_batches",
        "batch_id",
        "payload",
    )


def parse_messages(batches: DataFrame) -> DataFrame:
    """Split batches into messages and deduplicate them by message id.

    Each row has the batch, connection and body of the first occurrence, and the number of batches containing it.
    """
    segments = _parse_payloads(batches).select(
        "batch_id",
        "item_id",
        posexplode(split("result", MESSAGE_START)).alias("position", "piece"),
    )
    after_body_start = get(split("piece", BODY_START, 2), 1)
    messages = segments.filter("position > 0").select(
        trim(substring_index("piece", "\n", 1)).alias("message_id"),
        "batch_id",
        "item_id",
        trim(substring_index(after_body_start, BODY_END, 1)).alias("body"),
        "position",
    )
    deduped_per_batch = first_per_key(
        messages, ["message_id", "batch_id"], "position"
    ).drop("position")
    return first_per_key(
        deduped_per_batch, "message_id", "batch_id", count("*").alias("batch_count")
    )
