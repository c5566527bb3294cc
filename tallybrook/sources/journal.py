"""Append-only JSON Lines journals: the review queue, model answers, venue items, signals and the calendar.

A journal consists of its lines in the landed table `journal_lines`, which may be malformed, followed by
the JSON Lines files that jobs have appended under the journal's name. Line ids follow the same order:
appended lines are numbered from `APPENDED_ID_OFFSET`, which is above the id of any line that lands later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from tallybrook.functions.strict_json import cast_to_schema_sql, with_parsed_json
from tallybrook.functions.text import trim
from tallybrook.operators.keyed import Keys, with_surrogate_ids
from tallybrook.session import stage
from tallybrook.sources.quarantine import build_quarantine_rows
from tallybrook.sources.schemas import LINE_METADATA_SCHEMA, TABLES
from tallybrook.sources.store import Store

APPENDED_ID_OFFSET = 1 << 62


def parse_lines(lines: DataFrame, journal: str, *only: str) -> DataFrame:
    """Parse the journal's non-blank lines into the fields in `only` (default: all).

    Lines that are not JSON objects are flagged in the `problem` column.
    """
    schema = TABLES[journal].columns
    fields = {
        name: schema[name]
        for name in only or schema
        if name not in LINE_METADATA_SCHEMA
    }
    non_blank_lines = lines.filter((col("file_name") == journal) & (trim("line") != ""))
    return with_parsed_json(non_blank_lines, "line", fields, "entry").selectExpr(
        *LINE_METADATA_SCHEMA,
        *(
            f"{cast_to_schema_sql(f'entry.{name}', data_type)} AS {name}"
            for name, data_type in fields.items()
        ),
        "line",
        "if(entry IS NULL, 'not_a_json_object', NULL) AS problem",
    )


def read_lines(
    store: Store, journal: str, *only: str, files: str | None = None
) -> DataFrame:
    """Read the full journal, or the JSON Lines `files` if given, with the output schema of `parse_lines`."""
    if files:
        return parse_lines(read_files(store.spark, files, journal), journal, *only)
    landed = parse_lines(store.read("journal_lines"), journal, *only)
    appended = store.read(journal).selectExpr(
        "*", "to_json(struct(*)) AS line", "NULL AS problem"
    )
    return (landed.limit(0) if store.was_replaced(journal) else landed).union(
        appended.select(*landed.columns)
    )


def read_files(spark: SparkSession, path: str, journal: str) -> DataFrame:
    """Read JSON Lines files into the `journal_lines` schema, assigning ids in file path and line order.

    Lines are numbered within each file split on read, then offset by the line count of the preceding splits.
    Only the offsets, one row per split, are broadcast; the lines are not shuffled.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path).select(
        "value",
        *(f"_metadata.{name}" for name in (*split_keys, "file_modification_time")),
    )
    lines = stage(lines.withColumn("read_order", monotonically_increasing_id()))
    splits = lines.groupBy(*split_keys).agg(
        count("*").alias("count"), F.max("read_order").alias("last")
    )
    offsets = splits.select(
        *split_keys,
        (F.sum("count").over(Window.orderBy(*split_keys)) - col("last")).alias("shift"),
    )
    return lines.join(broadcast(offsets), split_keys).select(
        (col("read_order") + col("shift")).alias("line_id"),
        lit(journal).alias("file_name"),
        expr("convert_timezone('UTC', file_modification_time) AS written_at"),
        col("value").alias("line"),
    )


def get_valid_entries(lines: DataFrame) -> DataFrame:
    """Return the parsed entries of the lines that passed validation."""
    return lines.filter("problem IS NULL").drop("line", "problem")


def read_entries(store: Store, journal: str, *only: str) -> DataFrame:
    """Read the journal's entries with the fields in `only` (default: all), skipping blank and malformed lines."""
    return get_valid_entries(read_lines(store, journal, *only))


def validate_lines(lines: DataFrame, condition: Column, problem: str) -> DataFrame:
    """Flag lines that do not satisfy `condition` with `problem`, unless they are already flagged."""
    return lines.withColumn(
        "problem", coalesce("problem", when(condition, None).otherwise(problem))
    )


def quarantine_invalid_lines(lines: DataFrame, origin: str) -> DataFrame:
    """Build quarantine rows for the lines that failed validation."""
    return build_quarantine_rows(lines, origin, "line_id", "line")


def assign_line_metadata(
    store: Store, journal: str, entries: DataFrame, keys: Keys
) -> DataFrame:
    """Add `written_at` and line ids above the journal's current maximum. `entries` must be unique on `keys`."""
    existing_ids = (
        store.read(journal)
        .select("line_id")
        .union(store.spark.range(APPENDED_ID_OFFSET, APPENDED_ID_OFFSET + 1, 1, 1))
    )
    return with_surrogate_ids(entries, keys, "line_id", existing_ids).withColumn(
        "written_at", store.now
    )
