"""Rebuild the final messages of conversations from their event log, using only built-in Spark functions.

An event has `conv_id`, `turn` (the message's position), `message_id`, `seq` (chronological order), `kind`, `role`
and `text`. Turns and message ids are integers. The event kinds are:

- create, edit: set the message's text to `text`.
- regenerate: discard the current response and start a new one with `text`, if any.
- delta: append `text`, as in a streamed response.
- delete: remove the message, unless it is later created, edited or regenerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, lit, sort_array

from tallybrook.session import stage

EVENT_KINDS = ("create", "edit", "regenerate", "delta", "delete")
# Long conversations are split into parts of this many turns, so that none has to fit in a single task.
TURNS_PER_PART = 128
# A turn range averaging more events per turn than this is skewed, and is split further by turn and message id.
EVENTS_PER_TURN = 64


def _with_parts(events: DataFrame, part_size: int) -> DataFrame:
    """Add a `part` key that increases with turn and message id. Skew from equal or null turns is split as well."""
    events = events.withColumn(
        "stretch", expr(f"struct(conv_id, turn DIV {part_size} AS number)")
    )
    skew_flags = events.groupBy("stretch").agg(
        (count("*") > part_size * EVENTS_PER_TURN).alias("is_crowded")
    )
    skewed_keys = stage(skew_flags.filter("is_crowded"))
    events = (
        events.withColumn("is_crowded", lit(False))
        if skewed_keys.isEmpty()
        else events.join(skewed_keys, "stretch", "left")
    )
    subkey_expr = (
        f"if(is_crowded, struct(turn, message_id DIV {part_size} AS messages), NULL)"
    )
    return events.withColumn(
        "part", expr(f"struct(stretch.number AS stretch, {subkey_expr} AS within)")
    )


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final messages (conv_id, part, turn, message_id, role, text), partitioned by conversation and part.

    Events may arrive in any order and are deduplicated. A null `seq` sorts first; ties are broken by kind, role and
    text. Events with a null or unknown kind are ignored. Each message takes its latest non-null role. Null texts
    and roles are treated as empty, and null ids and turns are treated as ordinary key values. Other columns are
    ignored, and an empty log produces no messages.
    """
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).selectExpr(
        "conv_id", "turn", "message_id", "struct(seq, kind, role, text) AS event"
    )
    message_logs = (
        _with_parts(valid_events, turns_per_part)
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(sort_array(collect_set("event")).alias("log"))
    )
    # Any non-delta event supersedes all earlier events, so replay starts at the last one.
    n_since_reset = (
        "array_position(reverse(transform(log, event -> event.kind != 'delta')), true)"
    )
    with_live_events = message_logs.selectExpr(
        "*",
        f"int(coalesce(nullif({n_since_reset}, 0), size(log))) AS n_live",
        "slice(log, -n_live, n_live) AS live",
    )
    return with_live_events.filter("live[0].kind != 'delete'").selectExpr(
        "conv_id",
        "part",
        "turn",
        "message_id",
        "coalesce(try_element_at(array_compact(log.role), -1), '') AS role",
        "array_join(live.text, '') AS text",
    )
