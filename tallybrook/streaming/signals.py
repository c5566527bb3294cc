"""Streaming deduplication of visit signals by venue and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, unix_date

from tallybrook.operators.joins import anti_join_unique
from tallybrook.operators.keyed import first_per_key
from tallybrook.plans.dining import validate_signals
from tallybrook.session import materialize
from tallybrook.sources import journal
from tallybrook.sources.quarantine import get_new_quarantine_rows_in_batch
from tallybrook.sources.store import Store
from tallybrook.streaming.days import DayPartitionedState
from tallybrook.streaming.landing import (
    landed,
    write_stream_to_store,
    with_day_watermark,
)

# Nearly all duplicates arrive within this many days. Raising it cannot move an existing stream's watermark back.
WATERMARK_LAG_DAYS = 7

_KEY_SCHEMA = {"venue_key": "string", "date": "date"}


def stream_dedupe_signals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append one signal per venue and day to `passed_signals` as journal lines arrive; quarantine invalid lines.

    Spark state covers only the last `WATERMARK_LAG_DAYS` days. Late signals are deduplicated against the stored keys
    for their day, so none is lost or emitted twice. If `landing` is omitted, the stored journal is replayed.
    """
    job_name = "stream_dedupe_signals"
    store = Store.for_job(spark, source, output)
    lines_df = validate_signals(
        journal.parse_lines(landed(store, "journal_lines", landing), "signals")
    )
    lines_df = lines_df.withColumn("date", col("created_at"))
    watermarked_df = with_day_watermark(
        lines_df.filter("problem IS NULL"), "date", WATERMARK_LAG_DAYS
    )
    deduped_df = watermarked_df.dropDuplicatesWithinWatermark(list(_KEY_SCHEMA)).drop(
        "event_time"
    )
    combined_df = deduped_df.withColumn("is_first", lit(True)).union(
        lines_df.withColumn("is_first", lit(False))
    )

    def process_batch(batch_store: Store, batch_df: DataFrame, batch_id: int) -> None:
        key_state = DayPartitionedState(
            batch_store, job_name, _KEY_SCHEMA, batch_id, is_replay=not landing
        )
        # The watermark starts at day 0 and trails the latest emitted day, so signals after this cutoff cannot be late.
        may_be_late = unix_date("date") <= max(
            [0, *(day - WATERMARK_LAG_DAYS for day in key_state.unix_days)]
        )
        candidates_df = materialize(
            batch_df.filter(col("is_first") | may_be_late | isnotnull("problem"))
        )
        if candidates_df.isEmpty():
            return
        signals_df = journal.get_valid_entries(candidates_df)
        seen_keys_df = key_state.read(signals_df.filter(may_be_late))
        new_df = materialize(
            anti_join_unique(
                first_per_key(signals_df, list(_KEY_SCHEMA), "line_id"),
                seen_keys_df,
                list(_KEY_SCHEMA),
            )
        )
        key_state.append(new_df)
        quarantine_df = get_new_quarantine_rows_in_batch(
            batch_store, journal.quarantine_invalid_lines(candidates_df, "signals")
        )
        batch_store.publish(
            job_name,
            append={"passed_signals": new_df, "quarantine": quarantine_df},
            mark=batch_id,
        )

    passed_df = write_stream_to_store(
        store, job_name, combined_df, process_batch, every=every
    ).read("passed_signals")
    return passed_df.selectExpr(
        "venue_key", "created_at AS signal_date", "line_id", "name"
    )
