"""Streaming aggregation of daily and weekly spending totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, window

from tallybrook.defaults import FEED_LAG_DAYS
from tallybrook.functions.money import total
from tallybrook.operators.joins import semi_join, upsert_rows
from tallybrook.operators.keyed import last_per_key
from tallybrook.plans.descriptors import with_mapped_category
from tallybrook.session import materialize
from tallybrook.sources.store import Store
from tallybrook.streaming.landing import (
    landed,
    write_stream_to_store,
    with_day_watermark,
)

_WINDOW_KEYS = ["window_start", "category"]


def _sum_by_window(df: DataFrame, *extra_keys: str) -> DataFrame:
    agg_exprs = (
        total("total_spent").alias("total_spent"),
        F.sum("transaction_count").alias("transaction_count"),
    )
    return df.groupBy(*_WINDOW_KEYS, *extra_keys).agg(*agg_exprs)


def _compute_updated_windows(
    updates_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Recompute totals for the updated days and their weeks. Updates to a closed day add to its published total."""
    min_week_start = updates_df.agg(trunc(F.min("window_start"), "week")).scalar()
    stored_df = published_df.filter(
        (col("grain") == "day") & (col("window_start") >= min_week_start)
    ).drop("grain")
    daily_df = _sum_by_window(
        updates_df.drop("is_open").unionByName(
            semi_join(stored_df, updates_df.filter("NOT is_open"), _WINDOW_KEYS)
        )
    )
    all_days_df, changed_days_df = (
        df.withColumn("window_start", trunc("window_start", "week"))
        for df in (upsert_rows(stored_df, daily_df, _WINDOW_KEYS), updates_df)
    )
    weekly_df = _sum_by_window(semi_join(all_days_df, changed_days_df, _WINDOW_KEYS))
    return daily_df.withColumn("grain", lit("day")).union(
        weekly_df.withColumn("grain", lit("week"))
    )


def stream_spending_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    every: str | None = None,
    lag_days: int = FEED_LAG_DAYS,
) -> DataFrame:
    """Maintain daily and weekly spending per category in `spending_windows` as transaction files arrive.

    Only days within `lag_days` of the latest transaction stay open in Spark state; the watermark evicts older
    ones. Late rows are added to the published total for their day. Weekly totals are rolled up from daily
    totals. If `landing` is omitted, the stored ledger is replayed.
    """
    job_name = "stream_spending_windows"
    store = Store.for_job(spark, source, output)
    debits_df = landed(store, "ledger", landing).filter(
        "amount > 0 AND date IS NOT NULL"
    )
    spending_df = with_mapped_category(
        debits_df, store.read("rule_entries")
    ).selectExpr(
        "date AS window_start",
        "mapped_category AS category",
        "amount AS total_spent",
        "1L AS transaction_count",
    )
    windowed_df = with_day_watermark(spending_df, "window_start", lag_days).withColumn(
        "day", window("event_time", "1 day")
    )
    running_totals_df = (
        _sum_by_window(windowed_df, "day").drop("day").withColumn("is_open", lit(True))
    )
    # Every open day updated by a batch emits a running total, so a day with only raw rows must be closed.
    combined_df = running_totals_df.unionByName(
        spending_df.withColumn("is_open", lit(False))
    )

    def process_batch(batch_store: Store, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            last_per_key(_sum_by_window(batch_df, "is_open"), _WINDOW_KEYS, "is_open")
        )
        if not updates_df.isEmpty():
            windows_df = _compute_updated_windows(
                updates_df, batch_store.read("spending_windows")
            )
            batch_store.publish(
                job_name, upsert={"spending_windows": windows_df}, mark=batch_id
            )

    return write_stream_to_store(
        store, job_name, combined_df, process_batch, mode="update", every=every
    ).read("spending_windows")
