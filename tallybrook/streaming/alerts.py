"""Confirm email alerts by matching them to charges in the change feed, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybrook.defaults import FEED_LAG_DAYS
from tallybrook.operators.joins import semi_join
from tallybrook.plans import feed
from tallybrook.plans.alerts import match_alerts_to_feed
from tallybrook.session import materialize
from tallybrook.sources.schemas import ALERT_EVENTS_SCHEMA, conform_to_schema
from tallybrook.sources.store import Store
from tallybrook.streaming.days import DayPartitionedState
from tallybrook.streaming.landing import landed, write_stream_to_store


def _to_events(df: DataFrame, kind: str) -> DataFrame:
    return conform_to_schema(df.withColumn("kind", lit(kind)), ALERT_EVENTS_SCHEMA)


def _filter_alerts(events_df: DataFrame) -> DataFrame:
    return events_df.filter("kind = 'alert'").drop("kind", "transaction_id")


def _filter_charges(events_df: DataFrame) -> DataFrame:
    return events_df.filter("kind = 'charge'").drop("kind", "alert_id")


def _get_candidate_join_keys(events_df: DataFrame) -> DataFrame:
    """Return the (item_id, date) keys of possible matches: up to `FEED_LAG_DAYS` after an alert or before a charge."""
    delays_df = events_df.selectExpr(
        "*", f"explode(sequence(0, {FEED_LAG_DAYS})) AS delay"
    )
    return delays_df.selectExpr(
        "item_id", "date_add(date, if(kind = 'alert', delay, -delay)) AS date"
    )


def _find_new_confirmations(
    new_events_df: DataFrame, existing_events_df: DataFrame
) -> DataFrame:
    matches_df = match_alerts_to_feed(
        _filter_alerts(new_events_df),
        _filter_charges(existing_events_df.union(new_events_df)),
    )
    return _to_events(
        matches_df.union(
            match_alerts_to_feed(
                _filter_alerts(existing_events_df), _filter_charges(new_events_df)
            )
        ),
        "confirmation",
    ).subtract(existing_events_df)


def stream_confirm_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    alert_landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append to `alert_confirmations` as soon as both an alert and its charge have arrived, in either order.

    Page files are read from `landing` and alert files from `alert_landing`; if omitted, the stored tables are replayed.
    Alerts, charges and confirmations are kept in date-partitioned state with no expiry, and each micro-batch reads
    only the partitions that its rows can match.
    """
    job_name = "stream_confirm_alerts"
    store = Store.for_job(spark, source, output)
    entries_df = feed.sync_entries(
        landed(store, "bank_pages", landing), ["amount", "date"]
    )
    charges_df = feed.filter_valid_entries(
        feed.validate_entries(entries_df, store.read("accounts"))
    )
    events_df = _to_events(landed(store, "bank_alerts", alert_landing), "alert").union(
        _to_events(charges_df, "charge")
    )
    valid_events_df = events_df.dropna(subset=["item_id", "amount", "date"])

    def process_batch(current_store: Store, batch_df: DataFrame, batch_id: int) -> None:
        state = DayPartitionedState(
            current_store,
            job_name,
            ALERT_EVENTS_SCHEMA,
            batch_id,
            is_replay=not (landing or alert_landing),
        )
        batch_df = materialize(batch_df)
        join_keys_df = _get_candidate_join_keys(batch_df)
        existing_events_df = materialize(
            semi_join(state.read(join_keys_df), join_keys_df, join_keys_df.columns)
            .select(*ALERT_EVENTS_SCHEMA)
            .distinct()
        )
        new_events_df = materialize(batch_df.subtract(existing_events_df))
        confirmations_df = materialize(
            _find_new_confirmations(new_events_df, existing_events_df)
        )
        state.append(new_events_df.union(confirmations_df))
        current_store.publish(
            job_name, append={"alert_confirmations": confirmations_df}, mark=batch_id
        )

    return write_stream_to_store(
        store, job_name, valid_events_df, process_batch, every=every
    ).read("alert_confirmations")
