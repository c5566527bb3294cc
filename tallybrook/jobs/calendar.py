"""Job that enriches calendar events with spending aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybrook.plans import calendar
from tallybrook.session import materialize
from tallybrook.sources import journal
from tallybrook.sources.quarantine import get_new_quarantine_rows
from tallybrook.sources.store import Store


def calendar_spending(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write `calendar_spending`: the connection's total spend during each event, and its peak spending day.

    Malformed lines and invalid date ranges are quarantined. Overlapping events each count a transaction in full.
    """
    store = Store.for_job(spark, source, output)
    lines = materialize(calendar.validate_events(journal.read_lines(store, "calendar")))
    spending = calendar.spending_per_event(
        journal.get_valid_entries(lines), store.read("ledger"), store.read("accounts")
    )
    store.publish(
        "calendar_spending",
        replace={"calendar_spending": spending},
        append={
            "quarantine": get_new_quarantine_rows(
                store, journal.quarantine_invalid_lines(lines, "calendar")
            )
        },
    )
    return store.read("calendar_spending")
