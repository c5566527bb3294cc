"""Spending during calendar events. Date ranges are matched to days with an equi-join on connection and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    struct,
    trunc,
)

from tallybrook.functions.money import total
from tallybrook.operators.joins import semi_join, lookup, salted_join
from tallybrook.plans.dining import DINING_CATEGORIES
from tallybrook.plans.ledger import links_for_merchants, purchases, with_connection
from tallybrook.session import materialize
from tallybrook.sources import journal

MONTH_JOIN_KEYS = ["item_id", "month"]


def validate_events(lines: DataFrame) -> DataFrame:
    """Set `problem` on calendar lines with a missing connection or an invalid date range."""
    item_validated = journal.validate_lines(
        lines, isnotnull("item_id"), "missing_item_id"
    )
    return journal.validate_lines(
        item_validated, col("start_date") <= col("end_date"), "invalid_span"
    )


def _explode_event_months(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per event and `month`, clamped to the ledger's date range to bound open-ended events."""
    ledger_date_range = ledger.selectExpr(
        "struct(min(date) AS first, max(date) AS last)"
    ).scalar()
    return (
        events.withColumn("covered", ledger_date_range)
        .selectExpr(
            "*",
            "greatest(start_date, covered.first) AS first",
            "least(end_date, covered.last) AS last",
        )
        .filter("covered.first IS NOT NULL AND first <= last")
        .selectExpr(
            *("line_id", "item_id", "start_date", "end_date"),
            "explode(sequence(trunc(first, 'month'), last, INTERVAL 1 MONTH)) AS month",
        )
    )


def spending_per_event(
    events: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add each event's total spend, transaction count and peak day. An event month joins at most 31 daily totals."""
    daily_totals = (
        with_connection(ledger.filter("amount > 0 AND date IS NOT NULL"), accounts)
        .groupBy("item_id", "date")
        .agg(F.sum("amount").alias("spent"), count("*").alias("count"))
        .withColumn("month", trunc("date", "month"))
    )
    event_totals = (
        lookup(
            _explode_event_months(events, ledger),
            daily_totals,
            MONTH_JOIN_KEYS,
            "inner",
        )
        .filter("date BETWEEN start_date AND end_date")
        .groupBy("line_id")
        .agg(
            total("spent").alias("total_spent"),
            F.sum("count").alias("transaction_count"),
            expr("min_by(date, struct(-spent, date)) AS peak_date"),
        )
    )
    return events.join(event_totals, "line_id", "left").fillna(
        0, ["total_spent", "transaction_count"]
    )


def find_first_visits_per_trip(
    trips: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    links: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Return the dining merchants that each trip's connection first visited during that trip."""
    trips = materialize(trips)
    venues = merchants.filter(col("category").isin(DINING_CATEGORIES)).select(
        "id", "name", "city", "state"
    )
    dining_purchases = purchases(
        links_for_merchants(links, venues.select("id")),
        ledger.filter("date IS NOT NULL"),
    )
    # Pre-aggregate visits by day so each collected list has at most one entry per calendar day.
    visit_history = (
        with_connection(dining_purchases, semi_join(accounts, trips, "item_id"))
        .groupBy("item_id", "merchant_id", "date")
        .agg(count("*").alias("visits"), total("amount").alias("spent"))
        .groupBy("item_id", "merchant_id")
        .agg(
            F.min("date").alias("first_visit"),
            collect_list(struct("date", "visits", "spent")).alias("days"),
        )
        .withColumn("month", trunc("first_visit", "month"))
    )
    first_visits = (
        salted_join(
            _explode_event_months(trips, ledger), visit_history, MONTH_JOIN_KEYS
        )
        .filter("first_visit BETWEEN start_date AND end_date")
        .withColumn("days", expr("filter(days, day -> day.date <= end_date)"))
    )
    return links_for_merchants(first_visits, venues).selectExpr(
        *("line_id", "merchant_id", "item_id", "name", "city", "state", "first_visit"),
        "aggregate(days, 0L, (sum, day) -> sum + day.visits) AS trip_visits",
        "aggregate(days, cast(0 AS decimal(28,2)), (sum, day) -> cast(sum + day.spent AS decimal(28,2))) AS trip_spent",
    )
