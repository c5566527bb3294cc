"""Reports that verify bank alert emails against the ledger before they are escalated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybrook.plans import alerts
from tallybrook.sources.store import read_tables

_TABLES = ("bank_alerts", "ledger", "accounts")


def verify_bank_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each alert as confirmed, incomplete, stale_ledger, mask_mismatch or not_found."""
    return alerts.verify_alerts(*read_tables(spark, source, *_TABLES))


def alert_amount_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return all transactions on each alert's connection that are close to the alert amount, regardless of date."""
    return alerts.amount_matches(*read_tables(spark, source, *_TABLES))


def alert_day_transactions(
    spark: SparkSession, source: str, *, limit: int = 5
) -> DataFrame:
    """Return the largest transactions on each alert's connection and date, in case the alert amount is wrong."""
    return alerts.top_transactions_on_alert_day(
        *read_tables(spark, source, *_TABLES), limit
    )


def alert_card_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Return the cards on each alert's connection and the transactions that mention the alert's card digits."""
    return alerts.find_card_evidence(*read_tables(spark, source, *_TABLES))
