"""Validate bank feed entries and derive the changes to apply to the ledger."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, nullif, struct, when

from tallybrook.defaults import HISTORY_DAYS
from tallybrook.functions.text import has_text
from tallybrook.operators.joins import lookup
from tallybrook.operators.keyed import last_per_key
from tallybrook.sources.pages import extract_page_entries
from tallybrook.sources.schemas import LEDGER_SCHEMA

ID_COLUMNS = ("transaction_id", "account_id")


def feed_order() -> Column:
    """Return the sort key for applying entries, independent of page arrival order."""
    return struct("page_id", "ordinal")


def sync_entries(pages: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Extract change feed entries with their ids and the given columns. Pages are not deduplicated."""
    return extract_page_entries(
        pages.filter("endpoint = 'sync'"), dict.fromkeys([*ID_COLUMNS, *columns])
    )


def history_entries(pages: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Extract history pull entries with their ids and the given columns. Pages are not deduplicated."""
    return extract_page_entries(
        pages.filter("endpoint = 'history'"), dict.fromkeys([*ID_COLUMNS, *columns])
    )


def in_history_window(end_date: date) -> Column:
    return col("date").between(end_date - timedelta(days=HISTORY_DAYS), end_date)


def validate_entries(
    entries: DataFrame, accounts: DataFrame, history_end: date | None = None
) -> DataFrame:
    """Add the account's `mask`, and set `problem` on invalid pages and entries.

    A valid entry has an id and, unless it is a removal, an account belonging to the page's connection. If
    `history_end` is given, it must also be dated within the history window ending on that date.
    """
    known_accounts = accounts.select(
        "account_id", "item_id", "mask", lit(True).alias("_owned")
    )
    problem = (
        when(isnull("ordinal"), nullif("status", lit("good")))
        .when(~has_text("transaction_id"), "missing_id")
        .when(expr("_owned IS NULL AND list_name != 'removed'"), "unknown_account")
    )
    if history_end:
        problem = problem.when(in_history_window(history_end), None).otherwise(
            "outside_window"
        )
    return (
        lookup(entries, known_accounts, ["account_id", "item_id"])
        .withColumn("problem", problem)
        .drop("_owned")
    )


def filter_valid_entries(validated_entries: DataFrame) -> DataFrame:
    return validated_entries.filter("ordinal IS NOT NULL AND problem IS NULL")


def get_latest_changes(
    entries: DataFrame, columns: Iterable[str] = LEDGER_SCHEMA, *aggregations: Column
) -> DataFrame:
    """Return the latest entry per transaction, with the ledger `columns`, page_id, list_name and a `removed` flag."""
    selected_columns = dict.fromkeys(
        ["transaction_id", *columns, "page_id", "ordinal", "list_name"]
    )
    latest = last_per_key(
        entries.select(*selected_columns), "transaction_id", feed_order(), *aggregations
    )
    return latest.withColumn("removed", col("list_name") == "removed")


def drop_superseded(df: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Drop late-arriving rows whose key has the same or a later page in `applied`. Expects one row per key."""
    last_applied = applied.groupBy(key).agg(F.max("page_id").alias("_applied"))
    return (
        df.join(last_applied, key, "left")
        .filter("_applied IS NULL OR _applied < page_id")
        .drop("_applied")
    )


def with_latest_balances(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Update each account with the balances and `source_page_id` of its latest snapshot."""
    latest = last_per_key(snapshots, "account_id", struct("page_id", "position"))
    balance_columns = ("current_balance", "available_balance")
    new_balances = latest.selectExpr(
        "account_id",
        "page_id AS source_page_id",
        f"struct({', '.join(balance_columns)}) AS _new",
    )
    updates = {
        name: expr(f"if(_new IS NULL, {name}, _new.{name})") for name in balance_columns
    }
    return (
        accounts.join(new_balances, "account_id", "left")
        .withColumns(updates)
        .drop("_new")
    )
