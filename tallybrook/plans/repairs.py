"""Backfill missing transactions, masked names and missing locations in the ledger from later history pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from tallybrook.functions.text import has_text, name_key, empty_to_null, raw_name, trim
from tallybrook.operators.keyed import first_per_key, newest_first
from tallybrook.plans.directory import find_or_create_merchants, proposed_merchant
from tallybrook.plans.feed import feed_order, history_entries
from tallybrook.session import materialize
from tallybrook.sources.schemas import LEDGER_SCHEMA, LOCATION_SCHEMA

# Placeholders that the bank sends for fully redacted names.
FULL_MASKS = ("*" * 14, "*" * 15)
PROVENANCE_COLUMNS = ("bank_merchant_id", *LOCATION_SCHEMA)


def find_missing_transactions(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Return history transactions missing from the ledger, with a `label` and `merchant_key` for merchant linking.

    A leading asterisk means the start of the name is masked, so the bank's cleaned name is used instead.
    """
    entries = history.filter(has_text("transaction_id")).select(
        *LEDGER_SCHEMA, "page_id", "position"
    )
    first_pull = first_per_key(
        entries, "transaction_id", expr("struct(page_id, -position)")
    )
    name_is_masked = ~has_text("name") | col("name").startswith("*")
    label = when(
        has_text("merchant_name") & name_is_masked, col("merchant_name")
    ).otherwise(col("name"))
    return (
        first_pull.join(ledger.select("transaction_id"), "transaction_id", "left_anti")
        .select(*LEDGER_SCHEMA, label.alias("label"))
        .withColumn("merchant_key", empty_to_null(name_key("label")))
    )


def with_merchants(
    missing_transactions: DataFrame,
    merchants: DataFrame,
    links: DataFrame,
    category: Column,
) -> DataFrame:
    """Link each missing transaction to an existing or new merchant by an exact match on its label."""
    proposed = missing_transactions.select(
        "*",
        raw_name().alias("raw_name"),
        lit("exact").alias("method"),
        lit(1.0).alias("confidence"),
        proposed_merchant(trim("label"), category, lit("backfill"), lit(1.0)),
    )
    return find_or_create_merchants(
        materialize(proposed), merchants, links, newest_first()
    )


def is_masked() -> Column:
    return expr("contains(name, '*') AND merchant_name IS NULL")


def unmask_names(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """Return masked ledger rows with the latest usable names from history, plus `old_name`, `status` and `needs_repull`."""
    history = history_entries(pages, ["name", "merchant_name"])
    has_usable_name = has_text("name") & ~col("name").isin(*FULL_MASKS)
    latest_names = history.groupBy("transaction_id").agg(
        max_by(
            struct("name", "merchant_name"), when(has_usable_name, feed_order())
        ).alias("better"),
        lit(True).alias("pulled"),
    )
    status = "CASE WHEN better IS NOT NULL THEN 'updated' WHEN pulled THEN 'still_redacted' ELSE 'not_pulled' END"
    column_updates = {
        "old_name": col("name"),
        "name": coalesce("better.name", "name"),
        "merchant_name": col("better.merchant_name"),
        "status": expr(status),
    }
    updated = (
        ledger.filter(is_masked())
        .join(latest_names, "transaction_id", "left")
        .withColumns(column_updates)
    )
    return updated.withColumn("needs_repull", is_masked()).drop("better", "pulled")


def backfill_ledger_locations(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Apply the latest pull that has a location and return only the changed rows. Nulls never overwrite values."""
    located = history.dropna("all", subset=list(LOCATION_SCHEMA))
    latest_pulls = located.groupBy("transaction_id").agg(
        max_by(struct(*PROVENANCE_COLUMNS), feed_order()).alias("pull")
    )
    fill_exprs = {name: f"coalesce(pull.{name}, {name})" for name in PROVENANCE_COLUMNS}
    return (
        ledger.join(latest_pulls, "transaction_id")
        .filter(
            " OR ".join(
                f"{value} IS DISTINCT FROM {name}" for name, value in fill_exprs.items()
            )
        )
        .selectExpr(
            *(f"{fill_exprs.get(name, name)} AS {name}" for name in ledger.columns)
        )
    )
