"""Transaction version history (SCD Type 2), with one version per state change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct

from tallybrook.operators.keyed import last_per_key
from tallybrook.operators.ordered import with_row_number_and_lead, with_lag
from tallybrook.session import materialize
from tallybrook.sources.schemas import (
    LEDGER_SCHEMA,
    LEDGER_VERSIONS_SCHEMA,
    conform_to_schema,
)

# Page ids per bucket. Bucketing limits skew when a transaction appears in a very large number of pages.
PAGES_PER_STRETCH = 4096

_MIN_PAGE_ID = -(2**63)


def build_initial_versions(ledger: DataFrame) -> DataFrame:
    """Return each stored ledger row as version 1 of its transaction, marked as current."""
    version_exprs = (
        "1 AS version",
        "'stored' AS change",
        "array() AS changed_columns",
        "true AS is_current",
    )
    return conform_to_schema(
        ledger.selectExpr("*", *version_exprs), LEDGER_VERSIONS_SCHEMA
    )


def build_version_history(stored_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the full version history from stored ledger rows and the valid feed `entries` for the same transactions."""
    row_struct = f"struct({', '.join(LEDGER_SCHEMA)})"
    combined = stored_rows.select(*LEDGER_SCHEMA).unionByName(
        entries, allowMissingColumns=True
    )
    states = combined.selectExpr(
        *("transaction_id", "page_id", "fetched_at AS valid_from"),
        f"coalesce(page_id, {_MIN_PAGE_ID}L) AS page",
        "coalesce(ordinal, 0) AS place",
        f"if(list_name <=> 'removed', NULL, {row_struct}) AS state",
    )
    window_args = {
        "keys": ["transaction_id"],
        "order": ["page", "place"],
        "stretch": expr(f"page div {PAGES_PER_STRETCH}"),
    }
    lagged = with_lag(materialize(states), struct("state"), "before", **window_args)
    changes = materialize(
        lagged.withColumn("before", col("before.state")).filter("NOT state <=> before")
    )
    change_type = """CASE WHEN page_id IS NULL THEN 'stored' WHEN state IS NULL THEN 'removed'
        WHEN before IS NULL THEN 'inserted' ELSE 'updated' END"""
    diff_exprs = ", ".join(
        f"if(state.{name} <=> before.{name}, NULL, '{name}')" for name in LEDGER_SCHEMA
    )
    versions = with_row_number_and_lead(
        changes, col("valid_from"), **window_args
    ).selectExpr(
        *(
            "transaction_id",
            "number AS version",
            "page_id",
            "valid_from",
            "next AS valid_to",
        ),
        f"{change_type} AS change",
        f"if(change = 'updated', array_compact(array({diff_exprs})), array()) AS changed_columns",
        "next IS NULL AND state IS NOT NULL AS is_current",
        *(f"state.{name}" for name in LEDGER_SCHEMA if name != "transaction_id"),
    )
    return conform_to_schema(versions, LEDGER_VERSIONS_SCHEMA)


def as_of(versions: DataFrame, time: Column) -> DataFrame:
    """Return the ledger snapshot at `time`: each transaction's highest version fetched by then, unless it is a removal."""
    fetched_versions = versions.filter(
        isnull("valid_from") | (col("valid_from") <= time)
    )
    active_versions = fetched_versions.filter(
        isnull("valid_to") | (col("valid_to") > time)
    )
    return (
        last_per_key(active_versions, "transaction_id", "version")
        .filter("change != 'removed'")
        .select(*LEDGER_SCHEMA)
    )
