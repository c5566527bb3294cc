"""Reports on bank feed health and on reconciling the ledger with the feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from tallybrook.defaults import AS_OF, FEED_LAG_DAYS
from tallybrook.operators.joins import apply_changes, semi_join, with_exists_flag
from tallybrook.operators.keyed import first_per_key
from tallybrook.operators.ordered import with_lag
from tallybrook.plans import feed
from tallybrook.plans.ledger import (
    summarize_activity,
    activity_per_institution,
    with_connection,
)
from tallybrook.plans.repairs import is_masked
from tallybrook.session import materialize
from tallybrook.sources.pages import (
    SYNC_LISTS,
    deduplicate_pages,
    extract_page_entries,
    parse_pages,
)
from tallybrook.sources.store import read_tables

# Bucket each connection's pages by page id so that a high-volume connection is spread across many tasks.
PAGE_IDS_PER_BUCKET = 1 << 14

COMPARED_COLUMNS = ("amount", "date", "name", "pending")


def audit_bank_pages(spark: SparkSession, source: str) -> DataFrame:
    """Return each landed page's status, entry counts and cursor continuity with the previous page.

    A `gap` in the cursor chain indicates a missing page.
    """
    (raw_pages,) = read_tables(spark, source, "bank_pages")
    deduplicated = first_per_key(
        raw_pages, "page_id", "fetched_at", count("*").alias("deliveries")
    )
    pages = parse_pages(deduplicated, ["transaction_id"]).selectExpr(
        *(
            "page_id",
            "item_id",
            "endpoint",
            "deliveries",
            "status",
            "request_cursor",
            "next_cursor",
        ),
        "coalesce(array_size(records), 0L) AS entry_count",
        "coalesce(array_size(filter(records.transaction_id, id -> coalesce(id, '') = '')), 0L) AS missing_id_count",
        "endpoint = 'sync' AND status = 'good' AS in_chain",
    )
    lagged = with_lag(
        materialize(pages),
        when(col("in_chain"), struct("next_cursor")),
        "previous",
        keys=["item_id"],
        order=["page_id"],
        stretch=expr(f"page_id div {PAGE_IDS_PER_BUCKET}"),
    )
    cursor_state = """CASE WHEN NOT in_chain THEN NULL WHEN previous IS NULL THEN 'first'
        WHEN request_cursor IS NULL THEN 'reset' WHEN request_cursor = previous.next_cursor THEN 'continues'
        ELSE 'gap' END"""
    return lagged.selectExpr(
        *(
            "page_id",
            "item_id",
            "endpoint",
            "deliveries",
            "status",
            "entry_count",
            "missing_id_count",
        ),
        f"{cursor_state} AS cursor_state",
    )


def sync_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the change feed per connection: added, modified and removed counts, and the latest cursor."""
    pages, accounts = read_tables(spark, source, "bank_pages", "accounts")
    entries = extract_page_entries(
        deduplicate_pages(pages, "sync"),
        feed.ID_COLUMNS,
        keep_pages_without_entries=True,
    )
    agg_exprs = [
        "count_if(status = 'good' AND coalesce(ordinal, 0) = 0) AS good_pages",
        "count_if(status != 'good') AS bad_pages",
        *(
            f"count_if(problem IS NULL AND list_name = '{name}') AS {name}"
            for name in SYNC_LISTS
        ),
        "count_if(problem IS NOT NULL AND ordinal IS NOT NULL) AS rejected",
        "max_by(next_cursor, if(status = 'good', page_id, NULL)) AS last_cursor",
    ]
    return (
        feed.validate_entries(entries, accounts)
        .groupBy("item_id")
        .agg(*map(expr, agg_exprs))
    )


def stalled_feeds(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    lag_days: int = FEED_LAG_DAYS,
) -> DataFrame:
    """Flag connections with stale data or no recent feed activity, after applying all landed pages."""
    ledger, pages, accounts = read_tables(
        spark, source, "ledger", "bank_pages", "accounts"
    )
    columns = ["transaction_id", "account_id", "date"]
    validated = materialize(
        feed.validate_entries(feed.sync_entries(pages, columns), accounts)
    )
    changes = feed.get_latest_changes(feed.filter_valid_entries(validated), columns)
    synced = apply_changes(ledger.select(columns), changes, "transaction_id")
    return (
        accounts.join(summarize_activity(synced, "account_id"), "account_id", "left")
        .groupBy("item_id")
        .agg(
            F.min("institution_name").alias("institution_name"),
            expr("coalesce(sum(transaction_count), 0) AS transaction_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            datediff(lit(as_of), F.max("last_date")).alias("lag_days"),
        )
        .withColumn("is_stale", coalesce(col("lag_days") > lag_days, lit(True)))
        .join(
            validated.groupBy("item_id").agg(
                F.max("fetched_at").alias("last_change_at")
            ),
            "item_id",
            "left",
        )
        .withColumn(
            "is_silent",
            coalesce(
                to_date("last_change_at") < as_of - timedelta(lag_days), lit(True)
            ),
        )
    )


def ledger_history_diff(
    spark: SparkSession, source: str, *, end_date: date = AS_OF
) -> DataFrame:
    """Reconcile the ledger with the bank's history, returning transactions that differ or are missing on either side."""
    ledger, pages, accounts = read_tables(
        spark, source, "ledger", "bank_pages", "accounts"
    )
    history = feed.history_entries(pages, COMPARED_COLUMNS)
    valid_entries = materialize(
        feed.filter_valid_entries(
            feed.validate_entries(history, accounts, history_end=end_date)
        )
    )
    compared_values = struct(*COMPARED_COLUMNS)
    bank_rows = feed.get_latest_changes(valid_entries, COMPARED_COLUMNS).select(
        "transaction_id", compared_values.alias("bank")
    )
    flagged = with_exists_flag(
        ledger,
        semi_join(accounts, valid_entries, "item_id"),
        "account_id",
        "was_pulled",
    )
    is_expected = col("was_pulled") & feed.in_history_window(end_date)
    ledger_rows = flagged.select(
        "transaction_id", compared_values.alias("stored"), is_expected.alias("expected")
    )
    diff_exprs = ", ".join(
        f"if(stored.{name} <=> bank.{name}, NULL, '{name}')"
        for name in COMPARED_COLUMNS
    )
    finding = """CASE WHEN stored IS NULL THEN 'missing_in_ledger'
        WHEN bank IS NULL THEN if(expected, 'missing_at_bank', NULL) WHEN stored != bank THEN 'differs' END"""
    return (
        ledger_rows.join(bank_rows, "transaction_id", "full")
        .withColumn("finding", expr(finding))
        .filter("finding IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "finding",
            f"if(finding = 'differs', array_compact(array({diff_exprs})), array()) AS changed_columns",
            "stored.amount AS ledger_amount",
            "bank.amount AS bank_amount",
        )
    )


def transactions_by_institution(spark: SparkSession, source: str) -> DataFrame:
    """Return transaction counts, connection counts and data freshness per institution."""
    return activity_per_institution(*read_tables(spark, source, "ledger", "accounts"))


def repull_requests(
    spark: SparkSession, source: str, *, end_date: date = AS_OF
) -> DataFrame:
    """Return the date range to re-pull per connection to recover masked names, limited to the bank's history window."""
    ledger, accounts = read_tables(spark, source, "ledger", "accounts")
    masked = with_connection(
        ledger.filter(is_masked() & feed.in_history_window(end_date)), accounts
    )
    return summarize_activity(masked, "item_id").toDF(
        "item_id", "masked_count", "start_date", "end_date"
    )
