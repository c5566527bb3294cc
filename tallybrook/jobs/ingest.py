"""Jobs that ingest bank API pages into the ledger and account tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallybrook.defaults import AS_OF
from tallybrook.jobs.figures import counts_by, to_metric_rows, totals
from tallybrook.operators.joins import anti_join, upsert_rows, anti_join_unique
from tallybrook.operators.keyed import last_per_key
from tallybrook.plans import feed
from tallybrook.plans.ledger import activity_per_institution
from tallybrook.session import materialize, stage
from tallybrook.sources.pages import (
    bad_pages,
    extract_balance_entries,
    deduplicate_pages,
    extract_page_entries,
    quarantine_invalid_entries,
)
from tallybrook.sources.quarantine import (
    get_new_quarantine_rows,
    get_new_quarantine_rows_in_batch,
)
from tallybrook.sources.schemas import LEDGER_SCHEMA, SYNC_PROGRESS_SCHEMA, TABLES
from tallybrook.sources.store import Store


def _filter_from_min_page(pages: DataFrame, df: DataFrame) -> DataFrame:
    """Filter `df` to rows at or above the minimum page_id in `pages`. Predicate pushdown skips older files."""
    return df.filter(col("page_id") >= pages.agg(F.min("page_id")).scalar())


def _filter_snapshotted_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter("source_page_id IS NOT NULL")


def apply_pages(
    store: Store,
    pages: DataFrame,
    job: str,
    *,
    balances: bool = False,
    rewrite: bool = False,
    mark: int | None = None,
) -> None:
    """Apply unprocessed sync pages to the store in a single commit.

    Pages may be out of order or duplicated: an entry is only upserted into the ledger if the change log has no
    entry from a later page for the same transaction. If `balances` is true, balance snapshots are applied too;
    `pages` must then include every snapshot newer than its earliest one.
    """
    accounts, synced_pages, change_log, sync_progress = store.read_all(
        "accounts", "synced_pages", "change_log", "sync_progress"
    )
    endpoints = ["sync", "balance"] if balances else ["sync"]
    new_pages = deduplicate_pages(
        anti_join_unique(pages, _filter_from_min_page(pages, synced_pages), "page_id"),
        *endpoints,
    )
    validated_df = materialize(
        feed.validate_entries(
            extract_page_entries(new_pages, keep_pages_without_entries=True), accounts
        )
    )
    changes = feed.filter_valid_entries(validated_df)
    processed_pages = validated_df.filter("coalesce(ordinal, 0) = 0")
    cursors = processed_pages.filter("endpoint = 'sync' AND status = 'good'").select(
        *SYNC_PROGRESS_SCHEMA
    )
    upserts = {
        "ledger": feed.drop_superseded(
            feed.get_latest_changes(changes),
            _filter_from_min_page(validated_df, change_log),
            "transaction_id",
        ),
        "sync_progress": feed.drop_superseded(
            last_per_key(cursors, "item_id", "page_id"), sync_progress, "item_id"
        ),
    }
    if balances:
        upserts["account_balances"] = _filter_snapshotted_accounts(
            feed.with_latest_balances(accounts, extract_balance_entries(pages))
        )
    store.publish(
        job,
        append={
            "change_log": changes,
            "synced_pages": processed_pages,
            "quarantine": get_new_quarantine_rows_in_batch(
                store, quarantine_invalid_entries(validated_df)
            ),
        },
        upsert=upserts,
        rewrite=["ledger"] if rewrite else [],
        report=[
            counts_by(
                validated_df,
                "entries",
                coalesce("problem", "list_name", lit("page_without_entries")),
            )
        ],
        mark=mark,
    )


def run_sync(store: Store, rewrite: bool = False) -> None:
    pages, synced_pages = store.read_all("bank_pages", "synced_pages")
    if store.file_sets("synced_pages"):
        pages = _filter_from_min_page(
            anti_join(
                pages.filter("endpoint IN ('sync', 'balance')"), synced_pages, "page_id"
            ),
            pages,
        )
    apply_pages(store, pages, "sync_ledger", balances=True, rewrite=rewrite)


def sync_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rewrite: bool = False,
) -> DataFrame:
    """Apply the change feed to the ledger and refresh the balances. Returns the current ledger.

    Valid entries are also written to the append-only `change_log`. Bad pages and invalid entries go to
    `quarantine`, and each connection's cursor is saved in `sync_progress`. Only changed transactions are written,
    unless `rewrite` is true, which rewrites the full ledger as a single directory of plain Parquet files.
    """
    store = Store.for_job(spark, source, output)
    run_sync(store, rewrite)
    return store.read("ledger")


def refresh_balances(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update each account's balances from the latest snapshot that includes it. Returns one row per account."""
    store = Store.for_job(spark, source, output)
    accounts = materialize(
        feed.with_latest_balances(
            store.read("accounts"), extract_balance_entries(store.read("bank_pages"))
        )
    )
    report = totals(accounts, accounts="count(*)", refreshed="count(source_page_id)")
    store.publish(
        "refresh_balances",
        upsert={"account_balances": _filter_snapshotted_accounts(accounts)},
        report=[report],
    )
    return accounts.select(
        "account_id",
        "item_id",
        "current_balance",
        "available_balance",
        "source_page_id",
    )


def run_history_load(store: Store, end_date: date, rewrite: bool = False) -> DataFrame:
    ledger, accounts, pages = store.read_all("ledger", "accounts", "bank_pages")
    entries = extract_page_entries(
        deduplicate_pages(pages, "history"),
        LEDGER_SCHEMA,
        keep_pages_without_entries=True,
    )
    validated_df = materialize(
        feed.validate_entries(entries, accounts, history_end=end_date)
    )
    history = feed.get_latest_changes(feed.filter_valid_entries(validated_df)).select(
        *LEDGER_SCHEMA
    )
    existing_ids = ledger.selectExpr("transaction_id", "'replaced' AS outcome")
    updates = stage(
        history.join(existing_ids, "transaction_id", "left").fillna(
            {"outcome": "inserted"}
        )
    )
    merged_df = upsert_rows(
        ledger.withColumn("outcome", lit("kept")), updates, "transaction_id"
    )
    institution_activity = activity_per_institution(merged_df, accounts)
    store.publish(
        "load_history",
        upsert={"ledger": updates},
        rewrite=["ledger"] if rewrite else [],
        append={
            "quarantine": get_new_quarantine_rows(
                store, quarantine_invalid_entries(validated_df)
            )
        },
        report=[
            counts_by(updates, "outcome"),
            to_metric_rows(
                institution_activity,
                "institution",
                "institution_name",
                "transaction_count",
            ),
        ],
    )
    return merged_df


def load_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    end_date: date = AS_OF,
    rewrite: bool = False,
) -> DataFrame:
    """Upsert the 24 months of transaction history up to `end_date`, without deleting any rows.

    Returns the resulting ledger with each row's `outcome`: inserted, replaced or kept. If `rewrite` is true, the full
    ledger is rewritten as a single directory of plain Parquet files instead of writing only the upserted rows.
    """
    return run_history_load(Store.for_job(spark, source, output), end_date, rewrite)


def flatten_bank_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the sync and history pages into one typed row per entry, with all of the bank's fields.

    Pages are deduplicated, and bad pages are quarantined with the failure reason.
    """
    store = Store.for_job(spark, source, output)
    pages = deduplicate_pages(store.read("bank_pages"), "sync", "history")
    entries = materialize(extract_page_entries(pages, keep_pages_without_entries=True))
    store.publish(
        "flatten_bank_records",
        append={"quarantine": get_new_quarantine_rows(store, bad_pages(entries))},
    )
    return entries.filter("ordinal IS NOT NULL").select(*TABLES["change_log"].columns)
