"""Maintain the version history of every transaction and query the ledger at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybrook.jobs.figures import counts_by
from tallybrook.operators.joins import semi_join, anti_join_unique
from tallybrook.plans import feed, versions
from tallybrook.session import materialize, stage
from tallybrook.sources.pages import (
    deduplicate_pages,
    extract_page_entries,
    quarantine_invalid_entries,
)
from tallybrook.sources.quarantine import get_new_quarantine_rows
from tallybrook.sources.schemas import TIME
from tallybrook.sources.store import Store

_JOB_NAME = "keep_ledger_versions"


def keep_ledger_versions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update and return `ledger_versions`: every version of each transaction, with its change and validity period.

    The first run snapshots the stored ledger as version 1, so run it before the feed is applied to the ledger. Each
    run processes only new sync pages and writes only the affected transactions. All valid entries are retained in
    `versioned_entries`, because a late-arriving page can turn a no-op entry into a version.
    """
    store = Store.for_job(spark, source, output)
    is_first_run = store.mark(_JOB_NAME) < 0
    history = (
        versions.build_initial_versions(store.read("ledger"))
        if is_first_run
        else store.read("ledger_versions")
    )
    pages, processed_pages, entry_log, accounts = store.read_all(
        "bank_pages", "versioned_pages", "versioned_entries", "accounts"
    )
    new_pages = deduplicate_pages(
        anti_join_unique(pages, processed_pages, "page_id"), "sync"
    )
    validated = materialize(
        feed.validate_entries(
            extract_page_entries(new_pages, keep_pages_without_entries=True), accounts
        )
    )
    entries = feed.filter_valid_entries(validated).select(*entry_log.columns)
    affected_ids = stage(entries.select("transaction_id").distinct())
    initial_versions, prior_entries = (
        semi_join(df, affected_ids, "transaction_id")
        for df in (history.filter("change = 'stored'"), entry_log)
    )
    updates = versions.build_version_history(
        initial_versions, prior_entries.unionByName(entries)
    )
    store.publish(
        _JOB_NAME,
        replace=(
            {
                "ledger_versions": anti_join_unique(
                    history, affected_ids, "transaction_id"
                ).union(updates)
            }
            if is_first_run
            else None
        ),
        upsert=None if is_first_run else {"ledger_versions": updates},
        append={
            "versioned_entries": entries,
            "versioned_pages": validated.filter("coalesce(ordinal, 0) = 0"),
            "quarantine": get_new_quarantine_rows(
                store, quarantine_invalid_entries(validated)
            ),
        },
        report=[counts_by(entries, "list_name")],
    )
    return store.read("ledger_versions")


def ledger_as_of(spark: SparkSession, source: str, *, time: str) -> DataFrame:
    """Return the ledger as of `time` (UTC, e.g. '2026-10-05 12:00'), using the stored version history."""
    store = Store(spark, source)
    if not store.file_sets("ledger_versions"):
        raise FileNotFoundError(f"{source} has no versions; run {_JOB_NAME} first")
    return versions.as_of(store.read("ledger_versions"), lit(time).cast(TIME))
