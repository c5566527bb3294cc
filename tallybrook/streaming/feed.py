"""Streaming jobs over the bank's change feed.

Pages may arrive late, duplicated or out of order, and none may be lost. Expiring state cannot distinguish a new
transaction from an evicted one, so these streams are stateless in Spark. They log applied entries in the store, and
each micro-batch reads that log only from its own lowest page id onward.

`landing` is the directory where page files arrive; if omitted, the stored pages are replayed. Rerunning with
the same `output` resumes from the checkpoint. Set the trigger interval `every` to keep the stream running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallybrook.jobs.ingest import apply_pages
from tallybrook.jobs.review import build_review_entries
from tallybrook.operators.joins import lookup, anti_join_unique
from tallybrook.plans import feed
from tallybrook.plans.descriptors import with_resolved_name
from tallybrook.plans.directory import merchant_id_lookup
from tallybrook.plans.resolution import resolved_name_key
from tallybrook.session import materialize
from tallybrook.sources.pages import deduplicate_pages
from tallybrook.sources.store import Store
from tallybrook.streaming.landing import landed, write_stream_to_store


def _get_batch_updates(
    store: Store, log_table: str, pages_df: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's latest non-superseded change per transaction, and the rows to append to `log_table`."""
    (min_page_id,) = pages_df.agg(F.min("page_id")).first()
    applied_df = store.read(log_table).filter(col("page_id") >= min_page_id)
    entries_df = feed.sync_entries(
        deduplicate_pages(anti_join_unique(pages_df, applied_df, "page_id"), "sync"),
        columns,
    )
    valid_df = materialize(
        feed.filter_valid_entries(
            feed.validate_entries(entries_df, store.read("accounts"))
        )
    )
    latest_df = feed.drop_superseded(
        feed.get_latest_changes(valid_df, columns), applied_df, "transaction_id"
    )
    return latest_df, valid_df.groupBy("page_id", "transaction_id").agg(
        count("*").alias("entry_count")
    )


def stream_sync_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the ledger as pages arrive, running one `sync_ledger` step per micro-batch. Returns the ledger."""
    job_name = "stream_sync_ledger"
    store = Store.for_job(spark, source, output)

    def process_batch(batch_store: Store, pages_df: DataFrame, batch_id: int) -> None:
        apply_pages(batch_store, pages_df, job_name, mark=batch_id)

    return write_stream_to_store(
        store,
        job_name,
        landed(store, "bank_pages", landing),
        process_batch,
        every=every,
    ).read("ledger")


def stream_transaction_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `transaction_states`, which tracks each transaction as pending, posted or removed.

    Only changed transactions are upserted. `state_entries` counts entries per transaction and page, including
    removals, so each page is counted once and a late page can never restore a removed transaction. Returns the
    states with each transaction's total entry count.
    """
    job_name = "stream_transaction_state"
    store = Store.for_job(spark, source, output)

    def process_batch(batch_store: Store, pages_df: DataFrame, batch_id: int) -> None:
        latest_df, log_df = _get_batch_updates(
            batch_store,
            "state_entries",
            pages_df,
            ["account_id", "amount", "date", "pending"],
        )
        states_df = latest_df.selectExpr(
            "* EXCEPT (removed)",
            "CASE WHEN removed THEN 'removed' WHEN pending = 1 THEN 'pending' ELSE 'posted' END AS state",
            "list_name AS last_change",
            "page_id AS last_page_id",
        )
        batch_store.publish(
            job_name,
            upsert={"transaction_states": states_df},
            append={"state_entries": log_df},
            mark=batch_id,
        )

    store = write_stream_to_store(
        store,
        job_name,
        landed(store, "bank_pages", landing),
        process_batch,
        every=every,
    )
    counts_df = (
        store.read("state_entries")
        .groupBy("transaction_id")
        .agg(F.sum("entry_count").alias("change_count"))
    )
    return store.read("transaction_states").join(counts_df, "transaction_id")


def stream_link_new_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `feed_verdicts`, the rule-based merchant match for the latest version of each transaction.

    Removing a transaction retracts its verdict. Unresolved transactions are added to the review queue once.
    """
    job_name = "stream_link_new_transactions"
    store = Store.for_job(spark, source, output)
    columns = ["name", "merchant_name", "amount", "date", "personal_finance_category"]

    def process_batch(batch_store: Store, pages_df: DataFrame, batch_id: int) -> None:
        latest_df, log_df = _get_batch_updates(
            batch_store, "verdict_entries", pages_df, columns
        )
        resolved_df = with_resolved_name(
            latest_df, batch_store.read("rule_entries")
        ).withColumn("merchant_key", resolved_name_key())
        verdicts_df = materialize(
            lookup(
                resolved_df,
                merchant_id_lookup(batch_store.read("merchants"), "merchant_key"),
                "merchant_key",
            )
        )
        review_df = build_review_entries(
            batch_store,
            verdicts_df.filter("merchant_key IS NULL AND NOT removed"),
            "rules_failed",
        )
        appends = {"review_queue": review_df, "verdict_entries": log_df}
        batch_store.publish(
            job_name,
            upsert={"feed_verdicts": verdicts_df},
            append=appends,
            mark=batch_id,
        )

    return write_stream_to_store(
        store,
        job_name,
        landed(store, "bank_pages", landing),
        process_batch,
        every=every,
    ).read("feed_verdicts")
