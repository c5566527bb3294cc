"""Job that keeps merchant links in sync when the bank renames, unmasks or removes transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallybrook.jobs import enrich
from tallybrook.jobs.figures import counts_by
from tallybrook.jobs.ingest import run_sync
from tallybrook.jobs.repair import run_repull
from tallybrook.jobs.runs import logged_run
from tallybrook.operators.bloom import might_contain_key
from tallybrook.operators.joins import semi_join, anti_join, lookup, with_exists_flag
from tallybrook.plans import cascade
from tallybrook.plans.directory import LINK_KEY, build_new_merchants
from tallybrook.plans.feed import sync_entries
from tallybrook.plans.ledger import links_for_merchants
from tallybrook.plans.links import reassign_links
from tallybrook.plans.repairs import is_masked
from tallybrook.session import materialize, stage
from tallybrook.sources.store import Store

_JOB_NAME = "relink_changed_transactions"


def _snapshot_names(store: Store) -> None:
    """Snapshot the names that the sync and re-pull may change, preserving any saved by an interrupted run."""
    ledger, pages, synced_pages = store.read_all("ledger", "bank_pages", "synced_pages")
    incoming_ids = stage(
        sync_entries(anti_join(pages, synced_pages, "page_id"), []).select(
            "transaction_id"
        )
    )
    candidates = ledger.filter(
        might_contain_key(incoming_ids, "transaction_id") | is_masked()
    )
    snapshot = with_exists_flag(
        candidates, incoming_ids, "transaction_id", "is_named"
    ).filter(col("is_named") | is_masked())
    store.publish(
        f"{_JOB_NAME}.watch",
        append={"watched_names": store.unseen("watched_names", snapshot)},
    )


def _rematch_changed_transactions(store: Store) -> DataFrame:
    """Return watched transactions that were removed or renamed, with the cascade match and merchant if renamed."""
    snapshot = store.read("watched_names").selectExpr(
        "transaction_id", "struct(name, merchant_name) AS before"
    )
    current = store.read("ledger").select(
        *cascade.PASSTHROUGH_COLUMNS,
        "name",
        "merchant_name",
        lit(True).alias("is_present"),
    )
    current = current.filter(might_contain_key(snapshot, "transaction_id"))
    change_predicate = (
        "is_present IS NULL OR NOT before <=> struct(name, merchant_name)"
    )
    changed = stage(
        snapshot.join(current, "transaction_id", "left").filter(change_predicate)
    )
    lookup_tables = store.read_all("merchants", "search_answers", "rule_entries")
    matched = enrich.with_merchants(
        store, cascade.match_snapshot(changed.filter("is_present"), *lookup_tables)
    )
    return changed.select("transaction_id").join(matched, "transaction_id", "left")


def _with_outcomes(
    changed: DataFrame, links: DataFrame, merchants: DataFrame
) -> DataFrame:
    affected_links = stage(semi_join(links, changed, "transaction_id"))
    active_links = affected_links.filter("stale_reason IS NULL")
    primary_links = links_for_merchants(
        active_links.filter("is_primary = 1"), merchants.select("id", "normalized_name")
    )
    old_merchant_key = expr(
        "max_by(normalized_name, struct(confidence, -merchant_id)) AS old_merchant_key"
    )
    links_with_target = lookup(
        active_links,
        changed.selectExpr("transaction_id", "merchant_id AS target_id"),
        "transaction_id",
    )
    replaceable_counts = (
        links_with_target.filter("NOT merchant_id <=> target_id")
        .groupBy("transaction_id")
        .count()
    )
    outcome_sql = """CASE WHEN status IS NULL THEN 'removed'
        WHEN merchant_key IS NULL OR is_rejected THEN 'unresolved'
        WHEN merchant_key = old_merchant_key THEN 'confirmed' ELSE 'relinked' END"""
    return (
        with_exists_flag(
            changed,
            affected_links.filter("stale_reason = 'rejected'"),
            LINK_KEY,
            "is_rejected",
        )
        .join(
            primary_links.groupBy("transaction_id").agg(old_merchant_key),
            "transaction_id",
            "left",
        )
        .join(replaceable_counts, "transaction_id", "left")
        .withColumn("outcome", expr(outcome_sql))
        .withColumn("moves", col("outcome").isin("removed", "relinked"))
        .withColumn("stale_count", expr("if(moves, coalesce(count, 0), 0)"))
    )


def relink_changed_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Apply the change feed and the re-pulled names, then rematch every renamed transaction.

    If the new name matches a different merchant, that merchant becomes the transaction's only active link. Removed
    transactions keep no active links. In both cases the old links are marked stale. Links are unchanged if the new
    name matches the same merchant, no merchant or a manually rejected one. Old names are checkpointed in
    `watched_names` until the links are written, so an interrupted run can resume. Returns each removed or renamed
    transaction with its `outcome`.
    """
    store = Store.for_job(spark, source, output)
    if dry_run:
        store = Store.for_job(
            spark, store.folder.uri if store.folder.exists("_commits") else source, None
        )
    with logged_run(store) as run:
        _snapshot_names(store)
        run_sync(store)
        run_repull(store)
        links = store.read("transaction_merchants", with_stale=True)
        outcomes = materialize(
            _with_outcomes(
                _rematch_changed_transactions(store), links, store.read("merchants")
            )
        )
        link_updates = reassign_links(
            outcomes.filter("moves").withColumnRenamed("status", "method"),
            links,
            store.now,
        )
        counts = outcomes.selectExpr(
            *(f"{sql} AS {name}" for name, sql in enrich.RUN_COUNTS.items())
        )
        store.publish(
            _JOB_NAME,
            append={"merchants": build_new_merchants(outcomes, store.now)},
            upsert={
                "transaction_merchants": link_updates,
                "enrichment_runs": run.completed(counts),
            },
            clear=["watched_names"],
            report=[counts_by(outcomes, "outcome")],
        )
    match_columns = ("raw_name", "status", "merchant_key", "confidence")
    return outcomes.select(
        "transaction_id", "old_merchant_key", *match_columns, "outcome", "stale_count"
    )
