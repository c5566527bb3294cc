"""Multi-job pipelines. Each stage is one commit, and a restart resumes after the last committed stage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallybrook.defaults import AS_OF
from tallybrook.functions.money import total
from tallybrook.jobs import enrich, ingest, resolve
from tallybrook.jobs.runs import has_run, logged_run
from tallybrook.plans import cascade
from tallybrook.plans.directory import summarize_used_link_ids
from tallybrook.plans.ledger import linked_transactions, spending_per_merchant
from tallybrook.sources.store import Store

# The initial load ignores any existing source data in these tables.
_INITIALLY_EMPTY_TABLES = (
    "ledger",
    "merchants",
    "transaction_merchants",
    "enrichment_runs",
    "review_queue",
)


def bootstrap_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    end_date: date = AS_OF,
) -> DataFrame:
    """Build a new store from scratch: load the history, seed merchants, then resolve the rest by rules.

    Every loaded transaction gets one link or one review entry. Returns the merchants with their link counts and
    total spending. Raises `ValueError` if `output` already contains a ledger or merchants from another job.
    """
    store = Store.for_job(spark, source, output)
    if store.mark("bootstrap_store") < 0:
        if store.holds("ledger") or store.holds("merchants"):
            raise ValueError(f"{store.folder.uri} already holds a ledger or merchants")
        store.publish("bootstrap_store", clear=_INITIALLY_EMPTY_TABLES)
    stages = {
        "load_history": lambda: ingest.run_history_load(store, end_date),
        "seed_merchants": lambda: resolve.run_seeding(store),
        "resolve_by_rules": lambda: resolve.run_rules(store),
    }
    for stage_name, run_stage in stages.items():
        if not has_run(store, stage_name, since="bootstrap_store"):
            run_stage()
    merchant_stats = (
        linked_transactions(store.read("transaction_merchants"), store.read("ledger"))
        .groupBy(col("merchant_id").alias("id"))
        .agg(
            count("*").alias("link_count"),
            total(expr("if(amount > 0, amount, 0)")).alias("total_spent"),
        )
    )
    merchants = store.read("merchants").join(merchant_stats, "id")
    return merchants.select(
        "normalized_name",
        "name",
        "category",
        "source",
        "confidence",
        "link_count",
        "total_spent",
    )


def sync_enrich_serve(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the daily pipeline: sync the ledger, match new transactions, apply LLM responses, and publish spending.

    Returns the `merchant_spending` table. The whole pipeline is recorded as one row in the run log.
    """
    pipeline_name = "sync_enrich_serve"
    match_job = "enrich_transactions_snapshot"
    store = Store.for_job(spark, source, output)

    def get_used_link_ids() -> DataFrame:
        return summarize_used_link_ids(
            store.read("transaction_merchants", with_stale=True)
        )

    def match_transactions() -> None:
        used_link_ids = get_used_link_ids()
        resolved_df = enrich.resolve_unlinked(
            store, cascade.match_snapshot, used_link_ids
        )
        enrich.publish_matches(store, match_job, resolved_df, taken=used_link_ids)

    def apply_llm_responses() -> None:
        resolve.run_answers(
            store, only=store.read("llm_prompts"), taken=get_used_link_ids()
        )

    if not has_run(store, f"{pipeline_name}.begin", since=pipeline_name):
        store.publish(f"{pipeline_name}.begin")
    with logged_run(store) as run:
        stages = {
            "sync_ledger": lambda: ingest.run_sync(store),
            match_job: match_transactions,
            "apply_llm_answers": apply_llm_responses,
        }
        for stage_name, run_stage in stages.items():
            if not has_run(store, stage_name, since=f"{pipeline_name}.begin"):
                run_stage()
        spending = spending_per_merchant(
            store.read("transaction_merchants"), store.read("ledger")
        )
        merchant_names = store.read("merchants").selectExpr(
            "id AS merchant_id", "normalized_name"
        )
        counts = (
            store.report(match_job)
            .groupBy()
            .pivot("metric", list(enrich.RUN_COUNTS))
            .sum("value")
        )
        store.publish(
            pipeline_name,
            replace={"merchant_spending": spending.join(merchant_names, "merchant_id")},
            upsert={"enrichment_runs": run.completed(counts)},
        )
    return store.read("merchant_spending")
