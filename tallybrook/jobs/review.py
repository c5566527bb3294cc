"""Job that queues transactions for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybrook.jobs.figures import counts_by
from tallybrook.operators.joins import anti_join_unique
from tallybrook.plans.language_model import parse_replies
from tallybrook.plans.resolution import find_review_candidates
from tallybrook.session import materialize
from tallybrook.sources import journal
from tallybrook.sources.schemas import REVIEW_QUEUE_SCHEMA
from tallybrook.sources.store import Store


def build_review_entries(
    store: Store, df: DataFrame, reason: str | None = None
) -> DataFrame:
    """Build review queue entries for transactions not already queued. `df` must have one row per transaction."""
    candidates = df.select(
        *REVIEW_QUEUE_SCHEMA, lit(reason).alias("reason") if reason else "reason"
    )
    queued = journal.read_entries(store, "review_queue", "transaction_id")
    return journal.assign_line_metadata(
        store,
        "review_queue",
        anti_join_unique(candidates, queued, "transaction_id"),
        "transaction_id",
    )


def append_review_queue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Queue transactions that rules or the LLM could not resolve, and those with low-confidence links.

    Each transaction is queued at most once. Returns the appended entries with the first applicable `reason`.
    """
    store = Store.for_job(spark, source, output)
    replies = parse_replies(
        journal.read_entries(store, "llm_answers", "transaction_id", "answer")
    )
    candidates = find_review_candidates(
        *store.read_all("ledger", "transaction_merchants", "rule_entries"), replies
    )
    entries = materialize(build_review_entries(store, candidates))
    store.publish(
        "append_review_queue",
        append={"review_queue": entries},
        report=[counts_by(entries, "reason")],
    )
    return entries.select(
        "transaction_id",
        "reason",
        "raw_name",
        "amount",
        "date",
        "personal_finance_category",
    )
