"""Jobs that link transactions to merchants using bank-cleaned names, rules and LLM replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybrook.jobs.figures import counts_by, totals
from tallybrook.jobs.review import build_review_entries
from tallybrook.operators.joins import semi_join
from tallybrook.operators.keyed import last_per_key
from tallybrook.plans import resolution
from tallybrook.plans.directory import build_new_merchants, build_primary_links
from tallybrook.plans.language_model import parse_replies
from tallybrook.plans.ledger import unlinked
from tallybrook.session import materialize
from tallybrook.sources import journal
from tallybrook.sources.quarantine import get_new_quarantine_rows
from tallybrook.sources.schemas import REVIEW_QUEUE_SCHEMA
from tallybrook.sources.store import Store

MERCHANTS_CREATED_SQL = "count(DISTINCT if(merchant_is_new, merchant_id, NULL))"

_STATUS_SQL = "if(merchant_id IS NULL, 'review', 'linked') AS status"
_MERCHANT_COLUMNS = (
    "merchant_key",
    "merchant.name AS merchant_name",
    "merchant.category",
)


def build_new_links(
    store: Store, resolved: DataFrame, taken: DataFrame | None = None
) -> DataFrame:
    """Build primary links for resolved transactions.

    Pass the result of `summarize_used_link_ids` as `taken` to avoid two scans of the stored links.
    """
    links = (
        store.read("transaction_merchants", with_stale=True) if taken is None else taken
    )
    return build_primary_links(resolved, links, store.now)


def _summarize_resolution(resolved: DataFrame) -> DataFrame:
    unresolved_sql = "count_if(merchant_id IS NULL)"
    return totals(
        resolved,
        resolved="count(merchant_id)",
        unresolved=unresolved_sql,
        merchants_created=MERCHANTS_CREATED_SQL,
    )


def run_seeding(store: Store) -> DataFrame:
    ledger, merchants, links, rules = store.read_all(
        "ledger", "merchants", "transaction_merchants", "rule_entries"
    )
    seeded = materialize(
        resolution.resolve_by_bank_name(ledger, merchants, links, rules)
    )
    newly_linked = seeded.filter("NOT was_linked")
    all_linked_ids = links.select("transaction_id").union(
        newly_linked.select("transaction_id")
    )
    store.publish(
        "seed_merchants",
        append={
            "merchants": build_new_merchants(seeded, store.now),
            "transaction_merchants": build_new_links(store, newly_linked),
        },
        report=[
            totals(
                seeded,
                merchants_created=MERCHANTS_CREATED_SQL,
                links_created="count_if(NOT was_linked)",
            ),
            totals(unlinked(ledger, all_linked_ids), unlinked="count(*)"),
        ],
    )
    return seeded


def seed_merchants(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Create merchants from the bank's cleaned names and link their transactions.

    A new merchant takes its spelling and category from its latest transaction. Existing merchants and links
    are not modified. Returns one row per transaction that has a cleaned name.
    """
    seeded = run_seeding(Store.for_job(spark, source, output))
    return seeded.selectExpr(
        "transaction_id",
        *_MERCHANT_COLUMNS,
        "merchant_is_new",
        "NOT was_linked AS link_is_new",
    )


def run_rules(store: Store) -> DataFrame:
    ledger, merchants, links, rules = store.read_all(
        "ledger", "merchants", "transaction_merchants", "rule_entries"
    )
    resolved = materialize(resolution.by_rules(ledger, merchants, links, rules))
    store.publish(
        "resolve_by_rules",
        append={
            "merchants": build_new_merchants(resolved, store.now),
            "transaction_merchants": build_new_links(store, resolved),
            "review_queue": build_review_entries(
                store, resolved.filter("merchant_id IS NULL"), "rules_failed"
            ),
        },
        report=[counts_by(resolved, "method"), _summarize_resolution(resolved)],
    )
    return resolved


def resolve_by_rules(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Link unlinked transactions using curated mappings and cleaning rules, creating merchants as needed.

    Unresolved transactions go to the review queue. Returns one row per previously unlinked transaction.
    """
    resolved = run_rules(Store.for_job(spark, source, output))
    return resolved.selectExpr(
        "transaction_id",
        _STATUS_SQL,
        "method",
        "confidence",
        *_MERCHANT_COLUMNS,
        "merchant_is_new",
    )


def run_answers(
    store: Store,
    files: str | None = None,
    only: DataFrame | None = None,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Apply LLM replies from the journal or from `files`, optionally filtered to the transactions in `only`."""
    merchants, links, rules = store.read_all(
        "merchants", "transaction_merchants", "rule_entries"
    )
    lines = journal.read_lines(store, "llm_answers", files=files)
    replies = parse_replies(journal.get_valid_entries(lines))
    if only is not None:
        replies = semi_join(replies, only, "transaction_id")
    resolved = materialize(
        resolution.resolve_by_replies(replies, merchants, links, rules, taken)
    )
    unresolved = resolved.filter("merchant_id IS NULL").select(
        "line_id", *REVIEW_QUEUE_SCHEMA
    )
    store.publish(
        "apply_llm_answers",
        append={
            "merchants": build_new_merchants(resolved, store.now),
            "review_queue": build_review_entries(
                store,
                last_per_key(unresolved, "transaction_id", "line_id"),
                "llm_failed",
            ),
            "quarantine": get_new_quarantine_rows(
                store, journal.quarantine_invalid_lines(lines, files or "llm_answers")
            ),
        },
        upsert={
            "transaction_merchants": build_new_links(
                store, resolution.latest_changed_replies(resolved), taken
            )
        },
        report=[_summarize_resolution(resolved)],
    )
    return resolved


def apply_llm_answers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    answer_files: str | None = None,
) -> DataFrame:
    """Create merchants and links from LLM replies. Unusable replies go to the review queue.

    Replies are read from the `llm_answers` journal, or from the JSON Lines files at `answer_files`. If several
    lines produce the same link, the last one takes precedence. Returns one row per reply.
    """
    resolved = run_answers(Store.for_job(spark, source, output), answer_files)
    return resolution.with_replacement_flag(resolved).selectExpr(
        "line_id",
        "transaction_id",
        _STATUS_SQL,
        "business_name",
        *_MERCHANT_COLUMNS,
        "if(merchant_id IS NULL, NULL, merchant_is_new) AS merchant_is_new",
        "replaces_link",
    )
