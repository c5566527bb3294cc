"""Resolve merchants without fuzzy matching: by the bank's cleaned name, by rules, or by LLM replies.

Each strategy adds `merchant_key`, `method`, `confidence` and the columns of `directory.find_or_create_merchants`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tallybrook.functions.text import (
    has_text,
    name_key,
    null_to_empty,
    raw_name,
    trim,
    wide_key,
)
from tallybrook.operators.joins import semi_join, lookup, union_all, with_exists_flag
from tallybrook.operators.keyed import last_per_key, newest_first
from tallybrook.plans.descriptors import (
    MISSING_NAME_PLACEHOLDER,
    source_category,
    with_mapped_category,
    with_resolved_name,
)
from tallybrook.plans.directory import (
    LINK_KEY,
    find_or_create_merchants,
    proposed_merchant,
)
from tallybrook.plans.language_model import MODEL_CONFIDENCE
from tallybrook.plans.ledger import LOW_CONFIDENCE_THRESHOLD, unlinked
from tallybrook.session import materialize
from tallybrook.sources.schemas import REVIEW_QUEUE_SCHEMA

# `source` values for merchants created from the bank's cleaned names and from LLM replies.
SEED_SOURCE = "plaid_merchant_name"
MODEL_SOURCE = "llm"


def resolve_by_bank_name(
    ledger: DataFrame, merchants: DataFrame, links: DataFrame, rules: DataFrame
) -> DataFrame:
    """Resolve transactions whose cleaned name yields a non-empty key. `was_linked` flags links that already exist."""
    proposed = with_mapped_category(
        ledger.filter(col("merchant_name") != MISSING_NAME_PLACEHOLDER), rules
    ).select(
        "transaction_id",
        "date",
        raw_name().alias("raw_name"),
        name_key("merchant_name").alias("merchant_key"),
        proposed_merchant(
            trim("merchant_name"), "mapped_category", lit(SEED_SOURCE), lit(1.0)
        ),
    )
    resolved = find_or_create_merchants(
        materialize(proposed).filter("merchant_key != ''"),
        merchants,
        links,
        newest_first(),
    )
    exact_matches = resolved.withColumns(
        {"method": lit("exact"), "confidence": lit(1.0)}
    )
    return with_exists_flag(exact_matches, links, LINK_KEY, "was_linked")


def resolved_name_key() -> Column:
    """Return the matching key for `resolved_name`, or null if the rules resolved no name."""
    return when(has_text("resolved_name"), name_key("resolved_name"))


def by_rules(
    ledger: DataFrame, merchants: DataFrame, links: DataFrame, rules: DataFrame
) -> DataFrame:
    """Resolve unlinked transactions using the rules. Rows without a resolved name get no merchant."""
    proposed = with_resolved_name(unlinked(ledger, links), rules).select(
        *REVIEW_QUEUE_SCHEMA,
        "method",
        "confidence",
        resolved_name_key().alias("merchant_key"),
        proposed_merchant("resolved_name", source_category(), "method", "confidence"),
    )
    return find_or_create_merchants(
        materialize(proposed), merchants, links, newest_first()
    )


def resolve_by_replies(
    replies: DataFrame,
    merchants: DataFrame,
    links: DataFrame,
    rules: DataFrame,
    used_link_ids: DataFrame | None = None,
) -> DataFrame:
    """Resolve LLM replies and add the `stored_link` each would replace. New merchants are named from their first reply.

    Pass `used_link_ids`, the result of `summarize_used_link_ids`, to avoid an extra scan of the links.
    """
    method = lit(MODEL_SOURCE)
    confidence = lit(MODEL_CONFIDENCE)
    proposed = materialize(
        with_mapped_category(
            replies.withColumn("raw_name", null_to_empty("raw_name")), rules
        ).select(
            "line_id",
            *REVIEW_QUEUE_SCHEMA,
            "business_name",
            method.alias("method"),
            confidence.alias("confidence"),
            when(isnotnull("business_name"), wide_key("business_name")).alias(
                "merchant_key"
            ),
            proposed_merchant("business_name", "mapped_category", method, confidence),
        )
    )
    stored_links = (
        semi_join(links, proposed, "transaction_id")
        .groupBy(*LINK_KEY)
        .agg(
            max_by(
                struct("raw_name", "match_method", "confidence", "is_primary"), "id"
            ).alias("stored_link")
        )
    )
    active_links = (
        links if used_link_ids is None else used_link_ids.filter("stale_reason IS NULL")
    )
    return lookup(
        find_or_create_merchants(proposed, merchants, active_links, col("line_id")),
        stored_links,
        LINK_KEY,
    )


def latest_changed_replies(resolved: DataFrame) -> DataFrame:
    """Return the latest reply per link, skipping those that match the stored link so that reruns are idempotent."""
    replies = resolved.select(
        *LINK_KEY, "line_id", "raw_name", "method", "confidence", "stored_link"
    )
    latest_replies = last_per_key(replies, LINK_KEY, "line_id")
    return latest_replies.filter(
        "stored_link IS DISTINCT FROM struct(raw_name, method, confidence, 1)"
    )


def with_replacement_flag(resolved: DataFrame) -> DataFrame:
    """Add `replaces_link`: true if the link is already stored or appears on an earlier line, null if there is no link."""
    first_lines = resolved.groupBy(*LINK_KEY).agg(
        F.min("line_id").alias("first_line_id")
    )
    replaces_link = expr("stored_link IS NOT NULL OR line_id > first_line_id")
    return lookup(resolved, first_lines, LINK_KEY).withColumn(
        "replaces_link", replaces_link
    )


def find_review_candidates(
    ledger: DataFrame, links: DataFrame, rules: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return the ledger rows that need manual review, each with the first applicable `reason`."""
    usable_reply_counts = replies.groupBy("transaction_id").agg(
        count("business_name").alias("usable")
    )
    candidates_by_reason = {
        "rules_failed": with_resolved_name(unlinked(ledger, links), rules).filter(
            ~has_text("resolved_name")
        ),
        "llm_failed": usable_reply_counts.filter("usable = 0"),
        "low_confidence": links.filter(col("confidence") < LOW_CONFIDENCE_THRESHOLD),
    }
    reasons = (
        union_all(
            df.selectExpr("transaction_id", f"{rank} AS rank")
            for rank, df in enumerate(candidates_by_reason.values())
        )
        .groupBy("transaction_id")
        .agg(get(lit(list(candidates_by_reason)), F.min("rank")).alias("reason"))
    )
    return ledger.join(reasons, "transaction_id").withColumn("raw_name", raw_name())
