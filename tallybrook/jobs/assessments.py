"""Link transactions to merchants using structured LLM responses that include a category and a confidence score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from tallybrook.functions.text import has_text, empty_to_null, raw_name, wide_key
from tallybrook.jobs.figures import counts_by, totals
from tallybrook.jobs.resolve import MERCHANTS_CREATED_SQL, build_new_links
from tallybrook.jobs.review import build_review_entries
from tallybrook.operators.keyed import last_per_key
from tallybrook.plans.descriptors import with_mapped_category
from tallybrook.plans.directory import (
    build_new_merchants,
    find_or_create_merchants,
    proposed_merchant,
)
from tallybrook.plans.language_model import business_name
from tallybrook.plans.ledger import LOW_CONFIDENCE_THRESHOLD, unlinked
from tallybrook.session import materialize
from tallybrook.sources import journal
from tallybrook.sources.quarantine import get_new_quarantine_rows
from tallybrook.sources.schemas import ASSESSMENT_SCHEMA, REVIEW_QUEUE_SCHEMA
from tallybrook.sources.store import Store

_INVALID_CONFIDENCE = "invalid_confidence"
_STATUS_SQL = f"""CASE WHEN problem IS NOT NULL THEN 'invalid' WHEN business_name IS NULL THEN 'unknown'
    WHEN confidence > {LOW_CONFIDENCE_THRESHOLD} THEN 'linked' ELSE 'low_confidence' END"""


def _judged(store: Store, lines: DataFrame) -> DataFrame:
    """Return the latest assessment for each unlinked transaction, with its `status` and existing or new merchant."""
    ledger, links, merchants, rules = store.read_all(
        "ledger", "transaction_merchants", "merchants", "rule_entries"
    )
    assessments = lines.filter(
        isnull("problem") | (col("problem") == _INVALID_CONFIDENCE)
    ).select(*ASSESSMENT_SCHEMA, "line_id", "problem")
    latest = last_per_key(assessments, "transaction_id", struct("reply_id", "line_id"))
    backlog = (
        unlinked(ledger, links)
        .withColumn("raw_name", raw_name())
        .select(*REVIEW_QUEUE_SCHEMA)
    )
    category = coalesce(lower(empty_to_null("category")), "mapped_category")
    candidates = (
        with_mapped_category(backlog.join(latest, "transaction_id"), rules)
        .withColumns({"business_name": business_name("name"), "method": lit("llm")})
        .withColumn("status", expr(_STATUS_SQL))
        .withColumn(
            "merchant_key", when(col("status") == "linked", wide_key("business_name"))
        )
        .select(
            "*", proposed_merchant("business_name", category, "method", "confidence")
        )
    )
    precedence = struct("reply_id", "transaction_id")
    return materialize(
        find_or_create_merchants(materialize(candidates), merchants, links, precedence)
    )


def apply_model_assessments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    assessment_files: str | None = None,
) -> DataFrame:
    """Link transactions to merchants using the name, category and confidence returned by a language model.

    Assessments (reply_id, transaction_id, name, category, confidence) are read from the JSON-lines `assessment_files`,
    or else from the `model_assessments` journal, keeping the highest reply_id per transaction. A transaction is linked
    if its assessment names a business with a confidence above 0.5; otherwise it is added to the review queue. A new
    merchant takes its category and confidence from its earliest reply. Malformed lines and confidences outside 0 to 1
    are also quarantined. Returns each unlinked transaction that has an assessment, with its `status`.
    """
    store = Store.for_job(spark, source, output)
    lines = journal.read_lines(store, "model_assessments", files=assessment_files)
    lines = journal.validate_lines(
        lines, isnotnull("reply_id") & has_text("transaction_id"), "missing_id"
    )
    lines = materialize(
        journal.validate_lines(
            lines, col("confidence").between(0, 1), _INVALID_CONFIDENCE
        )
    )
    results = _judged(store, lines)
    needs_review = results.filter("status != 'linked'").withColumn(
        "reason", expr("'llm_' || status")
    )
    invalid_lines = journal.quarantine_invalid_lines(
        lines, assessment_files or "model_assessments"
    )
    store.publish(
        "apply_model_assessments",
        append={
            "merchants": build_new_merchants(results, store.now),
            "transaction_merchants": build_new_links(store, results),
            "review_queue": build_review_entries(store, needs_review),
            "quarantine": get_new_quarantine_rows(store, invalid_lines),
        },
        report=[
            counts_by(results, "status"),
            totals(results, merchants_created=MERCHANTS_CREATED_SQL),
        ],
    )
    return results.selectExpr(
        *(
            "transaction_id",
            "reply_id",
            "business_name",
            "confidence",
            "status",
            "merchant_key",
        ),
        "if(status = 'linked', merchant_is_new, NULL) AS merchant_is_new",
        "merchant.category AS merchant_category",
        "merchant.confidence AS merchant_confidence",
    )
