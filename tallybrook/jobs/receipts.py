"""Jobs that parse fetched receipt emails into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from tallybrook.jobs.figures import counts_by, totals
from tallybrook.operators.bloom import might_contain_key
from tallybrook.operators.joins import semi_join, anti_join, lookup
from tallybrook.operators.keyed import with_surrogate_ids
from tallybrook.plans import receipts
from tallybrook.session import materialize, stage
from tallybrook.sources import mail
from tallybrook.sources.quarantine import get_new_quarantine_rows, build_quarantine_rows
from tallybrook.sources.store import Store

_MATCH_COLUMNS = ("transaction_id", "match_method", "match_confidence")


def extract_receipt_messages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated messages and their bodies to `mail_messages`. Malformed payloads are quarantined."""
    store = Store.for_job(spark, source, output)
    batches = store.read("mail_batches")
    store.publish(
        "extract_receipt_messages",
        replace={"mail_messages": mail.parse_messages(batches)},
        append={
            "quarantine": get_new_quarantine_rows(
                store, mail.quarantine_invalid_batches(batches)
            )
        },
    )
    return store.read("mail_messages")


def load_receipts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append the line items of new receipts to `receipt_line_items`, with brands and the matched transaction.

    Malformed payloads and messages without an item section are quarantined. Returns the line items of all
    fetched receipts, including previously loaded ones. Use `rematch_receipts` to refresh the stored matches.
    """
    store = Store.for_job(spark, source, output)
    batches, rules, existing_items = store.read_all(
        "mail_batches", "rule_entries", "receipt_line_items"
    )
    messages = materialize(mail.parse_messages(batches))
    tables = store.read_all("ledger", "accounts", "transaction_merchants", "merchants")
    payment_matches = receipts.with_payment(
        receipts.parse_receipt_headers(messages), *tables
    )
    line_items = materialize(
        receipts.build_line_items(messages, payment_matches, rules)
    )
    new_items = anti_join(line_items, existing_items, "message_id").withColumn(
        "created_at", store.now
    )
    validated_messages = messages.withColumn(
        "problem", when(~receipts.has_item_section(), "no_item_section")
    )
    quarantined_messages = build_quarantine_rows(
        validated_messages, "mail_messages", "batch_id", "body", part="message_id"
    )
    store.publish(
        "load_receipts",
        append={
            "receipt_line_items": with_surrogate_ids(
                new_items, ["message_id", "line_no"], "id", existing_items.select("id")
            ),
            "quarantine": get_new_quarantine_rows(
                store, mail.quarantine_invalid_batches(batches), quarantined_messages
            ),
        },
        report=[
            totals(
                line_items,
                lines="count(*)",
                lines_with_transaction="count(transaction_id)",
            )
        ],
    )
    return line_items


def rematch_receipts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Retry matching for stored receipts whose transaction was missing at load time or has since been removed.

    A match to a transaction that still exists is never changed. Changes are logged in `receipt_changes`. Returns
    every stored line item with an outcome of kept, matched_late, rematched or unmatched.
    """
    store = Store.for_job(spark, source, output)
    line_items, *tables = store.read_all(
        "receipt_line_items", "ledger", "accounts", "transaction_merchants", "merchants"
    )
    stored_receipts = stage(
        line_items.groupBy("message_id").agg(
            F.min("transaction_id").alias("transaction_id")
        )
    )
    candidate_transactions = tables[0].filter(
        might_contain_key(stored_receipts, "transaction_id")
    )
    unmatched = stage(
        anti_join(stored_receipts, candidate_transactions, "transaction_id")
    )
    unmatched = unmatched.withColumnRenamed("transaction_id", "old_transaction_id")
    headers = semi_join(
        receipts.parse_receipt_headers(mail.parse_messages(store.read("mail_batches"))),
        unmatched,
        "message_id",
    )
    payment_matches = receipts.with_payment(materialize(headers), *tables).select(
        "message_id", *_MATCH_COLUMNS
    )
    outcome_sql = "if(transaction_id IS NULL, 'unmatched', if(old_transaction_id IS NULL, 'matched_late', 'rematched'))"
    retried = materialize(
        unmatched.join(payment_matches, "message_id", "left").withColumn(
            "outcome", expr(outcome_sql)
        )
    )
    changed = retried.filter("transaction_id IS DISTINCT FROM old_transaction_id")
    outcomes = retried.drop(*_MATCH_COLUMNS)
    store.publish(
        "rematch_receipts",
        upsert={
            "receipt_line_items": lookup(
                line_items.drop(*_MATCH_COLUMNS), changed, "message_id", "inner"
            )
        },
        append={"receipt_changes": changed.withColumn("changed_at", store.now)},
        report=[
            counts_by(
                stored_receipts.join(outcomes, "message_id", "left").fillna(
                    {"outcome": "kept"}
                ),
                "outcome",
            )
        ],
    )
    return lookup(store.read("receipt_line_items"), outcomes, "message_id").selectExpr(
        *("message_id", "line_no", "plu_upc", "price"),
        "if(outcome IS NULL, transaction_id, old_transaction_id) AS old_transaction_id",
        *_MATCH_COLUMNS,
        "coalesce(outcome, 'kept') AS outcome",
    )
