"""Tests for the shuffle volume of receipt-to-charge matching. All rows are synthetic."""

from __future__ import annotations

import random

from tallybrook.jobs.receipts import load_receipts, rematch_receipts
from tallybrook.reports.receipts import match_receipts
from tests.shuffles import shuffled_bytes
from tests.support import account, link, make_mail_batch, merchant, transaction, values


def make_receipt(total: str) -> str:
    return f"Co-op Receipt #1 Date: 2026-09-01 Terminal: 1 55 NUT $1.00 E SUBTOTAL TOTAL ${total}"


def test_non_candidate_transactions_are_not_shuffled(spark, tables, output, settings):
    source = tables(
        mail_batches=[make_mail_batch(1, m1=make_receipt("7.00"))], accounts=[account()]
    )
    load_receipts(spark, source, output)
    rng = random.Random(1)
    unrelated_ids = [rng.randbytes(20).hex() for _ in range(20_000)]
    tables(
        ledger=[*map(transaction, unrelated_ids), transaction("late", amount="7.00")],
        merchants=[merchant(1, "Coop")],
        transaction_merchants=[link(txn_id, 1) for txn_id in (*unrelated_ids, "late")],
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with shuffled_bytes(spark) as shuffle_sizes:
        matches = values(
            rematch_receipts(spark, source, output), "transaction_id", "outcome"
        )
    assert matches == [("late", "matched_late")]
    assert sum(shuffle_sizes) < 10 * len(unrelated_ids)


def test_receipt_matching_handles_nulls_and_duplicate_rows(spark, tables):
    bodies = {
        "m1": make_receipt("1.00"),
        "m2": make_receipt("2.00"),
        "m3": make_receipt("3.00"),
        "m4": make_receipt("none"),
    }
    source = tables(
        mail_batches=[make_mail_batch(1, **bodies)],
        accounts=[
            account(),
            account(),
            account("a2"),
            account("a3", "i2"),
            account(None),
            account("a4", None),
        ],
        ledger=[
            *[transaction("twice", merchant_name="Co-op", amount="1.00")] * 2,
            transaction("linked", account_id="a2", amount="2.01"),
            *(
                transaction(
                    "other", account_id=acct_id, merchant_name="Co-op", amount="3"
                )
                for acct_id in ("a3", "a4", None)
            ),
            transaction("blank", merchant_name="Co-op", amount=None),
        ],
        merchants=[merchant(1, "Coop")],
        transaction_merchants=[
            link("linked", 1),
            link("linked", 1),
            link("twice", None),
            link(None, 1),
        ],
    )
    assert values(
        match_receipts(spark, source), "message_id", "transaction_id", "match_method"
    ) == [
        ("m1", "twice", "exact"),
        ("m2", "linked", "near"),
        ("m3", None, None),
        ("m4", None, None),
    ]
