"""Tests for jobs that correct stored links and receipt matches or recover a stalled feed. Invalid input is synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

from tallybrook.jobs.links import apply_review_decisions, supersede_links
from tallybrook.jobs.merchants import capture_bank_details
from tallybrook.jobs.receipts import load_receipts, rematch_receipts
from tallybrook.jobs.recovery import recover_and_locate
from tallybrook.jobs.resolve import seed_merchants
from tallybrook.sources.store import Store
from tests import brute_force
from tests.support import (
    account,
    read_report_metrics,
    history,
    line,
    link,
    make_mail_batch,
    merchant,
    page,
    make_place_answer,
    record,
    rule,
    stopped_before_commit,
    stored,
    transaction,
    values,
)


def all_links(spark, location: str, *columns: str) -> list:
    links_df = Store(spark, location).read("transaction_merchants", with_stale=True)
    return values(links_df, "transaction_id", "merchant_id", *columns)


def test_supersede_links_repoints_to_surviving_merchant_idempotently(
    spark, tables, output
):
    source = tables(
        ledger=[transaction(f"t{i}") for i in range(1, 6)],
        merchants=[
            merchant(1, "Corner Delis"),
            merchant(2, "Corner Deli"),
            merchant(3, "Harbor Wok"),
        ],
        transaction_merchants=[
            *(link("t1", 1, confidence=0.9), link("t1", 3, confidence=None)),
            *(link("t2", 1), link("t2", 2, is_primary=0)),
            *(link("t3", 2, is_primary=None), link("t3", 3, is_primary=0)),
            *(link("gone", 2), link("t4", 99)),
        ],
    )
    dry_run_df = supersede_links(spark, source, output, dry_run=True)
    assert not Path(output).exists()
    assert values(
        dry_run_df,
        "source_link_id",
        "merchant_id",
        "is_primary",
        "status",
        "superseded_by",
    ) == [
        (1, 1, 0, "superseded", 2),
        (1, 2, 1, "created", None),
        (2, 3, 0, "kept", None),
        (3, 1, 0, "superseded", 2),
        (4, 2, 1, "kept", None),
        (5, 2, 1, "kept", None),
        (6, 3, 0, "kept", None),
        (7, 2, 0, "orphaned", None),
        (8, 99, 0, "orphaned", None),
    ]
    supersede_links(spark, source, output)
    first_run = all_links(spark, output, "id", "is_primary", "stale_reason")
    assert len({row[2] for row in first_run}) == 9
    assert stored(spark, output, "transaction_merchants", "merchant_id") == [
        2,
        2,
        2,
        3,
        3,
    ]
    supersede_links(spark, source, output)
    assert all_links(spark, output, "id", "is_primary", "stale_reason") == first_run
    assert read_report_metrics(spark, output, "supersede_links") == {"kept": 5}


def test_supersede_links_matches_brute_force(spark, awkward):
    survivor_ids = {row[0]: row[3] for row in brute_force.compute_clusters(awkward)}
    ranked_sql = """SELECT id, transaction_id, merchant_id, transaction_id IN (SELECT transaction_id FROM ledger)
        FROM transaction_merchants
        ORDER BY is_primary IS DISTINCT FROM 1, confidence DESC NULLS LAST, merchant_id, id"""
    expected, links_by_txn = [], defaultdict(list)
    for link_id, txn_id, merchant_id, in_ledger in map(
        dict.values, brute_force.query_rows(awkward, ranked_sql)
    ):
        if in_ledger and merchant_id in survivor_ids:
            links_by_txn[txn_id].append(
                (
                    link_id,
                    merchant_id,
                    (
                        "kept"
                        if survivor_ids[merchant_id] == merchant_id
                        else "superseded"
                    ),
                )
            )
        else:
            expected.append((link_id, merchant_id, "orphaned", 0))
    for links in links_by_txn.values():
        for link_id, merchant_id, _ in list(links):
            if survivor_ids[merchant_id] not in [row[1] for row in links]:
                links.append((link_id, survivor_ids[merchant_id], "created"))
        primary = next(row for row in links if row[1] == survivor_ids[links[0][1]])
        expected += [(*row, int(row == primary)) for row in links]
    actual_df = supersede_links(spark, awkward, dry_run=True)
    assert values(
        actual_df, "source_link_id", "merchant_id", "status", "is_primary"
    ) == sorted(expected)


def test_review_decisions_update_links_and_rejected_links_are_not_recreated(
    spark, tables, output, tmp_path
):
    source = tables(
        ledger=[
            transaction(txn_id, merchant_name="Deli" if txn_id == "t3" else None)
            for txn_id in ("t1", "t2", "t3", "t4")
        ],
        merchants=[merchant(1, "Deli"), merchant(2, "Wok"), merchant(3, "Inn")],
        transaction_merchants=[
            link("t1", 1),
            link("t3", 1),
            link("t2", 1),
            link("t2", 99, is_primary=0),
        ]
        + [
            link("t2", 2, confidence=None, is_primary=0),
            link("t2", 3, confidence=0.1, is_primary=0),
        ],
        journal_lines=[
            line("review_queue", {"transaction_id": txn_id})
            for txn_id in ("t1", "t2", "t3", "t3", "t4")
        ],
    )

    def apply_decisions(filename: str, *decisions: tuple) -> list:
        fields = ("decision_id", "transaction_id", "verdict", "merchant_id")
        (tmp_path / filename).write_text(
            "\n".join(json.dumps(dict(zip(fields, row))) for row in decisions)
        )
        result_df = apply_review_decisions(
            spark, source, output, decision_files=str(tmp_path / filename)
        )
        return values(
            result_df,
            "transaction_id",
            "was_linked",
            "outcome",
            "primary_merchant_id",
            "still_queued",
        )

    base_decisions = [
        (5, "t1", "confirm", 2),
        (6, "t2", "reject", 1),
        (7, "t3", "reject", 1),
        (8, "t4", "confirm", 99),
    ]
    assert apply_decisions(
        "first", (4, "t1", "reject", 1), *base_decisions, (9, "t4", "maybe", 1)
    ) == [
        ("t1", False, "confirmed", 2, False),
        ("t2", True, "rejected", 3, False),
        ("t3", True, "rejected", None, True),
        ("t4", False, "invalid", None, True),
    ]
    first_run = all_links(
        spark, output, "is_primary", "stale_reason", "reviewed_at", "id"
    )
    assert [(*row[:4], bool(row[4])) for row in first_run] == [
        ("t1", 1, 0, None, False),
        ("t1", 2, 1, None, True),
        ("t2", 1, 0, "rejected", True),
        ("t2", 2, 0, None, False),
        ("t2", 3, 1, None, False),
        ("t2", 99, 0, None, False),
        ("t3", 1, 0, "rejected", True),
    ]
    apply_decisions("again", (3, "t1", "confirm", 1), *base_decisions[1:])
    seed_merchants(spark, source, output)
    assert (
        all_links(spark, output, "is_primary", "stale_reason", "reviewed_at", "id")
        == first_run
    )
    assert stored(spark, output, "applied_decisions", "decision_id") == [5, 6, 7]
    assert stored(spark, output, "open_reviews", "transaction_id") == ["t3", "t4"]
    assert stored(spark, output, "quarantine", "reason") == [
        "unknown_merchant",
        "unknown_verdict",
    ]


def test_rematch_receipts_matches_late_arriving_charges(spark, tables, output):
    def make_receipt(total: int) -> str:
        return f"Co-op Receipt #1 Date: 2026-09-01 Terminal: 1 55 NUT $1.00 E 66 FIG $1.00 E SUBTOTAL TOTAL ${total}.00"

    def make_charges(**amounts: int) -> list[dict]:
        return [
            transaction(txn_id, merchant_name="Co-op", amount=str(amount))
            for txn_id, amount in amounts.items()
        ]

    batch = make_mail_batch(
        1, **{f"m{total}": make_receipt(total) for total in range(1, 6)}
    )
    source = tables(
        mail_batches=[batch],
        accounts=[account()],
        ledger=make_charges(stays=1, pending=3, withdrawn=4),
    )
    load_receipts(spark, source, output)
    loaded_items = stored(
        spark, output, "receipt_line_items", "id", "created_at", "product_name"
    )
    tables(ledger=make_charges(stays=77, better=1, late=2, posted=3))
    rematched_df = rematch_receipts(spark, source, output).filter("line_no = 2")
    assert values(
        rematched_df,
        "message_id",
        "old_transaction_id",
        "transaction_id",
        "match_method",
        "outcome",
    ) == [
        ("m1", "stays", "stays", "exact", "kept"),
        ("m2", None, "late", "exact", "matched_late"),
        ("m3", "pending", "posted", "exact", "rematched"),
        ("m4", "withdrawn", None, None, "unmatched"),
        ("m5", None, None, None, "unmatched"),
    ]
    rematch_receipts(spark, source, output)
    assert read_report_metrics(spark, output, "rematch_receipts") == {
        "kept": 3,
        "unmatched": 2,
    }
    assert (
        stored(spark, output, "receipt_line_items", "id", "created_at", "product_name")
        == loaded_items
    )
    assert stored(spark, output, "receipt_changes", "message_id") == ["m2", "m3", "m4"]


def test_recovery_links_enriches_and_prefers_bank_location(spark, tables, output):
    history_records = [
        record("old", location={"city": "Ely", "region": "NV"}),
        record(
            "g1", name=" Harbor Wok ", personal_finance_category={"primary": "FOOD"}
        ),
        record(
            "g2", name="HARBOR WOK", date="2026-09-01", location={"city": "Francisco"}
        ),
        record("g3", name="Nowhere"),
    ]
    reno_place = {"formatted_address": "1 A St, Reno, NV 89501"}
    source = tables(
        ledger=[transaction("old", "Deli")],
        merchants=[merchant(1, "Deli"), merchant(2, "Idle", geo_source="by hand")],
        transaction_merchants=[link("old", 1)],
        bank_pages=[history(1, *history_records), page(2, "<html>", "history")],
        place_answers=[
            make_place_answer("Deli", reno_place),
            make_place_answer("Harbor Wok", reno_place),
        ],
        rule_entries=[rule("category", "FOOD", "restaurant")],
    )
    with stopped_before_commit("recover_and_locate"):
        recover_and_locate(spark, source, output)
    columns = "name merchant_is_new recovered_count place_status geo_outcome category city plaid_city geo_source".split()
    assert values(recover_and_locate(spark, source, output), *columns) == [
        ("Deli", False, 0, "enriched", "overridden", None, "Ely", "Ely", "plaid"),
        (
            "Harbor Wok",
            True,
            2,
            "enriched",
            "provenance_only",
            "restaurant",
            "Reno",
            "Francisco",
            "google_places",
        ),
        ("Idle", False, 0, "not_selected", "unchanged", None, None, None, "by hand"),
        ("Nowhere", True, 1, "no_result", "unchanged", "other", None, None, None),
    ]
    assert stored(spark, output, "merchants", "city") == ["Ely", "Reno", None, None]
    assert stored(spark, output, "ledger", "loc_city") == [
        "Ely",
        "Francisco",
        None,
        None,
    ]
    assert stored(spark, output, "transaction_merchants", "transaction_id") == [
        "g1",
        "g2",
        "g3",
        "old",
    ]
    assert stored(spark, output, "quarantine", "record_id") == [2]


def test_bank_details_use_latest_non_empty_value_per_field(spark, tables, output):
    added = record(
        "t1",
        website="old.test",
        logo_url="logo",
        location={"lat": 1, "postal_code": "half"},
    )
    source = tables(
        ledger=[
            transaction(
                "t1", bank_merchant_id="b1", loc_lat=2.0, loc_lng=3.0, loc_country="US"
            )
        ],
        merchants=[
            merchant(1, "Deli", website="stored.test"),
            merchant(2, "Wok", website="wok.test", city="Ely"),
        ],
        transaction_merchants=[link("t1", 1, is_primary=0)],
        bank_pages=[
            page(
                1,
                {
                    "added": [added],
                    "modified": [record("t1", website="new.test", logo_url="")],
                },
            )
        ],
    )
    assert sorted(capture_bank_details(spark, source, output).collect()) == [
        (1, "b1", "new.test", "bank", "logo", None, "US", 2.0, 3.0),
        (2, None, "wok.test", "stored", None, None, None, None, None),
    ]
    first_run = stored(
        spark, output, "merchants", "website", "city", "logo_url", "updated_at"
    )
    capture_bank_details(spark, source, output)
    assert (
        stored(spark, output, "merchants", "website", "city", "logo_url", "updated_at")
        == first_run
    )
    assert [row[:3] for row in first_run] == [
        ("new.test", None, "logo"),
        ("wok.test", "Ely", None),
    ]
