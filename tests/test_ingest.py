"""Tests for the output and rerun behavior of the ingestion jobs. Malformed pages are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tallybrook.jobs import ingest, repair
from tallybrook.jobs.tables import compact_tables
from tallybrook.sources.store import Store
from tests.support import (
    account,
    read_report_metrics,
    history,
    merchant,
    page,
    record,
    stopped_before_commit,
    stored,
    transaction,
    values,
)


def test_sync_resumes_and_ingests_late_arriving_pages(spark, tables, output):
    initial_pages = [
        page(
            5,
            {
                "added": [record("new", name="v5"), record("")],
                "removed": [record("old")],
                "next_cursor": "c5",
            },
        ),
        page(6, {"error": "try again"}),
        page(7, '{"added": [{"transaction_id": "cut'),
        page(
            8,
            {"accounts": [{"account_id": "a1", "balances": {"current": 7}}]},
            "balance",
        ),
    ]
    ledger = [transaction("old", "stored"), transaction("kept", "stored")]
    source = tables(
        ledger=ledger,
        accounts=[account(mask="1111", available_balance="1")],
        bank_pages=initial_pages * 2,
    )
    with stopped_before_commit("sync_ledger"):
        ingest.sync_ledger(spark, source, output)
    assert values(
        ingest.sync_ledger(spark, source, output), "transaction_id", "name"
    ) == [
        ("kept", "stored"),
        ("new", "v5"),
    ]
    assert stored(
        spark, output, "accounts", "mask", "current_balance", "available_balance"
    ) == [("1111", 7, None)]
    change_log_files = {
        path: path.read_bytes()
        for path in Path(output, "change_log").rglob("*.parquet")
    }

    late_records = [record(txn_id, name="v3") for txn_id in ("old", "new", "kept")] + [
        record("foreign", account_id="a9")
    ]
    tables(
        bank_pages=[
            *initial_pages,
            page(3, {"modified": late_records, "next_cursor": "c3"}),
        ]
    )
    assert values(
        ingest.sync_ledger(spark, source, output), "transaction_id", "name"
    ) == [
        ("kept", "v3"),
        ("new", "v5"),
    ]
    assert stored(spark, output, "change_log", "page_id") == [3, 3, 3, 5, 5]
    assert all(
        path.read_bytes() == content for path, content in change_log_files.items()
    )
    assert stored(spark, output, "sync_progress", "item_id", "next_cursor") == [
        ("i1", "c5")
    ]
    assert stored(spark, output, "quarantine", "record_id", "part", "reason") == [
        (3, "modified/3", "unknown_account"),
        (5, "added/1", "missing_id"),
        (6, "", "error"),
        (7, "", "malformed"),
    ]


def test_sync_ingests_transactions_for_account_added_after_compaction(
    spark, tables, output
):
    pages = [
        page(
            1,
            {"accounts": [{"account_id": "a1", "balances": {"current": 7}}]},
            "balance",
        )
    ]
    source = tables(accounts=[account("a1")], bank_pages=pages)
    ingest.sync_ledger(spark, source, output)
    compact_tables(spark, source, output, tables=["accounts", "ledger"])
    pages.append(page(2, {"added": [record("t1", account_id="a2")]}))
    tables(
        accounts=[account("a1", mask="1111"), account("a2", current_balance="2")],
        bank_pages=pages,
    )
    assert values(ingest.sync_ledger(spark, source, output), "transaction_id") == ["t1"]
    assert stored(spark, output, "accounts", "mask", "current_balance") == [
        ("1111", 7),
        (None, 2),
    ]


@pytest.mark.parametrize("job", [ingest.sync_ledger, ingest.load_history])
def test_rewrite_stores_ledger_as_single_parquet_directory(spark, tables, output, job):
    pages = [page(1, {"added": [record("new")]}), history(2, record("new"))]
    job(
        spark,
        tables(ledger=[transaction("old")], accounts=[account()], bank_pages=pages),
        output,
        rewrite=True,
    )
    (ledger_dir,) = Store(spark, output).file_sets("ledger")
    assert values(spark.read.parquet(ledger_dir), "transaction_id") == ["new", "old"]


def test_history_load_reports_metrics_and_is_idempotent(spark, tables, output):
    history_records = [
        record("old", name="pulled"),
        record("new"),
        record("early", date="2024-09-30"),
    ]
    source = tables(
        ledger=[transaction("old"), transaction("kept")],
        accounts=[account(institution_name="First Bank")],
        bank_pages=[
            history(1, *history_records),
            history(2, history_records[1]),
            page(3, None, "history"),
        ],
    )
    ingest.load_history(spark, source, output, end_date=date(2026, 10, 1))
    assert read_report_metrics(spark, output, "load_history") == {
        "inserted": 1,
        "replaced": 1,
        "First Bank": 3,
    }
    ingest.load_history(spark, source, output, end_date=date(2026, 10, 1))
    assert stored(spark, output, "ledger", "transaction_id", "name") == [
        ("kept", None),
        ("new", None),
        ("old", "pulled"),
    ]
    assert stored(spark, output, "quarantine", "reason") == [
        "malformed",
        "outside_window",
    ]


def test_gap_backfill_inserts_links_and_resets_cursors(spark, tables, output):
    history_records = [
        record("old", name="Other"),
        record("g1", name="** DELI", merchant_name="Deli"),
        record("g2", name="Wok"),
    ]
    source = tables(
        ledger=[transaction("old", "Stored")],
        merchants=[merchant(9, "Deli")],
        bank_pages=[
            history(1, *history_records, record("g3", name="***")),
            page(2, {"next_cursor": "stuck"}),
        ],
    )
    ingest.sync_ledger(spark, source, output)
    with stopped_before_commit("backfill_gap_and_link"):
        repair.backfill_gap_and_link(spark, source, output)
    assert values(
        repair.backfill_gap_and_link(spark, source, output), "transaction_id"
    ) == ["g1", "g2", "g3"]
    assert read_report_metrics(spark, output, "backfill_gap_and_link") == {
        "recovered": 3,
        "linked": 2,
        "2026-10-01": 4,
    }
    assert repair.backfill_gap_and_link(spark, source, output).isEmpty()
    assert stored(spark, output, "ledger", "name") == [
        "** DELI",
        "***",
        "Stored",
        "Wok",
    ]
    (_, deli_id), (_, wok_id) = stored(spark, output, "merchants", "name", "id")
    assert wok_id > deli_id
    assert stored(
        spark, output, "transaction_merchants", "transaction_id", "merchant_id"
    ) == [
        ("g1", deli_id),
        ("g2", wok_id),
    ]
    assert stored(spark, output, "sync_progress", "item_id") == []


def test_repull_updates_only_names_and_logs_changes(spark, tables, output):
    source = tables(
        ledger=[transaction("t1", "****"), transaction("t2", "A**")],
        bank_pages=[
            history(
                1, record("t1", name="Deli", amount=99), record("t2", name="*" * 15)
            )
        ],
    )
    for _ in range(2):
        repair.repull_redacted_names(spark, source, output)
    assert stored(spark, output, "ledger", "name", "amount") == [
        ("A**", 10),
        ("Deli", 10),
    ]
    assert stored(spark, output, "name_changes", "old_name", "name") == [
        ("****", "Deli")
    ]
    assert stored(spark, output, "masked_transactions", "transaction_id") == ["t2"]


def test_location_backfill_is_idempotent_and_never_inserts(spark, tables, output):
    history_records = [
        record(txn_id, name="Pulled", location={"city": "Ely"})
        for txn_id in ("t1", "unknown")
    ]
    ledger = [
        transaction("t1", "Deli", loc_region="NV", payment_channel="online"),
        transaction("t2", payment_channel="online"),
    ]
    source = tables(ledger=ledger, bank_pages=[history(1, *history_records)])
    assert values(
        repair.backfill_locations(spark, source, output, dry_run=True), "changed"
    ) == [False, True]
    assert not Path(output).exists()
    repair.backfill_locations(spark, source, output)
    assert read_report_metrics(spark, output, "backfill_locations") == {
        "2026-09": 1,
        "online": 50,
    }
    assert stored(spark, output, "ledger", "name", "loc_city", "loc_region") == [
        ("Deli", "Ely", "NV"),
        (None,) * 3,
    ]
    assert values(repair.backfill_locations(spark, source, output), "changed") == [
        False,
        False,
    ]


def test_flattening_quarantines_malformed_pages(spark, tables, output):
    source = tables(
        bank_pages=[page(1, "<html>"), page(1, "<html>"), page(2, {"added": [{}]})]
    )
    assert values(
        ingest.flatten_bank_records(spark, source, output), "currency", "pending"
    ) == [("USD", 0)]
    assert stored(spark, output, "quarantine", "record_id", "reason", "content") == [
        (1, "malformed", "<html>")
    ]
