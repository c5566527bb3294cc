"""Tests for the ledger version table (SCD Type 2) with late and duplicate pages. The pages are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallybrook.jobs.versions import keep_ledger_versions, ledger_as_of
from tallybrook.plans import versions
from tests.support import (
    account,
    difference,
    page,
    record,
    stopped_before_commit,
    stored,
    transaction,
    values,
)


def make_page_for_day(day: int, **changes: list[dict]) -> dict:
    return page(day, changes, fetched_at=datetime(2026, 10, day))


PAGES = [
    make_page_for_day(1, modified=[record("t1", name="Deli")], removed=[record("t2")]),
    make_page_for_day(
        2, modified=[record("t1", name="Wok", amount=12)], added=[record("t2")]
    ),
    make_page_for_day(3, modified=[record("t1", name="Deli")]),
    make_page_for_day(4, removed=[record("t1"), record("t1")]),
    make_page_for_day(5, added=[record("t1"), record("t9", account_id="unknown")]),
]


@pytest.fixture
def source(tables, monkeypatch) -> str:
    monkeypatch.setattr(versions, "PAGES_PER_STRETCH", 2)
    ledger = [
        transaction("t0"),
        transaction("t1", "Deli", date="2026-10-01", currency="USD"),
    ]
    return tables(ledger=ledger, accounts=[account()], bank_pages=PAGES)


def test_creates_versions_only_when_data_changes(spark, source, output):
    with pytest.raises(FileNotFoundError):
        ledger_as_of(spark, source, time="2026-10-02")
    versions_df = keep_ledger_versions(spark, source, output)
    assert values(
        versions_df,
        "transaction_id",
        "version",
        "change",
        "changed_columns",
        "day(valid_to)",
        "is_current",
    ) == [
        ("t0", 1, "stored", [], None, True),
        ("t1", 1, "stored", [], 2, False),
        ("t1", 2, "updated", ["amount", "name"], 3, False),
        ("t1", 3, "updated", ["amount", "name"], 4, False),
        ("t1", 4, "removed", [], 5, False),
        ("t1", 5, "inserted", [], None, True),
        ("t2", 1, "inserted", [], None, True),
    ]
    expected_snapshots = {
        "2026-09-30": [("t0", None), ("t1", "Deli")],
        "2026-10-02": [("t0", None), ("t1", "Wok"), ("t2", None)],
        "2026-10-04 12:00": [("t0", None), ("t2", None)],
    }
    for as_of_time, expected_rows in expected_snapshots.items():
        assert (
            values(
                ledger_as_of(spark, output, time=as_of_time), "transaction_id", "name"
            )
            == expected_rows
        )


def test_incremental_runs_with_late_pages_match_full_run(spark, source, tables, output):
    full_run_table = keep_ledger_versions(spark, source).toArrow()
    keep_ledger_versions(spark, tables(bank_pages=PAGES[::2]), output)
    with stopped_before_commit("keep_ledger_versions"):
        keep_ledger_versions(spark, tables(bank_pages=PAGES * 2), output)
    for _ in range(2):
        assert (
            difference(
                keep_ledger_versions(spark, source, output).toArrow(), full_run_table
            )
            is None
        )
    assert stored(spark, output, "quarantine", "reason") == ["unknown_account"]
