"""Tests for link curation and relinking changed transactions. Review decisions and bank pages are synthetic."""

from __future__ import annotations

import json
import random
import shutil
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tallybrook.jobs.invariants import InvariantError
from tallybrook.jobs.links import apply_review_decisions, curate_links, supersede_links
from tallybrook.jobs.relink import relink_changed_transactions
from tallybrook.jobs.resolve import seed_merchants
from tallybrook.plans import links as corrections
from tallybrook.sources.store import Store
from tests import brute_force
from tests.brute_force import query_rows
from tests.support import (
    account,
    read_report_metrics,
    history,
    line,
    link,
    merchant,
    page,
    record,
    run_sql,
    make_search_answer,
    stopped_before_commit,
    stored,
    transaction,
    values,
)
from tests.test_corrections import all_links

# Merchants 1 and 2 are duplicates, and merchant 2 has the most links in every test.
MERCHANTS = [
    merchant(1, "Corner Delis"),
    merchant(2, "Corner Deli"),
    merchant(3, "Harbor Wok"),
]


def make_decision(
    decision_id: int, transaction_id: str, verdict: str, merchant_id: int
) -> dict:
    return {
        "decision_id": decision_id,
        "transaction_id": transaction_id,
        "verdict": verdict,
        "merchant_id": merchant_id,
    }


@pytest.fixture
def with_rejection(tables) -> str:
    return tables(
        ledger=[transaction(txn_id) for txn_id in ("t1", "t2", "t3")],
        merchants=MERCHANTS,
        transaction_merchants=[
            link("t1", 1, is_primary=0),
            link("t1", 2),
            link("t2", 2),
            link("t3", 2),
        ],
        journal_lines=[line("review_decisions", make_decision(1, "t1", "reject", 2))],
    )


def test_supersede_links_preserves_rejections(spark, with_rejection, output):
    apply_review_decisions(spark, with_rejection, output)
    supersede_links(spark, with_rejection, output)
    assert all_links(spark, output, "stale_reason") == [
        ("t1", 1, "superseded"),
        ("t1", 2, "rejected"),
        ("t2", 2, None),
        ("t3", 2, None),
    ]


def test_invariant_failure_reports_rows_and_writes_no_output(
    spark, with_rejection, output, monkeypatch
):
    barred_pairs = corrections.barred_pairs
    monkeypatch.setattr(
        corrections, "barred_pairs", lambda *tables: barred_pairs(*tables).limit(0)
    )
    with pytest.raises(InvariantError, match="rejected pair.*t1"):
        curate_links(spark, with_rejection, output)
    assert not Path(output).exists()


def test_curate_links_applies_reviews_merges_and_matches(
    spark, tables, output, tmp_path
):
    names_by_id = {
        "barred": "Corner Delis",
        "fuzzy": "Corner Delish",
        "never": "Harbor Wok",
    }
    unnamed_ids = ("confirmed", "merged", "second", "twice")
    source = tables(
        ledger=[
            transaction(txn_id, name, merchant_name=name)
            for txn_id, name in (names_by_id | dict.fromkeys(unnamed_ids)).items()
        ],
        merchants=MERCHANTS,
        transaction_merchants=[
            *(
                link("barred", 1),
                link("barred", 2),
                link("confirmed", 2),
                link("gone", 2),
                link("merged", 1),
            ),
            *(
                link("second", 1),
                link("second", 3, confidence=0.1),
                link("twice", 2),
                link("twice", 2),
            ),
        ],
    )
    verdicts = [
        ("barred", "reject", 2),
        ("confirmed", "confirm", 3),
        ("never", "reject", 3),
        ("second", "reject", 2),
    ]
    decisions_path = tmp_path / "decisions"
    decisions_path.write_text(
        "\n".join(
            json.dumps(make_decision(decision_id, *row))
            for decision_id, row in enumerate(verdicts)
        )
    )
    pairs_df = curate_links(spark, source, output, decision_files=str(decisions_path))
    assert values(pairs_df, *pairs_df.columns) == [
        ("barred", 1, "superseded", "stored", 0),
        ("barred", 2, "rejected", "stored", 0),
        ("confirmed", 2, "live", "stored", 0),
        ("confirmed", 3, "live", "review", 1),
        ("fuzzy", 2, "live", "match", 1),
        ("gone", 2, "orphaned", "stored", 0),
        ("merged", 1, "superseded", "stored", 0),
        ("merged", 2, "live", "merge", 1),
        ("never", 3, "rejected", "review", 0),
        ("second", 1, "superseded", "stored", 0),
        ("second", 2, "rejected", "review", 0),
        ("second", 3, "live", "stored", 1),
        ("twice", 2, "live", "stored", 1),
    ]
    assert read_report_metrics(spark, output, "curate_links")["rejected"] == 3
    first_run_links = all_links(spark, output, "id", "is_primary", "stale_reason")
    assert len({row[2] for row in first_run_links}) == len(first_run_links) == 13
    curate_links(spark, source, output)
    assert (
        all_links(spark, output, "id", "is_primary", "stale_reason") == first_run_links
    )
    seed_merchants(spark, source, output)
    assert "never" not in stored(
        spark, output, "transaction_merchants", "transaction_id"
    )


def test_added_link_replaces_stale_link_with_same_key(spark, tables):
    source = tables(
        transaction_merchants=[link("t1", 1, id=7, stale_reason="superseded")]
    )
    links_df = Store(spark, source).read("transaction_merchants", with_stale=True)
    added_df = links_df.select(
        "transaction_id", "merchant_id", lit("fuzzy").alias("match_method")
    )
    result_df = corrections.with_added_links(links_df, added_df)
    assert values(result_df, "id", "match_method", "stale_reason") == [
        (7, "fuzzy", None)
    ]


def test_relinks_changed_transactions_after_interrupted_run(spark, tables, output):
    new_names = {
        "kept": "HARBOR WOK",
        "moved": "CORNER DELI",
        "new": "RED KETTLE",
        "open": "ZZZ",
        "same": "Old",
    }
    new_names["vetoed"] = "CORNER DELI"
    changes = {
        "modified": [record(txn_id, name=name) for txn_id, name in new_names.items()],
        "removed": [record("gone")],
    }
    source = tables(
        ledger=[transaction(txn_id, "Old") for txn_id in (*new_names, "gone")]
        + [transaction("masked", "***")],
        accounts=[account()],
        merchants=MERCHANTS[1:],
        transaction_merchants=[link(txn_id, 3) for txn_id in (*new_names, "gone")]
        + [
            link("moved", 2, is_primary=0),
            link("gone", 99),
            link("vetoed", 2, is_primary=0, stale_reason="rejected"),
        ],
        bank_pages=[
            page(1, changes | {"added": [record("fresh")]}),
            history(2, record("masked", name="CORNER DELIX")),
        ],
        search_answers=[make_search_answer("red kettle", "Red Kettle")],
    )
    dry_run_df = relink_changed_transactions(spark, source, output, dry_run=True)
    assert not Path(output).exists()
    with stopped_before_commit("relink_changed_transactions"):
        relink_changed_transactions(spark, source, output)
    for result_df in (dry_run_df, relink_changed_transactions(spark, source, output)):
        assert values(
            result_df,
            "transaction_id",
            "old_merchant_key",
            "status",
            "outcome",
            "stale_count",
        ) == [
            ("gone", "harbor wok", None, "removed", 2),
            ("kept", "harbor wok", "exact", "confirmed", 0),
            ("masked", None, "fuzzy", "relinked", 0),
            ("moved", "harbor wok", "exact", "relinked", 1),
            ("new", "harbor wok", "search", "relinked", 1),
            ("open", "harbor wok", "llm_queued", "unresolved", 0),
            ("vetoed", "harbor wok", "exact", "unresolved", 0),
        ]
    (new_merchant_id,) = values(
        Store(spark, output).read("merchants").filter("source = 'searxng'"), "id"
    )
    first_run_links = all_links(spark, output, "is_primary", "stale_reason", "id")
    assert [row[:4] for row in first_run_links] == [
        ("gone", 3, 0, "orphaned"),
        ("gone", 99, 0, "orphaned"),
        ("kept", 3, 1, None),
        ("masked", 2, 1, None),
        ("moved", 2, 1, None),
        ("moved", 3, 0, "superseded"),
        ("new", 3, 0, "superseded"),
        ("new", new_merchant_id, 1, None),
        ("open", 3, 1, None),
        ("same", 3, 1, None),
        ("vetoed", 2, 0, "rejected"),
        ("vetoed", 3, 1, None),
    ]
    assert relink_changed_transactions(spark, source, output).isEmpty()
    assert (
        all_links(spark, output, "is_primary", "stale_reason", "id") == first_run_links
    )


def links_by_transaction(folder: str) -> dict[str, list[dict]]:
    """Group links by transaction ID, ordered by descending confidence."""
    grouped = defaultdict(list)
    for row in query_rows(
        folder,
        "FROM transaction_merchants ORDER BY confidence DESC NULLS LAST, merchant_id, id",
    ):
        grouped[row["transaction_id"]].append(row)
    return grouped


def resolve_with_links_cleared(folder: Path) -> dict[str, tuple]:
    """Truncate the folder's links table, then return (status, merchant_key, confidence) by transaction ID."""
    pq.write_table(
        run_sql("FROM transaction_merchants LIMIT 0", folder),
        folder / "transaction_merchants.parquet",
    )
    return {
        outcome[0]: outcome[1:4]
        for outcome in brute_force.run_match_cascade(folder, in_order=False)
    }
