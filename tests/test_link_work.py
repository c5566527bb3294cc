"""Tests for the scan and shuffle volume of link maintenance. All rows are synthetic."""

from __future__ import annotations

import random

import pytest

from tallybrook.jobs import links as jobs
from tallybrook.jobs.invariants import InvariantError
from tallybrook.plans.links import remap_links_to_survivors
from tallybrook.sources.store import read_tables
from tests.scans import count_rows_read
from tests.shuffles import shuffled_bytes
from tests.support import make_df, line, link, merchant, transaction, values


def test_remap_skips_ranking_for_single_link_transactions(spark, tables):
    rng = random.Random(1)
    txn_ids = [f"t{i}" for i in range(500)]
    link_rows = [
        link(txn_id, 2, raw_name=rng.randbytes(250).hex()) for txn_id in txn_ids
    ]
    source = tables(
        ledger=list(map(transaction, txn_ids)), transaction_merchants=link_rows
    )
    links_df, ledger_df = read_tables(spark, source, "transaction_merchants", "ledger")
    with shuffled_bytes(spark) as shuffle_sizes:
        remapped_df = remap_links_to_survivors(
            links_df, make_df(spark, merchant_id=[1, 2], survivor_id=[1, 1]), ledger_df
        )
        actual = values(remapped_df, "merchant_id", "status", "is_primary")
    assert actual == [(1, "created", 1)] * len(txn_ids) + [(2, "superseded", 0)] * len(
        txn_ids
    )
    assert sum(shuffle_sizes) < 700 * len(txn_ids)


def test_curate_links_limits_rescans_of_unchanged_links(spark, tables):
    txn_ids = [f"t{i}" for i in range(5000)]
    decision = {
        "decision_id": 1,
        "transaction_id": "t0",
        "verdict": "reject",
        "merchant_id": 3,
    }
    source = tables(
        ledger=list(map(transaction, txn_ids)),
        merchants=[
            merchant(1, "Corner Deli"),
            merchant(2, "Corner Delis"),
            merchant(3, "Harbor Wok"),
        ],
        transaction_merchants=[link(txn_id, 1) for txn_id in txn_ids[2:]]
        + [link("t0", 2), link("t0", 3), link("t1", 2)],
        journal_lines=[line("review_decisions", decision)],
    )
    assert count_rows_read(spark, lambda: jobs.curate_links(spark, source)) < 20 * len(
        txn_ids
    )


def test_curate_links_deduplicates_and_assigns_new_ids_above_existing_ids(
    spark, tables, output
):
    link_rows = [
        link("twice", 1),
        link("twice", 1),
        link(None, 1),
        link("moved", 2),
        link("settled", 1, id=5000),
    ]
    source = tables(
        ledger=[
            *map(transaction, ["twice", "moved", "settled", "settled"]),
            transaction("open", "Corner Deli"),
        ],
        merchants=[
            merchant(1, "Corner Deli"),
            merchant(1, "Corner Deli"),
            merchant(2, "Corner Delis"),
        ],
        transaction_merchants=link_rows,
    )
    pairs_df = jobs.curate_links(spark, source, output)
    assert values(
        pairs_df, "transaction_id", "merchant_id", "status", "origin", "is_primary"
    ) == [
        ("moved", 1, "live", "merge", 1),
        ("moved", 2, "superseded", "stored", 0),
        ("open", 1, "live", "match", 1),
        ("settled", 1, "live", "stored", 1),
        ("twice", 1, "live", "stored", 1),
        (None, 1, "orphaned", "stored", 0),
    ]
    (links_df,) = read_tables(spark, output, "transaction_merchants")
    link_ids = dict(values(links_df, "transaction_id", "id"))
    assert link_ids["settled"] < link_ids["moved"] < link_ids["open"]


def test_remap_handles_null_and_duplicate_keys(spark, tables):
    link_rows = [
        link(None, 1),
        link("t1", None),
        link("t2", 1),
        link("t2", 1),
        link("t3", 1),
        link("gone", 1),
    ]
    source = tables(
        ledger=list(map(transaction, ["t1", "t2", "t3", "t3", None])),
        transaction_merchants=link_rows,
    )
    links_df, ledger_df = read_tables(spark, source, "transaction_merchants", "ledger")
    remapped_df = remap_links_to_survivors(
        links_df, make_df(spark, merchant_id=[1], survivor_id=[1]), ledger_df
    )
    assert values(remapped_df, "id", "status", "is_primary") == [
        (1, "orphaned", 0),
        (2, "orphaned", 0),
        (3, "kept", 1),
        (4, "kept", 0),
        (5, "kept", 1),
        (6, "orphaned", 0),
    ]


@pytest.mark.parametrize(
    ("links", "complaint"),
    [
        ([("t1", 1, 1, None), ("t1", 1, 0, "superseded")], "stored twice.*t1"),
        (
            [("t1", None, 0, "orphaned"), ("t1", None, 0, "orphaned")],
            "stored twice.*t1",
        ),
        ([("vetoed", 1, 1, None)], "rejected pair.*vetoed"),
        ([("t1", 1, 1, None), ("t1", 2, 1, None)], "one primary.*t1"),
        ([("t1", 1, None, None), ("t1", 2, 1, "superseded")], "one primary.*t1"),
    ],
)
def test_validate_links_reports_each_violation_type(spark, links, complaint):
    schema = (
        "transaction_id string, merchant_id bigint, is_primary int, stale_reason string"
    )
    previous_df = spark.createDataFrame(
        [("vetoed", 1, 0, "rejected"), (None, 1, 0, "rejected")], schema
    )
    valid_rows = [("t9", 1, 1, None), ("t8", 1, 0, "orphaned"), (None, 1, 1, None)]
    with pytest.raises(InvariantError, match=complaint):
        jobs._validate_links(
            spark.createDataFrame(valid_rows + links, schema),
            previous_df,
            pairs_once=True,
        )
