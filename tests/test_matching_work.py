"""Tests for the shuffle and storage volume of the merchant matching jobs. All rows and names are synthetic."""

from __future__ import annotations

import random
from unittest.mock import patch

import pytest

from tallybrook.jobs import enrich
from tallybrook.jobs.addresses import locate_searched_merchants
from tallybrook.jobs.flows import sync_enrich_serve
from tallybrook.jobs.links import supersede_links
from tallybrook.jobs.relink import relink_changed_transactions
from tallybrook.operators import bloom, crowds
from tallybrook.plans import cascade, duplicates
from tallybrook.plans import ledger as views
from tallybrook.reports.matching import merchant_duplicate_clusters
from tallybrook.sources.store import Store
from tests.shuffles import shuffled_bytes
from tests.support import (
    account,
    make_df,
    line,
    link,
    merchant,
    page,
    record,
    make_search_answer,
    transaction,
    values,
)

BRANCH_NAMES = [f"corner market {number}" for number in range(1000, 1030)]
TRANSACTION_IDS = [f"t{number:03d}" for number in range(300)]
# Payload bytes per wide row, and the total for shuffling every wide row once.
TEXT_LENGTH = 2000
SINGLE_PASS_BYTES = TEXT_LENGTH * len(TRANSACTION_IDS)


def make_incompressible_text(seed: int | str, length: int) -> str:
    """Return seeded random hex text that resists compression."""
    return random.Random(seed).randbytes(length // 2).hex()


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(crowds, "CROWD_SIZE", 20)


@pytest.fixture
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def tiny_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})


def test_stricter_passes_run_only_for_probes_in_dense_blocks(spark, small_crowds):
    isolated_names = [make_incompressible_text(seed, 20) for seed in range(10)]
    merchants_df = make_df(
        spark, id=range(40), normalized_name=BRANCH_NAMES + isolated_names
    )
    expected = {"corner market 1007x": 7} | {
        f"{name}x": merchant_id for merchant_id, name in enumerate(isolated_names, 30)
    }
    with patch.object(
        cascade, "closest_pairs", wraps=cascade.closest_pairs
    ) as join_spy:
        matches_df = cascade.find_closest_merchants(
            make_df(spark, probe=expected), merchants_df, 1
        )
    assert values(matches_df, "probe", "merchant_id") == sorted(expected.items())
    assert [call.args[0].count() for call in join_spy.call_args_list] == [
        1,
        0,
        len(isolated_names),
    ]


def test_daily_flow_does_not_shuffle_full_rows_of_linked_transactions(
    spark, tables, no_broadcasts
):
    source = tables(
        accounts=[account()],
        ledger=[
            transaction(txn_id, make_incompressible_text(txn_id, TEXT_LENGTH))
            for txn_id in TRANSACTION_IDS
        ],
        transaction_merchants=[link(txn_id, 1) for txn_id in TRANSACTION_IDS],
        merchants=[merchant(1, "Deli")],
        bank_pages=[page(1, {"added": [record("new", name="Deli")]})],
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        actual = values(
            sync_enrich_serve(spark, source), "normalized_name", "transaction_count"
        )
    assert actual == [("deli", len(TRANSACTION_IDS) + 1)]
    assert sum(shuffle_sizes) < SINGLE_PASS_BYTES / 2


@pytest.mark.parametrize("words", [1, 1000])
def test_unlinked_rows_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "MAX_STORED_WORDS", words)
    ledger_df = make_df(
        spark, transaction_id=[*TRANSACTION_IDS, TRANSACTION_IDS[-1], None]
    )
    links_df = make_df(
        spark, transaction_id=[*TRANSACTION_IDS[:200], TRANSACTION_IDS[0], "gone", None]
    )
    assert values(
        views.unlinked_with_bloom_filter(ledger_df, links_df), "transaction_id"
    ) == [*TRANSACTION_IDS[200:], TRANSACTION_IDS[-1], None]


def test_search_requests_does_not_shuffle_matched_rows(spark, tables, tiny_broadcasts):
    matched_rows = [
        transaction(
            txn_id,
            "Deli",
            personal_finance_category=make_incompressible_text(txn_id, TEXT_LENGTH),
        )
        for txn_id in TRANSACTION_IDS
    ]
    source = tables(
        ledger=[*matched_rows, transaction("open", "Odd Shop")],
        merchants=[merchant(1, "Deli")],
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        requests = values(
            enrich.search_requests(spark, source), "request", "transaction_count"
        )
    assert requests == [("Odd Shop other San Francisco", 1)]
    assert sum(shuffle_sizes) < SINGLE_PASS_BYTES / 2


def test_llm_answer_join_does_not_shuffle_prompts(spark, tables, no_broadcasts):
    city = make_incompressible_text(0, 20 * TEXT_LENGTH)
    answer = line(
        "llm_answers", {"transaction_id": TRANSACTION_IDS[0], "answer": "Odd Shop Inc"}
    )
    source = tables(
        ledger=[transaction(txn_id, "Odd Shop") for txn_id in TRANSACTION_IDS],
        journal_lines=[answer],
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        actual = values(
            enrich.llm_identify_businesses(spark, source, city=city), "status", "prompt"
        )
    assert [status for status, _ in actual] == ["identified"] + ["unanswered"] * (
        len(TRANSACTION_IDS) - 1
    )
    assert all(city in prompt for _, prompt in actual)
    assert sum(shuffle_sizes) < SINGLE_PASS_BYTES


def test_search_hit_text_is_not_shuffled(spark, tables):
    def make_answer(name: str, address: str) -> dict:
        return make_search_answer(name) | {
            "hits": [
                {
                    "title": name,
                    "content": f"{make_incompressible_text(name, TEXT_LENGTH)}. At {address}",
                }
            ]
        }

    old_address = "1 Old Rd, Pelloport, MN 55001"
    new_address = "2 New Rd, Pelloport, MN 55001"
    answers = [
        *(make_answer(name, old_address) for name in TRANSACTION_IDS),
        make_answer(TRANSACTION_IDS[0], new_address),
        make_search_answer(TRANSACTION_IDS[1], "unrelated"),
    ]
    source = tables(
        ledger=[transaction(name, name) for name in TRANSACTION_IDS[:3]],
        search_answers=answers,
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        actual = values(
            locate_searched_merchants(spark, source, dry_run=True),
            "merchant_key",
            "status",
            "address",
        )
    assert actual == [
        (TRANSACTION_IDS[0], "located", new_address),
        (TRANSACTION_IDS[1], "unconfirmed", None),
        (TRANSACTION_IDS[2], "located", old_address),
    ]
    assert sum(shuffle_sizes) < SINGLE_PASS_BYTES / 2


def test_merchant_lookup_evaluates_match_results_once(spark, tables):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    ledger = [transaction("t1", "Deli"), transaction("t2", "Odd Shop")]
    store = Store(spark, tables(ledger=ledger, merchants=[merchant(1, "Deli")]))
    matched_df = cascade.match_snapshot(
        *store.read_all("ledger", "merchants", "search_answers", "rule_entries")
    )
    resolved_df = enrich.with_merchants(
        store, matched_df.mapInArrow(count_rows, matched_df.schema)
    )
    assert values(resolved_df, "transaction_id", "merchant_id") == [
        ("t1", 1),
        ("t2", None),
    ]
    assert row_counter.value == len(ledger)


def test_prompt_queue_does_not_shuffle_matched_rows(spark, tables, tiny_broadcasts):
    matched_rows = [
        transaction(
            txn_id, "Deli", category=[make_incompressible_text(txn_id, TEXT_LENGTH)]
        )
        for txn_id in TRANSACTION_IDS
    ]
    source = tables(
        ledger=[*matched_rows, transaction("open", "Odd Shop")],
        merchants=[merchant(1, "Deli")],
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        assert values(
            enrich.llm_prompt_queue(spark, source), "transaction_id", "raw_name"
        ) == [("open", "Odd Shop")]
    assert sum(shuffle_sizes) < SINGLE_PASS_BYTES / 2


def test_supersede_links_shuffles_full_rows_only_for_new_links(
    spark, tables, tiny_broadcasts
):
    source = tables(
        ledger=[
            transaction(txn_id, make_incompressible_text(txn_id, TEXT_LENGTH))
            for txn_id in TRANSACTION_IDS
        ],
        merchants=[merchant(1, "Corner Market"), merchant(2, "Corner Markets")],
        transaction_merchants=[
            link(
                txn_id,
                1 + n % 2,
                raw_name=make_incompressible_text(txn_id, TEXT_LENGTH),
            )
            for n, txn_id in enumerate(TRANSACTION_IDS)
        ],
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        actual = values(
            supersede_links(spark, source), "merchant_id", "status", "is_primary"
        )
    assert actual == sorted(
        [(1, "created", 1), (1, "kept", 1), (2, "superseded", 0)]
        * (len(TRANSACTION_IDS) // 2)
    )
    assert sum(shuffle_sizes) < SINGLE_PASS_BYTES


def test_relink_does_not_shuffle_transactions_absent_from_bank_pages(
    spark, tables, no_broadcasts
):
    source = tables(
        accounts=[account()],
        ledger=[
            transaction(txn_id, make_incompressible_text(txn_id, TEXT_LENGTH))
            for txn_id in TRANSACTION_IDS
        ],
        transaction_merchants=[link(txn_id, 1) for txn_id in TRANSACTION_IDS],
        merchants=[merchant(1, "Deli"), merchant(2, "Bakery")],
        bank_pages=[
            page(
                1,
                {
                    "modified": [record(TRANSACTION_IDS[0], name="Bakery")],
                    "removed": [record(TRANSACTION_IDS[1])],
                },
            )
        ],
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        actual = values(
            relink_changed_transactions(spark, source),
            "transaction_id",
            "outcome",
            "stale_count",
        )
    assert actual == [
        (TRANSACTION_IDS[0], "relinked", 1),
        (TRANSACTION_IDS[1], "removed", 1),
    ]
    assert sum(shuffle_sizes) < SINGLE_PASS_BYTES / 2


def test_neighbour_search_sorts_only_names_in_dense_blocks(spark, tables, small_crowds):
    names = [*BRANCH_NAMES, "harbor cafe", "harbor cafes", "lone deli"]
    source = tables(merchants=[merchant(*row) for row in enumerate(names)])
    with patch.object(
        duplicates, "neighbours", wraps=duplicates.neighbours
    ) as neighbours_spy:
        clusters = values(
            merchant_duplicate_clusters(spark, source), "merchant_id", "cluster_id"
        )
    assert clusters == list(enumerate([0] * len(BRANCH_NAMES) + [30, 30, 32]))
    assert values(neighbours_spy.call_args.args[0], "name") == BRANCH_NAMES
