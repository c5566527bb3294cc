"""Test fuzzy matching, the match cascade and duplicate clustering against brute-force references."""

from __future__ import annotations

import math
import random
import shutil

import pyarrow.parquet as pq
import pytest

from tallybrook.cross_check import load_sql
from tallybrook.jobs.enrich import (
    enrich_transactions,
    enrich_transactions_snapshot,
    llm_prompt_queue,
    search_requests,
)
from tallybrook.jobs.flows import sync_enrich_serve
from tallybrook.operators import crowds
from tallybrook.plans import cascade
from tallybrook.reports.matching import (
    fuzzy_matches,
    fuzzy_matches_approx,
    merchant_duplicate_clusters,
)
from tallybrook.sources.store import read_tables
from tests import brute_force
from tests.support import link, merchant, rule, make_search_answer, transaction, values

OUTCOME_COLUMNS = ("transaction_id", "status", "merchant_key", "confidence")


def assert_top_three_matches(spark, source: str) -> None:
    ranked = brute_force.rank_matches(source, load_sql("unlinked"))
    expected = [
        (probe, rank, *match)
        for probe, matches in ranked.items()
        for rank, match in enumerate(matches[:3], 1)
    ]
    assert expected
    assert values(
        fuzzy_matches(spark, source), "probe_key", "rank", "merchant_id", "score"
    ) == sorted(expected)


def assert_sequential_cascade(spark, source: str) -> list[tuple]:
    outcomes = values(
        enrich_transactions(spark, source, dry_run=True),
        *OUTCOME_COLUMNS,
        "merchant_is_new",
    )
    assert outcomes == brute_force.run_match_cascade(source, in_order=True)
    return outcomes


def assert_clusters(spark, source: str) -> None:
    actual = values(
        merchant_duplicate_clusters(spark, source),
        "merchant_id",
        "cluster_id",
        "cluster_size",
        "survivor_id",
    )
    assert actual == brute_force.compute_clusters(source)


def test_duplicate_clusters(spark, awkward):
    assert_clusters(spark, awkward)


@pytest.fixture
def crowded(tables, monkeypatch) -> str:
    """Build dense blocks of chain names that differ only by store number, for both existing and new merchants."""
    monkeypatch.setattr(crowds, "CROWD_SIZE", 20)
    monkeypatch.setattr(cascade, "QUEUE_HEADS", (12, 40))
    rng = random.Random(9)

    def make_branch_names(chain: str, count: int) -> list[str]:
        return [
            f"{chain} {store_number}"
            for store_number in rng.sample(range(1000, 3000), count)
        ]

    merchant_names = (
        make_branch_names("corner market", 90)
        + make_branch_names("fuel stop", 30)
        + ["corner markets", "lone cafe", "lone cafe"]
    )
    rng.shuffle(merchant_names)
    new_names = make_branch_names("harbor pharmacy", 120)
    return tables(
        merchants=[
            merchant(merchant_id, name)
            for merchant_id, name in enumerate(merchant_names)
        ],
        ledger=[
            transaction(f"t{n}", name)
            for n, name in enumerate(
                make_branch_names("corner market", 40) + new_names + new_names[:30]
            )
        ],
        transaction_merchants=[link("t0", 50)],
        search_answers=[
            make_search_answer(name, "unrelated") for name in new_names[:100]
        ],
    )


def test_dense_block_does_not_change_approximate_matches(
    spark, crowded, tables, monkeypatch
):
    probe = "abcdefghijklmnopqrstuvwxyz0123456789abcd"
    # The best match has a different prefix and is missed. Of the other two, the weaker also passes a strict threshold.
    similar_names = [
        f"x{probe[1:5]}x{probe[6:]}",
        f"{probe[:12]}x{probe[13:-2]}x{probe[-1]}",
        f"{probe[:20]}xxx{probe[23:]}",
    ]
    merchant_names = [*brute_force.read_merchant_keys(crowded).values(), *similar_names]
    ledger = [transaction("t1", probe), transaction("t2", "corner market 7777")]
    tables(
        merchants=[merchant(*row) for row in enumerate(merchant_names)], ledger=ledger
    )
    results = []
    for block_size in (20, 2000):
        monkeypatch.setattr(crowds, "CROWD_SIZE", block_size)
        results.append(
            values(
                fuzzy_matches_approx(spark, crowded),
                "probe_key",
                "score",
                "merchant_id",
            )
        )
    assert results[0] == results[1] and results[0][0][:2] == (probe, 0.95)


def test_duplicate_clusters_in_dense_blocks(spark, crowded):
    assert_clusters(spark, crowded)


def assert_miss_rate_within_limit(
    matches: list[tuple], best_scores: dict[str, float], merchant_keys: dict[int, str]
) -> None:
    scores = {probe: score for probe, _, score in matches}
    assert len(scores) == len(matches)
    assert all(
        score == brute_force.score(probe, merchant_keys[merchant_id]) > 0.85
        for probe, merchant_id, score in matches
    )
    missed = [
        probe for probe, score in best_scores.items() if scores.get(probe) != score
    ]
    assert all(best_scores[probe] < 1 for probe in missed)
    assert len(missed) <= math.ceil(
        0.05 * sum(score < 1 for score in best_scores.values())
    )


def test_approximate_matching_recall_against_lossless_join(spark, data_dir):
    source = str(data_dir / "sf0.1")
    ledger_df, merchants_df, rules_df = read_tables(
        spark, source, "ledger", "merchants", "rule_entries"
    )
    best_scores = dict(
        values(
            cascade.find_closest_merchants(
                cascade.get_probe_keys(ledger_df, rules_df), merchants_df, 1
            ),
            "probe",
            "score",
        )
    )
    matches = values(
        fuzzy_matches_approx(spark, source), "probe_key", "merchant_id", "score"
    )
    assert_miss_rate_within_limit(
        matches, best_scores, brute_force.read_merchant_keys(source)
    )
