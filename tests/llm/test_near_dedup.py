"""Test MinHash signatures against exact Jaccard similarity, and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallybrook.llm import near_dedup
from tallybrook.llm.corpus import read_table
from tallybrook.llm.minhash import (
    choose_band_width,
    compute_shingle_sets,
    compute_signatures,
)
from tallybrook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallybrook.llm.queries import near_duplicates
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(rows, width: int, threshold_percent: int) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            groups[a] is not groups[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_percent * len(shingles[a] | shingles[b])
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("size", [8, 1000])
def test_signatures_estimate_jaccard_even_when_most_bins_are_densified(size):
    texts = [
        make_numbered_words(start, start + size)
        for pair in range(60)
        for start in (pair * 9999, pair * 9999 + size // 4)
    ]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 1))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.6, abs=0.02)


def test_chooses_widest_band_within_false_negative_rate():
    assert [choose_band_width(similarity, 1e-4) for similarity in (0.8, 0.85, 1.0)] == [
        6,
        8,
        256,
    ]


def test_groups_match_brute_force_for_threshold_cases_chains_and_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "HUB_GROWTH", 6)
    monkeypatch.setattr(near_dedup, "BROADCAST_IDS", 0)
    rng = random.Random(1)
    base_words = prose(1, 120).split()
    cluster = [
        " ".join(
            f"x{rng.random()}" if rng.random() < 0.02 else word for word in base_words
        )
        for _ in range(150)
    ]
    chain = [
        make_numbered_words(1000 + 5 * step, 1100 + 5 * step) for step in range(30)
    ]
    texts = [
        *cluster,
        *chain,
        make_numbered_words(0, 22),
        make_numbered_words(0, 19),
        make_numbered_words(50, 72),
        make_numbered_words(50, 68),
    ]
    texts += [
        "One Two",
        "one\ttwo\n",
        "one",
        "É",
        "é",
        None,
        "",
        " ",
        prose(2, 50_000),
        prose(2, 49_000),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -9))
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, rows), SimilarityConfig(words=3, percent=85)
    )
    assert sorted(groups_df.collect()) == brute_force_near_dedup(rows, 3, 85)


def test_connects_bucket_members_that_are_dissimilar_to_their_hub(spark):
    rows = [
        (0, make_numbered_words(500, 600)),
        (1, make_numbered_words(0, 100)),
        (2, make_numbered_words(10, 110)),
        (3, make_numbered_words(20, 120)),
    ]
    nodes = spark.range(4).selectExpr(
        "id AS node", "100L AS n_shingles", "array(7L) AS buckets"
    )
    component_by_node = dict(
        near_dedup._find_connected_components(
            nodes, make_corpus(spark, rows), SimilarityConfig(words=1)
        ).collect()
    )
    assert (
        set(component_by_node) == {1, 2, 3}
        and len(set(component_by_node.values())) == 1
    )


def test_documents_sharing_only_a_template_are_not_compared_pairwise(
    spark, monkeypatch
):
    rows = [
        (
            doc_id,
            f"{make_numbered_words(0, 100)} {make_numbered_words(200 * doc_id, 200 * doc_id + 12)}",
        )
        for doc_id in range(1, 1000)
    ]
    rows += [(1000, rows[500][1] + " more"), (1001, rows[700][1] + " more")]
    hub_counts = []
    original_as_hubs = near_dedup._as_hubs

    def count_hubs(hubs):
        hub_counts.append(hubs.select("node").distinct().count())
        return original_as_hubs(hubs)

    monkeypatch.setattr(near_dedup, "_as_hubs", count_hubs)
    duplicates_df = find_near_duplicate_groups(
        make_corpus(spark, rows), SimilarityConfig(words=3, percent=85)
    ).filter("NOT kept")
    assert sorted(
        (row.doc_id, row.component_id) for row in duplicates_df.collect()
    ) == [(1000, 501), (1001, 701)]
    assert sum(hub_counts) < 30


def test_candidate_pairs_near_threshold_are_compared_only_once(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "HUB_GROWTH", 3)
    rng = random.Random(2)
    base_words = make_numbered_words(0, 120).split()
    edit_positions = [set(rng.sample(range(2, 118, 3), 4)) for _ in range(200)]
    rows = list(
        enumerate(
            " ".join(word + "x" * (i in positions) for i, word in enumerate(base_words))
            for positions in edit_positions
        )
    )
    pairs_per_pass = []
    original_confirm = near_dedup._confirm

    def record_pairs(edges, *args):
        pairs_per_pass.append(edges.collect())
        return original_confirm(edges, *args)

    monkeypatch.setattr(near_dedup, "_confirm", record_pairs)
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, rows), SimilarityConfig(words=3, percent=85)
    )
    assert sorted(groups_df.collect()) == brute_force_near_dedup(rows, 3, 85)
    assert len(pairs_per_pass) > 2 and set(
        Counter(pair for pairs in pairs_per_pass for pair in pairs).values()
    ) == {1}


def test_keeps_one_row_per_group_on_edge_case_rows(spark):
    duplicates = [
        (10, prose(6, 40).upper().lower()),
        (11, prose(7, 40) + " more"),
        (None, prose(6, 40)),
    ]
    documents = with_clashing_columns(
        make_corpus(spark, make_edge_case_documents() + duplicates)
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter({*make_edge_case_documents(), duplicates[2]})


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    expected = brute_force_near_dedup(
        read_table(spark, source_dir, "documents").select("doc_id", "text").collect(),
        3,
        85,
    )
    assert sorted(near_duplicates(spark, source_dir).collect()) == expected
    assert not all(kept for *_, kept in expected)
