"""Tests for the lossless similarity join on memos and other long names. All names are synthetic."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.functions.similarity import score_above
from tallybrook.operators.chunks import (
    CHUNK_WIDTHS,
    chunk_index_signatures,
    select_min_cost_chunks,
    chunk_query_signatures,
)
from tallybrook.operators.segments import MAX_COUNTERS, MAX_SEGMENTED_SLACK
from tallybrook.operators.similarity_join import meetings, find_similar_pairs
from tests.support import make_df, values


def letters(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=length))


def test_selects_min_cost_disjoint_chunks():
    costs = np.random.default_rng(1).random((17, len(CHUNK_WIDTHS)))
    chunks = [
        (start, width_idx)
        for start, width_idx in np.ndindex(costs.shape)
        if start + CHUNK_WIDTHS[width_idx] <= len(costs)
    ]
    cost_by_subset = {
        subset: sum(costs[chunk] for chunk in subset)
        for subset in combinations(chunks, 3)
        if all(
            start + CHUNK_WIDTHS[width_idx] <= next_start
            for (start, width_idx), (next_start, _) in pairwise(subset)
        )
    }
    total_cost, selected_mask = select_min_cost_chunks(costs, 3)
    assert (
        cost_by_subset[tuple(zip(*selected_mask.nonzero()))]
        == min(cost_by_subset.values())
        == pytest.approx(total_cost)
    )
    assert select_min_cost_chunks(costs, 5)[0] == np.inf


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(50, 200),
    st.sampled_from(["0.8", "0.85", "0.94"]),
    st.integers(0, 2**32 - 1),
)
def test_chunk_signatures_overlap_under_adversarial_insertions(
    common_length, threshold, seed
):
    rng = random.Random(seed)
    threshold = Fraction(threshold)
    slack = -int((2 * common_length - 2 * common_length / threshold) // 1) - 1
    query_chars, index_chars = (
        [chr(0x4E00 + pos) for pos in range(common_length)] for _ in range(2)
    )
    phase = rng.random()
    switch_at = rng.randint(0, slack)
    direction = rng.choice([1, -1])
    for i in range(slack):
        chars, extra_char = [(query_chars, "x"), (index_chars, "y")][::direction][
            i >= switch_at
        ]
        chars[int((i + phase) * common_length / slack)] += extra_char
    index_signatures = (
        chunk_index_signatures(pa.array(["".join(index_chars)]), threshold, 1000)
        .flatten()
        .to_numpy()
    )

    # Bias chunk selection away from all of the indexed name's signatures, especially its class signature.
    counters = np.zeros(MAX_COUNTERS, np.uint8)
    counters[index_signatures % MAX_COUNTERS] = np.where(
        abs(index_signatures) < MAX_COUNTERS, 255, 1
    )
    query_signatures = (
        chunk_query_signatures(pa.array(["".join(query_chars)]), threshold, counters)
        .flatten()
        .to_numpy()
    )
    assert (
        slack <= MAX_SEGMENTED_SLACK
        or np.isin(query_signatures, index_signatures).any()
    )


@pytest.mark.parametrize("threshold", [0.7, 0.85])
def test_similarity_join_matches_brute_force_across_name_lengths(spark, threshold):
    rng = random.Random(1)
    targets = [
        letters(rng, length)
        for length in (3, *range(40, 75, 3), 120, 450, 900, 1020, 1030, 1400)
    ]

    def mutate(name: str, delete_rate: float, insert_rate: float) -> str:
        return "".join(
            char * (rng.random() >= delete_rate) + "0" * (rng.random() < insert_rate)
            for char in name
        )

    probes = sorted(
        {
            mutate(name, *rates)
            for name in targets
            for rates in [(0.24, 0), (0.13, 0.13), (0, 0.32)]
        }
    )
    expected = {
        (probe, target)
        for probe in probes
        for target in targets
        if score_above(probe, target, threshold)
    }
    pairs_df = find_similar_pairs(
        make_df(spark, probe=probes), make_df(spark, target=targets), threshold
    )
    assert set(values(pairs_df, "probe", "target")) == expected and len(expected) > len(
        targets
    )


@pytest.mark.parametrize(
    ("template", "length"), [("online transfer to {}", 80), ("{}", 500)]
)
def test_unrelated_memos_generate_few_candidate_pairs(spark, template, length):
    rng, count = random.Random(2), 200
    probes, targets = (
        [template.format(letters(rng, length)) for _ in range(count)] for _ in range(2)
    )
    assert (
        meetings(make_df(spark, probe=probes), make_df(spark, target=targets)).count()
        < 0.05 * count**2
    )
