"""Tests for candidate pair counts of both similarity joins and recall of the lossy one. All names are synthetic."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.operators import segments
from tallybrook.operators.segments import (
    MAX_COUNTERS,
    PLAIN,
    TOLERANT,
    SegmentLayouts,
    segment_index_signatures,
    segment_query_signatures,
)
from tallybrook.operators.similarity_join import meetings, find_similar_pairs
from tests.brute_force import score
from tests.support import make_df, values


def word(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=length))


def mutate_to_threshold(rng: random.Random, name: str) -> str:
    """Apply random edits to the name and return the last variant that scores above the similarity threshold."""
    mutated = candidate = name
    while score(candidate, name) > 0.85:
        mutated = candidate
        pos = rng.randrange(len(candidate))
        candidate = (
            mutated[:pos]
            + word(rng, rng.randint(0, 1))
            + mutated[pos + rng.randint(0, 1) :]
        )
    return mutated


def count_unrelated_candidate_pairs(
    spark, pattern: str, count: int, lossy: bool
) -> int:
    rng = random.Random(count)
    probes, targets = (
        [pattern.format(word(rng, 14)) for _ in range(count)] for _ in range(2)
    )
    return meetings(
        make_df(spark, probe=probes), make_df(spark, target=targets), lossy=lossy
    ).count()


def test_chosen_segment_layout_has_minimum_cost():
    num_levels = 4
    num_delays = 5
    kinds = PLAIN + TOLERANT
    costs = (
        np.random.default_rng(1)
        .integers(0, 50, (num_levels, num_delays, len(kinds), 20))
        .astype(np.float32)
    )

    def enumerate_layouts(level: int, min_start: int) -> list[tuple]:
        """Return all layouts from `level` onward whose first segment starts at or after offset `min_start`."""
        return [()] * (level == num_levels) + [
            ((level, start - level, kind), *rest)
            for kind, (length, strength) in enumerate(kinds * (level < num_levels))
            for start in range(min_start, num_levels + num_delays - length + 1)
            for rest in enumerate_layouts(level + strength, start + length - 1)
        ]

    for name_idx, choices in enumerate(
        np.transpose(SegmentLayouts(kinds).cheapest(costs)).tolist()
    ):
        layout_costs = {
            layout: sum(costs[*segment, name_idx] for segment in layout)
            for layout in enumerate_layouts(0, 0)
        }
        chosen_layout = tuple(
            (level, delay, kind)
            for level, (delay, kind) in enumerate(choices)
            if kind >= 0
        )
        assert layout_costs[chosen_layout] == min(layout_costs.values())


@pytest.mark.parametrize(
    "kinds", [PLAIN[:1], *((PLAIN[-1], kind) for kind in TOLERANT)]
)
def test_each_segment_kind_matches_with_insertions_at_any_position(kinds, monkeypatch):
    def make_variants(extra_char: str, text: str = "abcdefghijkl") -> list[str]:
        positions = combinations_with_replacement(range(len(text) + 1), 2)
        return [
            extra_char.join([text[:first], text[first:second], text[second:]])
            for first, second in positions
        ]

    monkeypatch.setattr(segments, "PLAIN", kinds)
    monkeypatch.setattr(segments, "TOLERANT", ())
    query_signatures = segment_query_signatures(
        pa.array(make_variants("x")), Fraction("0.85"), np.ones(MAX_COUNTERS, np.uint8)
    ).to_pylist()
    index_signatures = list(
        map(
            set,
            segment_index_signatures(
                pa.array(make_variants("y")), Fraction("0.85")
            ).to_pylist(),
        )
    )
    assert not any(
        indexed.isdisjoint(query)
        for query in query_signatures
        for indexed in index_signatures
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.text(string.ascii_lowercase, min_size=1, max_size=45), st.integers(0, 2**32 - 1)
)
def test_similar_names_share_a_signature_regardless_of_frequency_counts(name, seed):
    rng = random.Random(seed)
    threshold = Fraction("0.85")
    counters = np.ones(MAX_COUNTERS, np.uint8)
    variants = pa.array(mutate_to_threshold(rng, name) for _ in range(30))
    hot_buckets = (
        segment_index_signatures(variants, threshold)
        .flatten()
        .to_numpy()[:: rng.randint(1, 9)]
        % MAX_COUNTERS
    )
    counters[hot_buckets] = np.random.default_rng(seed).integers(
        1, 256, len(hot_buckets)
    )
    (query_signatures,) = segment_query_signatures(
        pa.array([name]), threshold, counters
    ).to_pylist()
    for index_signatures in segment_index_signatures(variants, threshold).to_pylist():
        assert set(query_signatures) & set(index_signatures)


@pytest.mark.parametrize("pattern", ["restaurant {}", "{} coffee roasters"])
def test_segments_avoid_token_shared_by_all_names(spark, pattern):
    # Equal-length segments would make every pair a candidate. Here a name queries at most 25 of its own bigrams.
    assert (
        count_unrelated_candidate_pairs(spark, pattern, 1000, lossy=False)
        < 1.1 * 25 / 26**2 * 1000**2
    )


def test_sketch_recall_is_high_for_edits_at_any_position(spark):
    rng = random.Random(1)
    generators = {
        "short": lambda: word(rng, rng.randint(5, 14)),
        "long": lambda: word(rng, rng.randint(15, 70)),
        "same start": lambda: f"restaurant {word(rng, 12)}",
        "same end": lambda: f"{word(rng, 12)} coffee roasters",
    }
    originals = {
        kind: [generate() for _ in range(500)] for kind, generate in generators.items()
    }
    expected_pairs = {
        kind: {(mutate_to_threshold(rng, name), name) for name in names}
        for kind, names in originals.items()
    }
    expected_pairs["early gaps"] = {
        (name[:2] + name[3:6] + name[7:], name) for name in originals["long"]
    }
    probes, targets = (
        sorted(set(side)) for side in zip(*set.union(*expected_pairs.values()))
    )
    pairs_df = find_similar_pairs(
        make_df(spark, probe=probes), make_df(spark, target=targets), lossy=True
    )
    actual_pairs = set(values(pairs_df, "probe", "target"))
    recall = {
        kind: len(expected & actual_pairs) / len(expected)
        for kind, expected in expected_pairs.items()
    }
    assert min(recall.values()) >= 0.95, recall


def test_sketch_candidate_pairs_scale_near_linearly_with_shared_prefix(spark):
    small, large = (
        count_unrelated_candidate_pairs(spark, "restaurant {}", count, lossy=True)
        for count in (1000, 4000)
    )
    assert large < 4**1.3 * small, (small, large)
