"""Test the generic operators against plain Python reference implementations."""

from __future__ import annotations

import random
import string
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, collect_list, expr

from tallybrook.operators import first_come, similarity_join
from tallybrook.operators.bloom import build_bloom_filter
from tallybrook.operators.components import connected_components
from tallybrook.operators.first_come import resolve_claims
from tallybrook.operators.joins import salted_join
from tallybrook.operators.keyed import with_surrogate_ids
from tallybrook.operators.ordered import with_lag
from tallybrook.operators.similarity_join import meetings, find_similar_pairs
from tests import brute_force
from tests.support import make_df, values


def make_mutated_names(seed: int) -> list[str]:
    """Generate variants of random strings of varied lengths over small alphabets, with similarity near the threshold."""
    rng, names = random.Random(seed), {""}
    for length in (1, 2, 3, 5, 7, 10, 14, 20, 27, 40, 54, 60, 90, 230):
        alphabet = rng.choice(["ab", "abc d1", "aeioustn é🧾"])
        original = rng.choices(alphabet, k=length)
        for _ in range(10 if length < 100 else 3):
            chars = list(original)
            for _ in range(rng.randint(0, length // 5 + 1)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            names.add("".join(chars))
    return sorted(names)


@pytest.mark.parametrize("seed, threshold", [(1, 0.85), (2, 0.85), (3, 0.94), (4, 0.7)])
def test_similarity_join_matches_brute_force(spark, seed, threshold):
    names = make_mutated_names(seed)
    # The join segments whichever side has more names, so cover both cases.
    probes, targets = (names, names[:-1]) if seed % 2 else (names[:-1], names)
    expected = brute_force.similar(probes, targets, threshold)
    assert sum(probe != target for probe, target, _ in expected) > 50
    pairs_df = find_similar_pairs(
        make_df(spark, probe=probes), make_df(spark, target=targets), threshold
    )
    assert values(pairs_df, "probe", "target", "score") == expected


@pytest.mark.parametrize("probe_count", [12, 90])
def test_similarity_join_is_unchanged_by_tiling(spark, monkeypatch, probe_count):
    monkeypatch.setattr(similarity_join, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(similarity_join, "TILE", (5, 9))
    monkeypatch.setattr(similarity_join, "COUNTED_ONE_IN", 2)
    names = [f"corner market {i * 37:04d}" for i in range(90)]
    pairs_df = find_similar_pairs(
        make_df(spark, probe=names[:probe_count]), make_df(spark, target=names)
    )
    assert values(pairs_df, "probe", "target", "score") == brute_force.similar(
        names[:probe_count], names
    )


def test_very_long_names_are_compared_without_truncation(spark):
    rng = random.Random(3)
    prefix, suffix, other_suffix = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (6000, 4000, 4000)
    )
    targets = [prefix + "x" + suffix, prefix + other_suffix]
    pairs_df = find_similar_pairs(
        make_df(spark, probe=[prefix + suffix]), make_df(spark, target=targets)
    )
    assert values(pairs_df, "target") == targets[:1]


def test_unrelated_long_names_generate_few_candidate_pairs(spark):
    rng = random.Random(4)
    probes, targets = (
        ["".join(rng.choices(string.ascii_lowercase, k=70)) for _ in range(100)]
        for _ in range(2)
    )
    assert (
        meetings(make_df(spark, probe=probes), make_df(spark, target=targets)).count()
        < 0.1 * 100 * 100
    )


@pytest.mark.parametrize("spread", ["even", "front", "back"])
def test_long_names_are_candidates_regardless_of_deletion_positions(spark, spread):
    rng, longer, shorter = random.Random(5), [], []
    for length in (64, 66, 69, 73, 88, 120, 199, 368, 405, 450):
        name, num_deletions = (
            "".join(rng.choices(string.ascii_letters, k=length)),
            (length * 6 - 1) // 23,
        )
        evenly_spaced = {i * length // num_deletions for i in range(num_deletions)}
        deleted_positions = {
            "even": evenly_spaced,
            "front": range(num_deletions),
            "back": range(length - num_deletions, length),
        }[spread]
        longer.append(name)
        shorter.append(
            "".join(
                char for pos, char in enumerate(name) if pos not in deleted_positions
            )
        )
    probes = longer[::2] + shorter[1::2]
    targets = shorter[::2] + longer[1::2]
    candidates_df = (
        meetings(make_df(spark, probe=probes), make_df(spark, target=targets))
        .select("probe", "target")
        .distinct()
    )
    assert set(zip(probes, targets)) <= set(values(candidates_df, "probe", "target"))


def test_similarity_threshold_is_exclusive(spark):
    probe = "abcdefghijklmnopqrst"
    targets = ["abcdefghijklmnopqxyz", "abcdefghijklmnopqryz"]
    pairs_df = find_similar_pairs(
        make_df(spark, probe=[probe]), make_df(spark, target=targets)
    )
    assert values(pairs_df, "target", "score") == [(targets[1], 0.9)]


@pytest.mark.parametrize("tail_edges", [0, 1000])
def test_connected_components_handles_chains_and_stars(spark, tail_edges):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(120)] + [(200, n) for n in range(201, 300)]
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(45)] * 2
    a, b = zip(*edges)
    labels_df = connected_components(make_df(spark, a=a, b=b), tail_edges)
    actual = values(
        labels_df.groupBy("leader").agg(collect_list("node").alias("nodes")),
        "sort_array(nodes)",
    )
    assert actual == brute_force.groups({*a, *b}, edges)


@pytest.mark.parametrize("tail_rows, task_rows", [(0, 1), (0, 1000), (1000, 1000)])
def test_resolve_claims_matches_sequential_processing(spark, tail_rows, task_rows):
    rng = random.Random(6)
    queue = [
        (f"k{rng.randrange(40)}", {f"k{rng.randrange(50)}" for _ in range(2)})
        for _ in range(80)
    ]
    queue += [(f"chain{n}", {f"chain{n - 1}", f"chain{n + 1}"}) for n in range(50)]
    expected = {}
    for turn, (key, blockers) in enumerate(queue):
        if not expected.keys() & {key, *blockers}:
            expected[key] = turn
    turns, keys, blockers = zip(
        *(
            (n, key, b)
            for n, (key, blocking_keys) in enumerate(queue)
            for b in {key, *blocking_keys}
        )
    )
    winners_df = resolve_claims(
        make_df(spark, turn=turns, key=keys, blocker=blockers), tail_rows, task_rows
    )
    assert values(winners_df, "key", "turn") == sorted(expected.items())


def test_resolve_claims_handles_long_chain_in_one_pass(spark):
    chain_df = spark.range(120_000).selectExpr(
        "id AS turn", "string(id) AS key", "explode(sequence(id - 1, id + 1))"
    )
    with patch.object(first_come, "_served", wraps=first_come._served) as served_spy:
        winners_df = resolve_claims(
            chain_df.selectExpr("turn", "key", "string(col) AS blocker")
        )
    assert sorted(winners_df.toArrow()["turn"].to_pylist()) == list(
        range(0, 120_000, 2)
    )
    assert served_spy.call_count == 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_bloom_filter(
        spark.range(3000).selectExpr("string(id) AS key")
    )
    filtered_df = spark.range(100_000).filter(might_contain(expr("string(id)")))
    ((true_positives, false_positives),) = values(
        filtered_df, "count_if(id < 3000)", "count_if(id >= 3000)"
    )
    assert true_positives == 3000 and false_positives < 500


def test_lag_carries_last_non_null_value_across_buckets(spark):
    rng = random.Random(8)
    last_by_group = {}
    expected = []
    for position in range(200):
        group = rng.choice("aab")
        value = position if rng.random() < 0.1 else None
        expected.append((position, group, value, last_by_group.get(group)))
        last_by_group[group] = last_by_group.get(group) if value is None else value
    positions, groups, input_values, _ = zip(*expected)
    df = make_df(spark, place=positions, group=groups, value=input_values)
    result_df = with_lag(
        df,
        col("value"),
        "previous",
        keys=["group"],
        order=["place"],
        stretch=expr("place div 7"),
    )
    assert values(result_df, "place", "group", "value", "previous") == expected


def test_salted_join_matches_plain_join(spark):
    left_df = make_df(
        spark, key=["hot"] * 40 + ["cold", "lone", None], a=[1, 1, *range(41)]
    )
    right_df = make_df(spark, key=["hot"] * 5 + ["cold", None], b=range(7))
    joined_df = salted_join(left_df, right_df, "key", rows_per_slice=6)
    assert values(joined_df, "key", "a", "b") == values(
        left_df.join(right_df, "key"), "key", "a", "b"
    )


def test_surrogate_ids_are_unused_unique_and_deterministic(spark):
    df = spark.range(20_000).toDF("key")
    existing_ids_df = make_df(spark, id=[3, 70])
    first_run, second_run = (
        values(
            with_surrogate_ids(df.repartition(n), "key", "id", existing_ids_df),
            "key",
            "id",
        )
        for n in (1, 5)
    )
    assert first_run == second_run
    assert len({new_id for _, new_id in first_run}) == 20_000
    assert min(new_id for _, new_id in first_run) > 70
    assert (
        min(values(with_surrogate_ids(df, "key", "id", existing_ids_df.limit(0)), "id"))
        > 0
    )
