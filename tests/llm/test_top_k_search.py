"""Tests for block-max top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallybrook.cross_check import load_sql
from tallybrook.llm import top_k_search as search_module
from tallybrook.llm.block_max import NO_SCORE, BlockIndex
from tallybrook.llm.queries import nearest_vectors
from tallybrook.llm.top_k_search import quantize, top_k_search
from tests.llm.support import table, with_clashing_columns
from tests.support import difference, run_sql


def brute_force_top_k(query_ids, vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidates = [
            (-sum(map(int.__mul__, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in set(vectors) - {query_id}
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(rows)


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    )


def test_prunes_blocks_with_upper_bound_below_kth_score():
    centroids = np.repeat(np.eye(32, dtype=np.int64), 16, axis=0)
    vectors = 50 * centroids + np.random.default_rng(1).integers(-2, 3, centroids.shape)
    index = BlockIndex(np.arange(512), vectors, 16)
    query_ids = np.arange(0, 512, 20)
    ids, _ = index.search(query_ids, vectors[query_ids], 5)
    assert ids.ravel().tolist() == [
        row[2]
        for row in brute_force_top_k(query_ids, dict(enumerate(vectors.tolist())), 5)
    ]
    assert index.blocks_scored == len(query_ids)


def test_score_threshold_from_another_shard_prunes_blocks_and_keeps_ties():
    index = BlockIndex(np.arange(8), np.arange(8)[:, None], 2)
    ids, scores = index.search(np.array([-1]), np.array([[1]]), 5, floors=np.array([5]))
    assert ids[scores != NO_SCORE].tolist() == [7, 6, 5] and index.blocks_scored == 2


def test_queries_are_not_routed_to_shards_with_low_upper_bound(spark, monkeypatch):
    centroids = np.repeat(np.eye(16, dtype=np.int64), 64, axis=0)
    vectors = dict(
        enumerate(
            (
                50 * centroids
                + np.random.default_rng(1).integers(-2, 3, centroids.shape)
            ).tolist()
        )
    )
    probes = []
    original_search = search_module._VectorShards.search

    def spy_search(shards, probes_df, *args):
        probes.extend(probes_df.select("vec_id", "shard").collect())
        return original_search(shards, probes_df, *args)

    monkeypatch.setattr(search_module._VectorShards, "search", spy_search)
    vectors_df = make_vectors_df(spark, vectors.items())
    query_ids = range(0, 256, 4)
    result_df = top_k_search(
        vectors_df.filter(col("vec_id").isin(*query_ids)),
        vectors_df,
        5,
        block_size=8,
        vectors_per_shard=64,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(query_ids, vectors, 5)
    # Each cluster spans at most three of the sixteen shards, and the queries come from four clusters.
    assert (
        len(set(probes)) == len(probes) <= 3 * len(query_ids)
        and len({row.shard for row in probes}) <= 5
    )


def test_handles_ties_and_duplicate_vectors_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(search_module, "BOUNDS_PER_TILE", 2)
    rng = random.Random(1)
    vectors = {
        vec_id: rng.choices([-1, 0, 1], k=4) if vec_id % 3 else [1, 1, 0, -1]
        for vec_id in range(-50, 250)
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    result_df = top_k_search(
        queries_df,
        vectors_df,
        7,
        block_size=4,
        vectors_per_shard=70,
        queries_per_group=25,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        range(-50, 250, 5), vectors, 7
    )


def test_handles_edge_case_rows(spark):
    vectors = {
        1: [2**31, 1],
        2: [2**31 - 1, 3],
        3: [-(2**31)],
        4: [],
        5: [1, 2, 3],
        6: [0, 5],
    }
    ignored_rows = [(6, [0, 5]), (6, [1, 0]), (None, [1]), (7, None), (8, [1, None])]
    df = make_vectors_df(spark, [*vectors.items(), *ignored_rows])
    assert sorted(top_k_search(df, df).collect()) == brute_force_top_k(
        vectors, vectors, 20
    )
    assert sorted(
        top_k_search(df, df, 2, vectors_per_shard=2).collect()
    ) == brute_force_top_k(vectors, vectors, 2)
    assert (
        top_k_search(df, df.limit(0)).collect()
        == top_k_search(df.limit(0), df).collect()
        == []
    )


def test_searches_large_magnitude_vectors_and_raises_only_if_a_required_score_overflows(
    spark,
):
    vectors = {0: [64, 0], 1: [64 * 10**8, 0], 2: [32, 0], 20: [0, 64 * 10**8]}
    df = make_vectors_df(spark, [*vectors.items(), (21, [-(2**62), -(2**62)])])
    assert sorted(
        top_k_search(df.filter("vec_id % 20 = 0"), df, 3).collect()
    ) == brute_force_top_k([0, 20], vectors, 3)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        top_k_search(df.filter("vec_id = 0"), df, 4).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001, 0.0], None, [1.0, None], [math.nan], [-math.inf], []]
    df = table(spark, zip(embeddings), embedding=pa.list_(pa.float32()))
    quantized = [row[0] for row in df.select(quantize(col("embedding"), 64)).collect()]
    assert quantized == [[32, -1, 0], None, None, None, None, []]


def test_sample_data_matches_reference_sql(spark, data_dir):
    expected = run_sql(load_sql("nearest_vectors"), data_dir / "sf0.1")
    assert len(expected) == 2000
    assert (
        difference(nearest_vectors(spark, str(data_dir / "sf0.1")).toArrow(), expected)
        is None
    )
