"""Tests for anchors, suffix array levels and end-to-end substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm.anchors import find_passages
from tallybrook.llm.arrays import to_bytes_and_offsets, ranges
from tallybrook.llm.corpus import read_table
from tallybrook.llm.queries import repeated_substrings
from tallybrook.llm.suffix_dedup import (
    DocumentBundles,
    PartitionSizes,
    find_repeats,
    remove_repeats,
)
from tallybrook.llm.suffix_levels import SuffixLevels
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    brute_force_substring_dedup,
    with_clashing_columns,
)


def found_in(spark, rows, length: int, sizes: PartitionSizes) -> Counter:
    result_rows = find_repeats(
        with_clashing_columns(make_corpus(spark, rows)), length, sizes
    ).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.remaining))
        for row in result_rows
    )


def test_passages_cover_each_window_once_and_equal_windows_share_an_anchor():
    shared_text = prose(1, 3000)
    data, offsets = to_bytes_and_offsets(
        pa.array(
            [
                prose(2, 4000) + shared_text,
                "",
                "short",
                "ab" * 900,
                shared_text + "x" * 100,
            ]
        )
    )
    passages = find_passages(data, offsets, 100)
    starts = ranges(passages.starts, passages.windows)
    assert np.array_equal(
        starts, ranges(offsets[:-1], np.maximum(np.diff(offsets) - 99, 0))
    )
    anchor_by_window = {}
    for start, anchor in zip(starts, np.repeat(passages.anchors, passages.windows)):
        assert (
            anchor_by_window.setdefault(data[start : start + 100].tobytes(), anchor)
            == anchor
        )
    assert len(passages.starts) < len(starts) / 25


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=200), st.integers(1, 9)
)
def test_levels_report_duplicates_and_stay_sorted_and_compacted(text, batch_size):
    windows = [text[start : start + 4] for start in range(len(text) - 3)]
    suffix_levels = SuffixLevels(np.array(text, np.uint8), 4)
    positions = np.arange(len(windows))
    duplicates = [
        pos
        for start in positions[::batch_size]
        for pos in suffix_levels.add(positions[start : start + batch_size])
    ]
    assert sorted(duplicates) == [
        pos for pos, window in enumerate(windows) if window in windows[:pos]
    ]
    size_tiers = [len(level).bit_length() for level in suffix_levels.levels]
    assert size_tiers == sorted(set(size_tiers), reverse=True)
    assert all(
        list(level) == sorted(level, key=windows.__getitem__)
        for level in suffix_levels.levels
    )


def test_handles_edge_case_rows_overlaps_and_length_boundary(spark):
    passage = prose(20, 80)
    min_length_text = "".join(random.Random(1).choices("abcdefghij", k=100))
    rows = [
        *make_edge_case_documents(),
        (30, f"{prose(30, 20)} {passage}"),
        (20, f"{passage} between {passage}"),
        (40, min_length_text),
        (41, f"<{min_length_text}>"),
        (42, min_length_text[:99]),
        (43, min_length_text[:50]),
        (44, min_length_text[50:]),
        (45, "y" * 101),
        (46, prose(4, 60_000)[200_000:200_300]),
    ]
    assert found_in(spark, rows, 100, PartitionSizes()) == Counter(
        brute_force_substring_dedup(rows, 100)
    )


@pytest.mark.parametrize("lane_bundles", [3, PartitionSizes().lane_bundles])
def test_hot_passages_and_small_shards_match_brute_force(spark, lane_bundles):
    line = prose(1, 4)
    passage = prose(2, 30)
    rng = random.Random(3)
    rows = [
        (i, f"{prose(i % 70, 3)} {line} {prose(i % 50, 3)} {passage}")
        for i in range(300)
    ]
    rows += [
        (1000 + i, "".join(rng.choices(["ab", "ab", "ab", "c"], k=150)))
        for i in range(30)
    ]
    sizes = PartitionSizes(
        bundle_bytes=10_000, shard_windows=5000, slice_windows=300, batch_windows=64
    )
    sizes = sizes._replace(lane_bundles=lane_bundles)
    assert found_in(spark, rows, 50, sizes) == Counter(
        brute_force_substring_dedup(rows, 50)
    )


def test_common_passage_in_varying_contexts_does_not_skew_shards(spark):
    rng = random.Random(4)
    common_passage = prose(5, 25)

    def make_random_text() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40))

    rows = [
        (i, make_random_text() + common_passage + make_random_text())
        for i in range(3000)
    ]
    sizes = PartitionSizes(
        bundle_bytes=100_000, shard_windows=1000, slice_windows=100, batch_windows=4096
    )
    sharded_df = (
        DocumentBundles(make_corpus(spark, rows), 50, sizes)
        .dealt()
        .filter("passage IS NOT NULL")
    )
    assert (
        max(count for _, count in sharded_df.groupBy("shard").count().collect())
        < len(rows) / 4
    )
    assert found_in(spark, rows, 50, sizes) == Counter(
        brute_force_substring_dedup(rows, 50)
    )


def test_hot_window_is_sent_to_its_shard_once_per_lane(spark):
    rows = [(i, ascii_letters[:50]) for i in range(2000)] + [(None, None), (2000, "")]
    sizes = PartitionSizes(bundle_bytes=2000, slice_windows=100, lane_bundles=30)
    sharded_df = (
        DocumentBundles(make_corpus(spark, rows), 50, sizes)
        .dealt()
        .filter("passage IS NOT NULL")
    )
    assert sharded_df.count() == 2
    assert found_in(spark, rows, 50, sizes) == Counter(
        brute_force_substring_dedup(rows, 50)
    )
    assert found_in(spark, [], 50, PartitionSizes(lane_bundles=1)) == Counter()


def test_remove_repeats_respects_utf8_boundaries_and_drops_fully_duplicated_documents(
    spark,
):
    body = "".join(random.Random(2).choices("abcdefghij", k=120))
    rows = [(1, f"{body}é"), (2, f"start {body}è end"), (3, body), (4, None), (5, "")]
    documents_df = with_clashing_columns(
        make_corpus(spark, rows).selectExpr("*", "0L AS n_chars")
    )
    deduplicated_df = remove_repeats(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (1, f"{body}é", 121),
        (2, "start  end", 10),
        (4, None, None),
        (5, "", 0),
    ]


def test_accepts_empty_table_and_rejects_too_short_length(spark):
    assert find_repeats(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        find_repeats(make_corpus(spark, []), length=3)


def test_sample_data_matches_brute_force_with_a_single_file_scan(
    spark, data_dir, capsys
):
    source = str(data_dir / "sf0.001")
    rows = read_table(spark, source, "documents").select("doc_id", "text").collect()
    result_df = repeated_substrings(spark, source)
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            len(remaining) + removed_bytes,
            removed_bytes,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in brute_force_substring_dedup(rows, 100)
        for removed_bytes in [sum(end - start for start, end in spans)]
    ]
    result_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1
