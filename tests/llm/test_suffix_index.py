"""Tests for incremental deduplication with stored suffix arrays, checked by brute force. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from tallybrook.llm.suffix_dedup import PartitionSizes, get_trimmed_documents
from tallybrook.llm.suffix_index import SuffixIndex
from tallybrook.sources.files import HadoopFolder
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    brute_force_substring_dedup,
    with_clashing_columns,
)


def outcome(result_df) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.remaining))
        for row in result_df.collect()
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_equal_size_levels_merge_and_every_batch_matches_brute_force(spark, tmp_path):
    seen, level_counts = set(), []
    for batch_id in range(4):
        rows = [(i, prose(10 * batch_id + i, 130)) for i in range(4)]
        rows += [
            (
                9,
                " ".join(
                    prose(10 * earlier_id, 130)[100:220]
                    for earlier_id in range(batch_id)
                ),
            )
        ]
        index = SuffixIndex(spark, str(tmp_path))
        expected = brute_force_substring_dedup(rows, 100, seen)
        assert outcome(index.add(make_corpus(spark, rows), batch_id)) == Counter(
            expected
        )
        assert bool(expected[-1][1]) == (batch_id > 0)
        level_counts.append(len(index.levels()))
    assert level_counts == [1, 1, 2, 1]


def test_small_batch_is_deduplicated_against_edge_case_rows_without_reindexing_them(
    spark, tmp_path
):
    index = SuffixIndex(spark, str(tmp_path))
    seen = set()
    result_df = index.add(
        with_clashing_columns(make_corpus(spark, make_edge_case_documents())), 0
    )
    assert outcome(result_df) == Counter(
        brute_force_substring_dedup(make_edge_case_documents(), 100, seen)
    )
    (first_level,) = index.levels()
    mtimes = get_file_mtimes(tmp_path / first_level.name)

    rows = [
        (1, "x" * 99),
        (2, f"<{'x' * 100}>"),
        (None, prose(8, 60)),
        (3, prose(4, 60_000)[9000:9300]),
        (4, None),
    ]
    assert outcome(index.add(make_corpus(spark, rows), 1)) == Counter(
        brute_force_substring_dedup(rows, 100, seen)
    )
    assert index.add(make_corpus(spark, []), 2).collect() == []
    assert (
        index.levels()[:-1] == [first_level]
        and get_file_mtimes(tmp_path / first_level.name) == mtimes
    )


def test_line_shared_by_all_documents_is_spread_across_shards(spark, tmp_path):
    rows = [
        (i, f"{prose(i % 250, 3)} {prose(1, 4)} {prose(i % 230, 3)}")
        for i in range(400)
    ]
    sizes = PartitionSizes(
        bundle_bytes=10_000, shard_windows=1000, slice_windows=200, batch_windows=64
    )
    index = SuffixIndex(spark, str(tmp_path), 50, sizes)
    seen = set()
    index.add(make_corpus(spark, rows[:200]), 0)
    brute_force_substring_dedup(rows[:200], 50, seen)
    new_rows = rows[200:] + [(1000 + i, rows[0][1]) for i in range(200)]
    assert outcome(index.find_repeats(make_corpus(spark, new_rows))) == Counter(
        brute_force_substring_dedup(new_rows, 50, seen)
    )

    (level,) = index.levels()
    hot_df, shards_df = (
        spark.read.parquet(str(tmp_path / level.name / name))
        for name in ("hot", "shards")
    )
    assert (
        not hot_df.isEmpty()
        and max(len(row.suffixes) // 4 for row in shards_df.collect())
        < 2 * sizes.shard_windows
    )


def test_adding_a_batch_is_idempotent_across_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise OSError("The connection was lost.")

    index = SuffixIndex(spark, str(tmp_path))
    rows = [(1, prose(1, 50))]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFolder, "create_text", raise_connection_error)
        index.add(make_corpus(spark, rows), 5)
    assert index.levels() == []
    for _ in range(2):
        assert (
            get_trimmed_documents(index.add(make_corpus(spark, rows), 5)).collect()
            == rows
        )
    assert index.batches() == [5] and len(index.levels()) == 1
    with pytest.raises(ValueError, match="out of order"):
        index.add(make_corpus(spark, rows), 4)
    with pytest.raises(ValueError, match="length 100"):
        SuffixIndex(spark, str(tmp_path), length=50).add(make_corpus(spark, rows), 6)
