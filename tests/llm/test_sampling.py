"""Test hash-threshold sampling against a full sort of the table."""

from __future__ import annotations

import pytest

from tallybrook.llm.sampling import prefilter_by_key_threshold, take_lowest_keys


@pytest.mark.parametrize(
    ("rows", "value"), [(0, "id"), (30, "id"), (5000, "id"), (5000, "id % 3")]
)
def test_sample_contains_lowest_keys(spark, rows, value):
    keyed_df = spark.range(rows).selectExpr(f"xxhash64({value}) AS key")
    assert (
        sorted(take_lowest_keys(keyed_df, 50).collect())
        == sorted(keyed_df.collect())[:50]
    )


def test_prefilter_bounds_sort_input_with_many_partitions(spark):
    keyed_df = spark.range(0, 2_000_000, numPartitions=100).selectExpr(
        "xxhash64(id) AS key"
    )
    assert 1000 <= prefilter_by_key_threshold(keyed_df, 1000).count() < 2500
