"""Data skew tests for steps that must not shuffle their rows into a single task. All rows are synthetic."""

from __future__ import annotations

import hashlib

from pyspark.sql.functions import col, lit

from tallybrook.plans.directory import find_or_create_merchants, proposed_merchant
from tallybrook.sources import journal
from tallybrook.sources.store import read_tables
from tests.shuffles import shuffled_bytes
from tests.support import merchant, values


def test_null_merchant_keys_do_not_cause_skew(spark, settings, tables):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stored_dfs = read_tables(
        spark,
        tables(merchants=[merchant(7, "Deli")]),
        "merchants",
        "transaction_merchants",
    )
    df = spark.range(2000).selectExpr(
        "id", "sha(string(id)) AS text", "if(id = 0, 'deli', NULL) AS merchant_key"
    )
    df = df.select("*", proposed_merchant("text", "text", "text", lit(1.0)))
    with shuffled_bytes(spark) as shuffle_sizes:
        actual = values(
            find_or_create_merchants(df, *stored_dfs, col("id")),
            "id",
            "merchant_id",
            "merchant_is_new",
            "text",
        )
    assert [row[:3] for row in actual] == [
        (i, None if i else 7, False) for i in range(2000)
    ]
    assert max(shuffle_sizes) < 2000


def test_lines_are_numbered_across_splits_without_being_shuffled(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "30k"})
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(2000)]
    (tmp_path / "a.json").write_text("\n".join(lines[:700]))
    (tmp_path / "b.json").write_text("\n".join(lines[700:]))
    with shuffled_bytes(spark) as shuffle_sizes:
        actual = values(
            journal.read_files(spark, str(tmp_path), "review_queue"), "line_id", "line"
        )
    assert actual == list(enumerate(lines, 1))
    assert sum(shuffle_sizes) < 5 * len(lines)
