"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.jobs.ingest import sync_ledger
from tallybrook.jobs.resolve import apply_llm_answers, seed_merchants
from tallybrook.jobs.tables import compact_tables
from tallybrook.operators.joins import lookup
from tallybrook.operators.keyed import first_per_key, top_n_per_key
from tallybrook.plans.ledger import linked_transactions
from tallybrook.reports import (
    alerts,
    descriptors,
    matching,
    places,
    quality,
    receipts,
    spending,
    transactions,
)
from tallybrook.sources.store import read_tables
from tests.support import difference


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def find_unshuffled_scans(df: DataFrame) -> list[str]:
    """Return the plan's FileScan nodes that have no Exchange ancestor."""
    scans, ancestors = [], []
    for plan_line in explain_plan(df, "simple").splitlines():
        node = plan_line.lstrip(" :+-")
        depth = len(plan_line) - len(node)
        ancestors = [
            (level, ancestor) for level, ancestor in ancestors if level < depth
        ] + [(depth, node)]
        if node.startswith("FileScan") and not any(
            "Exchange" in ancestor for _, ancestor in ancestors
        ):
            scans.append(node)
    return scans


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_allows_aqe_skew_join_optimization(skewed, settings, how):
    settings(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    lookup_df = skewed.filter("key < 10000").groupBy("key").count()

    def get_final_plan(joined_df: DataFrame) -> str:
        aggregated_df = joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        aggregated_df.collect()
        return explain_plan(aggregated_df)

    assert "skew=true" in get_final_plan(lookup(skewed, lookup_df, "key", how))
    assert "skew=true" not in get_final_plan(skewed.join(lookup_df, "key", how))


def test_first_and_top_n_per_key_reduce_before_shuffle(skewed):
    assert "partial_min_by" in explain_plan(first_per_key(skewed, "key", "value"))
    assert "row_number(), 3, Partial" in explain_plan(
        top_n_per_key(skewed, "key", ["value"], 3)
    )


@pytest.mark.parametrize(
    "report",
    [
        matching.fuzzy_matches,
        alerts.alert_amount_matches,
        alerts.verify_bank_alerts,
        descriptors.locale_hints,
        places.locate_merchants_by_siblings,
        quality.enrichment_summary,
        quality.verify_enrichment_runs,
        receipts.match_receipts,
        spending.new_trip_venues,
    ],
)
def test_range_and_similarity_joins_are_planned_as_equi_joins(spark, data_dir, report):
    plan = explain_plan(report(spark, str(data_dir / "sf0.001")))
    # Fuzzy matching groups names by tile number, since a join would shuffle each name once per signature.
    assert (
        "FlatMapGroupsInArrow" if report is matching.fuzzy_matches else "Join"
    ) in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = explain_plan(
        transactions.category_transactions(spark, str(data_dir / "sf0.001"))
    )
    assert "EqualTo(category,restaurant)" in plan
    assert "GreaterThanOrEqual(date,2026-01-01)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "loc_city" not in plan


def test_bucketed_tables_join_without_shuffle_after_updates(
    spark, awkward, output, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    compact_tables(spark, awkward, output, buckets=5)
    unbucketed_path = str(tmp_path / "plain")
    for location in (output, unbucketed_path):
        sync_ledger(spark, awkward, location)
        seed_merchants(spark, awkward, location)
        apply_llm_answers(spark, awkward, location)
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")

    def join_tables(location: str) -> DataFrame:
        df = linked_transactions(
            *read_tables(spark, location, "transaction_merchants", "ledger")
        )
        return df.select("transaction_id", "merchant_id", "amount")

    assert find_unshuffled_scans(join_tables(unbucketed_path)) == []
    assert [
        "Bucketed: true" in scan for scan in find_unshuffled_scans(join_tables(output))
    ] == [True, True]
    assert (
        difference(
            join_tables(output).toArrow(), join_tables(unbucketed_path).toArrow()
        )
        is None
    )
