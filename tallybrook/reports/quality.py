"""Data quality reports: enrichment coverage, link integrity and run verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tallybrook.functions.text import has_text, empty_to_null
from tallybrook.operators.joins import semi_join, lookup, with_exists_flag
from tallybrook.operators.ordered import with_lag
from tallybrook.plans.ledger import (
    LOW_CONFIDENCE_THRESHOLD,
    linked_transactions,
    links_for_merchants,
    unlinked,
)
from tallybrook.session import materialize
from tallybrook.sources import journal
from tallybrook.sources.store import Store, read_tables

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14


def _sort_by_count_desc(counts: DataFrame) -> DataFrame:
    group_col, count_col = counts.columns
    return counts.orderBy(desc(count_col), group_col)


def enrichment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of the store: row counts, link coverage, average confidence and date range."""
    ledger, links, merchants = read_tables(
        spark, source, "ledger", "transaction_merchants", "merchants"
    )
    link_stats = links.groupBy("transaction_id").agg(
        count("*").alias("links"),
        F.sum("confidence").alias("confidence"),
        count("confidence").alias("rated"),
    )
    return (
        ledger.selectExpr("transaction_id", "date", "true AS stored")
        .join(link_stats, "transaction_id", "full")
        .agg(
            count("stored").alias("total_transactions"),
            merchants.agg(count("*")).scalar().alias("total_merchants"),
            coalesce(F.sum("links"), lit(0)).alias("total_links"),
            count("links").alias("enriched_transactions"),
            count_if(isnull("links")).alias("unlinked_transactions"),
            try_divide(F.sum("confidence"), F.sum("rated")).alias("avg_confidence"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def links_by_method(spark: SparkSession, source: str) -> DataFrame:
    """Count links per match method."""
    (links,) = read_tables(spark, source, "transaction_merchants")
    return _sort_by_count_desc(
        links.groupBy("match_method").agg(count("*").alias("link_count"))
    )


def transactions_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact distinct count of linked transactions per merchant category."""
    links, merchants = read_tables(spark, source, "transaction_merchants", "merchants")
    categorized_links = links_for_merchants(links, merchants.select("id", "category"))
    transaction_count = count_distinct("transaction_id").alias("transaction_count")
    return _sort_by_count_desc(
        categorized_links.groupBy("category").agg(transaction_count)
    )


def approx_category_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct transactions and accounts per merchant category; the aggregation shuffles only HLL sketches."""
    links, ledger, merchants = read_tables(
        spark, source, "transaction_merchants", "ledger", "merchants"
    )
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(xxhash64(column), SKETCH_BITS)).alias(name)
        for name, column in (
            ("approx_transactions", "transaction_id"),
            ("approx_accounts", "account_id"),
        )
    )
    joined = links_for_merchants(
        linked_transactions(links, ledger.drop("category")),
        merchants.select("id", "category"),
    )
    return joined.groupBy("category").agg(count("*").alias("link_count"), *estimates)


def unlinked_by_source_category(spark: SparkSession, source: str) -> DataFrame:
    """Count unlinked transactions per bank-provided category."""
    unlinked_df = unlinked(
        *read_tables(spark, source, "ledger", "transaction_merchants")
    )
    category = coalesce(
        empty_to_null("personal_finance_category"), lit("Unknown")
    ).alias("category")
    return _sort_by_count_desc(
        unlinked_df.groupBy(category).agg(count("*").alias("transaction_count"))
    )


def recent_runs(spark: SparkSession, source: str, *, limit: int = 5) -> DataFrame:
    """Return the latest enrichment runs."""
    (runs,) = read_tables(spark, source, "enrichment_runs")
    return runs.orderBy(desc("id")).limit(limit)


def spot_check_links(
    spark: SparkSession, source: str, *, size: int = 10, seed: int = 42
) -> DataFrame:
    """Sample links for manual review. The sample depends on the seed and link ids, not on the file layout."""
    links, merchants = read_tables(spark, source, "transaction_merchants", "merchants")
    sample = materialize(links.orderBy(xxhash64(lit(seed), "id"), "id").limit(size))
    merchant_names = semi_join(
        merchants.selectExpr("id AS merchant_id", "name AS merchant_name"),
        sample,
        "merchant_id",
    )
    return sample.join(merchant_names, "merchant_id", "left").selectExpr(
        "id AS link_id",
        "transaction_id",
        "merchant_id",
        "raw_name",
        "match_method",
        "confidence",
        "merchant_name",
    )


def audit_links(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per link and failed integrity check. Valid links produce no rows."""
    links, ledger, merchants = read_tables(
        spark, source, "transaction_merchants", "ledger", "merchants"
    )
    transaction_stats = (
        links.groupBy("transaction_id")
        .agg(expr("count_if(is_primary = 1) AS primaries"))
        .join(
            ledger.selectExpr("transaction_id", "true AS has_transaction"),
            "transaction_id",
            "left",
        )
    )
    checks = {
        "missing_transaction": "has_transaction IS NULL",
        "missing_merchant": "has_merchant IS NULL",
        "bad_confidence": "confidence IS NULL OR confidence NOT BETWEEN 0 AND 1",
        "several_primary": "is_primary = 1 AND primaries > 1",
        "no_primary": "primaries = 0",
    }
    problems_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    known_merchants = merchants.selectExpr("id AS merchant_id", "true AS has_merchant")
    return (
        lookup(
            lookup(links, transaction_stats, "transaction_id", "inner"),
            known_merchants,
            "merchant_id",
        )
        .selectExpr(
            "id AS link_id",
            f"explode(array({problems_sql})) AS problem",
            "transaction_id",
            "merchant_id",
        )
        .filter("problem IS NOT NULL")
    )


def review_queue_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions queued for review more than once, which indicates a repeatedly failing model step."""
    store = Store(spark, source)
    duplicates = materialize(
        journal.read_entries(store, "review_queue", "transaction_id")
        .filter(has_text("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("times_queued"),
            F.min("written_at").alias("first_queued_at"),
            F.max("written_at").alias("last_queued_at"),
        )
        .filter("times_queued > 1")
    )
    matching_links = semi_join(
        store.read("transaction_merchants"), duplicates, "transaction_id"
    )
    return with_exists_flag(duplicates, matching_links, "transaction_id", "is_linked")


def verify_enrichment_runs(spark: SparkSession, source: str) -> DataFrame:
    """Check that each run completed and that all its low-confidence links reached the review queue.

    A link is attributed to the latest run that started at or before its creation. Link counts are aggregated
    per timestamp, then unioned with the run start times into one timeline that is processed in hourly partitions.
    """
    store = Store(spark, source)
    runs, links = store.read_all("enrichment_runs", "transaction_merchants")
    queue = journal.read_entries(store, "review_queue", "transaction_id")
    # Only low-confidence links keep their transaction id, so the rest aggregate to one row per timestamp.
    low_confidence_id = when(
        col("confidence") < LOW_CONFIDENCE_THRESHOLD, col("transaction_id")
    )
    link_counts = links.groupBy(
        col("created_at").alias("at"), low_confidence_id.alias("transaction_id")
    ).count()
    flagged = with_exists_flag(link_counts, queue, "transaction_id", "queued")
    metrics = {
        "link_count": "count",
        "low_confidence_count": "if(transaction_id IS NULL, 0, count)",
        "not_queued_count": "if(transaction_id IS NULL OR queued, 0, count)",
    }
    per_timestamp = flagged.groupBy("at").agg(
        *(expr(f"sum({sql}) AS {name}") for name, sql in metrics.items())
    )
    run_starts = runs.groupBy(col("started_at").alias("at")).agg(
        F.max("id").alias("started")
    )
    timeline = per_timestamp.unionByName(run_starts, allowMissingColumns=True).filter(
        "at IS NOT NULL"
    )
    attributed = with_lag(
        materialize(timeline.withColumn("is_link", isnull("started"))),
        col("started"),
        "run_id",
        keys=[],
        order=["at", "is_link"],
        stretch=expr("struct(to_date(at) AS day, hour(at) AS hour)"),
    )
    per_run = (
        attributed.filter("is_link")
        .groupBy("run_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return (
        runs.selectExpr("id AS run_id", "status")
        .join(per_run, "run_id", "left")
        .fillna(0, list(metrics))
        .withColumn("passed", expr("status <=> 'completed' AND not_queued_count = 0"))
    )
