"""Ledger views shared by jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    max_by,
    struct,
)

from tallybrook.functions.money import total
from tallybrook.operators.bloom import might_contain_key
from tallybrook.operators.joins import lookup, anti_join_unique
from tallybrook.session import stage

# Links below this confidence need manual review.
LOW_CONFIDENCE_THRESHOLD = 0.5


def unlinked(ledger: DataFrame, links: DataFrame) -> DataFrame:
    """Return the transactions that have no link."""
    return anti_join_unique(ledger, links, "transaction_id")


def unlinked_with_bloom_filter(ledger: DataFrame, links: DataFrame) -> DataFrame:
    """Like `unlinked`, for callers that need full rows. For most linked transactions, only the id is shuffled.

    The links of a Bloom filter false positive pass the same filter, so the final anti join removes it.
    """
    may_be_unlinked = might_contain_key(unlinked(ledger, links), "transaction_id")
    return unlinked(
        ledger.filter(may_be_unlinked),
        stage(links.select("transaction_id").filter(may_be_unlinked)),
    )


def with_connection(df: DataFrame, accounts: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the account's `item_id` and any `extra_cols`, dropping rows of unknown accounts."""
    return lookup(
        df, accounts.select("account_id", "item_id", *extra_cols), "account_id", "inner"
    )


def linked_transactions(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join links to the ledger, returning one row per link whose transaction exists."""
    return links.drop("id", "raw_name", "created_at").join(ledger, "transaction_id")


def filter_merchants_by_name(merchants: DataFrame, text: Column) -> DataFrame:
    return merchants.filter(col("normalized_name").contains(text))


def links_for_merchants(links: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the links to the given merchants, with all merchant columns except `id`."""
    return lookup(
        links, merchants.withColumnRenamed("id", "merchant_id"), "merchant_id", "inner"
    )


def links_for_merchant_name(
    links: DataFrame, merchants: DataFrame, text: Column
) -> DataFrame:
    """Return the links to merchants whose normalized name contains `text`."""
    return lookup(
        links,
        filter_merchants_by_name(merchants, text).selectExpr("id AS merchant_id"),
        "merchant_id",
        "left_semi",
    )


def purchases(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return outflows (positive amounts) joined to their primary links."""
    return linked_transactions(links, ledger).filter("is_primary = 1 AND amount > 0")


def spending_per_merchant(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate spending per merchant_id. Doing so before joining the directory avoids skew from hot merchants."""
    return (
        purchases(links, ledger)
        .groupBy("merchant_id")
        .agg(
            total("amount").alias("total_spent"),
            count("*").alias("transaction_count"),
            F.min("date").alias("first_seen"),
            F.max("date").alias("last_seen"),
            avg("confidence").alias("avg_confidence"),
        )
    )


def summarize_activity(df: DataFrame, key: str) -> DataFrame:
    """Return transaction_count, first_date and last_date for each `key`."""
    date_aggs = (F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return df.groupBy(key).agg(count("*").alias("transaction_count"), *date_aggs)


def activity_per_institution(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        with_connection(
            summarize_activity(ledger, "account_id"), accounts, "institution_name"
        )
        .groupBy("institution_name")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            count_distinct("item_id").alias("connection_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def location_coverage_per_channel(ledger: DataFrame) -> DataFrame:
    """Return the count and percentage of transactions with a city or region, per payment channel."""
    return (
        ledger.groupBy("payment_channel")
        .agg(
            count(coalesce("loc_city", "loc_region")).alias("with_location"),
            count("*").alias("total"),
        )
        .withColumn(
            "percent",
            expr(
                "cast(cast(100 * with_location AS decimal(20,0)) / total AS decimal(4,1))"
            ),
        )
    )


def enriched_ledger(
    ledger: DataFrame, links: DataFrame, merchants: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per transaction, with its institution and the merchant of its highest-confidence primary link."""
    details = merchants.selectExpr(
        "id", "name AS merchant_name", "category AS merchant_category", "city", "state"
    )
    primary_links = links.filter("is_primary = 1").select(
        "transaction_id", "merchant_id", "match_method", "confidence"
    )
    link = struct("merchant_id", "match_method", "confidence", *details.columns[1:])
    best_links = (
        links_for_merchants(primary_links, details)
        .groupBy("transaction_id")
        .agg(max_by(link, expr("struct(confidence, -merchant_id)")).alias("link"))
    )
    institutions = accounts.select("account_id", "item_id", "institution_name")
    return lookup(
        ledger.join(best_links, "transaction_id", "left"), institutions, "account_id"
    ).selectExpr(
        "transaction_id",
        "amount",
        "date",
        "name AS raw_name",
        "link.*",
        "item_id",
        "institution_name",
    )
