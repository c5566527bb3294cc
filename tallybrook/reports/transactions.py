"""Transaction queries for downstream applications."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
)

from tallybrook.defaults import (
    EXAMPLE_BUSINESS,
    EXAMPLE_CATEGORY,
    EXAMPLE_MERCHANT,
    EXAMPLE_SINCE,
)
from tallybrook.functions.text import name_key, raw_name
from tallybrook.operators.joins import semi_join, with_exists_flag
from tallybrook.operators.keyed import first_per_key, top_n_rows
from tallybrook.plans.dining import DINING_CATEGORIES, GROCERY_CATEGORIES
from tallybrook.plans.ledger import (
    links_for_merchants,
    links_for_merchant_name,
    filter_merchants_by_name,
    unlinked,
)
from tallybrook.plans.places import BANK_FOOD_CATEGORY
from tallybrook.plans.prefixes import with_stripped_prefixes
from tallybrook.session import materialize
from tallybrook.sources.store import read_tables


def _join_merchant_transactions(
    merchants: DataFrame, links: DataFrame, ledger: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per link to the given merchants, including the merchant columns in `extra_cols`."""
    details = merchants.selectExpr(
        "id", "name AS merchant_name", "category AS merchant_category", *extra_cols
    )
    facts = ledger.selectExpr(
        "transaction_id",
        "name AS raw_name",
        "amount",
        "date",
        "personal_finance_category",
    )
    return (
        links_for_merchants(links.drop("raw_name"), details)
        .join(facts, "transaction_id")
        .select(
            "transaction_id",
            "merchant_id",
            *facts.columns[1:],
            *details.columns[1:],
            "confidence",
            "match_method",
        )
    )


def category_transactions(
    spark: SparkSession,
    source: str,
    *,
    category: str = EXAMPLE_CATEGORY,
    since: date | None = EXAMPLE_SINCE,
    limit: int = 50,
) -> DataFrame:
    """Return the latest transactions at merchants in the given category."""
    merchants, links, ledger = read_tables(
        spark, source, "merchants", "transaction_merchants", "ledger"
    )
    recent = ledger.filter(col("date") >= since) if since else ledger
    joined = _join_merchant_transactions(
        merchants.filter(col("category") == category), links, recent, "city", "state"
    )
    return top_n_rows(joined, [desc("date"), "transaction_id", "merchant_id"], limit)


def merchant_transactions(
    spark: SparkSession,
    source: str,
    *,
    search: str = EXAMPLE_MERCHANT,
    ignore_punctuation: bool = False,
) -> DataFrame:
    """Return all transactions, newest first, at merchants whose name key contains the lowercased search text.

    Name keys contain no punctuation, so a search such as "Joe's" only matches with `ignore_punctuation`.
    """
    merchants, links, ledger = read_tables(
        spark, source, "merchants", "transaction_merchants", "ledger"
    )
    search_key = name_key(lit(search)) if ignore_punctuation else lit(search.lower())
    joined = _join_merchant_transactions(
        filter_merchants_by_name(merchants, search_key), links, ledger
    )
    return joined.orderBy(desc("date"), "transaction_id", "merchant_id")


def unresolved_transactions(
    spark: SparkSession, source: str, *, limit: int | None = None
) -> DataFrame:
    """Return transactions not yet linked to a merchant, newest first."""
    unlinked_df = (
        unlinked(*read_tables(spark, source, "ledger", "transaction_merchants"))
        .select(
            "transaction_id",
            "name",
            "merchant_name",
            "amount",
            "date",
            "personal_finance_category",
            "category",
        )
        .orderBy(desc("date"), "transaction_id")
    )
    return unlinked_df.limit(limit) if limit else unlinked_df


def prefix_tolerant_search(
    spark: SparkSession, source: str, *, search: str = EXAMPLE_BUSINESS
) -> DataFrame:
    """Find a business's transactions by linked merchant or by descriptor with processor prefixes stripped."""
    ledger, links, merchants, rules = read_tables(
        spark, source, "ledger", "transaction_merchants", "merchants", "rule_entries"
    )
    search_key = name_key(lit(search))
    cleaned = with_stripped_prefixes(ledger, rules, stripped=raw_name())
    return (
        with_exists_flag(
            cleaned,
            links_for_merchant_name(links, merchants, search_key),
            "transaction_id",
            "by_merchant",
        )
        .withColumn("by_descriptor", name_key("stripped").contains(search_key))
        .filter("by_merchant OR by_descriptor")
        .select(
            "transaction_id", "name", "amount", "date", "by_merchant", "by_descriptor"
        )
    )


def food_consumer_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return dining and grocery transactions by merchant category, falling back to the bank's food category."""
    ledger, links, merchants = read_tables(
        spark, source, "ledger", "transaction_merchants", "merchants"
    )
    feed = (
        when(col("category").isin(DINING_CATEGORIES), "dining")
        .otherwise("grocery")
        .alias("feed")
    )
    food_merchants = merchants.filter(
        col("category").isin(DINING_CATEGORIES + GROCERY_CATEGORIES)
    )
    food_merchants = food_merchants.select("id", col("name").alias("seller"), feed)
    food_links = links_for_merchants(
        links.select("transaction_id", "merchant_id"), food_merchants
    )
    preferred_links = first_per_key(
        food_links, "transaction_id", expr("struct(feed != 'dining', merchant_id)")
    )
    return (
        ledger.join(preferred_links, "transaction_id", "left")
        .filter(
            isnotnull("feed") | (col("personal_finance_category") == BANK_FOOD_CATEGORY)
        )
        .selectExpr(
            "transaction_id",
            "coalesce(feed, 'fallback') AS feed",
            *("account_id", "amount", "date", "merchant_id"),
            "coalesce(seller, merchant_name) AS merchant_name",
        )
    )


def double_charges(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate settled purchases with the same account, date, amount and normalized name."""
    (ledger,) = read_tables(spark, source, "ledger")
    settled = ledger.filter("pending = 0 AND amount > 0 AND date IS NOT NULL")
    keys = ["account_id", "date", "amount"]
    # Count on the narrow key columns first, so name normalization and collect_list only run on candidate duplicates.
    return (
        semi_join(
            settled,
            materialize(settled.groupBy(*keys).count().filter("count > 1")),
            keys,
        )
        .groupBy(*keys, name_key(raw_name()).alias("name_key"))
        .agg(
            count("*").alias("charge_count"),
            sort_array(collect_list("transaction_id")).alias("transaction_ids"),
        )
        .filter("if(name_key = '', 0, charge_count) > 1")
        .withColumn(
            "excess_amount", expr("cast(amount * (charge_count - 1) AS decimal(28,2))")
        )
    )
