"""Spending reports by merchant and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    max_by,
    trunc,
)

from tallybrook.defaults import EXAMPLE_MERCHANT
from tallybrook.functions.money import explode_periods, total
from tallybrook.operators.joins import semi_join
from tallybrook.operators.keyed import top_n_per_key, top_n_rows
from tallybrook.plans import calendar
from tallybrook.plans.descriptors import with_mapped_category
from tallybrook.plans.ledger import (
    linked_transactions,
    links_for_merchants,
    links_for_merchant_name,
    purchases,
    spending_per_merchant,
    with_connection,
)
from tallybrook.session import materialize
from tallybrook.sources import journal
from tallybrook.sources.store import Store, read_tables

# Thresholds for a recurring charge: minimum distinct charge dates, and minimum share of roughly monthly gaps.
RECURRING_MIN_DAYS = 3
RECURRING_MIN_SHARE = 0.75
MONTHLY_GAP_DAYS = (26, 35)


def top_merchants_by_spending(
    spark: SparkSession, source: str, *, limit: int = 30
) -> DataFrame:
    """Return the top merchants by total spending."""
    links, ledger, merchants = read_tables(
        spark, source, "transaction_merchants", "ledger", "merchants"
    )
    merchant_details = merchants.selectExpr(
        "id AS merchant_id", "name", "category", "city"
    )
    spending = merchant_details.join(
        spending_per_merchant(links, ledger), "merchant_id"
    )
    return top_n_rows(spending, [desc("total_spent"), "merchant_id"], limit)


def merchant_net_visits(spark: SparkSession, source: str) -> DataFrame:
    """Return each merchant's total net of refunds and its visit count."""
    links, ledger, merchants = read_tables(
        spark, source, "transaction_merchants", "ledger", "merchants"
    )
    visits = (
        linked_transactions(links.filter("is_primary = 1"), ledger)
        .groupBy("merchant_id")
        .agg(total("amount").alias("net_total"), count("*").alias("visits"))
    )
    return merchants.selectExpr("id AS merchant_id", "name").join(visits, "merchant_id")


def spending_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each connection's spending by day, week and month."""
    ledger, accounts = read_tables(spark, source, "ledger", "accounts")
    return (
        with_connection(ledger.filter("amount > 0 AND date IS NOT NULL"), accounts)
        .select(
            "item_id",
            "amount",
            explode_periods("date", ("day", "week", "month"), "period_start"),
        )
        .groupBy("item_id", "grain", "period_start")
        .agg(
            total("amount").alias("total_spent"),
            count("*").alias("transaction_count"),
            F.max("amount").alias("largest_amount"),
        )
    )


def merchant_month_spending(
    spark: SparkSession, source: str, *, search: str = EXAMPLE_MERCHANT
) -> DataFrame:
    """Aggregate spending by month and category for merchants whose name key contains the search text."""
    ledger, links, merchants, rules = read_tables(
        spark, source, "ledger", "transaction_merchants", "merchants", "rule_entries"
    )
    matching_links = links_for_merchant_name(
        links.filter("is_primary = 1"), merchants, lit(search.lower())
    )
    charges = semi_join(
        ledger.filter("amount > 0 AND date IS NOT NULL"),
        matching_links,
        "transaction_id",
    )
    return (
        with_mapped_category(charges, rules)
        .groupBy(
            trunc("date", "month").alias("month_start"),
            col("mapped_category").alias("category"),
        )
        .agg(
            total("amount").alias("total_spent"),
            count("*").alias("transaction_count"),
            count_distinct("account_id").alias("account_count"),
        )
    )


def top_merchants_per_connection(
    spark: SparkSession, source: str, *, limit: int = 5
) -> DataFrame:
    """Return each connection's top merchants with their share of its total merchant spending."""
    ledger, links, merchants, accounts = read_tables(
        spark, source, "ledger", "transaction_merchants", "merchants", "accounts"
    )
    merchant_totals = (
        with_connection(purchases(links, ledger), accounts)
        .groupBy("item_id", "merchant_id")
        .agg(
            total("amount").alias("total_spent"), count("*").alias("transaction_count")
        )
    )
    spending = materialize(
        links_for_merchants(merchant_totals, merchants.select("id", "name"))
    )
    connection_totals = spending.groupBy("item_id").agg(
        F.sum("total_spent").alias("overall")
    )
    return (
        top_n_per_key(spending, "item_id", [desc("total_spent"), "merchant_id"], limit)
        .join(connection_totals, "item_id")
        .selectExpr(
            *(
                "item_id",
                "rank",
                "merchant_id",
                "name",
                "total_spent",
                "transaction_count",
            ),
            "double(total_spent) / double(overall) AS share",
        )
    )


def recurring_charges(spark: SparkSession, source: str) -> DataFrame:
    """Detect monthly recurring charges, such as subscriptions, per account and merchant.

    Charges are pre-aggregated by day, so each window partition holds at most one row per calendar day.
    """
    links, ledger = read_tables(spark, source, "transaction_merchants", "ledger")
    keys = ["account_id", "merchant_id"]
    return (
        purchases(links, ledger.filter("pending = 0 AND date IS NOT NULL"))
        .groupBy(*keys, "date")
        .agg(F.sum("amount").alias("spent"), F.max("amount").alias("largest"))
        .withColumn(
            "gap",
            datediff(
                "date", lag("date").over(Window.partitionBy(*keys).orderBy("date"))
            ),
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("charge_days"),
            count_if(col("gap").between(*MONTHLY_GAP_DAYS)).alias("monthly_gaps"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            total("spent").alias("total_spent"),
            max_by("largest", "date").alias("last_amount"),
        )
        .filter(
            f"charge_days >= {RECURRING_MIN_DAYS} AND monthly_gaps >= {RECURRING_MIN_SHARE} * (charge_days - 1)"
        )
    )


def new_trip_venues(spark: SparkSession, source: str) -> DataFrame:
    """Return the restaurants first visited during each calendar trip, with the amount spent at each."""
    store = Store(spark, source)
    trips = journal.get_valid_entries(
        calendar.validate_events(journal.read_lines(store, "calendar"))
    ).filter("kind = 'trip'")
    tables = store.read_all("ledger", "accounts", "transaction_merchants", "merchants")
    return calendar.find_first_visits_per_trip(trips, *tables)
