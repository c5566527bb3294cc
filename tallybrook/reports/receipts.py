"""Receipt reports, parsed directly from fetched email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, length

from tallybrook.functions.money import total
from tallybrook.operators.joins import anti_join_unique
from tallybrook.plans import receipts
from tallybrook.session import materialize
from tallybrook.sources import mail
from tallybrook.sources.rules import dictionary
from tallybrook.sources.store import read_tables


def parse_receipt_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each receipt's line items with department, price, and quantity or weight."""
    batches, rules = read_tables(spark, source, "mail_batches", "rule_entries")
    return receipts.parse_product_lines(mail.parse_messages(batches), rules)


def match_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Join each receipt to the bank transaction that paid it, if one matches on store, amount and date."""
    batches, *tables = read_tables(
        spark,
        source,
        "mail_batches",
        "ledger",
        "accounts",
        "transaction_merchants",
        "merchants",
    )
    headers = materialize(receipts.parse_receipt_headers(mail.parse_messages(batches)))
    return receipts.with_payment(headers, *tables).drop("item_id")


def product_spending(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate spending and purchase frequency per customer and product."""
    batches, rules = read_tables(spark, source, "mail_batches", "rule_entries")
    messages = mail.parse_messages(batches).withColumn("day", receipts.receipt_date())
    shared_aggs = [
        F.min("product_name").alias("product_name"),
        total("total_spent").alias("total_spent"),
    ]
    # Pre-aggregate per receipt, whose lines are already co-located, to avoid a distinct count of receipts.
    return (
        receipts.parse_product_lines(messages, rules, "item_id", "day")
        .withColumnRenamed("price", "total_spent")
        .groupBy("message_id", "item_id", "plu_upc", "day")
        .agg(
            *shared_aggs,
            count("*").alias("lines"),
            F.sum("weight_lb").alias("weight_lb"),
        )
        .groupBy("item_id", "plu_upc")
        .agg(
            *shared_aggs,
            F.sum("lines").alias("line_count"),
            count("*").alias("receipt_count"),
            F.sum("weight_lb").alias("total_weight_lb"),
            F.min("day").alias("first_bought"),
            F.max("day").alias("last_bought"),
            expr(
                "try_divide(datediff(max(day), min(day)), count(DISTINCT day) - 1) AS mean_days_between"
            ),
        )
    )


def product_lookup_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return receipt barcodes missing from the product catalogue, most purchased first, for external lookup."""
    batches, rules = read_tables(spark, source, "mail_batches", "rule_entries")
    barcode_counts = (
        receipts.parse_product_lines(mail.parse_messages(batches), rules)
        .filter(length("plu_upc") >= receipts.BARCODE_DIGITS)
        .groupBy("plu_upc")
        .agg(
            F.min("product_name").alias("product_name"), count("*").alias("line_count")
        )
    )
    catalogue = dictionary(rules, "product").selectExpr("term AS plu_upc")
    return anti_join_unique(barcode_counts, catalogue, "plu_upc").orderBy(
        desc("line_count"), "plu_upc"
    )
