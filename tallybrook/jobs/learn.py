"""Jobs that train on older transactions, predict on the rest, and report held-out accuracy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from tallybrook.defaults import TRAIN_BEFORE
from tallybrook.functions.text import empty_to_null
from tallybrook.jobs.figures import totals
from tallybrook.operators.joins import lookup, with_exists_flag
from tallybrook.plans import learning
from tallybrook.plans.ledger import linked_transactions, links_for_merchants
from tallybrook.session import materialize
from tallybrook.sources.store import Store


def learn_spending_category(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the bank's category for all transactions that are unlabelled or not older than `train_before`."""
    store = Store.for_job(spark, source, output)
    ledger = store.read("ledger").withColumn(
        "label", empty_to_null("personal_finance_category")
    )
    is_training = ((col("date") < train_before) & isnotnull("label")).eqNullSafe(True)
    scoring_df = ledger.filter(~is_training).withColumnRenamed(
        "label", "actual_category"
    )
    predictions = materialize(
        learning.predict_categories(
            ledger.filter(is_training), scoring_df, "transaction_id", "actual_category"
        )
    )
    accuracy_sql = "avg(int(predicted_category = actual_category))"
    report = totals(
        predictions, held_out="count(actual_category)", accuracy=accuracy_sql
    )
    store.publish(
        "learn_spending_category",
        replace={"category_predictions": predictions},
        report=[report],
    )
    return predictions


def learn_merchant_link(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the merchant of each transaction that is unlinked or not older than `train_before`, using only its name.

    The model is trained on older primary links and the names in the merchant directory. No links are created.
    """
    store = Store.for_job(spark, source, output)
    ledger, links, merchants = store.read_all(
        "ledger", "transaction_merchants", "merchants"
    )
    primary_links = links.filter("is_primary = 1")
    merchant_names = merchants.selectExpr("name", "id AS merchant_id")
    training_links = linked_transactions(
        primary_links, ledger.filter(col("date") < train_before)
    )
    training_df = (
        links_for_merchants(training_links, merchants.select("id"))
        .select(*merchant_names.columns)
        .union(merchant_names)
    )
    scoring_df = materialize(
        with_exists_flag(ledger, links, "transaction_id", "linked")
        .filter((col("date") >= train_before) | ~col("linked"))
        .select("transaction_id", "name")
    )
    predictions_by_name = learning.predict_merchants(
        training_df, scoring_df.select("name").distinct()
    )
    predictions = materialize(
        lookup(scoring_df, predictions_by_name, "name").drop("name")
    )
    held_out_df = (
        predictions.join(
            primary_links.select("transaction_id", "merchant_id"), "transaction_id"
        )
        .groupBy("transaction_id")
        .agg(expr("any(merchant_id = predicted_merchant_id) AS is_right"))
    )
    report = totals(
        held_out_df,
        held_out="count(*)",
        abstained="count_if(is_right IS NULL)",
        accuracy="avg(int(is_right IS TRUE))",
    )
    store.publish(
        "learn_merchant_link",
        replace={"merchant_predictions": predictions},
        report=[report],
    )
    return predictions
