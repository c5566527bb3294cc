"""Exports for a dining application: venue items, and visit signals deduplicated by venue and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    substring,
    translate,
)

from tallybrook.functions.text import null_to_empty, trim
from tallybrook.operators.joins import with_exists_flag
from tallybrook.operators.keyed import first_per_key
from tallybrook.plans.places import food_types, price_level
from tallybrook.sources import journal

# Merchant categories that the application treats as dining and as groceries.
DINING_CATEGORIES = ["restaurant", "cafe", "bar", "food"]
GROCERY_CATEGORIES = ["grocery", "supermarket", "food_store"]

NAME_FIELDS = ("name", "normalized_name", "venue_name")
SIGNAL_DOMAIN = "food"
SIGNAL_SOURCE = "ledger"
VENUE_ID_LENGTH = 30


def with_known_flag(merchants: DataFrame, existing_items: DataFrame) -> DataFrame:
    """Add `known`: whether the merchant's name matches any name field of an existing venue item."""
    names = existing_items.select(explode(array(*NAME_FIELDS)).alias("name"))
    names = names.select(lower(trim("name")).alias("_name")).filter("_name != ''")
    return with_exists_flag(
        merchants.withColumn("_name", lower("name")), names, "_name", "known"
    ).drop("_name")


def venue_id() -> Column:
    return concat(
        lit("item-"), substring(translate(lower("name"), " '", "-"), 1, VENUE_ID_LENGTH)
    )


def signal_strength() -> Column:
    return expr("least(0.5D + 0.05D * visit_count, 1D)")


def _venue_identity_columns() -> list[Column]:
    return [
        col("id").alias("merchant_id"),
        lit(SIGNAL_DOMAIN).alias("domain"),
        lit(SIGNAL_SOURCE).alias("source"),
        col("venue_name").alias("name"),
        lower("name").alias("normalized_name"),
        col("visit_count"),
    ]


def venue_items(venues: DataFrame, run_date: date) -> DataFrame:
    """Build one venue item per enriched merchant. `venues` must have a `venue_name` column."""
    rating = col("place.rating").alias("rating")
    price = price_level().alias("price_level")
    neighborhood = col("earlier_city").alias("neighborhood")
    return venues.select(
        *_venue_identity_columns(),
        *(
            "venue_name",
            "category",
            "address",
            "first_visit",
            "last_visit",
            rating,
            price,
        ),
        venue_id().alias("item_id"),
        food_types().alias("types"),
        col("earlier_city").alias("city"),
        null_to_empty("place.summary").alias("summary"),
        F.round("avg_amount", 2).alias("avg_amount"),
        lit(True).alias("enriched"),
        lit(run_date).alias("enriched_at"),
        col("visit_count").alias("signal_count"),
        array_compact(array("first_visit", "last_visit")).alias("visit_dates"),
        struct(food_types().alias("cuisine"), price, neighborhood, rating).alias(
            "metadata"
        ),
    )


def build_visit_signals(venues: DataFrame, run_date: date) -> DataFrame:
    """Build one visit signal per enriched merchant. `venues` must have a `venue_name` column."""
    return venues.select(
        *_venue_identity_columns(),
        signal_strength().alias("strength"),
        col("first_visit").alias("first_seen"),
        col("last_visit").alias("last_seen"),
        lit(run_date).alias("created_at"),
    )


def validate_signals(lines: DataFrame) -> DataFrame:
    """Add `venue_key` to signal lines, and set `problem` where the name or date is missing."""
    keyed = lines.withColumn("venue_key", lower(trim("name")))
    name_validated = journal.validate_lines(
        keyed, col("venue_key") != "", "missing_name"
    )
    return journal.validate_lines(
        name_validated, isnotnull("created_at"), "invalid_date"
    )


def deduplicate_daily_signals(signals: DataFrame) -> DataFrame:
    """Keep the first valid signal per venue and day, and count the removed duplicates in `dropped_count`."""
    return first_per_key(
        signals,
        ["venue_key", "created_at"],
        "line_id",
        (count("*") - 1).alias("dropped_count"),
    )
