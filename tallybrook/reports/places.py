"""Reports on place lookup candidates, lookup responses and inferred merchant locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
)

from tallybrook.functions.addresses import address_parts
from tallybrook.functions.text import has_text, null_to_empty
from tallybrook.operators.keyed import first_per_key
from tallybrook.plans import geography, places
from tallybrook.plans.ledger import location_coverage_per_channel
from tallybrook.sources.store import read_tables


def place_lookup_requests(
    spark: SparkSession, source: str, *, redo: bool = False
) -> DataFrame:
    """Return the merchants eligible for a place lookup and their search queries, by descending visit count."""
    tables = read_tables(
        spark, source, "merchants", "transaction_merchants", "ledger", "rule_entries"
    )
    return (
        places.find_lookup_candidates(*tables, redo)
        .selectExpr(
            "id AS merchant_id",
            "visit_count",
            "lookup_name",
            "city_hint",
            "first_query",
            "retry_query",
        )
        .orderBy(desc("visit_count"), "merchant_id")
    )


def food_merchant_profiles(
    spark: SparkSession, source: str, *, redo: bool = False
) -> DataFrame:
    """Return visit statistics for food merchants that have no place data yet."""
    profiles = places.build_food_profiles(
        *read_tables(spark, source, "merchants", "transaction_merchants", "ledger"),
        redo,
    )
    return profiles.selectExpr(
        "id AS merchant_id",
        "name",
        "city",
        "visit_count",
        "first_visit",
        "last_visit",
        "avg_amount",
    )


def parse_place_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Parse each distinct address in the lookup responses into city, region and postcode."""
    (responses,) = read_tables(spark, source, "place_answers")
    addresses = (
        responses.selectExpr("explode(places.formatted_address) AS formatted_address")
        .dropna()
        .distinct()
    )
    return addresses.select(
        "formatted_address", inline(array(address_parts("formatted_address")))
    )


def place_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per place in each lookup response, with its category, food types and price level."""
    responses, rules = read_tables(spark, source, "place_answers", "rule_entries")
    exploded_places = responses.dropDuplicates(["answer_id"]).selectExpr(
        "answer_id", "posexplode(places) AS (index, place)"
    )
    return places.with_derived_category(exploded_places, responses, rules).select(
        "answer_id",
        (col("index") + 1).alias("position"),
        null_to_empty("place.display_name").alias("display_name"),
        null_to_empty("place.formatted_address").alias("address"),
        null_to_empty("place.summary").alias("summary"),
        coalesce("place.hours", array()).alias("hours"),
        "place.rating",
        "place.location.*",
        "derived_category",
        places.food_types().alias("food_types"),
        places.food_category().alias("food_category"),
        places.price_level().alias("price_level"),
    )


def location_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the transactions that have a point-of-sale location, per payment channel."""
    return location_coverage_per_channel(*read_tables(spark, source, "ledger"))


def merchants_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Count linked merchants and their links per state, to help spot incorrect locations after a backfill."""
    merchants, links = read_tables(spark, source, "merchants", "transaction_merchants")
    linked_merchants = merchants.select("id", "name", "state").join(
        links.groupBy(col("merchant_id").alias("id")).count(), "id"
    )
    counts = (count("*").alias("merchant_count"), F.sum("count").alias("link_count"))
    return first_per_key(
        linked_merchants, "state", expr("struct(-count, id)"), *counts
    ).selectExpr(
        "state",
        "merchant_count",
        "link_count",
        "id AS top_merchant_id",
        "name AS top_merchant_name",
    )


def locate_merchants_by_siblings(spark: SparkSession, source: str) -> DataFrame:
    """Infer a city for merchants with no bank-provided location, and flag conflicts with their stored state."""
    merchants, *tables = read_tables(
        spark, source, "merchants", "transaction_merchants", "ledger", "accounts"
    )
    stored_states = merchants.selectExpr("id AS merchant_id", "state AS stored_state")
    return (
        geography.infer_cities_from_same_day_purchases(*tables)
        .join(stored_states, "merchant_id")
        .selectExpr(
            *("merchant_id", "city", "state", "votes", "sibling_count"),
            "coalesce(stored_state != state, false) AS state_conflict",
        )
    )


def cut_off_cities(spark: SparkSession, source: str) -> DataFrame:
    """Return city names that the bank never sends with a region, and the number of merchants using each.

    These are truncated names such as 'Francisco'. Any merchant counted here needs its city corrected.
    """
    ledger, merchants = read_tables(spark, source, "ledger", "merchants")
    return (
        ledger.filter(has_text("loc_city"))
        .groupBy(col("loc_city").alias("city"))
        .agg(
            count("*").alias("transaction_count"),
            bool_or(geography.is_located()).alias("is_whole"),
        )
        .filter("NOT is_whole")
        .join(merchants.groupBy("city").count(), "city", "left")
        .selectExpr("city", "transaction_count", "coalesce(count, 0) AS merchant_count")
    )
