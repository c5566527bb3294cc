"""Select merchants for place lookups and enrich them with the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    isnotnull,
    lit,
    min_by,
    try_divide,
    when,
)

from tallybrook.functions.addresses import address_parts
from tallybrook.functions.text import name_key, empty_to_null, null_to_empty
from tallybrook.operators.joins import lookup
from tallybrook.plans.ledger import linked_transactions
from tallybrook.plans.prefixes import with_lookup_name
from tallybrook.sources.answers import get_latest_places
from tallybrook.sources.rules import translate

# Source and confidence assigned to merchants enriched by a place lookup.
PLACE_SOURCE = "google_places"
PLACE_CONFIDENCE = 0.9

# Merchant categories without a physical location.
FINANCIAL_CATEGORIES = (
    "transfer transfer_in transfer_out income bank_fees loan_payments loan_disbursements rent_and_utilities"
).split()
# Food-related merchant categories, and the bank's equivalent category.
FOOD_CATEGORIES = "restaurant cafe bar food bakery liquor_store meal_delivery meal_takeaway supermarket".split()
BANK_FOOD_CATEGORY = "FOOD_AND_DRINK"
# The place service's food-related types, and its price levels in ascending order from 0.
FOOD_TYPES = (
    "restaurant cafe bar bakery meal_delivery meal_takeaway food night_club liquor_store "
    "grocery_or_supermarket supermarket convenience_store"
).split()
PRICE_LEVELS = ("FREE", "INEXPENSIVE", "MODERATE", "EXPENSIVE", "VERY_EXPENSIVE")


def with_derived_category(
    df: DataFrame, place_answers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add `derived_category`, mapped from the first entry of `place.types` that has a rule."""
    type_arrays = place_answers.selectExpr("explode(places.types) AS types").distinct()
    place_types = type_arrays.selectExpr(
        "types", "posexplode(types) AS (position, kind)"
    )
    mapped_types = translate(
        place_types, rules, "place_type", "kind", "category"
    ).filter("category IS NOT NULL")
    categories = mapped_types.groupBy("types").agg(
        min_by("category", "position").alias("derived_category")
    )
    return lookup(df.withColumn("types", col("place.types")), categories, "types").drop(
        "types"
    )


def food_types() -> Column:
    return coalesce(
        F.filter("place.types", lambda place_type: place_type.isin(FOOD_TYPES)), array()
    )


def food_category() -> Column:
    return coalesce(get(food_types(), 0), lit("restaurant"))


def price_level() -> Column:
    """Return the place's price level from 0 to 4, or -1 if it has none."""
    levels = lit([f"PRICE_LEVEL_{level}" for level in PRICE_LEVELS])
    return array_position(levels, null_to_empty("place.price_level")).cast("int") - 1


def top_merchants_by_visits(merchants: DataFrame, limit: int | None) -> DataFrame:
    return (
        merchants.orderBy(desc("visit_count"), "id").limit(limit)
        if limit
        else merchants
    )


def _visit_aggregates() -> list[Column]:
    return [
        count("*").alias("visit_count"),
        F.min("date").alias("first_visit"),
        F.max("date").alias("last_visit"),
        try_divide(F.sum("amount").cast("double"), count("amount")).alias("avg_amount"),
    ]


def find_lookup_candidates(
    merchants: DataFrame,
    links: DataFrame,
    ledger: DataFrame,
    rules: DataFrame,
    include_enriched: bool = False,
) -> DataFrame:
    """Return visited, non-financial merchants without place data, with visit statistics and lookup queries.

    A city containing a digit is a misplaced zip code and is not used as a hint. `include_enriched` also returns
    merchants that already have place data.
    """
    settled = linked_transactions(links, ledger).filter("pending = 0")
    visits = settled.select(
        "transaction_id", "merchant_id", "date", "amount"
    ).distinct()
    candidates = merchants.filter(~null_to_empty("category").isin(FINANCIAL_CATEGORIES))
    if not include_enriched:
        candidates = candidates.filter(null_to_empty("source") != PLACE_SOURCE)
    return (
        with_lookup_name(candidates, rules)
        .join(
            visits.groupBy(col("merchant_id").alias("id")).agg(*_visit_aggregates()),
            "id",
        )
        .withColumn("city_hint", when(~col("city").rlike(r"\d"), empty_to_null("city")))
        .withColumn("first_query", concat_ws(" ", "lookup_name", "city_hint"))
        .withColumn("retry_query", when(isnotnull("city_hint"), col("lookup_name")))
    )


def build_food_profiles(
    merchants: DataFrame,
    links: DataFrame,
    ledger: DataFrame,
    include_enriched: bool = False,
) -> DataFrame:
    """Return merchants that have food transactions but no place data, with statistics on those visits.

    All visits to a food merchant count; for other merchants, only those the bank categorizes as food.
    """
    candidates = (
        merchants
        if include_enriched
        else merchants.filter(col("source") != PLACE_SOURCE)
    )
    food_flags = candidates.select(
        col("id").alias("merchant_id"),
        col("category").isin(FOOD_CATEGORIES).alias("sells_food"),
    )
    visits = linked_transactions(
        lookup(links, food_flags, "merchant_id", "inner"), ledger
    ).filter(
        col("sells_food") | (col("personal_finance_category") == BANK_FOOD_CATEGORY)
    )
    return candidates.join(
        visits.groupBy(col("merchant_id").alias("id")).agg(*_visit_aggregates()), "id"
    )


def with_place(df: DataFrame, place_answers: DataFrame, *queries: Column) -> DataFrame:
    """Add `found`, plus the top `place` and its address `parts` from the first query with a match."""
    latest_places = get_latest_places(place_answers)
    for attempt, query in enumerate(queries):
        keyed = df.withColumn("query_key", when(query.isNotNull(), name_key(query)))
        df = lookup(
            keyed,
            latest_places.selectExpr("query_key", f"struct(place) AS _answer{attempt}"),
            "query_key",
        )
    answer_cols = [f"_answer{attempt}" for attempt in range(len(queries))]
    answer = coalesce(*answer_cols)
    return (
        df.withColumns({"found": answer.isNotNull(), "place": answer["place"]})
        .withColumn("parts", address_parts("place.formatted_address"))
        .drop("query_key", *answer_cols)
    )


def _apply_place_details(df: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """Apply place details to rows where `found` is true, preserving the previous city in `earlier_city`."""
    changes = changes | {
        "city": col("parts.city"),
        "state": col("parts.region"),
        "zip": col("parts.postcode"),
        "source": lit(PLACE_SOURCE),
        "confidence": lit(PLACE_CONFIDENCE),
    }
    found = col("found")
    updates = {
        name: when(found, value).otherwise(col(name)) for name, value in changes.items()
    }
    status = when(found, "enriched").otherwise("no_result")
    return df.withColumns({"earlier_city": col("city"), "status": status, **updates})


def enrich_merchants(
    candidates: DataFrame, place_answers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Enrich the output of `find_lookup_candidates` with the place's address, website and category, and a `status`."""
    changes = {
        "address": empty_to_null("place.formatted_address"),
        "website": coalesce(empty_to_null("place.website"), "website"),
        "category": coalesce("derived_category", "category"),
    }
    joined = with_place(
        candidates, place_answers, col("first_query"), col("retry_query")
    )
    return _apply_place_details(
        with_derived_category(joined, place_answers, rules), changes
    )


def enrich_food_merchants(
    profiles: DataFrame, place_answers: DataFrame, default_city: str | None
) -> DataFrame:
    """Enrich the output of `build_food_profiles` with the place's address and food category, and a `status`."""
    query = concat_ws(" ", "name", coalesce(empty_to_null("city"), lit(default_city)))
    changes = {
        "address": null_to_empty("place.formatted_address"),
        "category": food_category(),
    }
    return _apply_place_details(with_place(profiles, place_answers, query), changes)
