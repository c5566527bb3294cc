"""Resolve merchant locations. The bank's point-of-sale data takes precedence over place lookups unless truncated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tallybrook.functions.text import (
    has_text,
    name_key,
    empty_to_null,
    null_to_empty,
    trim,
)
from tallybrook.operators.joins import (
    semi_join,
    anti_join,
    salted_join,
    with_exists_flag,
)
from tallybrook.operators.keyed import first_per_key, newest_first
from tallybrook.plans.descriptors import MISSING_NAME_PLACEHOLDER, find_locale_mentions
from tallybrook.plans.ledger import linked_transactions, with_connection
from tallybrook.plans.places import with_place
from tallybrook.session import materialize
from tallybrook.sources.rules import dictionary

# Values of geo_source, ordered from the strongest evidence to none.
GEO_SOURCE_BANK = "plaid"
GEO_SOURCE_HINTED_LOOKUP = "name_hint+google"
GEO_SOURCE_NAME_LOOKUP = "google_name"
GEO_SOURCE_NATIONAL = "national_skip"
GEO_SOURCE_LOOKUP_FAILED = "google_fail"

# Prefix of name-based identity keys. Rows with neither an entity id nor a name get the bare prefix.
_NAME_KEY_PREFIX = "name:"

GEOGRAPHY_COLUMNS = ("city", "state", "plaid_city", "plaid_region", "geo_source")


def is_located() -> Column:
    """Check that both city and region are set. A city without a region is usually truncated, such as 'Francisco'."""
    return has_text("loc_city") & has_text("loc_region")


def reconcile_locations(
    merchants: DataFrame, links: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Update each merchant's location from its transactions, and add `outcome`, `changed` and `earlier_city`.

    Complete locations take precedence over partial ones, then newer transactions over older ones.
    """
    geo_transactions = linked_transactions(
        links, ledger.filter(has_text("loc_city") | has_text("loc_region"))
    )
    location = struct(
        empty_to_null("loc_city").alias("city"),
        empty_to_null("loc_region").alias("region"),
    )
    best_locations = geo_transactions.groupBy(col("merchant_id").alias("id")).agg(
        min_by(location, struct(~is_located(), newest_first())).alias("seen")
    )
    is_complete = "seen.city IS NOT NULL AND seen.region IS NOT NULL"
    location_exprs = {
        "city": f"if({is_complete}, seen.city, city)",
        "state": f"if({is_complete}, seen.region, state)",
        "plaid_city": "if(seen IS NULL, plaid_city, seen.city)",
        "plaid_region": "if(seen IS NULL, plaid_region, seen.region)",
        "geo_source": f"if({is_complete}, '{GEO_SOURCE_BANK}', geo_source)",
    }
    audit_exprs = {
        "outcome": f"if(seen IS NULL, 'unchanged', if({is_complete}, 'overridden', 'provenance_only'))",
        "changed": " OR ".join(
            f"{value} IS DISTINCT FROM {name}" for name, value in location_exprs.items()
        ),
        "earlier_city": "city",
    }
    updates = {name: expr(sql) for name, sql in (location_exprs | audit_exprs).items()}
    return (
        merchants.join(best_locations, "id", "left").withColumns(updates).drop("seen")
    )


def merchant_master(
    ledger: DataFrame, place_answers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per business in the ledger with its best location, keyed by bank entity id or else by name."""
    bank_name = trim("merchant_name")
    label = when(~bank_name.isin("", MISSING_NAME_PLACEHOLDER), bank_name).otherwise(
        null_to_empty(trim("name"))
    )
    name_identity = concat(lit(_NAME_KEY_PREFIX), name_key(label))
    identity = coalesce(
        concat(lit("entity:"), "merchant_entity_id"), name_identity
    ).alias("identity")
    businesses = ledger.groupBy(identity).agg(
        min_by(label, newest_first()).alias("display_name"),
        count("*").alias("transaction_count"),
        min_by(
            struct("loc_city", "loc_region"), when(is_located(), newest_first())
        ).alias("seen"),
    )
    # Materialize before filtering, or predicate pushdown would compute the key of every ledger row a second time.
    keyed = businesses.withColumn("term", name_key("display_name"))
    flagged = materialize(
        with_exists_flag(keyed, dictionary(rules, "national"), "term", "national")
    )
    named = flagged.filter(col("identity") != _NAME_KEY_PREFIX)
    descriptors = ledger.select(
        "transaction_id", "date", "name", "merchant_name", identity
    )
    unlocated = materialize(
        semi_join(
            descriptors, named.filter("seen IS NULL AND NOT national"), "identity"
        )
    )
    latest_hint = min_by(struct("city", "state"), newest_first()).alias("hint")
    hinted = named.join(
        find_locale_mentions(unlocated, rules).groupBy("identity").agg(latest_hint),
        "identity",
        "left",
    )
    enriched = with_place(
        hinted, place_answers, concat_ws(" ", "display_name", "hint.city", "hint.state")
    )
    geo_source = f"""CASE WHEN seen IS NOT NULL THEN '{GEO_SOURCE_BANK}' WHEN national THEN '{GEO_SOURCE_NATIONAL}'
        WHEN NOT found THEN '{GEO_SOURCE_LOOKUP_FAILED}' WHEN hint IS NULL THEN '{GEO_SOURCE_NAME_LOOKUP}'
        ELSE '{GEO_SOURCE_HINTED_LOOKUP}' END"""
    return enriched.selectExpr(
        "identity",
        "display_name",
        "transaction_count",
        f"{geo_source} AS geo_source",
        "coalesce(seen.loc_city, if(national, NULL, parts.city)) AS city",
        "coalesce(seen.loc_region, if(national, NULL, parts.region)) AS state",
    )


def infer_cities_from_same_day_purchases(
    links: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Infer the city of merchants without a bank location from their customers' same-day in-store purchases.

    Both sides are pre-aggregated to one row per connection, date and merchant or city before the join.
    """
    in_store = "payment_channel = 'in store' AND date IS NOT NULL"
    located_purchases = with_connection(
        ledger.filter(in_store).filter(is_located()), accounts
    )
    city_counts = materialize(
        located_purchases.groupBy("item_id", "date", "loc_city", "loc_region").count()
    )
    visit = expr(f"if({in_store}, struct(account_id, date), NULL) AS visit")
    linked = linked_transactions(
        links, ledger.select("transaction_id", visit, is_located().alias("located"))
    )
    visits = materialize(
        linked.filter("located OR visit IS NOT NULL").select(
            "merchant_id", "located", "visit.*"
        )
    )
    unlocated = anti_join(visits, visits.filter("located"), "merchant_id")
    unlocated_days = (
        with_connection(unlocated, accounts)
        .select("merchant_id", "item_id", "date")
        .distinct()
    )
    votes = (
        salted_join(city_counts, unlocated_days, ["item_id", "date"])
        .groupBy(
            "merchant_id",
            col("loc_city").alias("city"),
            col("loc_region").alias("state"),
        )
        .agg(F.sum("count").alias("votes"))
    )
    most_votes_first = expr("struct(-votes, city, state)")
    return first_per_key(
        votes, "merchant_id", most_votes_first, F.sum("votes").alias("sibling_count")
    )
