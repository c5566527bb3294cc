"""Look up merchants by key and build rows for new merchants and links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from tallybrook.functions.text import Text, empty_to_null
from tallybrook.operators.joins import lookup, anti_join_unique
from tallybrook.operators.keyed import first_per_key, newest_first, with_surrogate_ids
from tallybrook.session import stage

LINK_KEY = ["transaction_id", "merchant_id"]


def merchant_id_lookup(merchants: DataFrame, key: str) -> DataFrame:
    """Return (`key`, merchant_id) for each normalized_name, using the lowest id for duplicate names."""
    return merchants.groupBy(col("normalized_name").alias(key)).agg(
        F.min("id").alias("merchant_id")
    )


def proposed_merchant(
    name: Text, category: Text, source: Text, confidence: Column | str
) -> Column:
    """Build the `merchant` struct to insert if a row's key is not in the directory."""
    schema = "struct<name:string,category:string,source:string,confidence:double>"
    return struct(name, category, source, confidence).cast(schema).alias("merchant")


def find_or_create_merchants(
    df: DataFrame, merchants: DataFrame, links: DataFrame, precedence: Column
) -> DataFrame:
    """Resolve each `merchant_key` to an existing or new `merchant`, adding `merchant_id` and `merchant_is_new`.

    Each row must carry a `proposed_merchant`; a new key uses the one with the lowest `precedence`. Rows with a null
    key get no merchant and bypass the join, where they would skew into a single task. `df` is read three times.
    """
    existing = merchants.selectExpr(
        "normalized_name AS merchant_key",
        "id",
        "struct(name, category, source, confidence) AS stored",
    )
    candidates = (
        df.filter("merchant_key IS NOT NULL")
        .groupBy("merchant_key")
        .agg(min_by("merchant", precedence).alias("proposed"))
        .join(first_per_key(existing, "merchant_key", "id"), "merchant_key", "left")
    )
    # Do not reuse ids referenced only by dangling links: the new merchant would inherit those links.
    used_ids = merchants.select("id").union(links.select("merchant_id"))
    resolved_merchants = with_surrogate_ids(
        candidates, "merchant_key", "new_id", used_ids
    ).selectExpr(
        "merchant_key",
        "coalesce(id, new_id) AS merchant_id",
        "coalesce(stored, proposed) AS merchant",
        "id IS NULL AS merchant_is_new",
    )
    keyed_rows, null_key_rows = (
        df.filter(predicate("merchant_key")).drop("merchant")
        for predicate in (isnotnull, isnull)
    )
    matched = lookup(keyed_rows, resolved_merchants, "merchant_key")
    return matched.unionByName(null_key_rows, allowMissingColumns=True).fillna(
        {"merchant_is_new": False}
    )


def build_new_merchants(resolved: DataFrame, now: Column) -> DataFrame:
    """Build directory rows for the merchants created by `find_or_create_merchants`."""
    new_merchants = resolved.filter("merchant_is_new").selectExpr(
        "merchant_id AS id", "merchant_key AS normalized_name", "merchant.*"
    )
    return new_merchants.distinct().withColumns({"created_at": now, "updated_at": now})


def build_primary_links(
    resolved: DataFrame, links: DataFrame, now: Column
) -> DataFrame:
    """Build a link with a new id for each row that has a merchant, from its raw_name, method and confidence.

    `links` must include stale links so that rejected or superseded pairs are not linked again.
    """
    new_links = resolved.filter("merchant_id IS NOT NULL").selectExpr(
        *LINK_KEY, "raw_name", "method AS match_method", "confidence", "1 AS is_primary"
    )
    new_links = new_links.join(
        links.filter("stale_reason IS NOT NULL").select(*LINK_KEY),
        LINK_KEY,
        "left_anti",
    )
    return with_surrogate_ids(new_links, LINK_KEY, "id", links.select("id")).withColumn(
        "created_at", now
    )


def summarize_used_link_ids(links: DataFrame) -> DataFrame:
    """Summarize `links` in a single pass, for use in place of the full table in `build_primary_links`.

    Each stale pair keeps a row. Active links collapse into one row with their maximum `id` and `merchant_id`,
    which can replace them in `find_or_create_merchants`.
    """
    stale_keys = (
        when(isnotnull("stale_reason"), col(key)).alias(f"stale_{key}")
        for key in LINK_KEY
    )
    summary = links.groupBy("stale_reason", *stale_keys).agg(
        *(F.max(key).alias(key) for key in ("id", "merchant_id"))
    )
    return stage(
        summary.selectExpr(
            "id",
            "stale_transaction_id AS transaction_id",
            "merchant_id",
            "stale_reason",
        )
    )


def entity_link_counts(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count links per merchant and bank entity id, including null entity ids."""
    linked = links.select(*LINK_KEY).join(
        ledger.select("transaction_id", "merchant_entity_id"), "transaction_id"
    )
    return linked.groupBy("merchant_id", "merchant_entity_id").agg(
        count("*").alias("link_count")
    )


def with_entity_ids(
    merchants: DataFrame, links: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Backfill entity ids, treating each unassigned id as a candidate for the merchant with the most links to it.

    Adds `outcome` and `link_count`. A merchant keeps its existing id, or else gets its most-linked candidate.
    """
    counts = entity_link_counts(links, ledger.filter("merchant_entity_id IS NOT NULL"))
    existing = counts.join(merchants.selectExpr("id AS merchant_id"), "merchant_id")
    candidates = first_per_key(
        existing, "merchant_entity_id", expr("struct(-link_count, merchant_id)")
    )
    unassigned = anti_join_unique(candidates, merchants, "merchant_entity_id")
    assignments = first_per_key(
        unassigned, "merchant_id", expr("struct(-link_count, merchant_entity_id)")
    )
    outcome = "CASE WHEN merchant_entity_id IS NOT NULL THEN 'kept' WHEN offer IS NULL THEN 'none' ELSE 'assigned' END"
    updates = {
        "outcome": expr(outcome),
        "link_count": expr("if(merchant_entity_id IS NULL, link_count, NULL)"),
        "merchant_entity_id": coalesce("merchant_entity_id", "offer"),
    }
    assignments = assignments.selectExpr(
        "merchant_id AS id", "merchant_entity_id AS offer", "link_count"
    )
    return merchants.join(assignments, "id", "left").withColumns(updates).drop("offer")


def with_bank_details(
    merchants: DataFrame, links: DataFrame, ledger: DataFrame, entries: DataFrame
) -> DataFrame:
    """Enrich merchants with the latest bank-provided id, website, logo and coordinates from their transactions.

    Landed page `entries` are treated as newer than the ledger. Adds `website_source` and a `changed` flag.
    """
    location_columns = ("loc_postal", "loc_country", "loc_lat", "loc_lng")
    upserts = entries.filter("list_name != 'removed'")
    records = upserts.unionByName(
        ledger.withColumn("turn", newest_first()), allowMissingColumns=True
    )
    sort_key = expr("struct(turn, -page_id, -ordinal) AS order")
    bank_fields = {
        "plaid_merchant_id": empty_to_null("bank_merchant_id"),
        "logo_url": empty_to_null("logo_url"),
        "bank_website": empty_to_null("website"),
        "position": when(
            isnotnull("loc_lat") & isnotnull("loc_lng"), struct(*location_columns)
        ),
    }
    latest_non_null = (
        expr(f"min_by({name}, nvl2({name}, order, NULL)) AS {name}")
        for name in bank_fields
    )
    latest_details = (
        records.select(
            "transaction_id",
            sort_key,
            *(value.alias(name) for name, value in bank_fields.items()),
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in bank_fields))
        .join(links.selectExpr("transaction_id", "merchant_id AS id"), "transaction_id")
        .groupBy("id")
        .agg(struct(*latest_non_null).alias("bank"))
    )
    value_exprs = {name: f"bank.{name}" for name in ("plaid_merchant_id", "logo_url")}
    value_exprs |= {
        name.replace("loc_", "plaid_"): f"bank.position.{name}"
        for name in location_columns
    }
    value_exprs["website"] = "coalesce(bank.bank_website, nullif(website, ''))"
    audit_exprs = {
        "website_source": "CASE WHEN bank.bank_website IS NOT NULL THEN 'bank' WHEN website != '' THEN 'stored' END",
        "changed": " OR ".join(
            f"{value} IS DISTINCT FROM {name}" for name, value in value_exprs.items()
        ),
    }
    updates = {name: expr(sql) for name, sql in (value_exprs | audit_exprs).items()}
    return (
        merchants.join(latest_details, "id", "left").withColumns(updates).drop("bank")
    )
