"""Jobs that reconcile merchant identifiers and geography with the bank's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallybrook.functions.text import null_to_empty
from tallybrook.jobs.figures import counts_by
from tallybrook.jobs.invariants import require_no_violations
from tallybrook.plans import directory, geography
from tallybrook.plans.places import FINANCIAL_CATEGORIES, PLACE_SOURCE
from tallybrook.session import materialize
from tallybrook.sources.pages import bad_pages, deduplicate_pages, extract_page_entries
from tallybrook.sources.quarantine import get_new_quarantine_rows
from tallybrook.sources.schemas import LOCATION_SCHEMA
from tallybrook.sources.store import Store

INTERNAL_SOURCE = "internal"
# The bank's financial categories, plus the mapped categories that seeding assigns to loans, fees and rent.
INTERNAL_CATEGORIES = [*FINANCIAL_CATEGORIES, "finance", "housing"]


def assign_entity_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign each bank entity ID to at most one merchant, choosing the one with the most links to it.

    Returns every merchant with an outcome of kept, assigned or none.
    """
    store = Store.for_job(spark, source, output)
    merchants = materialize(
        directory.with_entity_ids(
            *store.read_all("merchants", "transaction_merchants", "ledger")
        )
    )
    is_duplicate_id = expr("count(*) > 1 AND any(outcome = 'assigned') AS shared")
    require_no_violations(
        merchants.groupBy("merchant_entity_id").agg(is_duplicate_id).filter("shared"),
        "An id is on two merchants",
    )
    assigned_df = merchants.filter("outcome = 'assigned'").withColumn(
        "updated_at", store.now
    )
    store.publish(
        "assign_entity_ids",
        upsert={"merchants": assigned_df},
        report=[counts_by(merchants, "outcome")],
    )
    return merchants.selectExpr(
        "id AS merchant_id", "merchant_entity_id", "outcome", "link_count"
    )


def reconcile_and_validate_geography(
    merchants: DataFrame, links: DataFrame, ledger: DataFrame
) -> DataFrame:
    reconciled_df = materialize(geography.reconcile_locations(merchants, links, ledger))
    missing_region_df = reconciled_df.filter(
        "city IS DISTINCT FROM earlier_city AND plaid_region IS NULL"
    )
    require_no_violations(
        missing_region_df, "A city without a region would reach the city column"
    )
    return reconciled_df


def reconcile_merchant_geography(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Correct merchants' city and state from point-of-sale locations.

    A city without a region is usually truncated, so it is only recorded in the provenance columns. Returns
    every merchant with an outcome of overridden, provenance_only or unchanged.
    """
    store = Store.for_job(spark, source, output)
    merchants = reconcile_and_validate_geography(
        *store.read_all("merchants", "transaction_merchants", "ledger")
    )
    if not dry_run:
        changed_df = merchants.filter("changed").withColumn("updated_at", store.now)
        report = [counts_by(merchants, "outcome")]
        store.publish(
            "reconcile_merchant_geography",
            upsert={"merchants": changed_df},
            report=report,
        )
    return merchants.selectExpr(
        "id AS merchant_id", "outcome", *geography.GEOGRAPHY_COLUMNS
    )


def capture_bank_details(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Enrich the merchant directory with the bank's merchant ID, website, logo, postal code and coordinates.

    The existing website is kept if the bank provides none. Bad pages are quarantined. Returns every merchant.
    """
    store = Store.for_job(spark, source, output)
    entry_columns = [
        "transaction_id",
        "bank_merchant_id",
        "website",
        "logo_url",
        *LOCATION_SCHEMA,
    ]
    pages = deduplicate_pages(store.read("bank_pages"), "sync", "history")
    entries = materialize(
        extract_page_entries(pages, entry_columns, keep_pages_without_entries=True)
    )
    tables = store.read_all("merchants", "transaction_merchants", "ledger")
    merchants = materialize(directory.with_bank_details(*tables, entries))
    store.publish(
        "capture_bank_details",
        upsert={
            "merchants": merchants.filter("changed").withColumn("updated_at", store.now)
        },
        append={"quarantine": get_new_quarantine_rows(store, bad_pages(entries))},
        report=[counts_by(merchants, "website_source")],
    )
    detail_columns = "plaid_merchant_id website website_source logo_url plaid_postal plaid_country plaid_lat plaid_lng"
    return merchants.selectExpr("id AS merchant_id", *detail_columns.split())


def build_merchant_master(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write `merchant_master`: every business in the ledger with its best available geography and its provenance."""
    store = Store.for_job(spark, source, output)
    master_df = geography.merchant_master(
        *store.read_all("ledger", "place_answers", "rule_entries")
    )
    store.publish("build_merchant_master", replace={"merchant_master": master_df})
    return store.read("merchant_master")


def mark_internal_merchants(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Set `source` to 'internal' for transfers, income, fees and similar merchants that a place lookup cannot resolve.

    Merchants already enriched by a place lookup, such as ATMs, are left unchanged. Returns the updated merchants.
    """
    store = Store.for_job(spark, source, output)
    internal_merchants = (
        store.read("merchants")
        .filter(
            col("category").isin(INTERNAL_CATEGORIES)
            & ~null_to_empty("source").isin(INTERNAL_SOURCE, PLACE_SOURCE)
        )
        .withColumns(
            {
                "earlier_source": col("source"),
                "source": lit(INTERNAL_SOURCE),
                "updated_at": store.now,
            }
        )
    )
    store.publish(
        "mark_internal_merchants",
        upsert={"merchants": internal_merchants},
        report=[counts_by(internal_merchants, "category")],
    )
    return internal_merchants.selectExpr(
        "id AS merchant_id", "name", "category", "earlier_source"
    )
