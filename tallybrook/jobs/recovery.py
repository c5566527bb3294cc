"""End-to-end recovery from a stalled change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallybrook.jobs.figures import counts_by, to_metric_rows
from tallybrook.jobs.merchants import reconcile_and_validate_geography
from tallybrook.jobs.resolve import build_new_links
from tallybrook.operators.joins import upsert_rows
from tallybrook.plans import places, repairs
from tallybrook.plans.descriptors import with_mapped_category
from tallybrook.plans.directory import build_new_merchants
from tallybrook.session import materialize, stage
from tallybrook.sources.pages import bad_pages, deduplicate_pages, extract_page_entries
from tallybrook.sources.quarantine import get_new_quarantine_rows
from tallybrook.sources.schemas import (
    LEDGER_SCHEMA,
    LINKS_SCHEMA,
    MERCHANTS_SCHEMA,
    conform_to_schema,
)
from tallybrook.sources.store import Store


def _with_places(
    store: Store, merchants: DataFrame, links: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return all merchants with place lookups applied and a `place_status` column added."""
    rules = store.read("rule_entries")
    candidates = places.find_lookup_candidates(merchants, links, ledger, rules)
    lookup_results = places.enrich_merchants(
        candidates, store.read("place_answers"), rules
    ).withColumns(
        {
            "place_status": col("status"),
            "geo_source": expr(
                f"if(status = 'enriched', '{places.PLACE_SOURCE}', geo_source)"
            ),
        }
    )
    base_merchants = merchants.withColumn("place_status", lit("not_selected"))
    return upsert_rows(
        base_merchants,
        materialize(lookup_results.select(*base_merchants.columns)),
        "id",
    )


def recover_and_locate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill and link missing transactions, backfill locations, look up places and reconcile merchant geography.

    Bank-reported locations take precedence over place lookups. Each step consumes the previous step's output.
    All writes, including the feed cursor reset, share one commit, so an interrupted job is safe to rerun.
    Invalid history pages are quarantined. Returns the final state of every merchant.
    """
    store = Store.for_job(spark, source, output)
    ledger, merchants, links, rules = store.read_all(
        "ledger", "merchants", "transaction_merchants", "rule_entries"
    )
    pages = deduplicate_pages(store.read("bank_pages"), "history")
    history = materialize(
        extract_page_entries(pages, LEDGER_SCHEMA, keep_pages_without_entries=True)
    )

    missing_transactions = with_mapped_category(
        repairs.find_missing_transactions(ledger, history), rules
    )
    recovered = materialize(
        repairs.with_merchants(
            missing_transactions, merchants, links, col("mapped_category")
        )
    )
    new_links = materialize(
        conform_to_schema(
            store.unseen("transaction_merchants", build_new_links(store, recovered)),
            LINKS_SCHEMA,
        )
    )
    new_merchants = conform_to_schema(
        build_new_merchants(recovered, store.now), MERCHANTS_SCHEMA
    ).withColumn("is_new", lit(True))
    merchants = merchants.withColumn("is_new", lit(False)).union(new_merchants)
    links = links.union(new_links)

    new_transactions = recovered.select(*LEDGER_SCHEMA)
    location_updates = materialize(
        repairs.backfill_ledger_locations(ledger.union(new_transactions), history)
    )
    ledger_updates = stage(
        upsert_rows(new_transactions, location_updates, "transaction_id")
    )
    ledger = upsert_rows(ledger, ledger_updates, "transaction_id")

    merchants = reconcile_and_validate_geography(
        _with_places(store, merchants, links, ledger), links, ledger
    )
    if not dry_run:
        merchant_updates = merchants.filter(
            "is_new OR changed OR place_status = 'enriched'"
        )
        store.publish(
            "recover_and_locate",
            upsert={
                "ledger": ledger_updates,
                "merchants": merchant_updates.withColumn("updated_at", store.now),
            },
            append={
                "transaction_merchants": new_links,
                "quarantine": get_new_quarantine_rows(store, bad_pages(history)),
            },
            clear=["sync_progress"],
            report=[
                to_metric_rows(ledger, "ledger_rows_up_to", "max(date)", "count(*)"),
                counts_by(merchants, "geo_source"),
            ],
        )
    recovered_counts = recovered.groupBy(
        col("merchant_key").alias("normalized_name")
    ).count()
    return merchants.join(recovered_counts, "normalized_name", "left").selectExpr(
        *(
            "normalized_name",
            "name",
            "is_new AS merchant_is_new",
            "coalesce(count, 0) AS recovered_count",
        ),
        *("place_status", "outcome AS geo_outcome", "category", "address"),
        *("city", "state", "plaid_city", "plaid_region", "geo_source"),
    )
