"""Street address enrichment for merchants found through web search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallybrook.functions.text import has_text, null_to_empty
from tallybrook.jobs.enrich import SEARCH_SOURCE, with_merchants
from tallybrook.jobs.figures import counts_by
from tallybrook.operators.joins import lookup
from tallybrook.plans.cascade import match_snapshot
from tallybrook.plans.directory import build_new_merchants
from tallybrook.plans.geography import GEO_SOURCE_BANK
from tallybrook.plans.ledger import unlinked_with_bloom_filter
from tallybrook.session import materialize
from tallybrook.sources.answers import ADDRESS_PARTS, extract_addresses
from tallybrook.sources.store import Store

_STATUS_SQL = "CASE WHEN query_key IS NULL THEN 'unconfirmed' WHEN address IS NULL THEN 'no_address' ELSE 'located' END"


def locate_searched_merchants(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    answers: DataFrame | str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Enrich merchants found through web search with the street address from a matching search result.

    Covers existing merchants with neither an address nor a bank-provided location, plus new merchants created from
    searches for unlinked transactions. `answers` is a DataFrame or Parquet path that overrides `search_answers`.
    Returns each merchant key with a status: located, no_address, or unconfirmed if no result title names the merchant.
    """
    store = Store.for_job(spark, source, output)
    if not isinstance(answers, DataFrame):
        answers = (
            spark.read.parquet(answers) if answers else store.read("search_answers")
        )
    ledger, links, merchants, rules = store.read_all(
        "ledger", "transaction_merchants", "merchants", "rule_entries"
    )
    matches = match_snapshot(
        unlinked_with_bloom_filter(ledger, links),
        merchants,
        answers,
        rules,
        only="search",
    )
    new_merchants = build_new_merchants(
        with_merchants(store, matches), store.now
    ).withColumn("is_new", lit(True))
    needs_address = (
        (col("source") == SEARCH_SOURCE)
        & ~has_text("address")
        & (null_to_empty("geo_source") != GEO_SOURCE_BANK)
    )
    candidates = (
        merchants.filter(needs_address)
        .unionByName(new_merchants, allowMissingColumns=True)
        .drop(*ADDRESS_PARTS)
    )
    addresses = extract_addresses(answers).withColumn(
        "normalized_name", col("query_key")
    )
    enriched = materialize(
        lookup(candidates, addresses, "normalized_name").withColumn(
            "status", expr(_STATUS_SQL)
        )
    )
    results = enriched.selectExpr(
        "normalized_name AS merchant_key", "status", *ADDRESS_PARTS, "hit_rank", "url"
    ).distinct()
    if not dry_run:
        upserts = enriched.filter("is_new OR status = 'located'")
        store.publish(
            "locate_searched_merchants",
            upsert={"merchants": upserts},
            report=[counts_by(results, "status")],
        )
    return results
