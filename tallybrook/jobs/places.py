"""Jobs that enrich merchants from place lookups and export venues to a dining application."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallybrook.defaults import RUN_DATE
from tallybrook.functions.text import empty_to_null
from tallybrook.jobs.figures import counts_by, totals
from tallybrook.operators.joins import anti_join_unique
from tallybrook.plans import dining, places
from tallybrook.session import materialize
from tallybrook.sources import journal
from tallybrook.sources.quarantine import get_new_quarantine_rows
from tallybrook.sources.store import Store


def _describe_candidate_merchants(
    store: Store, limit: int | None = None, redo: bool = False
) -> DataFrame:
    rules = store.read("rule_entries")
    tables = store.read_all("merchants", "transaction_merchants", "ledger")
    candidates = places.top_merchants_by_visits(
        places.find_lookup_candidates(*tables, rules, redo), limit
    )
    return materialize(
        places.enrich_merchants(candidates, store.read("place_answers"), rules)
    )


def _get_enriched_merchants(store: Store, lookup_results: DataFrame) -> DataFrame:
    return lookup_results.filter("status = 'enriched'").withColumn(
        "updated_at", store.now
    )


def _with_known_flag(store: Store, merchants: DataFrame) -> DataFrame:
    return dining.with_known_flag(
        merchants, journal.read_entries(store, "venue_items", *dining.NAME_FIELDS)
    )


def _build_venue_journal_entries(
    store: Store, venues: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Build item and signal journal entries for venues that have no item from a previous run."""
    new_venues = anti_join_unique(
        venues, store.read("venue_items").selectExpr("merchant_id AS id"), "id"
    )
    entries = {
        "venue_items": dining.venue_items(new_venues, run_date),
        "signals": dining.build_visit_signals(new_venues, run_date),
    }
    return {
        name: journal.assign_line_metadata(store, name, df, "merchant_id")
        for name, df in entries.items()
    }


def enrich_all_places(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    limit: int | None = None,
    dry_run: bool = False,
    redo: bool = False,
) -> DataFrame:
    """Add address, website and category from place lookups to all non-financial merchants.

    `limit` restricts the run to the most visited merchants, and `redo` includes previously enriched ones.
    Returns every merchant with a status of enriched, no_result or not_selected.
    """
    store = Store.for_job(spark, source, output)
    lookup_results = _describe_candidate_merchants(store, limit, redo)
    unselected = anti_join_unique(
        store.read("merchants"), lookup_results, "id"
    ).withColumn("status", lit("not_selected"))
    if not dry_run:
        report = [counts_by(lookup_results, "status")]
        store.publish(
            "enrich_all_places",
            upsert={"merchants": _get_enriched_merchants(store, lookup_results)},
            report=report,
        )
    return unselected.union(lookup_results.select(*unselected.columns)).selectExpr(
        "id AS merchant_id",
        *"name status category address city state zip website source confidence plaid_city plaid_region".split(),
    )


def enrich_food_places(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    limit: int | None = None,
    dry_run: bool = False,
    redo: bool = False,
    default_city: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Enrich food merchants from place lookups and export an item and a signal for each to the dining application.

    Merchants already known to the application are skipped. `default_city` is the lookup fallback for merchants
    without a city and may resolve them to the wrong location. Returns each food merchant with a status of
    enriched, known or no_result.
    """
    store = Store.for_job(spark, source, output)
    tables = store.read_all("merchants", "transaction_merchants", "ledger")
    profiles = places.top_merchants_by_visits(
        places.build_food_profiles(*tables, redo), limit
    )
    flagged_profiles = _with_known_flag(store, profiles)
    lookup_results = materialize(
        places.enrich_food_merchants(
            flagged_profiles, store.read("place_answers"), default_city
        )
        .withColumn("status", expr("if(known, 'known', status)"))
        .withColumn("venue_name", coalesce(empty_to_null("place.display_name"), "name"))
    )
    if not dry_run:
        venues = _get_enriched_merchants(store, lookup_results)
        store.publish(
            "enrich_food_places",
            upsert={"merchants": venues},
            append=_build_venue_journal_entries(store, venues, run_date),
            report=[counts_by(lookup_results, "status")],
        )
    detail_columns = {
        "category": col("category"),
        "price_level": places.price_level(),
        "rating": col("place.rating"),
        **{
            name: col(name)
            for name in ("address", "city", "state", "zip", "venue_name")
        },
        "venue_id": dining.venue_id(),
        "strength": dining.signal_strength(),
    }
    is_enriched = col("status") == "enriched"
    return lookup_results.select(
        col("id").alias("merchant_id"),
        "visit_count",
        "status",
        *(
            when(is_enriched, value).alias(name)
            for name, value in detail_columns.items()
        ),
    )


def _summarize_signals(deduped_signals: DataFrame) -> DataFrame:
    return totals(
        deduped_signals,
        signals_kept="count(*)",
        signals_dropped="coalesce(sum(dropped_count), 0)",
    )


def dedupe_signals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the first signal per venue and day to `kept_signals`. The source journal is not modified."""
    store = Store.for_job(spark, source, output)
    lines = materialize(dining.validate_signals(journal.read_lines(store, "signals")))
    deduped_signals = materialize(
        dining.deduplicate_daily_signals(journal.get_valid_entries(lines))
    )
    store.publish(
        "dedupe_signals",
        replace={"kept_signals": deduped_signals},
        append={
            "quarantine": get_new_quarantine_rows(
                store, journal.quarantine_invalid_lines(lines, "signals")
            )
        },
        report=[_summarize_signals(deduped_signals)],
    )
    return deduped_signals.withColumnRenamed("created_at", "signal_date").select(
        "venue_key",
        "signal_date",
        "line_id",
        "name",
        "source",
        "strength",
        "visit_count",
        "dropped_count",
    )


def daily_enrichment_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the scheduled pipeline: enrich all merchants, export new dining venues and deduplicate same-day signals.

    All writes share one commit, so a restart does not append duplicates. Returns the run report.
    """
    store = Store.for_job(spark, source, output)
    lookup_results = _describe_candidate_merchants(store)
    enriched = _get_enriched_merchants(store, lookup_results)
    dining_merchants = enriched.filter(
        col("category").isin(dining.DINING_CATEGORIES)
    ).withColumn("venue_name", col("name"))
    venues = _with_known_flag(store, dining_merchants).filter("NOT known")
    entries = _build_venue_journal_entries(store, materialize(venues), run_date)
    lines = journal.read_lines(store, "signals").unionByName(
        entries["signals"], allowMissingColumns=True
    )
    lines = materialize(dining.validate_signals(lines))
    deduped_signals = dining.deduplicate_daily_signals(journal.get_valid_entries(lines))
    store.publish(
        "daily_enrichment_run",
        upsert={"merchants": enriched},
        append=entries
        | {
            "quarantine": get_new_quarantine_rows(
                store, journal.quarantine_invalid_lines(lines, "signals")
            )
        },
        replace={"kept_signals": deduped_signals},
        report=[
            counts_by(
                enriched, "merchants_enriched", coalesce("category", lit("unknown"))
            ),
            totals(lookup_results, no_result="count_if(status = 'no_result')"),
            totals(entries["venue_items"], items_created="count(*)"),
            _summarize_signals(deduped_signals),
        ],
    )
    return store.report("daily_enrichment_run").selectExpr(
        "metric", "label AS category", "bigint(value) AS total"
    )
