"""Jobs that backfill and repair the ledger from later history pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, lit

from tallybrook.jobs.figures import counts_by, to_metric_rows, totals
from tallybrook.jobs.resolve import build_new_links
from tallybrook.operators.joins import upsert_rows
from tallybrook.plans import repairs
from tallybrook.plans.descriptors import source_category
from tallybrook.plans.directory import build_new_merchants
from tallybrook.plans.feed import history_entries
from tallybrook.plans.ledger import location_coverage_per_channel
from tallybrook.session import materialize, stage
from tallybrook.sources.schemas import LEDGER_SCHEMA
from tallybrook.sources.store import Store


def backfill_gap_and_link(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backfill transactions missed by a stalled feed, link them to merchants by name and reset the feed cursors.

    Transactions, merchants and links are written in one commit because place enrichment only reads linked
    transactions. Returns the recovered transactions.
    """
    store = Store.for_job(spark, source, output)
    ledger, pages, merchants, links = store.read_all(
        "ledger", "bank_pages", "merchants", "transaction_merchants"
    )
    missing_transactions = repairs.find_missing_transactions(
        ledger, history_entries(pages, LEDGER_SCHEMA)
    )
    recovered = materialize(
        repairs.with_merchants(
            missing_transactions, merchants, links, source_category()
        )
    )
    all_dates = ledger.select("date").union(recovered.select("date"))
    store.publish(
        "backfill_gap_and_link",
        upsert={"ledger": recovered},
        append={
            "merchants": build_new_merchants(recovered, store.now),
            "transaction_merchants": store.unseen(
                "transaction_merchants", build_new_links(store, recovered)
            ),
        },
        clear=["sync_progress"],
        report=[
            totals(recovered, recovered="count(*)", linked="count(merchant_id)"),
            to_metric_rows(all_dates, "ledger_rows_up_to", "max(date)", "count(*)"),
        ],
    )
    transaction_columns = (
        "transaction_id",
        "account_id",
        "amount",
        "date",
        "name",
        "merchant_name",
    )
    return recovered.select(
        *transaction_columns, "label", "merchant_key", "merchant_is_new"
    )


def run_repull(store: Store) -> DataFrame:
    results = materialize(repairs.unmask_names(*store.read_all("ledger", "bank_pages")))
    changed = results.filter("name != old_name OR merchant_name IS NOT NULL")
    store.publish(
        "repull_redacted_names",
        upsert={"ledger": changed},
        append={"name_changes": changed.withColumn("changed_at", store.now)},
        replace={"masked_transactions": results.filter("needs_repull")},
        report=[counts_by(results, "status")],
    )
    return results


def repull_redacted_names(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replace masked names with names from a later history pull. Returns one row per masked transaction.

    Old and new values are logged in `name_changes`. Transactions that remain masked are listed in
    `masked_transactions`.
    """
    results = run_repull(Store.for_job(spark, source, output))
    return results.select(
        "transaction_id", "old_name", "name", "merchant_name", "status", "needs_repull"
    )


def backfill_locations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill point-of-sale locations on existing transactions from history pulls. No rows are inserted.

    Returns every transaction's location columns with a `changed` flag.
    """
    store = Store.for_job(spark, source, output)
    ledger, pages = store.read_all("ledger", "bank_pages")
    history = history_entries(pages, repairs.PROVENANCE_COLUMNS)
    location_updates = stage(
        repairs.backfill_ledger_locations(ledger, history)
    ).withColumn("changed", lit(True))
    updated_ledger = upsert_rows(
        ledger.withColumn("changed", lit(False)), location_updates, "transaction_id"
    )
    if not dry_run:
        store.publish(
            "backfill_locations",
            upsert={"ledger": location_updates},
            report=[
                counts_by(location_updates, "filled", date_format("date", "yyyy-MM")),
                to_metric_rows(
                    location_coverage_per_channel(updated_ledger),
                    "coverage_percent",
                    "payment_channel",
                    "percent",
                ),
            ],
        )
    return updated_ledger.select(
        "transaction_id", *repairs.PROVENANCE_COLUMNS, "changed"
    )
