"""Tests for the output of the place, geography, receipt and calendar jobs. Malformed lines and emails are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallybrook.jobs import merchants, places
from tallybrook.jobs.calendar import calendar_spending
from tallybrook.jobs.invariants import InvariantError
from tallybrook.jobs.receipts import load_receipts
from tallybrook.plans import directory
from tallybrook.sources import journal
from tallybrook.sources.store import Store
from tests.support import (
    account,
    read_report_metrics,
    line,
    link,
    make_mail_batch,
    merchant,
    make_place_answer,
    rule,
    stopped_before_commit,
    stored,
    transaction,
    values,
)

CAFE = {
    "display_name": "Joe's Café",
    "formatted_address": "1 Pier Rd, Ely, NV 89301, USA",
    "types": ["store", "cafe"],
}


@pytest.fixture
def source(tables) -> str:
    restaurant_fields = {"category": "restaurant", "source": "parsed"}
    return tables(
        merchants=[
            merchant(1, "Joe's Cafe", city="Reno", phone="1", **restaurant_fields),
            merchant(2, "Wok", **restaurant_fields),
            merchant(3, "Bar", **restaurant_fields),
        ],
        ledger=[
            transaction("t1", loc_city="Ely", loc_region="NV", merchant_entity_id="e1"),
            transaction("t2", amount="5.01", merchant_entity_id="e1"),
            transaction("t3", loc_city="Francisco", merchant_entity_id="e1"),
            transaction("t4"),
        ],
        transaction_merchants=[
            link("t1", 1),
            link("t2", 1),
            link("t3", 2),
            link("t4", 3),
        ],
        place_answers=[
            make_place_answer("joes cafe reno", CAFE),
            make_place_answer("wok", CAFE),
        ],
        journal_lines=[
            line("venue_items", {"venue_name": " WOK "}),
            line("venue_items", '{"name": "Bar'),
            line(
                "signals",
                {"name": "JOE'S CAFE", "source": "mail", "created_at": "2026-10-21"},
            ),
            line("signals", {"name": "No day"}),
        ],
        rule_entries=[rule("place_type", "cafe", "cafe")],
    )


def test_place_enrichment_respects_dry_run_limit_and_redo(spark, source, output):
    def run_enrichment(**options) -> list[str]:
        result_df = places.enrich_all_places(spark, source, output, **options)
        return [status for _, status in values(result_df, "merchant_id", "status")]

    assert run_enrichment(dry_run=True) == ["enriched", "enriched", "no_result"]
    assert not Path(output).exists()
    assert run_enrichment(limit=1) == ["enriched", "not_selected", "not_selected"]
    assert stored(
        spark, output, "merchants", "id", "city", "phone", "updated_at IS NOT NULL"
    )[:2] == [
        (1, "Ely", "1", True),
        (2, None, None, False),
    ]
    assert run_enrichment() == ["not_selected", "enriched", "no_result"]
    assert read_report_metrics(spark, output, "enrich_all_places") == {
        "enriched": 1,
        "no_result": 1,
    }
    assert run_enrichment(redo=True, dry_run=True)[1] == "enriched"


def test_food_venues_are_exported_once(spark, source, output):
    places.enrich_food_places(spark, source, output, run_date=date(2026, 10, 5))
    assert read_report_metrics(spark, output, "enrich_food_places") == {
        "enriched": 1,
        "known": 1,
        "no_result": 1,
    }
    places.enrich_food_places(spark, source, output, redo=True)
    fields = (
        "item_id",
        "name",
        "avg_amount",
        "metadata.cuisine",
        "metadata.neighborhood",
    )
    assert stored(spark, output, "venue_items", *fields) == [
        (
            "item-joes-cafe",
            "Joe's Café",
            pytest.approx(7.505, abs=0.0051),
            ["cafe"],
            "Reno",
        )
    ]
    items_df = journal.read_entries(Store(spark, output), "venue_items")
    assert values(items_df, "venue_name", "visit_dates") == [
        (" WOK ", None),
        ("Joe's Café", [date(2026, 9, 1)] * 2),
    ]
    assert stored(
        spark, output, "signals", "visit_count", "strength", "created_at"
    ) == [(2, 0.6, date(2026, 10, 5))]
    assert stored(spark, output, "merchants", "id", "source") == [
        (1, "google_places"),
        (2, "parsed"),
        (3, "parsed"),
    ]


def test_daily_enrichment_rerun_appends_no_duplicates(spark, source, output):
    with stopped_before_commit("daily_enrichment_run"):
        places.daily_enrichment_run(spark, source, output)
    report = dict(
        values(places.daily_enrichment_run(spark, source, output), "metric", "total")
    )
    assert report == {
        "merchants_enriched": 2,
        "no_result": 1,
        "items_created": 1,
        "signals_kept": 1,
        "signals_dropped": 1,
    }
    places.daily_enrichment_run(spark, source, output)
    assert stored(spark, output, "venue_items", "name") == ["Joe's Cafe"]
    assert stored(spark, output, "kept_signals", "source") == ["mail"]
    assert stored(spark, output, "quarantine", "reason") == ["invalid_date"]


def test_dedupe_signals_is_idempotent(spark, awkward, tables, output):
    deduped_keys = values(
        places.dedupe_signals(spark, awkward, output), "venue_key", "signal_date"
    )
    assert read_report_metrics(spark, output, "dedupe_signals")["signals_dropped"] > 0
    lines = [
        text
        for path in Path(output, "kept_signals").rglob("*.json")
        for text in path.read_text().split("\n")
    ]
    rerun_df = places.dedupe_signals(
        spark, tables(journal_lines=[line("signals", text) for text in lines])
    )
    assert values(rerun_df, "venue_key", "signal_date", "dropped_count") == [
        (*key, 0) for key in deduped_keys
    ]


def test_truncated_city_is_not_written_to_city_column(spark, source, output):
    merchants.reconcile_merchant_geography(spark, source, output, dry_run=True)
    assert not Path(output).exists()
    merchants.reconcile_merchant_geography(spark, source, output)
    first_run = stored(
        spark, output, "merchants", "id", "city", "plaid_city", "updated_at"
    )
    assert [row[:3] for row in first_run] == [
        (1, "Ely", "Ely"),
        (2, None, "Francisco"),
        (3, None, None),
    ]
    merchants.reconcile_merchant_geography(spark, source, output)
    assert (
        stored(spark, output, "merchants", "id", "city", "plaid_city", "updated_at")
        == first_run
    )


def test_entity_id_is_unique_across_merchants(spark, source, output, monkeypatch):
    original_fn = directory.with_entity_ids
    duplicate_id_columns = {"merchant_entity_id": lit("e1")}
    with monkeypatch.context() as patch, pytest.raises(InvariantError):
        patch.setattr(
            directory,
            "with_entity_ids",
            lambda *dfs: original_fn(*dfs).withColumns(duplicate_id_columns),
        )
        merchants.assign_entity_ids(spark, source, output)
    merchants.assign_entity_ids(spark, source, output)
    assert stored(spark, output, "merchants", "id", "merchant_entity_id") == [
        (1, "e1"),
        (2, None),
        (3, None),
    ]


def test_receipts_are_loaded_once(spark, tables, output):
    receipt = (
        "Corner Co-op Receipt #0042 Date: 2026-09-02 Terminal: 07 PRODUCE 5120 ORG PEARS $3.00 E 1.50 lb @ $2.00/lb "
        "BAG CREDIT $0.10 E 040000000017 OAT SOAP $3.50 T 040000000017 OAT SOAP $3.50 T SUBTOTAL $10.00 TOTAL $10.00"
    )
    batches = [
        make_mail_batch(1, m1=receipt, m2="Thanks for shopping"),
        make_mail_batch(2) | {"payload": '{"result": "cut'},
    ]
    source = tables(
        mail_batches=batches,
        ledger=[transaction("t1", merchant_name="CORNER CO-OP")],
        accounts=[account()],
        rule_entries=[
            rule("department", "PRODUCE"),
            rule("product", "040000000017", "Meadow Works", "soap"),
        ],
    )
    load_receipts(spark, source, output)
    tables(mail_batches=[*batches, make_mail_batch(3, m1=receipt)])
    load_receipts(spark, source, output)
    fields = ("line_no", "category", "is_bulk", "is_organic", "match_method")
    assert stored(spark, output, "receipt_line_items", *fields) == [
        (1, "PRODUCE", 1, 1, "near"),
        (3, "soap", 0, 0, "near"),
        (4, "soap", 0, 0, "near"),
    ]
    assert stored(
        spark, output, "receipt_line_items", "count(DISTINCT id)", "count(created_at)"
    ) == [(3, 3)]
    assert stored(spark, output, "quarantine", "part", "reason") == [
        ("", "unreadable"),
        ("m2", "no_item_section"),
    ]


def test_invalid_calendar_lines_are_quarantined(spark, tables, output):
    event = {"item_id": "i1", "start_date": "2026-08-30", "end_date": "2026-09-01"}
    entries = [
        event,
        event | {"end_date": "2026-08-29"},
        event | {"item_id": None},
        "# a note",
        " ",
    ]
    source = tables(
        journal_lines=[line("calendar", e) for e in entries],
        ledger=[transaction("t1")],
        accounts=[account()],
    )
    assert values(
        calendar_spending(spark, source, output), "line_id", "total_spent"
    ) == [(1, 10)]
    assert stored(spark, output, "quarantine", "record_id", "reason") == [
        (2, "invalid_span"),
        (3, "missing_item_id"),
        (4, "not_a_json_object"),
    ]


def test_geography_adds_provenance_columns_to_legacy_schema(spark, source, output):
    path = f"{source}/merchants.parquet"
    pq.write_table(
        pq.read_table(path).drop(["plaid_city", "plaid_region", "geo_source"]), path
    )
    merchants.reconcile_merchant_geography(spark, source, output)
    assert stored(spark, output, "merchants", "id", "geo_source") == [
        (1, "plaid"),
        (2, None),
        (3, None),
    ]
