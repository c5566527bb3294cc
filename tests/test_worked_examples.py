"""Report tests on small synthetic datasets with hand-computed results, covering ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from tallybrook.jobs.merchants import build_merchant_master, mark_internal_merchants
from tallybrook.reports import (
    alerts,
    descriptors,
    feeds,
    matching,
    places,
    quality,
    receipts,
    spending,
    transactions,
)
from tests.support import (
    account,
    history,
    line,
    link,
    make_mail_batch,
    merchant,
    page,
    make_place_answer,
    record,
    rule,
    transaction,
    values,
)


def collect_normalized_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return sorted rows, converting dates and timestamps to strings and decimals to floats."""

    def normalize(value):
        return (
            str(value)
            if isinstance(value, date)
            else float(value) if isinstance(value, Decimal) else value
        )

    return [tuple(map(normalize, row)) for row in values(df, *columns or df.columns)]


def alert(alert_id: int, **overrides) -> dict:
    return {
        "alert_id": alert_id,
        "item_id": "i1",
        "mask": "1111",
        "amount": "10.00",
        "date": "2026-09-01",
    } | overrides


def test_alert_reports(spark, tables):
    source = tables(
        accounts=[account(mask="1111", type="credit"), account("a2222", mask="2222")],
        ledger=[
            transaction("t1", "PAYMENT 9911119", amount="10.01"),
            transaction("t2", amount="9.99"),
            transaction("t3", account_id="a2222", pending=1),
            transaction("t4", amount="-10.02"),
            transaction("t5", amount="10.02", date=None),
        ],
        bank_alerts=[
            *(
                alert(1),
                alert(1),
                alert(2, mask=None),
                alert(3, mask="22"),
                alert(4, amount="10.03"),
            ),
            *(
                alert(5, date="2026-09-02"),
                alert(6, amount=None),
                alert(7, item_id="i9"),
            ),
        ],
    )
    assert collect_normalized_rows(alerts.verify_bank_alerts(spark, source)) == [
        (1, "confirmed", "t1", "2026-09-01", 3, 4, True),
        (2, "confirmed", "t3", "2026-09-01", 3, 4, False),
        (3, "mask_mismatch", None, "2026-09-01", 3, 4, False),
        (4, "not_found", None, "2026-09-01", 1, 4, True),
        (5, "stale_ledger", None, "2026-09-01", 3, 0, True),
        (6, "incomplete", None, "2026-09-01", 0, 4, True),
        (7, "stale_ledger", None, None, 0, 0, False),
    ]
    assert collect_normalized_rows(
        alerts.alert_amount_matches(spark, source).filter("alert_id > 3")
    ) == [
        (4, "t5", -0.01, None, True),
        (5, "t1", 0.01, -1, True),
        (5, "t2", -0.01, -1, True),
        (5, "t3", 0, -1, False),
    ]
    top_transactions_df = alerts.alert_day_transactions(spark, source, limit=2).filter(
        "alert_id IN (1, 5)"
    )
    assert collect_normalized_rows(
        top_transactions_df, "alert_id", "rank", "transaction_id"
    ) == [(1, 1, "t4"), (1, 2, "t1")]
    evidence_df = alerts.alert_card_evidence(spark, source).filter(
        "alert_id IN (1, 3, 7)"
    )
    assert collect_normalized_rows(
        evidence_df, "alert_id", "kind", "evidence_id", "same_mask"
    ) == [
        (1, "card", "a1", True),
        (1, "mention", "t1", True),
        (3, "card", "a1", False),
        (3, "mention", "t3", False),
        (7, "none", "", False),
    ]


def test_feed_health_reports(spark, tables):
    payload = {
        "added": [
            record("t1", date="2026-10-19"),
            record(""),
            record("t2", account_id="b1"),
        ],
        "next_cursor": "c1",
    }
    source = tables(
        accounts=[account(institution_name="B"), account("a2", institution_name="A")]
        + [account("b1", "i2"), account("c1", "i3")],
        ledger=[
            transaction("old", account_id="b1", date="2026-10-18"),
            transaction("gone", account_id="b1"),
        ],
        bank_pages=[
            *[page(1, payload, fetched_at="2026-10-19 00:00:00")] * 2,
            page(2, {"error": "down"}),
            page(3, {"next_cursor": "c3"}, request_cursor="c1"),
            page(4, {"next_cursor": "c4"}, request_cursor="c2"),
            page(5, {"next_cursor": "c5"}),
            page(6, "<html>"),
            page(
                7,
                {"removed": [record("gone")]},
                item_id="i2",
                fetched_at="2026-10-18 23:59:59",
            ),
        ],
    )
    assert collect_normalized_rows(
        feeds.audit_bank_pages(spark, source).drop("item_id", "endpoint")
    ) == [
        (1, 2, "good", 3, 1, "first"),
        (2, 1, "error", 0, 0, None),
        (3, 1, "good", 0, 0, "continues"),
        (4, 1, "good", 0, 0, "gap"),
        (5, 1, "good", 0, 0, "reset"),
        (6, 1, "malformed", 0, 0, None),
        (7, 1, "good", 1, 0, "first"),
    ]
    assert collect_normalized_rows(feeds.sync_report(spark, source)) == [
        ("i1", 4, 2, 1, 0, 0, 2, "c5"),
        ("i2", 1, 0, 0, 0, 1, 0, None),
    ]
    assert collect_normalized_rows(feeds.stalled_feeds(spark, source)) == [
        (
            "i1",
            "A",
            1,
            "2026-10-19",
            "2026-10-19",
            3,
            False,
            "2026-10-19 00:00:00",
            False,
        ),
        (
            "i2",
            None,
            1,
            "2026-10-18",
            "2026-10-18",
            4,
            True,
            "2026-10-18 23:59:59",
            True,
        ),
        ("i3", None, 0, None, None, None, True, None, True),
    ]


def test_reconciles_bank_history_with_ledger(spark, tables):
    history_records = [
        record("same", date="2026-09-01"),
        record("changed", name="Deli", amount=12),
        record("new"),
    ]
    source = tables(
        accounts=[account(), account("b1", "i2")],
        ledger=[
            transaction("same"),
            transaction("changed", "D***"),
            transaction("unpulled", account_id="b1"),
        ]
        + [
            transaction("edge", "**", date="2024-10-22"),
            transaction("older", "**", date="2024-10-21"),
        ],
        bank_pages=[history(1, *history_records)],
    )
    assert collect_normalized_rows(feeds.ledger_history_diff(spark, source)) == [
        ("changed", "differs", ["amount", "date", "name"], 10, 12),
        ("edge", "missing_at_bank", [], 10, None),
        ("new", "missing_in_ledger", [], None, 10),
    ]
    assert collect_normalized_rows(feeds.repull_requests(spark, source)) == [
        ("i1", 2, "2024-10-22", "2026-09-01")
    ]


def test_data_quality_reports(spark, tables):
    make_timestamp = "2026-01-0{} 00:00:00".format
    source = tables(
        ledger=[
            transaction("t1", date="2026-01-01"),
            transaction("t2", date=None),
            transaction("u4", "**"),
        ]
        + [
            transaction("u1", "Wok!", personal_finance_category=""),
            transaction("u3", "Inn"),
        ]
        + [transaction("u2", "WOK", personal_finance_category="FOOD")],
        merchants=[
            merchant(1, "A", category="cafe", state="NV"),
            merchant(2, "B", category="cafe", state="NV"),
        ]
        + [merchant(3, "C"), merchant(4, "Unlinked", state="CA")],
        transaction_merchants=[
            link("t1", 1, confidence=0.5, created_at=make_timestamp(2)),
            link("t1", 2, confidence=0.25, created_at=make_timestamp(3)),
            link(
                "t2",
                9,
                confidence=None,
                is_primary=0,
                match_method=None,
                created_at=make_timestamp(1),
            ),
            link("gone", 3, confidence=0.0, created_at=make_timestamp(5)),
        ],
        enrichment_runs=[
            {"status": "completed", "started_at": make_timestamp(day)}
            for day in (2, 2, 5)
        ]
        + [{"status": "failed"}] * 3,
        journal_lines=[
            line("review_queue", {"transaction_id": txn_id})
            for txn_id in ("t1", "t1", "u1", "", "")
        ],
    )
    assert collect_normalized_rows(quality.enrichment_summary(spark, source)) == [
        (6, 4, 4, 3, 4, 0.25, "2026-01-01", "2026-09-01")
    ]
    assert collect_normalized_rows(quality.links_by_method(spark, source)) == [
        ("exact", 3),
        (None, 1),
    ]
    assert collect_normalized_rows(quality.transactions_by_category(spark, source)) == [
        ("cafe", 1),
        (None, 1),
    ]
    assert collect_normalized_rows(
        quality.unlinked_by_source_category(spark, source)
    ) == [("FOOD", 1), ("Unknown", 3)]
    assert values(quality.recent_runs(spark, source), "id") == [2, 3, 4, 5, 6]
    assert collect_normalized_rows(
        quality.audit_links(spark, source), "link_id", "problem"
    ) == [
        (1, "several_primary"),
        (2, "several_primary"),
        (3, "bad_confidence"),
        (3, "missing_merchant"),
        (3, "no_primary"),
        (4, "missing_transaction"),
    ]
    duplicates_df = quality.review_queue_duplicates(spark, source)
    assert collect_normalized_rows(
        duplicates_df, "transaction_id", "times_queued", "is_linked"
    ) == [("t1", 2, True)]
    assert collect_normalized_rows(quality.verify_enrichment_runs(spark, source))[
        :4
    ] == [
        (1, "completed", 0, 0, 0, True),
        (2, "completed", 2, 1, 0, True),
        (3, "completed", 1, 1, 1, False),
        (4, "failed", 0, 0, 0, False),
    ]
    assert collect_normalized_rows(places.merchants_by_state(spark, source)) == [
        ("NV", 2, 2, 1, "A"),
        (None, 1, 1, 3, "C"),
    ]
    assert collect_normalized_rows(
        matching.frequent_unresolved_names(spark, source, min_share=0.6)
    ) == [("wok", 2)]


def test_spending_reports(spark, tables):
    source = tables(
        accounts=[account(), account("a2")],
        merchants=[
            merchant(1, "Zentavo"),
            merchant(2, "Zentavo Fresh"),
            merchant(3, "Deli"),
        ],
        ledger=[
            transaction("sunday", date="2026-08-30", personal_finance_category="FOOD"),
            transaction(
                "monday",
                date="2026-08-31",
                personal_finance_category="FOOD",
                account_id="a2",
                pending=1,
            ),
            transaction("tuesday", amount="20"),
            transaction("refund", amount="-5"),
            transaction("unknown", amount=None),
        ],
        transaction_merchants=[
            link(txn_id, 1) for txn_id in ("sunday", "tuesday", "refund")
        ]
        + [
            link("monday", 2),
            link("tuesday", 2),
            link("unknown", 3),
            link("sunday", 3, is_primary=0),
        ],
        rule_entries=[rule("category", "FOOD", "restaurant")],
    )
    assert collect_normalized_rows(spending.merchant_month_spending(spark, source)) == [
        ("2026-08-01", "restaurant", 20, 2, 2),
        ("2026-09-01", "other", 20, 1, 1),
    ]
    assert collect_normalized_rows(
        spending.top_merchants_per_connection(spark, source)
    ) == [
        ("i1", 1, 1, "Zentavo", 30, 2, 0.5),
        ("i1", 2, 2, "Zentavo Fresh", 30, 2, 0.5),
    ]
    assert collect_normalized_rows(
        spending.merchant_net_visits(spark, source).drop("name")
    ) == [(1, 25, 3), (2, 30, 2), (3, None, 1)]
    assert collect_normalized_rows(
        spending.spending_by_period(spark, source).drop("item_id")
    ) == [
        ("day", "2026-08-30", 10, 1, 10),
        ("day", "2026-08-31", 10, 1, 10),
        ("day", "2026-09-01", 20, 1, 20),
        ("month", "2026-08-01", 20, 2, 10),
        ("month", "2026-09-01", 20, 1, 20),
        ("week", "2026-08-24", 10, 1, 10),
        ("week", "2026-08-31", 30, 2, 20),
    ]


def test_recurring_charges_require_75_percent_monthly_intervals(spark, tables):
    day_offsets_by_merchant = {
        1: (0, 26, 61, 91, 92, 92),
        2: (0, 25, 55, 91),
        3: (0, 30),
    }
    charges = [
        (
            f"{merchant_id}.{amount}",
            merchant_id,
            str(amount),
            date(2026, 1, 1) + timedelta(offset),
        )
        for merchant_id, offsets in day_offsets_by_merchant.items()
        for amount, offset in enumerate(offsets, 1)
    ]
    source = tables(
        ledger=[
            transaction(txn_id, amount=amount, date=charge_date)
            for txn_id, _, amount, charge_date in charges
        ],
        transaction_merchants=[link(*charge[:2]) for charge in charges],
    )
    assert collect_normalized_rows(spending.recurring_charges(spark, source)) == [
        ("a1", 1, 5, 3, "2026-01-01", "2026-04-03", 21, 6)
    ]


def test_new_trip_venues_require_first_visit_during_trip(spark, tables):
    visits = [("t1", 1, "2026-09-01"), ("t2", 1, "2026-09-03"), ("t3", 1, "2026-09-04")]
    visits += [
        ("t4", 2, "2026-08-31"),
        ("t5", 2, "2026-09-02"),
        ("t6", 3, "2026-09-02"),
    ]
    trip = {
        "item_id": "i1",
        "kind": "trip",
        "start_date": "2026-09-01",
        "end_date": "2026-09-03",
    }
    source = tables(
        accounts=[account()],
        merchants=[
            merchant(n, category, category=category)
            for n, category in enumerate(("cafe", "bar", "retail"), 1)
        ],
        ledger=[
            transaction(txn_id, date=visit_date) for txn_id, _, visit_date in visits
        ],
        transaction_merchants=[link(*visit[:2]) for visit in visits],
        journal_lines=[
            line("calendar", e)
            for e in (trip, trip | {"kind": "work"}, trip | {"end_date": "2026-08-01"})
        ],
    )
    new_venues_df = spending.new_trip_venues(spark, source).drop(
        "item_id", "city", "state"
    )
    assert collect_normalized_rows(new_venues_df) == [
        (1, 1, "cafe", "2026-09-01", 2, 20)
    ]


def test_transaction_reports(spark, tables):
    source = tables(
        merchants=[merchant(1, "Market", category="grocery")]
        + [
            merchant(2, "Emberquill", category="bar"),
            merchant(3, "Deli", category="cafe"),
        ],
        ledger=[
            transaction("t1", "TST*EMBER-QUILL"),
            transaction("t2", "Deli!"),
            transaction("t3", "DELI"),
        ]
        + [
            transaction(
                "t4",
                "Deli",
                pending=1,
                merchant_name="D",
                personal_finance_category="FOOD_AND_DRINK",
            )
        ]
        + [transaction("t5", "**"), transaction("t6", "**")],
        transaction_merchants=[
            link("t2", 1),
            link("t2", 2, is_primary=0),
            link("t2", 3),
            link("t3", 1),
        ],
        rule_entries=[rule("strip_prefix", "TST*")],
    )
    search_results_df = transactions.prefix_tolerant_search(spark, source)
    assert collect_normalized_rows(
        search_results_df.drop("name", "amount", "date")
    ) == [("t1", False, True), ("t2", True, False)]
    assert collect_normalized_rows(
        transactions.food_consumer_feed(spark, source).drop(
            "account_id", "amount", "date"
        )
    ) == [
        ("t2", "dining", 2, "Emberquill"),
        ("t3", "grocery", 1, "Market"),
        ("t4", "fallback", None, "D"),
    ]
    duplicate_charges_df = transactions.double_charges(spark, source)
    assert collect_normalized_rows(duplicate_charges_df) == [
        ("a1", "2026-09-01", 10, "deli", 2, ["t2", "t3"], 10)
    ]


def test_product_reports(spark, tables):
    def make_receipt(receipt_date: str, items: str) -> str:
        return f"Co-op Receipt #1 Date: {receipt_date} Terminal: 1 {items} SUBTOTAL"

    message_bodies = {
        "m1": make_receipt(
            "2026-09-01", "55 PEARS $3.00 E 1.50 lb @ $2.00/lb 55 BOSC PEARS $1.00 E"
        ),
        "m2": make_receipt(
            "2026-09-08",
            "55 PEARS $2.00 E 0400000017 SOAP $4.00 T 2 @ $2.00 T 0400000024 OIL $5.00 T",
        ),
        "m3": make_receipt("2026-02-30", "55 PEARS $1.00 E"),
    }
    source = tables(
        mail_batches=[make_mail_batch(1, **message_bodies)],
        rule_entries=[rule("product", "0400000024", "Known")],
    )
    # The amount in the quantity note ("2 @ $2.00") is not a line price, even though a tax code follows it.
    lines_df = receipts.parse_receipt_lines(spark, source).filter("message_id = 'm2'")
    assert collect_normalized_rows(lines_df, "line_no", "price", "unit_price") == [
        (1, 2, None),
        (2, 4, 2),
        (3, 5, None),
    ]
    assert collect_normalized_rows(receipts.product_spending(spark, source))[1:] == [
        ("i1", "0400000024", "OIL", 5, 1, 1, None, "2026-09-08", "2026-09-08", None),
        ("i1", "55", "BOSC PEARS", 7, 4, 3, 1.5, "2026-09-01", "2026-09-08", 7),
    ]
    assert collect_normalized_rows(receipts.product_lookup_requests(spark, source)) == [
        ("0400000017", "SOAP", 1)
    ]


def test_resolves_merchant_identity_and_best_location(spark, tables):
    names_by_txn_id = {
        "t3": "Chain ELY",
        "t4": "WOKRENOTOWN ely",
        "t5": "Lonely Inn",
        "t6": "Nowhere",
        "t7": "***",
    }
    addresses_by_query = {
        "WOKRENOTOWN ely Reno": "1 A St, Reno, NV 89501",
        "Lonely Inn": "2 B St, Elko, NV 89801",
    }
    source = tables(
        ledger=[
            transaction(
                "t1",
                "Old Name",
                merchant_entity_id="e1",
                loc_city="Ely",
                loc_region="NV",
                date=None,
            ),
            transaction(
                "t2",
                "RENOTOWN",
                merchant_entity_id="e1",
                merchant_name=" Deli-Ely1 ",
                loc_city="Francisco",
            ),
            *(
                transaction(*row, merchant_name="None" if row[0] == "t6" else None)
                for row in names_by_txn_id.items()
            ),
        ],
        merchants=[
            merchant(n, name, merchant_entity_id="e1")
            for n, name in ((1, "Deli"), (2, "Lonely Inn"), (3, ""))
        ],
        rule_entries=[
            rule("locale", "ELY", "Ely", "NV"),
            rule("locale", "RenoTown", "Reno"),
        ]
        + [rule("national", "chain ely")],
        place_answers=[
            make_place_answer(query, {"formatted_address": address})
            for query, address in addresses_by_query.items()
        ],
    )
    assert collect_normalized_rows(descriptors.locale_hints(spark, source)) == [
        ("t2", "merchant_name", "ELY", "Ely", "NV"),
        ("t3", "name", "ELY", "Ely", "NV"),
        ("t4", "name", "RenoTown", "Reno", None),
    ]
    assert collect_normalized_rows(build_merchant_master(spark, source)) == [
        ("entity:e1", "Deli-Ely1", 2, "plaid", "Ely", "NV"),
        ("name:chain ely", "Chain ELY", 1, "national_skip", None, None),
        ("name:lonely inn", "Lonely Inn", 1, "google_name", "Elko", "NV"),
        ("name:nowhere", "Nowhere", 1, "google_fail", None, None),
        (
            "name:wokrenotown ely",
            "WOKRENOTOWN ely",
            1,
            "name_hint+google",
            "Reno",
            "NV",
        ),
    ]
    matched_df = matching.merchant_identity(spark, source).filter(
        "matched_by != 'none'"
    )
    assert collect_normalized_rows(matched_df) == [
        ("t1", 1, "entity"),
        ("t2", 1, "entity"),
        ("t5", 2, "name"),
    ]


def test_infers_city_from_same_day_transactions_and_detects_truncated_cities(
    spark, tables
):
    def make_in_store_transaction(
        txn_id: str, city: str | None = None, region: str | None = "NV", **overrides
    ) -> dict:
        return (
            transaction(
                txn_id, payment_channel="in store", loc_city=city, loc_region=region
            )
            | overrides
        )

    source = tables(
        accounts=[account()],
        merchants=[
            merchant(1, "Kiosk", state="CA", city="Francisco"),
            merchant(2, "Located"),
        ],
        ledger=[
            make_in_store_transaction("k1"),
            make_in_store_transaction("k2"),
            make_in_store_transaction("s1", "Reno"),
            make_in_store_transaction("s2", "Ely"),
        ]
        + [
            make_in_store_transaction("s3", "Reno", payment_channel="online"),
            make_in_store_transaction("s4", "Reno", date="2026-09-02"),
        ]
        + [
            make_in_store_transaction("c1", "Francisco", ""),
            make_in_store_transaction("c2", "Reno", None),
        ],
        transaction_merchants=[
            link("k1", 1),
            link("k2", 1),
            link("k1", 2),
            link("s3", 2),
        ],
    )
    assert collect_normalized_rows(
        places.locate_merchants_by_siblings(spark, source)
    ) == [(1, "Ely", "NV", 1, 2, True)]
    assert collect_normalized_rows(places.cut_off_cities(spark, source)) == [
        ("Francisco", 1, 1)
    ]


def test_marks_financial_merchants_in_both_category_taxonomies(spark, tables):
    categories = ("bank_fees", "finance", "housing", "cafe", None)
    merchant_rows = [
        merchant(merchant_id, "M", category=category)
        for merchant_id, category in enumerate(categories)
    ]
    source = tables(
        merchants=[
            *merchant_rows,
            merchant(9, "Cash machine", category="finance", source="google_places"),
        ]
    )
    assert values(mark_internal_merchants(spark, source), "merchant_id") == [0, 1, 2]


def test_handles_large_processor_and_place_type_rule_sets(spark, tables):
    generated_rules = [
        rule(rule_set, f"X{n}", f"kind {n}")
        for rule_set in ("processor", "place_type")
        for n in range(6000)
    ]
    source = tables(
        rule_entries=[rule("processor", "X5999 Pay"), *generated_rules],
        ledger=[
            transaction("t1", "x5999*DELI"),
            transaction("t2", "X5999 PAY-WOK"),
            transaction("t3", "X5999"),
        ],
        place_answers=[
            make_place_answer(
                "Deli", {"types": ["unlisted", "X5999", "X1"]}, {"types": []}
            )
        ],
    )
    parsed_df = descriptors.parse_unresolved_descriptors(spark, source)
    assert collect_normalized_rows(parsed_df, "cleaned", "prefix") == [
        ("Deli", "X5999"),
        ("Wok", "X5999 Pay"),
        ("X5999", None),
    ]
    assert values(places.place_attributes(spark, source), "derived_category") == [
        "kind 5999",
        None,
    ]
