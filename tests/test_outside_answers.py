"""Tests for model assessments and address extraction from search hits. All answers and addresses are synthetic."""

from __future__ import annotations

from pathlib import Path

from tallybrook.jobs.addresses import locate_searched_merchants
from tallybrook.jobs.assessments import apply_model_assessments
from tallybrook.sources.answers import extract_addresses
from tallybrook.sources.schemas import ASSESSMENT_SCHEMA
from tallybrook.sources.store import read_tables
from tests.support import (
    read_report_metrics,
    line,
    link,
    merchant,
    rule,
    make_search_answer,
    stored,
    transaction,
    values,
)

ADDRESS = "12 Mill Rd, Lornoport, CA 94105"


def hits(query: str, *results: tuple[str | None, str | None]) -> dict:
    return make_search_answer(query) | {
        "hits": [
            {"title": title, "content": content, "url": title}
            for title, content in results
        ]
    }


def test_assessments_create_links_with_model_category_and_confidence(
    spark, tables, output
):
    assessments = [
        (1, "t1", "Wrong", "bar", 1),
        (2, "t2", '"Café Uno"', "CAFE", 0.6),
        (3, "t1", "café uno", "bar", 0.9),
        (4, "t3", "Deli", "bar", 0.55),
        (5, "t4", "Wok", "", 1),
        (6, "t5", "Inn", None, 0.5),
        (7, "t6", "unknown", None, 0.9),
        (8, "t7", "Inn", None, 1.01),
        (9, "t8", "Inn", None, None),
        (10, "linked", "Inn", None, 1),
        (None, "t1", "Inn", None, 1),
    ]
    source = tables(
        ledger=[
            transaction(txn_id, personal_finance_category="FOOD")
            for txn_id in {row[1] for row in assessments}
        ],
        merchants=[merchant(1, "Deli", category="deli", confidence=0.3)],
        transaction_merchants=[link("linked", 1)],
        rule_entries=[rule("category", "FOOD", "restaurant")],
        journal_lines=[
            line("model_assessments", entry)
            for entry in [*(dict(zip(ASSESSMENT_SCHEMA, r)) for r in assessments), "{"]
        ],
    )
    result_df = apply_model_assessments(spark, source, output)
    assert values(
        result_df,
        "transaction_id",
        "status",
        "merchant_is_new",
        "merchant_category",
        "merchant_confidence",
    ) == [
        ("t1", "linked", True, "cafe", 0.6),
        ("t2", "linked", True, "cafe", 0.6),
        ("t3", "linked", False, "deli", 0.3),
        ("t4", "linked", True, "restaurant", 1),
        ("t5", "low_confidence", None, None, None),
        ("t6", "unknown", None, None, None),
        ("t7", "invalid", None, None, None),
        ("t8", "invalid", None, None, None),
    ]
    assert (
        read_report_metrics(spark, output, "apply_model_assessments")[
            "merchants_created"
        ]
        == 2
    )
    apply_model_assessments(spark, source, output)
    assert stored(spark, output, "merchants", "name", "source") == [
        ("Café Uno", "llm"),
        ("Deli", None),
        ("Wok", "llm"),
    ]
    assert stored(spark, output, "transaction_merchants", "confidence") == [
        0.55,
        0.6,
        0.9,
        1,
        1,
    ]
    assert stored(spark, output, "review_queue", "transaction_id") == [
        "t5",
        "t6",
        "t7",
        "t8",
    ]
    expected_reasons = [
        "invalid_confidence",
        "invalid_confidence",
        "missing_id",
        "not_a_json_object",
    ]
    assert stored(spark, output, "quarantine", "reason") == expected_reasons


def test_extracts_leftmost_address_from_first_confirming_hit_with_address(
    spark, tables
):
    answers = [
        hits(
            "deli",
            ("Deli - Yelp", ADDRESS),
            ("Deli", None),
            ("The Deli", f"At\xa0{ADDRESS}-1234 or {ADDRESS}"),
        ),
        hits("inn", ("Inn", f"No{ADDRESS}"), ("Inn", ADDRESS.lower()), (None, ADDRESS)),
        hits("wok", *[("Other", ADDRESS)] * 5, ("Wok", ADDRESS)),
    ]
    addresses_df = extract_addresses(
        *read_tables(spark, tables(search_answers=answers), "search_answers")
    )
    assert values(addresses_df, *addresses_df.columns) == [
        ("deli", f"{ADDRESS}-1234", "Lornoport", "CA", "94105-1234", 3, "The Deli"),
        ("inn", *[None] * 6),
    ]


def test_locates_only_search_sourced_merchants_without_known_location(
    spark, tables, output
):
    overrides_by_name = {
        "Deli": {},
        "Bare": {},
        "Banked": {"geo_source": "plaid"},
        "Known": {"address": "1 Old St"},
    }
    overrides_by_name["Seeded"] = {"source": "plaid"}
    defaults = {"source": "searxng", "city": "Old"}
    source = tables(
        ledger=[transaction("t1", "Red Kettle"), transaction("t2", "Guess")],
        merchants=[
            merchant(merchant_id, name, **defaults | overrides)
            for merchant_id, (name, overrides) in enumerate(overrides_by_name.items())
        ],
        search_answers=[
            hits(name, (name, ADDRESS * (name != "Bare")))
            for name in (*overrides_by_name, "Red Kettle")
        ]
        + [hits("Guess", ("Other", ADDRESS))],
    )
    dry_run_df = locate_searched_merchants(spark, source, output, dry_run=True)
    assert not Path(output).exists()
    expected_statuses = {
        "bare": "no_address",
        "deli": "located",
        "guess": "unconfirmed",
        "red kettle": "located",
    }
    assert dict(values(dry_run_df, "merchant_key", "status")) == expected_statuses
    for _ in range(2):
        locate_searched_merchants(spark, source, output)
        assert stored(spark, output, "merchants", "name", "address", "city") == [
            ("Banked", None, "Old"),
            ("Bare", None, "Old"),
            ("Deli", ADDRESS, "Lornoport"),
            ("Guess", None, None),
            ("Known", "1 Old St", "Old"),
            ("Red Kettle", ADDRESS, "Lornoport"),
            ("Seeded", None, "Old"),
        ]
