"""Validate samples, approximate aggregates and model predictions against ground truth."""

from __future__ import annotations

from itertools import product

import pytest

from tallybrook.cross_check import load_sql
from tallybrook.jobs.learn import learn_merchant_link, learn_spending_category
from tallybrook.reports.quality import approx_category_reach, spot_check_links
from tests.brute_force import read_merchant_keys, key, query_rows
from tests.support import read_report_metrics, link, merchant, transaction, values


def test_approx_category_reach_is_within_five_percent(spark, data_dir):
    source = str(data_dir / "sf0.1")
    exact_by_category = {
        row["category"]: row
        for row in query_rows(source, load_sql("exact_category_reach"))
    }
    estimates = approx_category_reach(spark, source).collect()
    assert len(estimates) == len(exact_by_category)
    for row in estimates:
        exact = exact_by_category[row.category]
        assert row.link_count == exact["link_count"]
        assert row.approx_transactions == pytest.approx(
            exact["transactions"], rel=0.05, abs=2
        )
        assert row.approx_accounts == pytest.approx(exact["accounts"], rel=0.05, abs=2)


def test_spot_check_is_deterministic_for_a_given_seed(spark, tables):
    links = [link(f"t{i}", i % 2, id=i) for i in range(30)]
    source = tables(transaction_merchants=links, merchants=[merchant(1, "Odd")])
    samples = [
        values(spot_check_links(spark, source, seed=seed), "link_id", "merchant_name")
        for seed in range(12)
    ]
    assert {len(set(sample)) for sample in samples} == {10}
    assert {row for sample in samples for row in sample} == {
        (i, "Odd" if i % 2 else None) for i in range(30)
    }
    tables(transaction_merchants=links[::-1])
    assert (
        values(spot_check_links(spark, source, seed=0), "link_id", "merchant_name")
        == samples[0]
    )
    assert spot_check_links(spark, source, size=99).count() == 30


def test_category_model_beats_majority_class_baseline(spark, data_dir, output):
    source = str(data_dir / "sf0.01")
    train_filter = (
        "coalesce(date < '2026-07-01' AND personal_finance_category != '', false)"
    )
    (majority,) = query_rows(
        source,
        f"SELECT mode(personal_finance_category) AS label FROM ledger WHERE {train_filter}",
    )
    predictions = learn_spending_category(spark, source, output).collect()
    assert len(predictions) == len(
        query_rows(source, f"SELECT 1 FROM ledger WHERE NOT {train_filter}")
    )
    assert all(
        row.predicted_category and 0 <= row.confidence <= 1 for row in predictions
    )
    held_out = [row for row in predictions if row.actual_category]
    accuracy = sum(
        row.predicted_category == row.actual_category for row in held_out
    ) / len(held_out)
    assert (
        accuracy
        >= sum(row.actual_category == majority["label"] for row in held_out)
        / len(held_out)
        + 0.25
    )
    assert read_report_metrics(spark, output, "learn_spending_category")[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_category_model_classifies_one_thousand_labels(spark, tables):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    ledger = [
        transaction(
            f"{word} {day}", word, personal_finance_category=word.upper(), date=day
        )
        for word in words
        for day in ("2026-01-01", "2026-08-01")
    ]
    predictions_df = learn_spending_category(spark, tables(ledger=ledger))
    assert values(predictions_df, "actual_category", "predicted_category") == [
        (word.upper(),) * 2 for word in words
    ]


def test_category_model_does_not_leak_held_out_labels(spark, tables):
    def make_labelled(
        txn_id: str, descriptor: str | None, label: str | None, day: str | None
    ) -> dict:
        return transaction(
            txn_id, descriptor, personal_finance_category=label, date=day
        )

    train_rows = [
        make_labelled(f"e{n}", *pair, "2026-01-01")
        for n, pair in enumerate([("Wok", "FOOD")] * 3 + [("Inn", "TRAVEL")] * 2)
    ]
    held_out_rows = [
        make_labelled(f"l{n}", "INN 12", "FOOD", "2026-07-01") for n in range(9)
    ]
    edge_cases = [
        make_labelled("masked", "***", "NEW", None),
        transaction("nothing", amount=None, date="2020-01-01"),
    ]
    predictions_df = learn_spending_category(
        spark, tables(ledger=train_rows + held_out_rows + edge_cases)
    )
    assert [
        row[1] for row in values(predictions_df, "transaction_id", "predicted_category")
    ] == ["TRAVEL"] * 9 + ["FOOD"] * 2


def test_merchant_model_beats_key_match_baseline(spark, data_dir, output):
    source = str(data_dir / "sf0.01")
    id_by_key = {
        merchant_key: merchant_id
        for merchant_id, merchant_key in read_merchant_keys(source).items()
    }
    rows = query_rows(
        source,
        """SELECT transaction_id, name, coalesce(list(merchant_id) FILTER (is_primary = 1), []) AS truth
        FROM ledger LEFT JOIN transaction_merchants USING (transaction_id)
        WHERE date >= '2026-07-01' OR id IS NULL GROUP BY ALL""",
    )
    predicted = dict(
        values(
            learn_merchant_link(spark, source, output),
            "transaction_id",
            "predicted_merchant_id",
        )
    )
    assert predicted.keys() == {row["transaction_id"] for row in rows}
    assert set(predicted.values()) <= {None, *id_by_key.values()}
    assert len(
        {(row["name"], predicted[row["transaction_id"]]) for row in rows}
    ) == len({row["name"] for row in rows})
    held_out = [row for row in rows if row["truth"]]
    accuracy = sum(
        predicted[row["transaction_id"]] in row["truth"] for row in held_out
    ) / len(held_out)
    assert (
        accuracy
        >= sum(
            id_by_key.get(key(row["name"] or "")) in row["truth"] for row in held_out
        )
        / len(held_out)
        + 0.3
    )
    assert read_report_metrics(spark, output, "learn_merchant_link")[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_merchant_model_abstains_and_ignores_held_out_links(spark, tables):
    descriptors = {
        "old": "HRBRWK 1",
        "gone": "VANISHED",
        "p1": "hrbrwk 2",
        "p2": " ** ",
        "p3": None,
        "p4": "VANISHED",
        "p5": "Novel",
    }
    source = tables(
        ledger=[
            transaction(
                txn_id, name, date="2026-08-01" if txn_id[0] == "p" else "2026-01-01"
            )
            for txn_id, name in descriptors.items()
        ],
        merchants=[merchant(1, "Harbor Wok"), merchant(2, "Deli")],
        transaction_merchants=[
            link("old", 1),
            link("gone", 99),
            link("p1", 2),
            link("p5", 2),
        ],
    )
    predictions = values(
        learn_merchant_link(spark, source),
        "transaction_id",
        "predicted_merchant_id",
        "confidence IS NULL",
    )
    assert predictions == [
        ("p1", 1, False),
        *((txn_id, None, True) for txn_id in ("p2", "p3", "p4", "p5")),
    ]
