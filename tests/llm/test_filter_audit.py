"""Test the filter audit against a reference that applies the filters sequentially in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tallybrook.cross_check import load_sql
from tallybrook.llm.basic_filters import FILTERS, evaluate_filters
from tallybrook.llm.filter_audit import audit_filters
from tallybrook.llm.queries import filter_interactions
from tests.llm.support import (
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import difference, run_sql, values

DOCUMENTS_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}


def reference_failed_filters(
    doc_id: int | None, text: str | None, rows: list[tuple]
) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {name for name, failed in failures.items() if failed}


def reference_audit(
    evaluated_rows: list[tuple], orders: list[tuple], separator: str = ""
) -> list[tuple]:
    """Apply each filter order to the (part, failed filters, *labels) rows, grouped by part."""
    report = []
    for part in {row[0] for row in evaluated_rows}:
        part_rows, steps, shapley = (
            [row[1:] for row in evaluated_rows if row[0] == part],
            [],
            Counter(),
        )
        for order in orders:
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if name in row[0]], [
                    row for row in remaining if name not in row[0]
                ]
                redundant = sum(name in row[0] for row in part_rows) - len(removed)
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    sum(row[0] == {name} for row in part_rows),
                )
                removed_per_label = (
                    sum(row[label_index] for row in removed)
                    for label_index in range(1, len(part_rows[0]))
                )
                steps.append(
                    (
                        name,
                        part,
                        separator.join(order),
                        step,
                        *counts,
                        *removed_per_label,
                    )
                )
                shapley[name] += len(removed)
        report += [(*row, shapley[name]) for name, *row in steps]
    return sorted(report)


def test_audit_matches_sequential_filtering_for_all_orders(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        rng.choice([str, str.upper])(
            prose(n, rng.choice([30, 110])) * rng.choice([1, 2]) + rng.choice(["", "|"])
        )
        for n in range(90)
    ]
    base_rows = [*make_edge_case_documents(), *enumerate(rng.choices(texts, k=300), 10)]
    rows = [(*row, rng.choice(["en", "en", "de", "", None])) for row in base_rows] + [
        (9, texts[0], "lone")
    ]
    labels = [
        (rng.randrange(400), rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(300)
    ]
    with_clashing_columns(table(spark, rows, **DOCUMENTS_SCHEMA)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [*labels, (None, 1, 1)], **LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} for column in (1, 2)
    )
    evaluated_rows = [
        (
            lang or "",
            reference_failed_filters(n, text, rows),
            n in good_ids,
            n in toxic_ids,
        )
        for n, text, lang in rows
    ]
    assert len({frozenset(row[1]) for row in evaluated_rows}) == 32
    report = filter_interactions(spark, str(tmp_path))
    assert values(report, *report.columns) == reference_audit(
        evaluated_rows, list(permutations("ABCDE"))
    )


def test_texts_exactly_at_threshold_pass(spark):
    def make_text(n_distinct: int, n_words: int) -> str:
        return "\x0b".join(f"w\xa0{i % n_distinct}" for i in range(n_words))

    texts = [
        make_text(80, 100),
        make_text(79, 100),
        make_text(99, 99),
        "A" + "é" * 9,
        "A" + "É" * 8,
    ]
    evaluated_df = evaluate_filters(
        table(spark, [(*row, None) for row in enumerate(texts)], **DOCUMENTS_SCHEMA)
    )
    failed = [
        [name for name in FILTERS if row[name]]
        for row in evaluated_df.orderBy("doc_id").collect()
    ]
    assert failed == [
        [],
        ["repetitive"],
        ["too_short"],
        ["too_short"],
        ["too_short", "shouting"],
    ]


def test_explicit_orders_match_reference_with_many_filters_and_parts(spark):
    primes = {f"by{prime}": prime for prime in (2, 3, 5, 7, 11, 13, 17, 19, 23)}
    orders = [tuple(primes), tuple(reversed(primes))]
    failures = {
        name: when(col("id") % prime == 0, True) for name, prime in primes.items()
    }
    report = audit_filters(
        spark.range(5000), failures, col("id") % 701, orders=orders, separator=">"
    )
    evaluated_rows = [
        (str(n % 701), {name for name, prime in primes.items() if n % prime == 0})
        for n in range(5000)
    ]
    assert values(report, *report.columns) == reference_audit(
        evaluated_rows, orders, ">"
    )


def test_rejects_order_that_omits_a_filter(spark):
    with pytest.raises(ValueError, match="every filter"):
        audit_filters(
            spark.range(1), {"a": lit(True), "b": lit(False)}, lit(""), orders=["a"]
        )


def test_empty_input_returns_empty_report(spark):
    evaluated_df = evaluate_filters(table(spark, [], **DOCUMENTS_SCHEMA))
    assert audit_filters(
        evaluated_df, {name: col(name) for name in FILTERS}, col("part")
    ).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    expected = run_sql(load_sql("filter_interactions"), source_dir)
    assert (
        difference(filter_interactions(spark, source_dir).toArrow(), expected) is None
    )
