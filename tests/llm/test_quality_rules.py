"""Test text statistics against a pure-Python reference, and boilerplate removal on synthetic hosts."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pyarrow as pa

from tallybrook.cross_check import load_sql
from tallybrook.llm.corpus import read_table
from tallybrook.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    evaluate_quality_rules,
)
from tallybrook.llm.queries import quality_verdicts
from tests.llm.support import (
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import difference, run_sql


def make_corpus_with_source(spark, rows):
    return with_clashing_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def reference_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_statistics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " ", "#é\r\n"], k=size))
        for size in range(80)
    ]
    texts += [
        "a b c d e " + prose(1, 40) + " a b c d e",
        "a b c d e " + prose(1, 39) + " a b c d e",
        "go " * 50_000,
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]
    evaluated_rows = evaluate_quality_rules(
        make_corpus_with_source(spark, [(*row, None) for row in rows])
    ).collect()
    assert Counter(row[:7] for row in evaluated_rows) == Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in evaluated_rows if row.base_failed)


def test_removes_boilerplate_lines_and_drops_mostly_boilerplate_documents(spark):
    footer = "All rights reserved, and do subscribe to our newsletter today: page {}"
    rows = [(i, f"{prose(i, 30)}\n---\n{footer.format(i)}", "busy") for i in range(5)]
    rows += [(5, f"Hi\n{footer.upper()}", "busy")]
    rows += [(i, f"{prose(i, 30)}\n{footer}", "quiet") for i in range(10, 15)]
    rows += [(i, prose(99, 30), "quiet") for i in range(20, 40)]
    documents = make_corpus_with_source(spark, [*rows, rows[0], (None, *rows[1][1:])])
    filtered_df = apply_quality_rules(documents)
    assert filtered_df.columns == documents.columns
    cleaned_rows = [
        (doc_id, f"{prose(seed, 30)}\n---")
        for doc_id, seed in [*enumerate(range(5)), (0, 0), (None, 1)]
    ]
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        cleaned_rows + [row[:2] for row in rows[6:]]
    )
    assert (
        evaluate_quality_rules(documents, limits=QualityThresholds(max_line_share=1))
        .where("removed_chars > 0")
        .isEmpty()
    )


def test_kept_flags_match_reference_line_counts(spark):
    rng = random.Random(2)
    footers = [prose(1000 + i, 4 + 6 * i) for i in range(12)]
    rows = [
        (
            i,
            "\n".join([prose(i, 12), *rng.sample(footers, rng.randrange(3))]),
            rng.choice("aab"),
        )
        for i in range(120)
    ]
    line_counts = Counter(
        (host, line) for _, text, host in rows for line in text.split("\n")
    )
    removed_chars = {
        doc_id: sum(
            len(line) for line in text.split("\n") if line_counts[host, line] > 5
        )
        for doc_id, text, host in rows
    }
    expected = {
        n: not reference_statistics(text)[-1] and removed_chars[n] <= 0.7 * len(text)
        for n, text, _ in rows
    }
    assert 10 < sum(expected.values()) < 110
    assert {
        row.doc_id: row.kept
        for row in evaluate_quality_rules(
            make_corpus_with_source(spark, rows)
        ).collect()
    } == expected


def test_removes_boilerplate_from_large_document_within_time_limit(spark):
    content_lines = [prose(i, 3) for i in range(100_000)]
    rows = [(i, f"{prose(i, 30)}\nShare this", "site") for i in range(1, 7)]
    documents = make_corpus_with_source(
        spark, [*rows, (0, "\nShare this\n".join(content_lines), "site")]
    )
    start_time = time.monotonic()
    assert apply_quality_rules(documents).where("doc_id = 0").first().text == "\n".join(
        content_lines
    )
    assert time.monotonic() - start_time < 120


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_corpus_with_source(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    expected = run_sql(load_sql("quality_verdicts"), data_dir / "sf0.01")
    assert any(expected["n_removed_lines"].to_pylist())
    assert (
        difference(
            quality_verdicts(spark, str(data_dir / "sf0.01")).toArrow(), expected
        )
        is None
    )


def test_keeps_high_quality_sample_documents_without_python_udfs(
    spark, data_dir, capsys
):
    source_dir = str(data_dir / "sf0.01")
    verdicts_df = quality_verdicts(spark, source_dir)
    high_quality_df = verdicts_df.join(
        read_table(spark, source_dir, "labels").where("quality = 1"), "doc_id"
    ).where("NOT base_failed")
    assert high_quality_df.selectExpr("avg(int(kept))").first()[0] > 0.99
    verdicts_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
