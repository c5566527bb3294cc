"""Test line deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallybrook.cross_check import load_sql
from tallybrook.llm import line_dedup
from tallybrook.llm.line_dedup import (
    LineDedupConfig,
    apply_bitmaps,
    dropped_line_positions,
    build_keep_bitmaps,
    remove_repeated_lines,
)
from tallybrook.llm.queries import deduplicated_lines
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from tests.support import difference, run_sql, values

FOOTER = "All rights to this made-up page are reserved."


def reference_dedup(rows: list[tuple], config: LineDedupConfig) -> Counter:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    occurrences = defaultdict(lambda: defaultdict(list))
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences[normalize(line)][doc_id].append(position)

    def should_keep(doc_id: int | None, position: int, line: str) -> bool:
        positions_by_doc = occurrences[normalize(line)]
        if (
            len(normalize(line)) < config.min_chars
            or len(positions_by_doc) < config.min_documents
        ):
            return True
        canonical_id = (max if config.keep_largest_id else min)(
            positions_by_doc.keys() - {None}, default=None
        )
        return doc_id == canonical_id and (
            not config.keep_once or position == min(positions_by_doc[canonical_id])
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if should_keep(doc_id, i, line)
            ),
        )
        for doc_id, text in rows
    )


def make_mixed_frequency_documents() -> list[tuple]:
    """Build documents whose lines range from very common to unique and vary in case and whitespace."""
    rng = random.Random(2)
    line_pool = [
        FOOTER,
        "",
        "É" * 40,
        "é" * 40,
        "x" * 39,
        "\xa0" + FOOTER,
        *(prose(n, 8) for n in range(600)),
    ]
    formatters = [str, str, str.upper, " \t{}\x0c\r".format]

    def make_text() -> str:
        lines = rng.choices(
            line_pool,
            [1 / rank for rank in range(1, len(line_pool) + 1)],
            k=rng.choice([1, 4, 12, 150]),
        )
        return "\n".join(rng.choice(formatters)(line) for line in lines)

    return [
        *make_edge_case_documents(),
        *((doc_id, make_text()) for doc_id in [*range(-20, 60), 59, 59, None, None]),
    ]


@pytest.mark.parametrize(
    "repeats",
    [LineDedupConfig(), LineDedupConfig(0, 1, keep_largest_id=False, keep_once=True)],
)
@pytest.mark.parametrize("ranges", [2, 23])
def test_matches_reference_implementation(spark, settings, repeats, ranges):
    settings({"spark.sql.shuffle.partitions": str(ranges)})
    rows = make_mixed_frequency_documents()
    documents = with_clashing_columns(make_corpus(spark, rows))
    deduplicated_df = remove_repeated_lines(documents, repeats)
    assert deduplicated_df.columns == documents.columns
    assert (
        Counter(values(deduplicated_df, "doc_id", "text"))
        == reference_dedup(rows, repeats)
        != Counter(rows)
    )


def test_dedup_requires_five_distinct_documents_and_largest_id_keeps_all_copies(spark):
    four_doc_rows = [(doc_id, f"{FOOTER}\nown\n{FOOTER}") for doc_id in (1, 2, 3, 9, 9)]
    assert build_keep_bitmaps(make_corpus(spark, four_doc_rows)).isEmpty()
    five_doc_df = make_corpus(spark, [*four_doc_rows, (4, FOOTER)])
    result_df = apply_bitmaps(five_doc_df, build_keep_bitmaps(five_doc_df)).where(
        "doc_id > 2"
    )
    assert values(result_df, "doc_id", "n_lines", "n_dropped", "kept_text") == [
        (3, 3, 2, "own"),
        (4, 1, 1, ""),
        *[(9, 3, 0, four_doc_rows[0][1])] * 2,
    ]


def test_bitmaps_are_sparse_and_apply_only_to_matching_text(spark):
    text = "\n".join(
        FOOTER if position in (0, 63, 640) else "own" for position in range(1000)
    )
    bitmaps = build_keep_bitmaps(
        make_corpus(spark, enumerate([text, *[FOOTER] * 4]))
    ).where("doc_id = 0")
    keep_bitmap, dropped_positions = bitmaps.select(
        "keep", dropped_line_positions(col("keep"))
    ).first()
    assert (keep_bitmap, dropped_positions) == (
        [(0, 2**63 - 2), (10, -2)],
        [0, 63, 640],
    )
    assert values(
        apply_bitmaps(make_corpus(spark, [(0, text), (0, text + "!")]), bitmaps),
        "n_dropped",
    ) == [0, 3]


def test_skewed_line_is_spread_across_range_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "30"})
    text_expr = (
        f"concat_ws('\\n', '{FOOTER}', sha1(string(id)), sha1(string(-id - 1))) AS text"
    )
    documents = spark.range(20_000).selectExpr("id AS doc_id", text_expr)
    partition_sizes = (
        line_dedup._partition_by_hash_range(
            line_dedup._explode_line_occurrences(documents, 40)
        )
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(values(partition_sizes, "count")) < 2 * 60_000 / 30
    assert values(build_keep_bitmaps(documents), "count(*)", "max(doc_id)") == [
        (19_999, 19_998)
    ]


def test_removes_alternating_duplicate_lines_from_large_document(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [
        (0, "\n".join(f"{line}\n{FOOTER}" for line in unique_lines)),
        *((doc_id, FOOTER) for doc_id in range(1, 5)),
    ]
    assert values(
        remove_repeated_lines(make_corpus(spark, rows)).where("doc_id = 0"), "text"
    ) == ["\n".join(unique_lines)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).isEmpty()


def test_plan_range_partitions_hashes_without_python_udfs(spark):
    plan = (
        build_keep_bitmaps(make_corpus(spark, [(1, FOOTER)]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "rangepartitioning(high" in plan
    assert not re.search("Python|Arrow|Pandas", plan)


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    expected = run_sql(load_sql("deduplicated_lines"), source_dir)
    assert any(expected["n_dropped"].to_pylist())
    assert difference(deduplicated_lines(spark, source_dir).toArrow(), expected) is None
