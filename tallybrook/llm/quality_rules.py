"""Remove boilerplate lines that repeat across a host's documents, and reject documents that are mostly boilerplate.

Uses only built-in Spark functions. Only line hashes are shuffled for counting, and every count is pre-aggregated,
so the job tolerates arbitrary skew in hosts or lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallybrook.llm.corpus import wrap_documents, unwrap_documents
from tallybrook.llm.lines import remove_lines_at
from tallybrook.llm.text_statistics import text_statistics
from tallybrook.operators.joins import lookup
from tallybrook.session import materialize


class QualityThresholds(NamedTuple):
    # A text fails the base checks if it has fewer words, or a higher percentage of words in repeated phrases.
    min_words: int = 10
    max_repeated_percent: int = 20
    # A line is boilerplate if its document frequency within a host exceeds both this count and this fraction.
    max_line_documents: int = 5
    max_line_share: float = 0.01
    # A document is rejected if boilerplate exceeds this fraction of its characters.
    max_removed_share: float = 0.7
    # Lines containing a match for this regex are never treated as boilerplate.
    spared_lines: str | None = None


def _build_line_entry(
    line: Column, position: Column, exempt_pattern: str | None
) -> Column:
    """Build a struct of the line's hash, position and length.

    The hash ignores case, digits, punctuation and whitespace. It is null for exempt lines and lines without letters.
    """
    normalized = regexp_replace(lower(line), r"[^\p{L}\p{M}]+", "")
    has_letters = line.rlike(r"\p{L}")
    line_hash = when(
        has_letters & ~line.rlike(exempt_pattern) if exempt_pattern else has_letters,
        xxhash64("host", normalized),
    )
    return struct(
        line_hash.alias("line"), position.alias("position"), length(line).alias("chars")
    )


def _find_boilerplate_lines(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return (doc_id, content, removed) for documents that contain boilerplate.

    `removed` holds the position and length of each boilerplate line.
    """
    entries = transform(
        split("text", "\n"),
        lambda line, position: _build_line_entry(line, position, limits.spared_lines),
    )
    hashed = materialize(
        rows.select("doc_id", "host", "content", entries.alias("entries"))
    )
    lines = hashed.select("doc_id", "host", "content", inline("entries")).filter(
        "line IS NOT NULL"
    )
    host_counts = hashed.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    frequent_lines = lookup(
        line_counts.filter(line_counts.documents > limits.max_line_documents),
        host_counts,
        "host",
        "inner",
    )
    frequent_lines = frequent_lines.filter(
        col("documents") > limits.max_line_share * col("host_documents")
    )
    boilerplate_lines = lookup(
        lines, frequent_lines.select("line"), "line", "left_semi"
    )
    return boilerplate_lines.groupBy("doc_id", "content").agg(
        collect_set(struct("position", "chars")).alias("removed")
    )


def evaluate_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each full text on its own and against the other documents with the same value in `host_col`.

    Returns for each input row: `doc_id`, the `text_statistics` counts, `base_failed` (too short or too
    repetitive), `removed_lines` (zero-based positions), `removed_chars`, `kept` (passes the base checks and the
    boilerplate limit) and `document`, the original row.

    Identical texts within a host count as one document, so copies and duplicate rows get the same result and are left
    to deduplication. Null text is treated as empty and fails; null hosts are grouped as one host; null ids are
    evaluated normally. Empty input produces empty output.
    """
    rows = wrap_documents(documents).select(
        "document",
        "document.doc_id",
        xxhash64(col("document")[host_col]).alias("host"),
        coalesce("document.text", lit("")).alias("text"),
    )
    rows = rows.withColumn("content", xxhash64("host", "text"))
    # Emit the counts from a generator so they are computed once, regardless of downstream filters.
    with_stats = rows.select(
        "*", length("text").alias("chars"), inline(array(text_statistics(col("text"))))
    )
    boilerplate = _find_boilerplate_lines(rows, limits).toDF(
        "its_id", "its_content", "removed"
    )
    return with_stats.join(
        boilerplate, expr("doc_id <=> its_id AND content = its_content"), "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeated_percent} * n_words"
        " AS base_failed",
        "coalesce(sort_array(removed.position), array()) AS removed_lines",
        "coalesce(aggregate(removed, 0L, (total, line) -> total + line.chars), 0) AS removed_chars",
        f"NOT base_failed AND removed_chars <= {limits.max_removed_share} * chars AS kept",
        "document",
    )


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of `documents` kept by `evaluate_quality_rules`, with boilerplate lines removed."""
    original_text = col("document.text")
    cleaned_text = when(col("removed_chars") == 0, original_text).otherwise(
        remove_lines_at(original_text, col("removed_lines"))
    )
    return unwrap_documents(
        evaluate_quality_rules(documents, host_col, limits).filter("kept"), cleaned_text
    )
