"""Deduplicate lines shared by many documents, keeping them in only one, using only built-in Spark functions.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by hash, document and position. Each line's first
occurrence therefore starts its run, and the rest are evaluated in a streaming pass. The result is a keep bitmap per
document, which can be stored and applied later; no text is shuffled to compute it.

A bitmap has one bit per line, packed into 64-bit words. Words with no dropped lines are omitted, so it is a sparse
list of (`word`, `bits`) in which line n is bit n % 64 of word n // 64. A document that keeps every line has no bitmap.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    flatten,
    isnull,
    lag,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallybrook.llm.corpus import wrap_documents, select_id_and_text, unwrap_documents
from tallybrook.llm.lines import remove_lines_at
from tallybrook.session import parallelism, stage

WORD_BITS = 64
LINES_PER_RANGE = 2_000_000
# Lines sampled per range partition to detect hot keys. This affects only load balancing, not the result.
COUNTED_PER_RANGE = 64

_HASH_COLUMNS = ["high", "low"]


class LineDedupConfig(NamedTuple):
    """Criteria for dropping lines. Lines are compared after trimming ASCII whitespace and lowercasing A-Z."""

    min_chars: int = 40
    min_documents: int = 5
    # If true, the document with the largest id keeps a duplicated line; otherwise the one with the smallest.
    keep_largest_id: bool = True
    # If true, that document keeps only its first occurrence of the line; otherwise all of them.
    keep_once: bool = False


def _explode_line_occurrences(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return (high, low, doc_id, content, position) for each line of at least `min_chars` characters."""
    texts = select_id_and_text(documents).withColumn("content", xxhash64("text"))
    lines = texts.select(
        "doc_id", "content", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(string.whitespace))).filter(
        length("line") >= min_chars
    )
    lowercased = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        lowercased
    )
    hash_cols = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return stripped.withColumn("key", key).select(
        *hash_cols, "doc_id", "content", "position"
    )


def _partition_by_hash_range(occurrences: DataFrame) -> DataFrame:
    """Range-partition by hash. Hot lines that would fill over half a partition are salted by document into `slices`.

    There can be only about two hot lines per partition, which bounds the size of the broadcast table.
    """
    n_occurrences = occurrences.count()
    n_partitions = max(
        parallelism(occurrences.sparkSession), n_occurrences // LINES_PER_RANGE
    )
    sample_interval = max(1, n_occurrences // (n_partitions * COUNTED_PER_RANGE))
    sample = occurrences.filter(
        f"pmod(xxhash64(doc_id, content, position), {sample_interval}) = 0"
    )
    hot_keys = (
        sample.groupBy(*_HASH_COLUMNS)
        .agg(ceil(2 * count("*") / COUNTED_PER_RANGE).alias("slices"))
        .filter("slices > 1")
    )
    joined = occurrences.join(broadcast(hot_keys), _HASH_COLUMNS, "left")
    salt = expr("coalesce(1 + pmod(xxhash64(doc_id), slices), 0)")
    return (
        joined.withColumn("slice", salt)
        .drop("slices")
        .repartitionByRange(n_partitions, *_HASH_COLUMNS, "slice")
    )


def _find_dropped_occurrences(
    occurrences: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the occurrences to drop, comparing each to the first row of its slice (of all slices, for hot lines)."""
    precedence = struct(
        isnull("doc_id"), bitwise_not("doc_id") if config.keep_largest_id else "doc_id"
    )
    window = Window.partitionBy(*_HASH_COLUMNS, "slice").orderBy(
        "precedence", "position"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_slice_stats = (
        _partition_by_hash_range(occurrences)
        .withColumn("precedence", precedence)
        .withColumn("previous", lag("precedence").over(window))
        .withColumn("first", first(struct("precedence", "position")).over(window))
        .withColumn(
            "documents",
            count_if(expr("previous IS DISTINCT FROM precedence")).over(
                unbounded_window
            ),
        )
    )
    first_rows = with_slice_stats.filter("slice > 0 AND previous IS NULL")
    hot_key_stats = first_rows.groupBy(*_HASH_COLUMNS).agg(
        F.min("first").alias("hot_first"), F.sum("documents").alias("hot_documents")
    )
    merged_stats = {
        name: coalesce(f"hot_{name}", name) for name in ("first", "documents")
    }
    with_line_stats = with_slice_stats.join(
        broadcast(hot_key_stats), _HASH_COLUMNS, "left"
    ).withColumns(merged_stats)
    is_duplicate = "precedence != first.precedence" + (
        " OR position != first.position" if config.keep_once else ""
    )
    return with_line_stats.filter(col("documents") >= config.min_documents).filter(
        is_duplicate
    )


def build_keep_bitmaps(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `content` (the text's hash) and the `keep` bitmap for each document with dropped lines.

    Full texts are split on line feeds; a null or empty text is one empty line. Rows with the same id count as one
    document and share its keep/drop decisions. So do rows with null ids, which keep a duplicated line only if no
    other document contains it. Other columns are ignored, and empty input produces empty output.
    """
    dropped = _find_dropped_occurrences(
        stage(_explode_line_occurrences(documents, config.min_chars)), config
    )
    bitmap_words = (
        dropped.select("doc_id", "content", "position")
        .groupBy("doc_id", "content", expr(f"int(position div {WORD_BITS}) AS word"))
        .agg(expr(f"~bit_or(shiftleft(1L, position % {WORD_BITS})) AS bits"))
    )
    return bitmap_words.groupBy("doc_id", "content").agg(
        sort_array(collect_list(struct("word", "bits"))).alias("keep")
    )


def dropped_line_positions(bitmap: Column) -> Column:
    """Return the 0-based positions of the lines that a keep bitmap drops, in ascending order."""

    def get_unset_positions(entry: Column) -> Column:
        positions = sequence(entry.word * WORD_BITS, (entry.word + 1) * WORD_BITS - 1)
        return F.filter(
            positions, lambda position: bit_get(entry.bits, position % WORD_BITS) == 0
        )

    return flatten(transform(bitmap, get_unset_positions))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped`, `kept_text` and `document` (the original row) for each input row.

    Bitmaps are joined on id and content hash, so a document modified since its bitmap was built is left intact.
    """
    wrapped = wrap_documents(documents).selectExpr(
        "document", "document.doc_id", "coalesce(document.text, '') AS text"
    )
    bitmap_lookup = bitmaps.selectExpr("doc_id AS its_id", "content", "keep")
    deduplicated_text = remove_lines_at(
        col("text"), dropped_line_positions(col("keep"))
    )
    return wrapped.join(
        bitmap_lookup, expr("doc_id <=> its_id AND xxhash64(text) = content"), "left"
    ).select(
        "doc_id",
        expr("bigint(size(split(text, '\\n'))) AS n_lines"),
        expr(
            "coalesce(aggregate(keep, 0L, (total, entry) -> total + bit_count(~entry.bits)), 0) AS n_dropped"
        ),
        when(isnull("keep"), col("text"))
        .otherwise(deduplicated_text)
        .alias("kept_text"),
        "document",
    )


def remove_repeated_lines(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove the lines that `build_keep_bitmaps` drops, preserving all rows and columns. Null text stays null."""
    return unwrap_documents(
        apply_bitmaps(documents, stage(build_keep_bitmaps(documents, config))),
        col("kept_text"),
    )
