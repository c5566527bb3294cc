"""Align the output of two tokenizers over a corpus, for distillation or embedding transfer between vocabularies.

Tokenizer A is byte-level and receives the text with a leading space; B is a SentencePiece model, which adds that
space itself. Neither adds special tokens, and special-token strings are treated as plain text. Two tokens are
*linked* if their byte spans overlap. Token boundaries shared by both tokenizers split a text into *groups*.

All functions handle edge cases the same way. A text has no tokens if it is null, empty or invalid UTF-8, or if
either tokenizer fails to round-trip the space-prefixed text. Long texts are not truncated. Every row is counted and
produces its own result regardless of its id, extra document columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    struct,
)

from tallybrook.llm.arrays import to_list_array, lengths_to_offsets
from tallybrook.llm.corpus import select_id_and_text
from tallybrook.llm.tasks import (
    Batches,
    map_batches,
    map_column,
    cache_model_per_worker,
)
from tallybrook.llm.token_links import Aligner, Alignment
from tallybrook.llm.token_spans import ByteLevelTokenizer, PieceTokenizer
from tallybrook.operators.joins import lookup
from tallybrook.session import stage

# Broadcast the counts of at most this many of the most common id pairs; the rest are looked up with a join.
MAX_COMMON_PAIRS = 1_000_000

_TOKENS_TYPE = "array<struct<id: int, end: bigint>>"
_ALIGNMENT_SCHEMA = f"a {_TOKENS_TYPE}, b {_TOKENS_TYPE}, links array<struct<a: bigint, b: bigint, size: bigint>>, groups string"
_SUMMARY_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary"
_SUPPORT_COLUMNS = ("n_best", "count_sum")


class TokenizerPair:
    """Tokenizers A and B. Each Python worker loads their files once and caches word alignments."""

    def __init__(self, spark: SparkSession, byte_level_file: str, piece_file: str):
        get_piece_tokenizer = cache_model_per_worker(spark, piece_file, PieceTokenizer)
        self._aligner = cache_model_per_worker(
            spark,
            byte_level_file,
            lambda definition: Aligner(
                ByteLevelTokenizer(definition), get_piece_tokenizer()
            ),
        )

    def align(self, texts: pa.Array) -> Alignment:
        return self._aligner().align(texts)


def _with_leading_space(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).withColumn(
        "text", expr("' ' || try_validate_utf8(nullif(text, ''))")
    )


def _pack_pairs(alignment: Alignment) -> pa.Array:
    """Pack each text's linked id pairs into 64-bit integers, then sort, delta-encode and compress them."""
    pairs = alignment.links["a_id"].astype(np.int64) << 32 | alignment.links["b_id"]
    codec = pa.Codec("zstd")
    deltas_per_text = (
        np.diff(np.sort(pairs[start:end]), prepend=0)
        for start, end in pairwise(alignment.offsets)
    )
    return pa.array(
        [codec.compress(deltas, asbytes=True) for deltas in deltas_per_text],
        pa.binary(),
    )


def _unpack_pairs(packed: pa.StructArray) -> tuple[pa.Array, np.ndarray]:
    """Return the decoded pairs of all texts as a flat array, along with per-text offsets."""
    (sizes, blobs), codec = (field.to_pylist() for field in packed.flatten()), pa.Codec(
        "zstd"
    )
    pairs = [
        np.frombuffer(codec.decompress(blob, 8 * size), np.int64).cumsum()
        for size, blob in zip(sizes, blobs)
    ]
    return pa.array(np.concatenate(pairs)), lengths_to_offsets(sizes)


def align_documents(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Compute the full alignment of each text without a shuffle. See the module docstring for edge cases.

    Returns `doc_id`; the token arrays `a` and `b`, with each token's `id` and `end` byte offset in the
    space-prefixed text; `links`, with the token indices `a` and `b` and the overlap `size` in bytes; and
    `groups`, the token ids formatted as `a1,a2|b1;a3|b2,b3`.
    """

    def align_batch(texts: pa.Array) -> list[pa.Array]:
        alignment = tokenizers.align(texts)
        return [
            alignment.tokens("a"),
            alignment.tokens("b"),
            alignment.positions(),
            alignment.groups(),
        ]

    return map_column(
        _with_leading_space(documents), "text", align_batch, _ALIGNMENT_SCHEMA
    )


def summarize_alignments(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Summarize each alignment for corpus statistics, without a shuffle. See the module docstring for edge cases.

    Returns `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `groups` (as in `align_documents`), and `pairs`, the linked
    id pairs compressed to just over a byte each. Persist the result to avoid tokenizing the corpus more than once.
    """

    def summarize_batch(texts: pa.Array) -> list:
        alignment = tokenizers.align(texts)
        counts = map(
            alignment.totals,
            (
                alignment.links["ends_a"],
                alignment.links["ends_b"],
                alignment.ends_group(),
            ),
        )
        return [
            *counts,
            np.diff(alignment.offsets),
            alignment.groups(),
            _pack_pairs(alignment),
        ]

    return map_column(
        _with_leading_space(documents), "text", summarize_batch, _SUMMARY_SCHEMA
    )


def count_links(summaries: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: `a_id`, `b_id` and their link `count` across all `summaries`.

    `is_best` flags the highest count for each B id, including ties. Links are pre-aggregated within each task, so
    only id pairs are shuffled, and the number of rows per B id is bounded by A's vocabulary size.
    """

    def count_pairs(batches: Batches) -> Batches:
        for batch in batches:
            pairs, _ = _unpack_pairs(batch["packed"])
            yield pa.record_batch(
                pc.value_counts(pairs).flatten(), names=["pair", "count"]
            )

    partial_counts = map_batches(
        summaries.selectExpr("struct(n_links, pairs) AS packed"),
        count_pairs,
        "pair bigint, count bigint",
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    id_counts = counts.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", "int(pair & 4294967295) AS b_id", "count"
    )
    return id_counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def _find_common_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return the smallest power of two such that at most `limit` pairs have a count at or above it."""
    total_pairs = 0
    for bit_length, num_pairs in sorted(
        counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        total_pairs += num_pairs
        if total_pairs > limit:
            return 1 << bit_length
    return 1


def _with_rare_links(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each row's `rare` pairs to its scores. Common pairs are excluded, so these joins have no hot keys."""
    keyed_df = stage(scored.withColumn("row", monotonically_increasing_id()))
    rare_links = lookup(
        keyed_df.select("row", explode("rare").alias("pair")), counts, "pair", "inner"
    )
    rare_scores = rare_links.groupBy("row").agg(
        expr("struct(count_if(is_best) AS n_best, sum(count) AS count_sum) AS added")
    )
    totals = {
        name: expr(f"{name} + coalesce(added.{name}, 0)") for name in _SUPPORT_COLUMNS
    }
    return keyed_df.join(rare_scores, "row", "left").withColumns(totals)


def score_links(
    summaries: DataFrame, counts: DataFrame, common_pairs: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Score each summary against the `counts` from `count_links`, which may come from a different corpus.

    Replaces `pairs` with `n_best`, the number of links whose pair is flagged `is_best`, and `count_sum`, the sum of
    the links' counts. Pairs missing from `counts` contribute to neither. Existing columns with these two names are
    overwritten; all other columns are preserved.
    """
    counts = stage(
        counts.selectExpr(
            "shiftleft(bigint(a_id), 32) | b_id AS pair", "count", "is_best"
        )
    )
    threshold = _find_common_count_threshold(counts, common_pairs)
    common_counts = summaries.sparkSession.sparkContext.broadcast(
        counts.filter(col("count") >= threshold).toArrow()
    )

    def score_batch(packed: pa.StructArray) -> list:
        pairs, offsets = _unpack_pairs(packed)
        encoded = pairs.dictionary_encode()
        matches = common_counts.value.take(
            pc.index_in(encoded.dictionary, common_counts.value["pair"])
        )
        indices = encoded.indices.to_numpy()
        is_best, count = (
            matches[name].cast(pa.int64()).fill_null(0).to_numpy()[indices]
            for name in ("is_best", "count")
        )
        rare_pairs = to_list_array(
            pairs.filter(count == 0), lengths_to_offsets(count == 0)[offsets]
        )
        return [
            *(
                np.diff(lengths_to_offsets(values)[offsets])
                for values in (is_best, count)
            ),
            rare_pairs,
        ]

    passthrough = struct(
        *(
            summaries[f"`{name}`"]
            for name in summaries.drop("pairs", *_SUPPORT_COLUMNS).columns
        )
    )
    packed_df = summaries.select(
        passthrough.alias("summary"), struct("n_links", "pairs").alias("packed")
    )
    scored = map_column(
        packed_df,
        "packed",
        score_batch,
        "n_best bigint, count_sum bigint, rare array<bigint>",
    )
    if threshold > 1:
        scored = _with_rare_links(scored, counts.filter(col("count") < threshold))
    return scored.select("summary.*", *_SUPPORT_COLUMNS)
