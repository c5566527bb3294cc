"""Pack documents, in order, into training sequences, choosing cut points by dynamic programming."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    from_json,
    get,
    inline,
    lit,
    spark_partition_id,
    substring,
    transform,
    when,
)

from tallybrook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from tallybrook.llm.corpus import select_id_and_text
from tallybrook.llm.tasks import Batches, map_batches
from tallybrook.llm.tokenizing import sentence_end_ids, tokenize_documents
from tallybrook.llm.word_cache import TOKEN_DTYPE
from tallybrook.session import parallelism, stage

# Shards are id ranges. Their bounds are quantiles of a hash-based sample with about this many ids per shard.
SAMPLES_PER_SHARD = 16

SEQUENCES_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""

TokenizedDocument = tuple[int | None, bytes]


class PackingConfig(NamedTuple):
    """Sequence packing settings. Each penalty is the cost of that kind of cut, measured in padding tokens."""

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    between_sentences_penalty: int = 16
    within_sentence_penalty: int = 64
    # Sentences longer than this many tokens may be cut at multiples of this stride.
    sentence_stride: int = 64
    # Target documents per shard (one task each). Shards hold fewer if they would exceed `bytes_per_shard`.
    documents_per_shard: int = 4000
    bytes_per_shard: int = 16 << 20
    # Each shard is packed in runs of whole documents totaling about this many tokens, to bound task memory.
    run_tokens: int = 2_000_000


def find_allowed_cuts(
    is_sentence_end: np.ndarray, document_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions at which a sequence may end, and the penalty for each."""
    penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
    penalties[1:][is_sentence_end] = config.between_sentences_penalty
    # Keep a document's last sentence together with its end token.
    penalties[document_ends - 1] = -1
    penalties[document_ends] = penalties[0] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(config.sentence_stride, config.window)
    extra_cut_counts = (np.diff(boundaries) - 1) // stride
    penalties[
        np.repeat(boundaries[:-1], extra_cut_counts)
        + stride * ranges(1, extra_cut_counts)
    ] = config.within_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)[1:]
    return positions, penalties[positions]


def find_min_cost_cuts(
    positions: Iterable[int], penalties: Iterable[int], window: int
) -> list[int]:
    """Return the cuts from 0 to the last position, at most `window` apart, that minimize padding plus penalties.

    Total padding up to a cut is `window` times the number of sequences minus the cut's position, so each step costs
    `window` plus a penalty regardless of where it starts. The best predecessor is therefore the cheapest cut within
    the window: the head of a monotonic queue. Each entry is (cost, position, predecessor).
    """
    cut = (0, 0, None)
    candidates = deque([cut])
    for position, penalty in zip(positions, penalties):
        while position - candidates[0][1] > window:
            candidates.popleft()
        cost = candidates[0][0] + window + penalty
        cut = (cost, position, candidates[0])
        while candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append(cut)
    cut_positions = []
    while cut:
        _, position, cut = cut
        cut_positions.append(position)
    return cut_positions[::-1]


def _build_pieces(doc_ids: pa.Array, offsets: np.ndarray, cuts: np.ndarray) -> pa.Array:
    piece_bounds = np.union1d(offsets, cuts)
    starts = piece_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (offsets, cuts)
    )
    fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - offsets[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(offsets)[doc_indices],
        "offset": starts - cuts[sequence_indices],
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(), np.searchsorted(starts, cuts)
    )


def _pack_run(
    run: list[TokenizedDocument],
    first_id: int,
    sentence_ends: Sequence[int],
    config: PackingConfig,
) -> pa.RecordBatch:
    end_token = np.array([config.end_id], TOKEN_DTYPE).tobytes()
    tokens = np.frombuffer(b"".join(ids + end_token for _, ids in run), TOKEN_DTYPE)
    offsets = lengths_to_offsets(
        [len(ids) // TOKEN_DTYPE.itemsize + 1 for _, ids in run]
    )
    is_sentence_end = np.isin(tokens, np.array(sentence_ends, TOKEN_DTYPE), kind="sort")
    positions, penalties = find_allowed_cuts(is_sentence_end, offsets[1:], config)
    cuts = np.array(
        find_min_cost_cuts(positions.tolist(), penalties.tolist(), config.window)
    )

    lengths = np.diff(cuts)
    padding = np.where(lengths & (lengths - 1), config.window - lengths, 0)
    padded = np.insert(tokens, np.repeat(cuts[1:], padding), config.pad_id)
    columns = {
        "sequence_id": first_id + np.arange(len(lengths)),
        "n_tokens": lengths,
        "ids": to_binary_array(padded, lengths_to_offsets(lengths + padding)),
        "pieces": _build_pieces(
            pa.array([doc_id for doc_id, _ in run], pa.int64()), offsets, cuts
        ),
    }
    return pa.record_batch(columns)


def _iter_document_runs(
    rows: Iterable[dict], run_tokens: int
) -> Iterator[list[TokenizedDocument]]:
    run, num_tokens = [], 0
    for row in rows:
        run.append((row["doc_id"], row["ids"]))
        num_tokens += len(row["ids"]) // TOKEN_DTYPE.itemsize + 1
        if num_tokens >= run_tokens:
            yield run
            run, num_tokens = [], 0
    if run:
        yield run


def compute_shard_bounds(documents: DataFrame, config: PackingConfig) -> list[int]:
    """Return the starting id of every shard after the first. Only these ids, one per task, are collected to the driver.

    Spark's built-in range partitioning draws a new sample each time, which would make packing nondeterministic.
    """
    min_doc_bytes = max(1, config.bytes_per_shard // config.documents_per_shard)
    bytes_per_sample = max(1, config.bytes_per_shard // SAMPLES_PER_SHARD)
    sizes = stage(
        select_id_and_text(documents).selectExpr(
            "doc_id", f"greatest(octet_length(text), {min_doc_bytes}L) AS size"
        )
    )
    sizes = sizes.dropna().withColumn(
        "marks",
        expr(
            f"(size + pmod(xxhash64(doc_id), {bytes_per_sample})) div {bytes_per_sample}"
        ),
    )
    total_bytes, num_samples = sizes.agg(F.sum("size"), F.sum("marks")).first()
    num_shards = math.ceil((total_bytes or 0) / config.bytes_per_shard)
    if num_shards < 2 or not num_samples:
        return []
    sample = (
        sizes.filter("marks > 0").groupBy("doc_id").agg(F.sum("marks").alias("marks"))
    )
    sample = sample.repartitionByRange(parallelism(documents.sparkSession), "doc_id")
    sample = stage(sample.withColumn("part", spark_partition_id()))
    partitions = sample.groupBy("part").agg(F.sum("marks").alias("marks"))
    partitions = partitions.select(
        "part",
        (F.sum("marks").over(Window.orderBy("part")) - col("marks")).alias("earlier"),
    )
    prefix_sum = (
        col("earlier")
        + F.sum("marks").over(Window.partitionBy("part").orderBy("doc_id"))
        - col("marks")
    )
    ranked = sample.join(partitions, "part").select(
        "doc_id", prefix_sum.alias("before")
    )
    shard_starts = ranked.groupBy(expr(f"before * {num_shards} div {num_samples}")).agg(
        F.min("doc_id").alias("first")
    )
    return sorted(shard_starts.select("first").toArrow()["first"].to_pylist())[1:]


def _build_shard_column(shard_bounds: list[int]) -> tuple[Column, int]:
    """Return a column that maps `doc_id` to its shard index by binary search, and the number of shards."""
    bounds = from_json(lit(str(shard_bounds)), "array<bigint>")
    steps = lit([1 << bit for bit in range(len(shard_bounds).bit_length(), -1, -1)])

    def bisect(shard: Column, step: Column) -> Column:
        return when(
            get(bounds, shard + step - 1) <= col("doc_id"), shard + step
        ).otherwise(shard)

    return aggregate(steps, lit(0), bisect), len(shard_bounds) + 1


def pack_documents(
    documents: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize all documents, append `end_id` to each, and pack them into sequences in `doc_id` order.

    Returns one row per sequence: `sequence_id` (increasing in document order, not consecutive), `n_tokens`,
    `ids` (little-endian uint32; padded to the window unless `n_tokens` is a power of two) and the document
    `pieces` it contains. Every token belongs to exactly one piece, and the result does not depend on input
    partitioning. The tokens are shuffled once.

    A null or empty text produces only its end token, and a long text spans multiple sequences. Duplicate rows are
    each packed; null ids sort first, and ties on id are broken by token ids. Other columns are ignored, and empty
    input produces no sequences.
    """
    sentence_ends = sentence_end_ids(tokenizer_file)

    def pack_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, lambda row: row["shard"]):
            next_id = shard_id << 32
            for run in _iter_document_runs(shard_rows, config.run_tokens):
                sequences = _pack_run(run, next_id, sentence_ends, config)
                next_id += len(sequences)
                yield sequences

    shard_col, num_shards = _build_shard_column(compute_shard_bounds(documents, config))
    tokenized = tokenize_documents(documents, tokenizer_file).withColumn(
        "shard", shard_col
    )
    ordered = tokenized.repartitionById(num_shards, "shard").sortWithinPartitions(
        "doc_id", "ids"
    )
    return map_batches(ordered, pack_partition, SEQUENCES_SCHEMA)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with the piece's token `ids` and their checksum."""

    def with_ids(piece: Column) -> Column:
        start_byte = TOKEN_DTYPE.itemsize * piece.offset + 1
        num_bytes = TOKEN_DTYPE.itemsize * piece["length"]
        return piece.withField(
            "ids", substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
        )

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_ids)))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
