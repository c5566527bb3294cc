"""Exact substring deduplication with suffix arrays: remove long substrings that occur earlier in the corpus.

A suffix array of the whole corpus is too large for one task, so suffixes are partitioned by anchor (see `anchors`):

1. Documents are shuffled once into hash partitions called bundles. Anchors are counted per bundle, then summed.
   A window whose anchor occurs only once cannot have a duplicate, so most text is pruned here.
2. The remaining passages are sharded by anchor. To limit skew, a hot anchor is split into slices across several
   shards, and each bundle first deduplicates that anchor's windows, keeping the earliest occurrence.
3. Each shard inserts its passages, in batches and in corpus order, into a logarithmic number of suffix array
   levels, which report the repeated windows. Hashes are only used for partitioning; matches compare actual bytes.
4. The repeated spans are shuffled back to their bundles and removed.

A very common anchor or window still produces one row per bundle. For large corpora, bundles are therefore grouped
into lanes, and those rows are pre-aggregated within each lane before the final aggregation.

For incremental deduplication, `suffix_index` persists the levels between runs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when
from pyspark.sql.types import StructType

from tallybrook.llm.anchors import WINDOW_LENGTHS, find_passages
from tallybrook.llm.arrays import (
    to_contiguous_array,
    to_bytes_and_offsets,
    to_list_array,
    is_run_start,
    ranges,
)
from tallybrook.llm.corpus import wrap_documents, unwrap_documents
from tallybrook.llm.suffix_levels import SuffixLevels
from tallybrook.llm.words import hash_spans
from tallybrook.session import parallelism, stage

_COUNTS_SCHEMA = "bundle bigint, anchor bigint, windows bigint, places bigint"
# A row with a null `passage` is a span already identified as a repeat.
_PASSAGES_SCHEMA = """shard bigint, bundle bigint, doc_id bigint, start bigint, size bigint,
    slices bigint, slice bigint, passage binary"""
REPEATS_SCHEMA = "bundle bigint, start bigint, end bigint"
_CUTS_SCHEMA = (
    "spans array<struct<start: bigint, end: bigint>>, remaining binary, trimmed string"
)


class PartitionSizes(NamedTuple):
    """Partition and batch sizes. These bound per-task memory and never affect the result."""

    bundle_bytes: int = 4 << 20
    shard_windows: int = 1 << 20
    slice_windows: int = 1 << 17
    batch_windows: int = 1 << 15
    lane_bundles: int = 1 << 15


def _sort_in_corpus_order(bundle: pa.Table) -> pa.StructArray:
    documents = to_contiguous_array(bundle["document"])
    sort_keys = pa.table({name: documents.field(name) for name in ("doc_id", "text")})
    return documents.take(
        pc.sort_indices(sort_keys, [("doc_id", "ascending"), ("text", "ascending")])
    )


def _is_first_occurrence(passages: pa.Array) -> np.ndarray:
    """Return a mask of each distinct passage's first occurrence. All windows in later occurrences are repeats."""
    codes = passages.dictionary_encode().indices.fill_null(-1).to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _assign_window_slices(
    data: np.ndarray, positions: np.ndarray, slice_counts: np.ndarray, length: int
) -> np.ndarray:
    """Assign each window to one of its anchor's slices by hashing all of its bytes."""
    slice_ids = np.zeros(len(positions), np.int64)
    hot_idx = np.flatnonzero(slice_counts > 1)
    for chunk in np.array_split(hot_idx, len(hot_idx) // 20_000 + 1):
        hashes = hash_spans(data, positions[chunk], positions[chunk] + length)
        slice_ids[chunk] = hashes.view(np.int64) % slice_counts[chunk]
    return slice_ids


def _merged(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text."""
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = is_run_start(offsets.searchsorted(starts, "right"))
    is_group_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_group_start], max_ends[np.roll(is_group_start, -1)]


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    text = data.tobytes()
    return pa.array(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def locate_repeat_spans(
    passages: pa.Table, offsets: np.ndarray, window_starts: np.ndarray, length: int
) -> pa.Table:
    """Convert the windows at `window_starts` into merged, bundle-relative spans.

    `window_starts` and `offsets` are byte positions in the concatenated `passages`.
    """
    starts, ends = _merged(window_starts, window_starts + length, offsets)
    passage_idx = offsets.searchsorted(starts, "right") - 1
    shift = (passages["start"].to_numpy() - offsets[:-1])[passage_idx]
    return pa.table(
        {
            "bundle": passages["bundle"].take(passage_idx),
            "start": starts + shift,
            "end": ends + shift,
        }
    )


def _count_anchors(bundle: pa.Table, length: int) -> pa.Table:
    passages = find_passages(
        *to_bytes_and_offsets(_sort_in_corpus_order(bundle).field("text")), length
    )
    anchors, anchor_idx = np.unique(passages.anchors, return_inverse=True)
    window_counts, occurrences = (
        np.bincount(anchor_idx, counts).astype(np.int64)
        for counts in (passages.windows, passages.places)
    )
    bundle_ids = pa.repeat(bundle["bundle"][0], len(anchors))
    return pa.table(
        {
            "bundle": bundle_ids,
            "anchor": anchors,
            "windows": window_counts,
            "places": occurrences,
        }
    )


def _mark_repeated_windows(
    data: np.ndarray, positions: np.ndarray, length: int, batch_windows: int
) -> np.ndarray:
    """Return a mask over `data` marking the start of each window in `positions` that duplicates an earlier one."""
    levels = SuffixLevels(data, length)
    is_repeat = np.zeros(len(data), bool)
    for batch_start in range(0, len(positions), batch_windows):
        is_repeat[levels.add(positions[batch_start : batch_start + batch_windows])] = (
            True
        )
    return is_repeat


def _get_key_extents(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct key with its first and last position. `positions` must be in ascending order."""
    order = keys.argsort(kind="stable")
    is_group_start = is_run_start(keys[order])
    return (
        keys[order[is_group_start]],
        positions[order[is_group_start]],
        positions[order[np.roll(is_group_start, -1)]],
    )


def _shard_passages(
    bundle: pa.Table,
    recurring_anchors: pa.Table,
    length: int,
    num_shards: int,
    batch_windows: int,
) -> pa.Table:
    """Assign passages with a recurring anchor to shards. Each slice of a hot anchor gets the span covering its windows.

    Identical passages, and identical windows of hot anchors, are deduplicated within the bundle first. Otherwise,
    a common window that appears in different contexts would send one passage per document to a single shard.
    """
    documents = _sort_in_corpus_order(bundle)
    data, offsets = to_bytes_and_offsets(documents.field("text"))
    anchors, starts, window_counts, _ = find_passages(data, offsets, length)
    slice_counts = (
        recurring_anchors["slices"]
        .take(pc.index_in(anchors, to_contiguous_array(recurring_anchors["anchor"])))
        .fill_null(0)
        .to_numpy()
    )
    anchors, starts, window_counts, slice_counts = (
        values[slice_counts > 0]
        for values in (anchors, starts, window_counts, slice_counts)
    )
    ends = starts + window_counts + length - 1
    passages = _extract_byte_ranges(data, starts, ends)
    is_first = _is_first_occurrence(passages)
    unsliced_idx = np.flatnonzero(is_first & (slice_counts == 1))
    hot_idx = np.flatnonzero(is_first & (slice_counts > 1))

    passage_idx = np.repeat(hot_idx, window_counts[hot_idx])
    positions = ranges(starts[hot_idx], window_counts[hot_idx])
    is_repeat = _mark_repeated_windows(data, positions, length, batch_windows)[
        positions
    ]
    repeat_positions = positions[is_repeat]
    passage_idx = passage_idx[~is_repeat]
    positions = positions[~is_repeat]
    slice_keys, first_pos, last_pos = _get_key_extents(
        passage_idx * num_shards
        + _assign_window_slices(data, positions, slice_counts[passage_idx], length),
        positions,
    )

    output_idx, slice_ids = np.divmod(
        np.append(unsliced_idx * num_shards, slice_keys), num_shards
    )
    output_starts = np.append(starts[unsliced_idx], first_pos)
    output_ends = np.append(ends[unsliced_idx], last_pos + length)
    passage_cols = {
        "shard": (anchors[output_idx] % num_shards + slice_ids) % num_shards,
        "doc_id": documents.field("doc_id").take(
            offsets.searchsorted(output_starts, "right") - 1
        ),
        "start": output_starts,
        "size": output_ends - output_starts,
        "slices": slice_counts[output_idx],
        "slice": slice_ids,
        "passage": pa.concat_arrays(
            [
                passages.take(unsliced_idx),
                _extract_byte_ranges(data, first_pos, last_pos + length),
            ]
        ),
    }
    local_repeats = np.append(starts[~is_first], repeat_positions), np.append(
        ends[~is_first], repeat_positions + length
    )
    repeat_starts, repeat_ends = _merged(*local_repeats, offsets)
    repeat_cols = {
        "shard": repeat_starts % num_shards,
        "start": repeat_starts,
        "size": repeat_ends - repeat_starts,
    }
    rows = pa.concat_tables(
        [pa.table(passage_cols), pa.table(repeat_cols)], promote_options="default"
    )
    return rows.append_column("bundle", pa.repeat(bundle["bundle"][0], len(rows)))


def _deduplicate_passages(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each passage in corpus order, and the spans of all other rows."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    is_first = _is_first_occurrence(to_contiguous_array(passages["passage"]))
    duplicates = passages.filter(~is_first)
    ends = pc.add(duplicates["start"], duplicates["size"])
    return passages.filter(is_first), duplicates.select(
        ["bundle", "start"]
    ).append_column("end", ends)


def _scan_shard(shard: pa.Table, length: int, batch_windows: int) -> pa.Table:
    distinct, duplicate_spans = _deduplicate_passages(shard)
    data, offsets = to_bytes_and_offsets(distinct["passage"])
    window_counts = np.diff(offsets) - length + 1
    slice_counts, slice_ids = (
        np.repeat(distinct[name].to_numpy(), window_counts)
        for name in ("slices", "slice")
    )
    positions = ranges(offsets[:-1], window_counts)
    positions = positions[
        _assign_window_slices(data, positions, slice_counts, length) == slice_ids
    ]
    is_repeat = _mark_repeated_windows(data, positions, length, batch_windows)
    return pa.concat_tables(
        [
            locate_repeat_spans(distinct, offsets, np.flatnonzero(is_repeat), length),
            duplicate_spans,
        ]
    )


def _combine_or_scan_lane(
    passages: pa.Table, length: int, num_shards: int, batch_windows: int
) -> pa.Table:
    """Deduplicate one lane's hot passages for a shard. Non-hot passages have a null lane and are scanned right away."""
    if passages["lane"][0].is_valid:
        pending, repeats = _deduplicate_passages(passages)
    else:
        pending, repeats = passages.slice(0, 0), _scan_shard(
            passages, length, batch_windows
        )
    bundle_ids, starts, ends = (column.to_numpy() for column in repeats.columns)
    repeat_cols = {
        "shard": (bundle_ids + starts) % num_shards,
        "bundle": bundle_ids,
        "start": starts,
        "size": ends - starts,
    }
    return pa.concat_tables(
        [pending.drop_columns("lane"), pa.table(repeat_cols)], promote_options="default"
    )


def _find_recurring_anchors(
    counts: DataFrame, slice_windows: int, num_shards: int
) -> DataFrame:
    """Filter `counts` to anchors that occur more than once overall, adding each anchor's slice count as `slices`."""
    totals = counts.selectExpr(
        "* EXCEPT (windows, places)",
        f"least(ceil(sum(windows) OVER (PARTITION BY anchor) / {slice_windows}), {num_shards}) AS slices",
        "sum(places) OVER (PARTITION BY anchor) AS places",
    )
    return totals.filter("places > 1").drop("places")


def _split_around_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    return [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]


def _expand_spans_to_units(
    text: bytes, starts: np.ndarray, ends: np.ndarray, units: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand one text's removal spans to cover any overlapping or adjacent matches of the `units` patterns."""
    matches = [
        match.span()
        for pattern in units
        for match in re.finditer(pattern.encode(), text)
    ]
    if not matches:
        return starts, ends
    bounds = np.array([0, len(text)])
    unit_starts, unit_ends = _merged(*np.array(matches).T, bounds)
    touches_span = starts.searchsorted(unit_ends, "right") > ends.searchsorted(
        unit_starts
    )
    return _merged(
        np.append(starts, unit_starts[touches_span]),
        np.append(ends, unit_ends[touches_span]),
        bounds,
    )


def _remove_repeat_spans(
    bundle: pa.Table, repeats: pa.Table, units: Sequence[str]
) -> pa.Table:
    documents = _sort_in_corpus_order(bundle)
    data, offsets = to_bytes_and_offsets(documents.field("text"))
    starts, ends = _merged(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), offsets
    )
    span_offsets = starts.searchsorted(offsets)
    text = data.tobytes()
    remaining = [None] * len(documents)
    trimmed = [None] * len(documents)
    for doc_idx in np.flatnonzero(np.diff(span_offsets)):
        span_range, doc_text = (
            slice(span_offsets[doc_idx], span_offsets[doc_idx + 1]),
            text[offsets[doc_idx] : offsets[doc_idx + 1]],
        )
        doc_spans = (
            starts[span_range] - offsets[doc_idx],
            ends[span_range] - offsets[doc_idx],
        )
        remaining[doc_idx] = b"".join(_split_around_spans(doc_text, *doc_spans))
        trimmed[doc_idx] = "".join(
            part.decode(errors="ignore")
            for part in _split_around_spans(
                doc_text, *_expand_spans_to_units(doc_text, *doc_spans, units)
            )
        )
    shift = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.record_batch(
        {"start": starts - shift, "end": ends - shift}
    ).to_struct_array()
    columns = [
        documents,
        to_list_array(spans, span_offsets),
        pa.array(remaining, pa.binary()),
        pa.array(trimmed, pa.string()),
    ]
    return pa.table(columns, names=["document", "spans", "remaining", "trimmed"])


def _list_passages(bundle: pa.Table, length: int) -> pa.Table:
    data, offsets = to_bytes_and_offsets(_sort_in_corpus_order(bundle).field("text"))
    anchors, starts, window_counts, _ = find_passages(data, offsets, length)
    bundle_ids = pa.repeat(bundle["bundle"][0], len(anchors))
    passages = _extract_byte_ranges(data, starts, starts + window_counts + length - 1)
    return pa.table(
        {"bundle": bundle_ids, "start": starts, "anchor": anchors, "passage": passages}
    )


class DocumentBundles:
    """Documents hash-partitioned into bundles. A location is a `bundle` id and a `start` byte offset within it."""

    def __init__(self, documents: DataFrame, length: int, sizes: PartitionSizes):
        if length not in WINDOW_LENGTHS:
            raise ValueError(f"length must lie in {WINDOW_LENGTHS}.")
        wrapped = wrap_documents(documents)
        total_bytes = wrapped.agg(F.sum(octet_length("document.text"))).first()[0] or 0
        num_bundles, self._shards = (
            max(math.ceil(total_bytes / size), 2 * parallelism(wrapped.sparkSession))
            for size in (sizes.bundle_bytes, sizes.shard_windows)
        )
        bundled = wrapped.selectExpr(
            "*", f"pmod(xxhash64(document.doc_id), {num_bundles}) AS bundle"
        ).repartition("bundle")
        self._groups = bundled.groupBy("bundle")
        self._schema = wrapped.schema
        self._length = length
        self._sizes = sizes
        self._lanes = math.ceil(num_bundles / sizes.lane_bundles)

    def passages(self) -> DataFrame:
        """Return every `passage` with its location and `anchor`."""
        length = self._length
        schema = "bundle bigint, start bigint, anchor bigint, passage binary"
        return self._groups.applyInArrow(
            lambda bundle: _list_passages(bundle, length), schema
        )

    def _recurring_anchors(self) -> DataFrame:
        length = self._length
        slice_windows = self._sizes.slice_windows
        counts = self._groups.applyInArrow(
            lambda bundle: _count_anchors(bundle, length), _COUNTS_SCHEMA
        )
        if self._lanes == 1:
            return _find_recurring_anchors(counts, slice_windows, self._shards)
        counts = stage(counts).withColumn("lane", col("bundle") % self._lanes)
        lane_counts = counts.groupBy("anchor", "lane").agg(
            *(F.sum(name).alias(name) for name in ("windows", "places"))
        )
        recurring = counts.join(
            _find_recurring_anchors(lane_counts, slice_windows, self._shards),
            ["anchor", "lane"],
        )
        return recurring.select("bundle", "anchor", "slices")

    def dealt(self) -> DataFrame:
        """Return the input rows for each `shard`: candidate passages and the spans of repeats already identified."""
        shard_args = self._length, self._shards, self._sizes.batch_windows
        sharded = self._groups.cogroup(
            self._recurring_anchors().groupBy("bundle")
        ).applyInArrow(
            lambda bundle, anchors: _shard_passages(bundle, anchors, *shard_args),
            _PASSAGES_SCHEMA,
        )
        if self._lanes == 1:
            return sharded
        with_lane = sharded.withColumn(
            "lane", when(col("slices") > 1, col("bundle") % self._lanes)
        )
        return with_lane.groupBy("shard", "lane").applyInArrow(
            lambda rows: _combine_or_scan_lane(rows, *shard_args), _PASSAGES_SCHEMA
        )

    def repeats(self) -> DataFrame:
        """Return spans (`bundle`, `start`, `end`) that together cover all repeats within these documents."""
        length = self._length
        batch_windows = self._sizes.batch_windows
        by_shard = self.dealt().groupBy("shard")
        return by_shard.applyInArrow(
            lambda shard: _scan_shard(shard, length, batch_windows), REPEATS_SCHEMA
        )

    def cut(self, repeats: DataFrame, units: Sequence[str]) -> DataFrame:
        """Remove the `repeats` spans from the documents, returning the same schema as `find_repeats`."""
        schema = StructType([*self._schema, *StructType.fromDDL(_CUTS_SCHEMA)])
        trimmed = self._groups.cogroup(repeats.groupBy("bundle")).applyInArrow(
            lambda bundle, spans: _remove_repeat_spans(bundle, spans, units), schema
        )
        return trimmed.selectExpr(
            "document.doc_id",
            "bigint(coalesce(octet_length(document.text), 0)) AS n_bytes",
            "spans",
            "coalesce(remaining, binary(document.text), X'') AS remaining",
            "coalesce(trimmed, document.text, '') AS text",
            "document",
        )


def find_repeats(
    documents: DataFrame,
    length: int = 100,
    sizes: PartitionSizes = PartitionSizes(),
    units: Sequence[str] = (),
) -> DataFrame:
    """Find all bytes of UTF-8 text covered by a `length`-byte substring that also occurs earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same document.
    Substrings never cross document boundaries.

    Returns one row per input row with columns: `doc_id`, `n_bytes`, `spans` (maximal removed byte ranges, end
    exclusive), `remaining` (the retained bytes), `text` (the retained bytes decoded, with partial characters dropped)
    and `document` (the input row). `units` are regex patterns whose matches are removed from `text` in full when a
    span overlaps or touches them, so that, for example, a password is not left behind without its label.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Null ids sort last and ties on id
    are broken by text, so the second of two identical rows is a repeat. Texts are searched in full regardless of
    size, and empty input produces empty output.
    """
    bundles = DocumentBundles(documents, length, sizes)
    return bundles.cut(bundles.repeats(), units)


def get_trimmed_documents(dedup_result: DataFrame) -> DataFrame:
    """Convert `find_repeats` output to documents with deduplicated text, dropping those that became empty."""
    return unwrap_documents(
        dedup_result.filter("text != '' OR n_bytes = 0"), col("text")
    )


def remove_repeats(
    documents: DataFrame,
    length: int = 100,
    sizes: PartitionSizes = PartitionSizes(),
    units: Sequence[str] = (),
) -> DataFrame:
    """Remove the repeats reported by `find_repeats` from `documents`, dropping documents that become empty."""
    return get_trimmed_documents(find_repeats(documents, length, sizes, units))
