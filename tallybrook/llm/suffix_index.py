"""Persistent suffix array index for deduplicating each new batch of a corpus against all earlier batches.

The index uses the logarithmic method (Bentley and Saxe, 1980). Each level is a Parquet table with one row per shard,
holding distinct passages and the suffix array of their windows. A batch is partitioned across each level's shards,
sorted, and merge-scanned against the stored arrays, so earlier documents are never reread. The batch is then
compacted into a new level together with any levels no larger than it. This keeps the level count and write
amplification low.

Windows are sharded by anchor. Each level also stores its hot anchors, whose windows are sharded by their own hash
instead. If a batch has too much data for one shard, that data is split into slices by salting.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallybrook.llm.arrays import (
    to_contiguous_array,
    to_bytes_and_offsets,
    to_list_array,
    ranges,
)
from tallybrook.llm.suffix_dedup import (
    REPEATS_SCHEMA,
    DocumentBundles,
    PartitionSizes,
    locate_repeat_spans,
)
from tallybrook.llm.suffix_levels import SuffixLevels
from tallybrook.operators.joins import salt_hot_keys, union_all, with_exists_flag
from tallybrook.session import parallelism, stage
from tallybrook.sources.files import HadoopFolder

_TABLE_SCHEMAS = {
    "shards": "shard bigint, anchors array<bigint>, passages array<binary>, suffixes binary",
    "hot": "anchor bigint",
}
_POSITION_DTYPE = np.dtype("<u4")
# Each shard row is several megabytes, so check the row group size after every row instead of every 100 rows.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class IndexLevel(NamedTuple):
    name: str
    windows: int
    shards: int


def _window_batches(
    offsets: np.ndarray, length: int, batch_windows: int
) -> list[np.ndarray]:
    positions = ranges(offsets[:-1], np.diff(offsets) - length + 1)
    return np.array_split(positions, len(positions) // batch_windows + 1)


def _sort_shard(shard: pa.Table, length: int, batch_windows: int) -> pa.Table:
    data, offsets = to_bytes_and_offsets(shard["passage"])
    suffix_levels = SuffixLevels(data, length)
    for positions in _window_batches(offsets, length, batch_windows):
        suffix_levels.add(positions)
    anchors, passages = (
        to_list_array(to_contiguous_array(shard[name]), [0, len(shard)])
        for name in ("anchor", "passage")
    )
    suffixes = [suffix_levels.as_one().astype(_POSITION_DTYPE).tobytes()]
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "anchors": anchors,
            "passages": passages,
            "suffixes": suffixes,
        }
    )


def _scan_shard(
    incoming: pa.Table, stored: pa.Table, length: int, batch_windows: int
) -> pa.Table:
    stored_passages = to_contiguous_array(stored["passages"]).flatten()
    data, offsets = to_bytes_and_offsets(
        pa.chunked_array(
            [stored_passages, *incoming["passage"].chunks], stored_passages.type
        )
    )
    suffix_levels = SuffixLevels(
        data,
        length,
        [
            np.frombuffer(level, _POSITION_DTYPE)
            for level in stored["suffixes"].to_pylist()
        ],
    )
    offsets = offsets[len(stored_passages) :]
    matches = [
        suffix_levels.known(positions)
        for positions in _window_batches(offsets, length, batch_windows)
    ]
    return locate_repeat_spans(incoming, offsets, np.concatenate(matches), length)


class SuffixIndex:
    """Persistent index of all `length`-byte substrings in the batches added so far.

    `folder` must be accessible from every executor. Concurrent writers are not supported. Files are never deleted;
    directories no longer listed by `levels` are only needed to replay earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = 100,
        sizes: PartitionSizes = PartitionSizes(),
    ):
        self._spark = spark
        self._folder = HadoopFolder(spark, folder)
        self._length = length
        self._sizes = sizes
        self._windows = F.sum(F.length("passage") - length + 1)

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        matches = (
            re.fullmatch(r"batch-([0-9]+)\.json", name) for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def levels(self, before: float = math.inf) -> list[IndexLevel]:
        """Return the current levels, largest first, or the levels as they were prior to batch id `before`."""
        last_batch_id = max(
            (batch_id for batch_id in self.batches() if batch_id < before), default=None
        )
        if last_batch_id is None:
            return []
        manifest = json.loads(self._folder.read_text(f"batch-{last_batch_id}.json"))
        if manifest["length"] != self._length:
            raise ValueError(
                f"This index holds strings of length {manifest['length']}."
            )
        return [IndexLevel(*level) for level in manifest["levels"]]

    def find_repeats(
        self, documents: DataFrame, units: Sequence[str] = ()
    ) -> DataFrame:
        """Find repeats like `suffix_dedup.find_repeats`, treating all indexed text as earlier in the corpus.

        Edge cases such as nulls and duplicate ids are handled the same way. The index is not modified.
        """
        bundles = DocumentBundles(documents, self._length, self._sizes)
        return self._judged(bundles, stage(bundles.passages()), self.levels(), units)

    def add(
        self, documents: DataFrame, batch_id: int, units: Sequence[str] = ()
    ) -> DataFrame:
        """Add the original, untrimmed documents to the index and return their `find_repeats` result.

        Batch ids must be non-negative and increasing. The update is committed in a single final step, so a failed
        run leaves the index unchanged. The call is idempotent, as `foreachBatch` requires: replaying a batch changes
        nothing and returns its original result. A batch with no text of at least `length` bytes adds no level.
        """
        committed_ids = self.batches()
        levels = self.levels(before=batch_id)
        if batch_id not in committed_ids and batch_id < max(committed_ids, default=0):
            raise ValueError(f"Batch {batch_id} is out of order.")
        bundles = DocumentBundles(documents, self._length, self._sizes)
        passages = stage(bundles.passages())
        if batch_id not in committed_ids:
            manifest = {"length": self._length, "levels": self._grown(levels, passages)}
            self._folder.create_text(f"batch-{batch_id}.json", json.dumps(manifest))
        return self._judged(bundles, passages, levels, units)

    def _read(self, level_name: str, table: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            self._folder.path(f"{level_name}/{table}")
        )

    def _dealt(self, passages: DataFrame, level: IndexLevel) -> DataFrame:
        """Assign each passage a `shard`. Hot-anchor passages are exploded into windows, with the offset in `shift`."""
        length = self._length
        flagged = with_exists_flag(
            passages, self._read(level.name, "hot"), "anchor", "is_hot"
        )
        return (
            flagged.selectExpr(
                "*",
                f"explode(sequence(0, if(is_hot, length(passage) - {length}, 0))) AS shift",
            )
            .withColumn(
                "passage",
                expr(f"if(is_hot, substring(passage, shift + 1, {length}), passage)"),
            )
            .withColumn(
                "shard",
                expr(
                    f"pmod(if(is_hot, xxhash64(passage), xxhash64(anchor)), {level.shards})"
                ),
            )
        )

    def _known(self, passages: DataFrame, level: IndexLevel) -> DataFrame:
        """Return the spans of `passages` already indexed in `level`. Only the shards they map to are shuffled."""
        length, sizes = self._length, self._sizes
        incoming = self._dealt(passages, level).selectExpr(
            "shard", "bundle", "start + shift AS start", "passage"
        )
        shard_loads = stage(
            incoming.groupBy("shard").agg(
                (self._windows / sizes.shard_windows).alias("slices")
            )
        )
        stored = (
            self._read(level.name, "shards")
            .drop("anchors")
            .join(shard_loads, "shard", "left_semi")
        )
        left, right = (
            side.groupBy("shard", "slice")
            for side in salt_hot_keys(incoming, stored, shard_loads)
        )
        return left.cogroup(right).applyInArrow(
            lambda incoming_slice, shard: _scan_shard(
                incoming_slice, shard, length, sizes.batch_windows
            ),
            REPEATS_SCHEMA,
        )

    def _judged(
        self,
        bundles: DocumentBundles,
        passages: DataFrame,
        levels: list[IndexLevel],
        units: Sequence[str],
    ) -> DataFrame:
        return bundles.cut(
            union_all(
                [bundles.repeats(), *(self._known(passages, level) for level in levels)]
            ),
            units,
        )

    def _count_windows(self, passages: DataFrame) -> int:
        return passages.agg(self._windows).first()[0] or 0

    def _grown(self, levels: list[IndexLevel], passages: DataFrame) -> list[IndexLevel]:
        """Write a new level for `passages` and return the updated list of levels.

        Existing levels no larger than the new one are compacted into it. Sizes are compared rounded to a power of two.
        """
        levels = list(levels)
        parts = [stage(passages.select("anchor", "passage").distinct())]
        if not (num_windows := self._count_windows(parts[0])):
            return levels
        while levels and levels[-1].windows.bit_length() <= num_windows.bit_length():
            older_level = levels.pop()
            stored = self._read(older_level.name, "shards")
            parts.append(
                stored.selectExpr(
                    "inline(arrays_zip(anchors, passages)) AS (anchor, passage)"
                )
            )
            num_windows += older_level.windows
        return [
            *levels,
            self._write_level(
                stage(union_all(parts).distinct()) if parts[1:] else parts[0]
            ),
        ]

    def _write_level(self, passages: DataFrame) -> IndexLevel:
        length = self._length
        sizes = self._sizes
        num_windows = self._count_windows(passages)
        num_shards = max(
            math.ceil(num_windows / sizes.shard_windows), parallelism(self._spark)
        )
        level = IndexLevel(f"level-{uuid.uuid4().hex}", num_windows, num_shards)
        anchor_counts = passages.groupBy("anchor").agg(self._windows.alias("windows"))
        hot_anchors = anchor_counts.filter(
            anchor_counts.windows > sizes.slice_windows
        ).select("anchor")
        hot_anchors.write.parquet(self._folder.path(f"{level.name}/hot"))
        by_shard = (
            self._dealt(passages, level)
            .select("shard", "anchor", "passage")
            .distinct()
            .groupBy("shard")
        )
        shard_rows = by_shard.applyInArrow(
            lambda shard: _sort_shard(shard, length, sizes.batch_windows),
            _TABLE_SCHEMAS["shards"],
        )
        shard_rows.write.options(**_WRITE_OPTIONS).parquet(
            self._folder.path(f"{level.name}/shards")
        )
        return level
