"""Lossless Ratcliff-Obershelp similarity join on names, partitioned into tiles of bounded size.

The side with more names is the *index* side (flagged by `_held`) and is grouped by length. Each name on the *query*
side is replicated to every length group that could contain a similar name. Large groups are split into tiles, and
only the names are shuffled. Their `signatures`, hundreds per name, are generated and matched within the tile, which
returns only as many of its `candidates` as the caller needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tallybrook.operators.candidates import Tile, all_similar, closest, linking
from tallybrook.session import materialize, parallelism

# Names are similar when their score is strictly above this.
SIMILARITY_THRESHOLD = 0.85

# The query side is broadcast up to this size, and shuffled otherwise. Each Python worker holds a copy.
BROADCAST_BYTES = 1 << 20
_ROW_BYTES = 64

# Approximate maximum (index, query) names per tile; a long name counts as several. Tile sizes are estimated from
# a sample of one in COUNTED_ONE_IN names, which affects only load balancing.
TILE = (200_000, 500_000)
COUNTED_ONE_IN = 50
_TYPICAL_NAME_LENGTH = 20
_NAMES_PER_TASK = 2_000

# Each length up to this limit has its own group. Above it, the groups' length ranges grow geometrically.
_EXACT_LENGTH_GROUPS = 48
_GROUP_GROWTH_FACTOR = 1.2


def _group(length: str) -> str:
    log_bucket = (
        f"ceil(log({_GROUP_GROWTH_FACTOR}D, ({length}) / {_EXACT_LENGTH_GROUPS}))"
    )
    return f"int(if({length} <= {_EXACT_LENGTH_GROUPS}, {length}, {_EXACT_LENGTH_GROUPS} + {log_bucket}))"


def _with_length_group_range(
    names: DataFrame, threshold: float, last_group: int
) -> DataFrame:
    """Add `_first` and `_last`, the range of length groups that could contain a match. Drop names with no such group."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    min_length = f"least(length(_name), length(_name) * {numerator}L div {2 * denominator - numerator} + 1)"
    max_length = f"greatest(length(_name), (length(_name) * {2 * denominator - numerator}L - 1) div {numerator})"
    range_exprs = (
        f"{_group(min_length)} AS _first",
        f"least({_group(max_length)}, {last_group}) AS _last",
    )
    return names.selectExpr("*", *range_exprs).filter("_first <= _last")


def _plan_tile_grids(
    names: DataFrame, last_group: int, is_broadcast: bool
) -> list[tuple[int, int]]:
    """Return the number of (index, query) splits for each length group.

    A group with a large share of all pairs gets the same share of the cores, even if it would fit in one tile.
    """
    weight = f"greatest(length(_name) / {_TYPICAL_NAME_LENGTH}, 1) * {COUNTED_ONE_IN}"
    grouped_sample = names.filter(
        f"pmod(xxhash64(_name), {COUNTED_ONE_IN}) = 0"
    ).groupBy("_group")
    group_sizes = grouped_sample.agg(
        *(expr(f"sum(if({side}, {weight}, 0))") for side in ("_held", "NOT _held"))
    ).collect()
    total_pairs = sum(
        index_size * query_size for _, index_size, query_size in group_sizes
    )
    pairs_per_core = max(
        1, total_pairs / names.sparkSession.sparkContext.defaultParallelism
    )
    grids = [(1, 1)] * (last_group + 1)
    for group, index_size, query_size in group_sizes:
        num_rows = max(1, math.ceil(index_size / TILE[0]))
        num_cores = max(1, round(index_size * query_size / pairs_per_core))
        num_cols = math.ceil(max(query_size / TILE[1], num_cores / num_rows))
        grids[group] = (
            (max(num_rows, num_cores), 1) if is_broadcast else (num_rows, num_cols)
        )
    return grids


def _partition_into_tiles(
    names: DataFrame, grids: list[tuple[int, int]], tasks: int
) -> DataFrame:
    """Partition by `_tile`, replicating index names across one row of their group's grid and query names down one column."""
    *offsets, num_tiles = accumulate(
        (num_rows * num_cols for num_rows, num_cols in grids), initial=0
    )
    offset, num_rows, num_cols = (
        f"array({', '.join(map(str, values))})[_group]"
        for values in (offsets, *zip(*grids))
    )
    row_start = f"{offset} + pmod(hash(_name), {num_rows}) * {num_cols}"
    col_start = f"{offset} + pmod(hash(_name), {num_cols})"
    tile_expr = f"""explode(if(_held, sequence({row_start}, {row_start} + {num_cols} - 1),
        sequence({col_start}, {col_start} + ({num_rows} - 1) * {num_cols}, {num_cols})))"""
    return names.withColumn("_tile", expr(tile_expr)).repartitionById(
        min(num_tiles, tasks), "_tile"
    )


def _score_pairs(
    probes: DataFrame,
    targets: DataFrame,
    threshold: float,
    lossy: bool,
    select_pairs: Callable[[Tile], Iterator[np.ndarray]],
) -> DataFrame:
    """Return the pairs that `select_pairs` yields for each tile, with the columns of both sides and `score`."""
    sides = {"probe": probes, "target": targets}
    probe_df, target_df = (
        df.withColumnRenamed(side, "_name").withColumn("_side", lit(side))
        for side, df in sides.items()
    )
    names = materialize(
        probe_df.unionByName(target_df, allowMissingColumns=True).filter(
            "_name IS NOT NULL"
        )
    )
    schema = (
        StructType([*probes.schema, *targets.schema])
        .add("score", "double")
        .toNullable()
    )
    stat_exprs = (
        "count(*)",
        f"sum(octet_length(_name) + {_ROW_BYTES})",
        f"max({_group('length(_name)')})",
    )
    side_stats = sorted(
        names.groupBy("_side").agg(*map(expr, stat_exprs)).collect(),
        key=lambda row: (row[1], row[0]),
    )
    if len(side_stats) < len(sides):
        return names.limit(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )

    (query_side, _, query_bytes, _), (index_side, index_count, _, last_group) = (
        side_stats
    )
    names = names.withColumn("_held", col("_side") == index_side).drop("_side")
    index_df = names.filter("_held").withColumn("_group", expr(_group("length(_name)")))
    query_df = _with_length_group_range(
        names.filter("NOT _held"), threshold, last_group
    )
    grouped_df = index_df.union(
        query_df.selectExpr(
            "* EXCEPT (_first, _last)", "explode(sequence(_first, _last))"
        )
    )
    query_broadcast = (
        names.sparkSession.sparkContext.broadcast(query_df.toArrow())
        if query_bytes <= BROADCAST_BYTES
        else None
    )
    side_columns = {side: df.columns for side, df in sides.items()}
    result_columns = schema.names

    def to_side_batch(table: pa.Table, side: str) -> pa.RecordBatch:
        sorted_table = table.take(pc.sort_indices(pc.utf8_length(table["_name"])))
        return (
            sorted_table.rename_columns({"_name": side})
            .select(side_columns[side])
            .combine_chunks()
            .to_batches()[0]
        )

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        index_table = table.filter(table["_held"])
        query_table = table.filter(pc.invert(table["_held"]))
        group = table["_group"][0]
        if query_broadcast:
            range_masks = pc.less_equal(
                query_broadcast.value["_first"], group
            ), pc.less_equal(group, query_broadcast.value["_last"])
            query_table = query_broadcast.value.filter(pc.and_(*range_masks))
        if len(index_table) and len(query_table):
            tile = Tile(
                {
                    index_side: to_side_batch(index_table, index_side),
                    query_side: to_side_batch(query_table, query_side),
                },
                threshold,
                lossy,
            )
            for pairs in filter(len, select_pairs(tile)):
                arrays = [
                    column
                    for side in side_columns
                    for column in tile.sides[side].take(pairs[side]).columns
                ]
                yield pa.record_batch(
                    [*arrays, pa.array(pairs["score"])], names=result_columns
                )

    tasks = max(parallelism(names.sparkSession), index_count // _NAMES_PER_TASK)
    tiled_df = _partition_into_tiles(
        index_df if query_broadcast else grouped_df,
        _plan_tile_grids(grouped_df, last_group, query_broadcast is not None),
        tasks,
    )
    return tiled_df.groupBy("_tile").applyInArrow(score_tile, schema)


def meetings(
    probes: DataFrame,
    targets: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    lossy: bool = False,
) -> DataFrame:
    """Return the candidate pairs, one row per shared signature. The row count measures the cost of the join."""
    return _score_pairs(probes, targets, threshold, lossy, Tile.meetings).drop("score")


def find_similar_pairs(
    probes: DataFrame,
    targets: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    condition: Column | None = None,
    lossy: bool = False,
) -> DataFrame:
    """Return all pairs of names that score above the threshold, with the columns of both sides and `score`.

    `probes` must have distinct `probe` values and `targets` distinct `target` values. `condition` filters the
    pairs and may reference other columns of either side. In a `lossy` join, a tile's cost is linear in its number
    of names, but only pairs that share an LSH bucket are found (see `sketches`).
    """
    pairs = _score_pairs(probes, targets, threshold, lossy, all_similar)
    return pairs if condition is None else pairs.filter(condition)


def closest_pairs(
    probes: DataFrame,
    targets: DataFrame,
    count: int,
    order: str,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    lossy: bool = False,
) -> DataFrame:
    """Return a subset of `find_similar_pairs` that includes each probe's top `count` by score, then target `order`.

    A target with a null `order` does not count toward the limit, but is always returned if it outranks the last
    of the top `count`.
    """
    return _score_pairs(
        probes, targets, threshold, lossy, partial(closest, count=count, order=order)
    )


def find_spanning_pairs(
    probes: DataFrame, targets: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return a subset of `find_similar_pairs` with `a` < `b` that connects the same families as all such pairs.

    `probes` must also have the columns `a` and `probe_family`, and `targets` the columns `b` and `target_family`.
    """
    return _score_pairs(probes, targets, threshold, False, linking)
