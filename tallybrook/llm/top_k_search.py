"""Exact top-k inner product search for a large set of queries.

Vectors are range-partitioned by id into shards, which are pruned the same way as their blocks (see `block_max`):

1. A table of per-shard term maxima and minima identifies the shard with the highest score bound for each query.
2. Each query searches that shard. Its kth score there is a lower bound (`floor`) on the final kth score.
3. The query then searches only the shards whose upper bound reaches the floor, skipping blocks that fall below it.

Queries are compared with vectors and bounds in tiles of bounded size, so both inputs can scale, and a hot shard is
replicated per query group. Effective pruning requires similar vectors within id ranges; results are exact regardless.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    spark_partition_id,
    transform,
    when,
)

from tallybrook.llm.arrays import (
    to_contiguous_array,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
)
from tallybrook.llm.block_max import NO_SCORE, OVERFLOW, BlockIndex, score_bounds
from tallybrook.operators.joins import lookup
from tallybrook.operators.keyed import last_per_key, top_n_per_key
from tallybrook.session import materialize, parallelism, stage

# Maximum number of shards whose bounds are evaluated against a query group at a time.
BOUNDS_PER_TILE = 1024


def quantize(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _max_vector_length(*columns: pa.ChunkedArray) -> int:
    return max(pc.max(pc.list_value_length(column)).as_py() or 0 for column in columns)


def _to_padded_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a zero-padded matrix."""
    lists = to_contiguous_array(column)
    matrix = np.zeros((len(column), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix


def _deduplicate_vectors(table: pa.Table, width: int) -> tuple[pa.Table, np.ndarray]:
    """Keep the lexicographically smallest vector per id. Return the rows sorted by id, and their vector matrix."""
    ids = table["vec_id"].to_numpy()
    matrix = _to_padded_matrix(table["vector"], width)
    order = np.lexsort((*matrix.T[::-1], ids))
    unique_indices = order[is_run_start(ids[order])]
    return table.take(unique_indices), matrix[unique_indices]


def _extremes(shard: pa.Table) -> pa.Table:
    width = _max_vector_length(shard["vector"])
    vectors = _to_padded_matrix(shard["vector"], width)
    maxima, minima = (
        to_list_array(values, [0, width])
        for values in (vectors.max(axis=0), vectors.min(axis=0))
    )
    return pa.table({"shard": shard["shard"][:1], "maxima": maxima, "minima": minima})


def _bounded(queries: pa.Table, shards: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the deduplicated queries and their score upper bounds, indexed by (query, shard)."""
    width = _max_vector_length(queries["vector"], shards["maxima"])
    queries, weights = _deduplicate_vectors(queries, width)
    return queries, score_bounds(
        weights,
        _to_padded_matrix(shards["maxima"], width),
        _to_padded_matrix(shards["minima"], width),
    )


def _select_best_shards(queries: pa.Table, shards: pa.Table) -> pa.Table:
    shards = shards.sort_by("shard")
    queries, bounds = _bounded(queries, shards)
    rows, columns = np.nonzero(
        bounds == bounds.max(axis=1, initial=NO_SCORE, keepdims=True)
    )
    rows, columns = rows[is_first := is_run_start(rows)], columns[is_first]
    best = queries.take(rows).append_column("shard", shards["shard"].take(columns))
    return best.append_column("bound", pa.array(bounds[rows, columns]))


def _with_candidate_shards(queries: pa.Table, shards: pa.Table) -> pa.Table:
    queries, bounds = _bounded(queries, shards)
    shard_ids = shards["shard"].to_numpy()
    is_candidate = (bounds >= queries["floor"].to_numpy()[:, None]) & (
        shard_ids != queries["shard"].to_numpy()[:, None]
    )
    return queries.append_column(
        "open",
        to_list_array(
            shard_ids[is_candidate.nonzero()[1]],
            lengths_to_offsets(is_candidate.sum(axis=1)),
        ),
    )


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, block_size: int
) -> pa.Table:
    width = _max_vector_length(queries["vector"], vectors["vector"])
    (queries, weights), (vectors, forward_index) = _deduplicate_vectors(
        queries, width
    ), _deduplicate_vectors(vectors, width)
    index = BlockIndex(vectors["vec_id"].to_numpy(), forward_index, block_size)
    query_ids = queries["vec_id"].to_numpy()
    ids, scores = index.search(query_ids, weights, k, queries["floor"].to_numpy())
    has_score = scores != NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[has_score.nonzero()[0]],
            "vec_id": ids[has_score],
            "score": scores[has_score],
        }
    )


def _apply_cogrouped(
    queries: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    function: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by `keys` and apply `function` to each group, with the key columns dropped."""
    num_partitions = parallelism(queries.sparkSession)
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (queries, other_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: function(
            left_table.drop_columns(keys), right_table.drop_columns(keys)
        ),
        schema,
    )


class _VectorShards:
    """Vectors range-partitioned by id, with a table of per-shard maxima and minima."""

    def __init__(
        self, vectors: DataFrame, vectors_per_shard: int, queries_per_group: int
    ):
        num_shards = max(
            math.ceil(vectors.count() / vectors_per_shard),
            math.isqrt(parallelism(vectors.sparkSession)),
        )
        partitioned = _filter_valid_vectors(vectors).repartitionByRange(
            num_shards, "vec_id"
        )
        self._vectors = stage(partitioned.withColumn("shard", spark_partition_id()))
        schema = "shard int, maxima array<bigint>, minima array<bigint>"
        self._extremes = stage(
            self._vectors.groupBy("shard").applyInArrow(_extremes, schema)
        )
        self._parts = math.ceil(num_shards / BOUNDS_PER_TILE)
        self._queries_per_group = queries_per_group

    def choose(
        self, queries: DataFrame, count: int, function: Callable, added: str
    ) -> DataFrame:
        """Apply `function` to about `count` queries and every shard's min/max statistics, appending the `added` columns."""
        num_groups = max(1, math.ceil(count / self._queries_per_group))
        num_parts = self._parts
        tiled_queries = queries.selectExpr(
            "*",
            f"explode(sequence(0, {num_parts - 1})) AS part",
            f"pmod(xxhash64(vec_id), {num_groups}) AS group",
        )
        tiled_stats = self._extremes.selectExpr(
            "*",
            f"shard % {num_parts} AS part",
            f"explode(sequence(0L, {num_groups - 1})) AS group",
        )
        schema = ", ".join([*map(" ".join, queries.dtypes), added])
        return _apply_cogrouped(
            tiled_queries, tiled_stats, ["part", "group"], function, schema
        )

    def search(self, routed_queries: DataFrame, k: int, block_size: int) -> DataFrame:
        """Return each query's top `k` in its `shard` scoring at least its `floor`. Unqueried shards are not shuffled."""
        group_counts = stage(
            routed_queries.groupBy("shard").agg(
                ceil(F.count("*") / self._queries_per_group).alias("groups")
            )
        )
        salted_queries = lookup(
            routed_queries, group_counts, "shard", "inner"
        ).selectExpr(
            "vec_id",
            "vector",
            "floor",
            "shard",
            "pmod(xxhash64(vec_id), groups) AS group",
        )
        replicated_vectors = lookup(
            self._vectors, group_counts, "shard", "inner"
        ).selectExpr(
            "vec_id", "vector", "shard", "explode(sequence(0L, groups - 1)) AS group"
        )
        search = partial(_search_tile, k=k, block_size=block_size)
        return _apply_cogrouped(
            salted_queries,
            replicated_vectors,
            ["shard", "group"],
            search,
            "query_id bigint, vec_id bigint, score bigint",
        )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    block_size: int = 64,
    vectors_per_shard: int = 16_384,
    queries_per_group: int = 4096,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. A query never matches its own id,
    and ties go to the smaller id. Shorter vectors are zero-padded, and duplicate ids keep the lexicographically
    smallest vector. Rows with a null id, vector or component are dropped. Raises an error if a score in the
    result overflows 64 bits. Empty input gives an empty result.
    """
    shards = _VectorShards(vectors, vectors_per_shard, queries_per_group)
    num_queries = queries.count()
    best_per_tile = shards.choose(
        _filter_valid_vectors(queries),
        num_queries,
        _select_best_shards,
        "shard int, bound bigint",
    )
    initial_routes = materialize(
        last_per_key(best_per_tile, "vec_id", expr("(bound, -shard)")).drop("bound")
    )
    initial_hits = materialize(
        shards.search(initial_routes.withColumn("floor", lit(NO_SCORE)), k, block_size)
    )

    kth_scores = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    queries_with_floor = initial_routes.join(kth_scores, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )
    remaining_routes = materialize(
        shards.choose(
            queries_with_floor, num_queries, _with_candidate_shards, "open array<int>"
        )
    )
    remaining_hits = shards.search(
        remaining_routes.withColumn("shard", explode("open")).drop("open"),
        k,
        block_size,
    )

    checked_score = f"if(abs(score) < {OVERFLOW}, score, raise_error('A score of query ' || query_id || ' exceeds 64 bits'))"
    ranked = top_n_per_key(
        initial_hits.union(remaining_hits), "query_id", [desc("score"), "vec_id"], k
    )
    return ranked.selectExpr("query_id", "rank", "vec_id", f"{checked_score} AS score")
