"""Skew-tolerant equi-joins. None of them broadcasts a side of unknown size."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from tallybrook.operators.keyed import Keys, as_list

# A many-to-many join salts at most MAX_SALTED_KEYS of its hottest keys, into buckets of about ROWS_PER_SALT_BUCKET rows.
MAX_SALTED_KEYS = 100_000
ROWS_PER_SALT_BUCKET = 200


def lookup(rows: DataFrame, table: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` with one or a few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits the skewed
    partitions of `rows`, but only if both sides come directly from a shuffle and no downstream operator relies on
    the join's output partitioning. Adding the key's hash to the join keys guarantees both.
    """
    keys = as_list(on)
    if mismatched_keys := [
        key
        for key in keys
        if rows.schema[key].simpleString() != table.schema[key].simpleString()
    ]:
        raise TypeError(
            f"Equal values of different types hash differently: {', '.join(mismatched_keys)}"
        )
    left, right = (
        side.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _hash")
        for side in (rows, table)
    )
    return left.join(right, [*keys, "_hash"], how).drop("_hash")


def semi_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in `other`. Keys may be skewed on both sides."""
    return lookup(rows, other.select(*as_list(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not exist in `other`. Keys may be skewed on both sides."""
    return lookup(rows, other.select(*as_list(on)).distinct(), on, "left_anti")


def anti_join_unique(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Like `anti_join`, but saves one shuffle. Use it when the key is unique in `rows`."""
    return rows.join(other.select(*as_list(on)).distinct(), as_list(on), "left_anti")


def with_exists_flag(
    rows: DataFrame, other: DataFrame, on: Keys, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row's key exists in `other`."""
    existing_keys = (
        other.select(*as_list(on)).distinct().withColumn(flag_column, lit(True))
    )
    return lookup(rows, existing_keys, on).withColumn(
        flag_column, isnotnull(flag_column)
    )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    bucket_counts: DataFrame,
    salt_column: str = "slice",
) -> list[DataFrame]:
    """Add `salt_column` to both sides: each `left` row goes to one bucket of its key, each `right` row to all of them.

    `bucket_counts` holds the join keys and, in `slices`, the number of buckets for each. Only a bounded set of the
    hottest keys is broadcast; all others get one bucket, so joining on key and salt matches the unsalted join.
    """
    keys = bucket_counts.drop("slices").columns
    hot_keys = (
        bucket_counts.filter("slices > 1")
        .orderBy(desc("slices"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_buckets = expr("coalesce(int(ceil(slices)), 1)")
    salts = (
        pmod(F.hash(*left.columns), num_buckets),
        explode(sequence(lit(0), num_buckets - 1)),
    )
    return [
        side.join(broadcast(hot_keys), keys, "left")
        .withColumn(salt_column, salt)
        .drop("slices")
        for side, salt in zip((left, right), salts)
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a many-to-many inner join with salting. `left` is read twice.

    The cost of a key is the product of its row counts on both sides, which byte-based skew handling cannot
    detect, so the hot keys of `left` are salted.
    """
    keys = as_list(on)
    left, right = salt_hot_keys(
        left,
        right,
        left.groupBy(*keys).agg((count("*") / rows_per_slice).alias("slices")),
    )
    return left.join(right, [*keys, "slice"]).drop("slice")


def upsert_rows(rows: DataFrame, updates: DataFrame, on: Keys) -> DataFrame:
    """Upsert `updates` into `rows`. `updates` must have the same columns and one row per key."""
    return apply_changes(rows, updates.withColumn("removed", lit(False)), on)


def apply_changes(
    rows: DataFrame, changes: DataFrame, on: Keys, partitioned_by: str | None = None
) -> DataFrame:
    """Upsert `changes`, one per key, into `rows`. A change with `removed` set to true deletes its key.

    If both sides are `partitioned_by` one key column, the remaining key columns are compared with range
    predicates, because any additional equality predicate would make Spark reshuffle the rows.
    """
    keys = as_list(on)
    join_condition = " AND ".join(
        (
            f"{key} = _{key}"
            if partitioned_by in (None, key)
            else f"{key} BETWEEN _{key} AND _{key}"
        )
        for key in keys
    )
    unchanged = rows.join(
        changes.selectExpr(*(f"{key} AS _{key}" for key in keys)),
        expr(join_condition),
        "left_anti",
    )
    return unchanged.union(changes.filter("NOT removed").select(*rows.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
