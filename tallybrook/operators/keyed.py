"""Per-key row selection and numbering. Each operator reduces a key's rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from tallybrook.session import parallelism

Keys = str | Sequence[str]

# Surrogate ids are generated in this many interleaved sequences per task, so no single task numbers all rows.
ID_BUCKETS_PER_TASK = 32


def as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _select_one_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Keys,
    order: Column | str,
    extra_aggs: tuple,
) -> DataFrame:
    keys = as_list(keys)
    value_struct = struct(*[name for name in df.columns if name not in keys])
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, order).alias("_row"), *extra_aggs
    )
    return aggregated_df.select("*", "_row.*").drop("_row")


def first_per_key(
    df: DataFrame, keys: Keys, order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest `order` per key, plus any `extra_aggs` computed over all of the key's rows."""
    return _select_one_per_key(min_by, df, keys, order, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Keys, order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order` per key, plus any `extra_aggs` computed over all of the key's rows."""
    return _select_one_per_key(max_by, df, keys, order, extra_aggs)


def top_n_per_key(
    df: DataFrame, keys: Keys, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key, with a 1-based `rank` column.

    Spark also applies the rank limit on the map side (WindowGroupLimit), so a hot key shuffles at most
    `count` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*as_list(keys)).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def top_n_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first `count` rows with a 1-based `position`. Only these rows reach the unpartitioned window."""
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(count).select(position, "*")


def newest_first() -> Column:
    """Return a sort key that orders transactions by date descending (nulls last), then transaction_id ascending."""
    return expr("struct(coalesce(-unix_date(date), 2147483647) AS age, transaction_id)")


def get_max_id(existing_ids: DataFrame) -> Column:
    """Return the maximum of a single-column DataFrame of ids as a scalar subquery, or 0 if it is empty."""
    return existing_ids.agg(greatest(F.max(existing_ids.columns[0]), lit(0))).scalar()


def with_surrogate_ids(
    df: DataFrame, keys: Keys, id_col: str, existing_ids: DataFrame
) -> DataFrame:
    """Assign unique ids, above all values in the single-column `existing_ids`, to rows with distinct `keys`.

    The ids depend on the keys rather than on row order, so they are deterministic across task retries.
    """
    keys = as_list(keys)
    num_buckets = ID_BUCKETS_PER_TASK * parallelism(df.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_number = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint")
    )
    numbered_df = df.withColumn("_lane", bucket).withColumn(
        id_col, row_number * num_buckets - col("_lane")
    )
    return numbered_df.withColumn(id_col, col(id_col) + get_max_id(existing_ids)).drop(
        "_lane"
    )
