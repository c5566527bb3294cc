"""Skew-safe lag, lead and row_number for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)


def with_lag(
    df: DataFrame,
    value: Column,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
) -> DataFrame:
    """Add column `name` with the last non-null `value` among the group's preceding rows, for lags and as-of joins.

    `stretch` splits each group into range buckets that fit in a task and must be non-decreasing along
    `order`. One window runs within each bucket; a second window, over one row per bucket, carries values
    forward from earlier buckets. `keys`, `order` and `stretch` must not be null.
    """

    def last_preceding_value(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("_value", ignorenulls=True).over(window)

    bucket_keys = [*keys, "_stretch"]
    bucketed_df = df.withColumns({"_stretch": stretch, "_value": value})
    non_null_sort_key = when(isnotnull("_value"), struct(*order))
    carryover_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(max_by("_value", non_null_sort_key).alias("_value"))
        .select(
            *bucket_keys, last_preceding_value(keys, ["_stretch"]).alias("_carried")
        )
    )
    return (
        bucketed_df.withColumn(name, last_preceding_value(bucket_keys, order))
        .join(carryover_df, bucket_keys)
        .withColumn(name, coalesce(name, "_carried"))
        .drop("_stretch", "_value", "_carried")
    )


def with_row_number_and_lead(
    df: DataFrame,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
) -> DataFrame:
    """Add `number`, the 1-based row number within the group, and `next`, the `value` of the following row.

    Equivalent to row_number and lead, with groups split into range buckets as in `with_lag`.
    """
    bucket_keys = [*keys, "_stretch"]
    bucketed_df = df.withColumns(
        {"_stretch": stretch, "_value": struct(value.alias("next"))}
    )
    group_window = Window.partitionBy(*keys).orderBy("_stretch")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    row_offset = F.sum("_rows").over(group_window) - col("_rows")
    next_bucket_value = lead("_value").over(group_window)
    bucket_summary_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(
            count("*").alias("_rows"), min_by("_value", struct(*order)).alias("_value")
        )
        .select(
            *bucket_keys, row_offset.alias("_before"), next_bucket_value.alias("_after")
        )
    )
    return (
        bucketed_df.withColumns(
            {
                "number": row_number().over(bucket_window),
                "_value": lead("_value").over(bucket_window),
            }
        )
        .join(bucket_summary_df, bucket_keys)
        .withColumns(
            {
                "number": col("_before") + col("number"),
                "next": coalesce("_value", "_after")["next"],
            }
        )
        .select(*df.columns, "number", "next")
    )
