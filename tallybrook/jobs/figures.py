"""Helpers for building the (metric, label, value) rows that a job publishes as its report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def to_metric_rows(df: DataFrame, metric: str, label: str, value: str) -> DataFrame:
    """Convert each row of a summary DataFrame to a metric row."""
    return df.selectExpr(
        f"'{metric}' AS metric",
        f"string({label}) AS label",
        f"double({value}) AS value",
    )


def counts_by(
    df: DataFrame, metric: str, label: Column | str | None = None
) -> DataFrame:
    """Count rows grouped by `label`, which defaults to the column with the same name as the metric."""
    counts = (
        df.groupBy(metric if label is None else label).count().toDF("label", "value")
    )
    return to_metric_rows(counts, metric, "label", "value")


def totals(df: DataFrame, **aggregates: str) -> DataFrame:
    """Return one metric row, labelled 'all', for each SQL aggregate."""
    stack_args = ", ".join(
        f"'{metric}', 'all', double({metric})" for metric in aggregates
    )
    aggregated_df = df.selectExpr(
        *(f"{sql} AS {metric}" for metric, sql in aggregates.items())
    )
    return aggregated_df.selectExpr(
        f"stack({len(aggregates)}, {stack_args}) AS (metric, label, value)"
    )
