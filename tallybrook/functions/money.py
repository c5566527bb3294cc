"""Expressions for amounts and their aggregation periods. Currency is ignored throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, trunc


def total(amount: Column | str) -> Column:
    """Sum amounts exactly, casting to a fixed decimal type so that re-aggregation does not widen the precision."""
    return F.sum(amount).cast("decimal(28,2)")


def explode_nearby_amounts(amount_col: str) -> Column:
    """Explode an amount into itself and the values one cent either side, turning a tolerance join into an equi-join."""
    candidates = (
        f"try_cast({amount_col} + {offset} AS decimal(18,2))"
        for offset in ("-0.01", "0", "0.01")
    )
    return expr(f"explode(array({', '.join(candidates)}))")


def explode_periods(date_col: str, grains: tuple[str, ...], start_col: str) -> Column:
    """Explode a date into (grain, `start_col`) rows with the start date of its day, Monday-based week or month."""
    starts = {
        grain: col(date_col) if grain == "day" else trunc(date_col, grain)
        for grain in grains
    }
    return inline(
        array(
            *(
                struct(lit(g).alias("grain"), day.alias(start_col))
                for g, day in starts.items()
            )
        )
    )
