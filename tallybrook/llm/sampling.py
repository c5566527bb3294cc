"""Deterministic, bounded-size sampling from tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# The key threshold targets this multiple of the sample size, and grows by this factor until enough rows pass.
_OVERSAMPLING_FACTOR = 2


def prefilter_by_key_threshold(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a superset, usually small, of the `sample_size` rows with the lowest `key` (a 64-bit hash)."""
    fraction = _OVERSAMPLING_FACTOR * max(sample_size, 1) / max(df.count(), 1)
    while fraction < 1:
        candidates = df.filter(col("key") < int(fraction * 2**64) - 2**63)
        if candidates.count() >= sample_size:
            return candidates
        fraction *= _OVERSAMPLING_FACTOR
    return df


def take_lowest_keys(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest `key`, or all rows if there are fewer.

    Without the prefilter, `orderBy().limit()` would send that many rows from every partition to a single task.
    """
    return prefilter_by_key_threshold(df, sample_size).orderBy("key").limit(sample_size)
