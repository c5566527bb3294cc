"""Tables bucketed by transaction_id, so that the ledger and its links join without a shuffle.

Spark only uses bucketing declared in a catalog, so each bucketed directory is also registered as an
external table, named after a hash of its path.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

BUCKET_KEY = "transaction_id"


def _catalog_name(path: str) -> str:
    return f"tallybrook_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def repartition_by_bucket(df: DataFrame, num_buckets: int | None) -> DataFrame:
    """Repartition `df` to match a bucketed table, so that a union with that table preserves the bucketing."""
    return df.repartition(num_buckets, BUCKET_KEY) if num_buckets else df


def write_bucketed(df: DataFrame, path: str, num_buckets: int, order: str) -> None:
    """Write one Parquet file per bucket, sorted by `order`."""
    writer = (
        repartition_by_bucket(df, num_buckets)
        .write.bucketBy(num_buckets, BUCKET_KEY)
        .sortBy(order)
    )
    writer.saveAsTable(_catalog_name(path), format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, num_buckets: int
) -> DataFrame:
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({schema}) USING parquet"
        f" CLUSTERED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    )
    df = spark.table(_catalog_name(path))
    # Drop the table qualifier: Spark only recognizes union inputs as co-partitioned if their columns are unqualified.
    return df.toDF(*df.columns)
