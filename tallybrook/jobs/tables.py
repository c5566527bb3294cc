"""Table maintenance jobs: publishing, schema migration and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tallybrook.operators.joins import union_all
from tallybrook.plans.ledger import enriched_ledger
from tallybrook.sources.drift import SchemaError, detect_schema_drift, require_columns
from tallybrook.sources.schemas import TABLES, to_ddl
from tallybrook.sources.store import Store

# Source columns required to build the enriched ledger.
_PUBLISH_REQUIRED_COLUMNS = {
    "ledger": ["transaction_id", "account_id", "amount", "date", "name"],
    "transaction_merchants": [
        "transaction_id",
        "merchant_id",
        "match_method",
        "confidence",
        "is_primary",
    ],
    "merchants": ["id", "name", "category", "city", "state"],
    "accounts": ["account_id", "item_id", "institution_name"],
}


def publish_enriched_ledger(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write `enriched_ledger` for downstream use: one row per transaction, with its best merchant match and bank."""
    store = Store.for_job(spark, source, output)
    for table, columns in _PUBLISH_REQUIRED_COLUMNS.items():
        require_columns(store, table, columns)
    enriched = enriched_ledger(*store.read_all(*_PUBLISH_REQUIRED_COLUMNS))
    store.publish("publish_enriched_ledger", replace={"enriched_ledger": enriched})
    return store.read("enriched_ledger")


def migrate_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "merchants",
    file_sets: Sequence[str] = (),
) -> DataFrame:
    """Rewrite a table, or the given sets of its Parquet files, with the current schema.

    Missing columns are added as nulls and reported. Raises SchemaError if files are missing or if a column
    would have to be dropped or change type. Returns the migrated table.
    """
    store = Store.for_job(spark, source, output)
    drifts = [
        detect_schema_drift(spark, table, path)
        for path in file_sets or store.file_sets(table)
    ]
    if not drifts:
        raise SchemaError(f"The table {table} is missing at {source}")
    for drift in drifts:
        if drift.retyped or drift.undeclared:
            raise SchemaError(
                f"Migrating {drift.path} would retype {drift.retyped} and drop {drift.undeclared}"
            )
    reader = spark.read.schema(to_ddl(TABLES[table].columns))
    df = reader.parquet(*file_sets) if file_sets else store.read(table, with_stale=True)
    missing_columns = lit(
        [f"{drift.path}: {column}" for drift in drifts for column in drift.missing]
    ).cast("array<string>")
    report = spark.range(0, 1, 1, 1).select(
        lit("missing_column").alias("metric"),
        explode(missing_columns).alias("label"),
        lit(1).alias("value"),
    )
    store.publish("migrate_table", replace={table: df}, report=[report])
    return store.read(table)


def compact_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tables: Sequence[str] = ("ledger", "merchants", "transaction_merchants"),
    buckets: int | None = None,
) -> DataFrame:
    """Compact each keyed table into a single sorted set of plain Parquet files that any tool can read.

    If `buckets` is set, the ledger and links are bucketed by transaction ID so later joins avoid a shuffle;
    0 removes the bucketing. Returns each table's name and row count.
    """
    store = Store.for_job(spark, source, output)
    # Landing tables are never rewritten; compact only the overlay that jobs write on top of them.
    tables = [TABLES[table].overlay or table for table in tables]
    if log_tables := [table for table in tables if not TABLES[table].key]:
        raise ValueError(
            f"Only tables with a key are rewritten; logs merge as they grow: {', '.join(log_tables)}"
        )
    bucket_counts = (
        {}
        if buckets is None
        else dict.fromkeys(["ledger", "transaction_merchants"], buckets)
    )

    def read_for_compaction(table: str) -> DataFrame:
        df = store.read(table, with_stale=True)
        return (
            df
            if bucket_counts.get(table)
            else df.orderBy(*filter(None, [TABLES[table].order, *TABLES[table].key]))
        )

    store.publish(
        "compact_tables",
        replace={table: read_for_compaction(table) for table in tables},
        buckets=bucket_counts,
    )
    row_counts = [
        store.read(table).selectExpr(
            f"'{table}' AS table_name", "count(*) AS row_count"
        )
        for table in tables
    ]
    return union_all(row_counts)
