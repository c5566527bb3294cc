"""Schema drift detection between stored files and the declared table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallybrook.sources.files import HadoopFolder, infer_format
from tallybrook.sources.schemas import TABLES, to_ddl
from tallybrook.sources.store import Store


class SchemaError(ValueError):
    """Raised when a table is missing or its files are incompatible with the declared schema."""


@dataclass(frozen=True)
class SchemaDrift:
    """The columns of a file set that are missing, have a different type, or are not in the declared schema."""

    path: str
    missing: list[str]
    retyped: list[str]
    undeclared: list[str]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def detect_schema_drift(spark: SparkSession, table: str, path: str) -> SchemaDrift:
    """Compare the Parquet footers under `path` with the table's schema. Text formats are validated on read."""
    if not HadoopFolder(spark, path).exists():
        raise SchemaError(f"The table {table} is missing at {path}")
    if infer_format(path) != "parquet":
        return SchemaDrift(path, [], [], [])
    expected = _get_column_types(StructType.fromDDL(to_ddl(TABLES[table].columns)))
    actual = _get_column_types(
        spark.read.option("mergeSchema", True).parquet(path).schema
    )
    return SchemaDrift(
        path,
        missing=[name for name in expected if name not in actual],
        retyped=[
            name
            for name in expected
            if name in actual and actual[name] != expected[name]
        ],
        undeclared=[name for name in actual if name not in expected],
    )


def require_columns(store: Store, table: str, columns: list[str]) -> None:
    """Raise SchemaError unless the table exists and all its file sets contain `columns` with the declared types."""
    paths = store.file_sets(table)
    if not paths and store.read(table).isEmpty():
        raise SchemaError(f"The table {table} is missing at {store.folder.uri}")
    for path in paths:
        drift = detect_schema_drift(store.spark, table, path)
        if invalid_cols := [
            name for name in drift.missing + drift.retyped if name in columns
        ]:
            raise SchemaError(
                f"{path} lacks or retypes the columns {', '.join(invalid_cols)}"
            )
