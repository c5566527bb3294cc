"""Helpers for building small test tables and comparing results. All rows built with them are synthetic."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallybrook.sources.files import HadoopFolder
from tallybrook.sources.schemas import TABLES
from tallybrook.sources.store import Store

FETCHED_AT = datetime(2026, 10, 20, 7)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def _to_arrow_type(type_spec) -> pa.DataType:
    if isinstance(type_spec, dict):
        return pa.struct(
            {name: _to_arrow_type(field_spec) for name, field_spec in type_spec.items()}
        )
    return (
        pa.list_(_to_arrow_type(type_spec[0]))
        if isinstance(type_spec, list)
        else _ARROW_TYPES[type_spec]
    )


def make_arrow_table(name: str, rows: list[dict], first_id: int = 1) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Dates and amounts may be given as strings. A numeric first column defaults to sequential IDs from `first_id`.
    """
    columns = TABLES[name].columns
    parsers = {
        "date": date.fromisoformat,
        "decimal(18,2)": Decimal,
        "timestamp_ntz": datetime.fromisoformat,
    }

    def parse_value(column: str, value):
        return (
            parsers.get(columns[column], str)(value)
            if isinstance(value, str)
            else value
        )

    id_column = next(iter(columns))
    typed_rows = [
        {id_column: n} | {column: parse_value(column, v) for column, v in row.items()}
        for n, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(typed_rows, pa.schema(_to_arrow_type(columns)))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet, plus an empty table for each required table that is still missing."""
    folder.mkdir(parents=True, exist_ok=True)
    missing_tables = {
        name: []
        for name, table in TABLES.items()
        if table.required and not (folder / f"{name}.parquet").exists()
    }
    for name, rows in (missing_tables | tables).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def transaction(transaction_id: str, name: str | None = None, **more) -> dict:
    defaults = {
        "account_id": "a1",
        "amount": "10.00",
        "date": "2026-09-01",
        "pending": 0,
    }
    return {"transaction_id": transaction_id, "name": name} | defaults | more


def account(account_id: str = "a1", item_id: str = "i1", **more) -> dict:
    return {"account_id": account_id, "item_id": item_id} | more


def merchant(merchant_id: int, name: str, **more) -> dict:
    return {"id": merchant_id, "name": name, "normalized_name": name.lower()} | more


def link(transaction_id: str, merchant_id: int, **more) -> dict:
    defaults = {
        "raw_name": "",
        "match_method": "exact",
        "confidence": 1.0,
        "is_primary": 1,
    }
    return (
        {"transaction_id": transaction_id, "merchant_id": merchant_id} | defaults | more
    )


def rule(
    rule_set: str, term: str, maps_to: str | None = None, detail: str | None = None
) -> dict:
    return {"rule_set": rule_set, "term": term, "maps_to": maps_to, "detail": detail}


def record(transaction_id: str | None, **more) -> dict:
    """Build a raw transaction record in the bank's payload format."""
    return {
        "transaction_id": transaction_id,
        "account_id": "a1",
        "amount": 10,
        "date": "2026-10-01",
    } | more


def page(page_id: int, body: dict | str | None, endpoint: str = "sync", **more) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "page_id": page_id,
        "item_id": "i1",
        "endpoint": endpoint,
        "fetched_at": FETCHED_AT,
        "body": body_text,
    } | more


def history(page_id: int, *records: dict) -> dict:
    return page(page_id, {"transactions": records}, "history")


def line(file_name: str, entry: dict | str) -> dict:
    return {
        "file_name": file_name,
        "written_at": FETCHED_AT,
        "line": entry if isinstance(entry, str) else json.dumps(entry),
    }


def make_search_answer(query: str, *titles: str | None) -> dict:
    return {
        "query_text": query,
        "fetched_at": FETCHED_AT,
        "hits": [{"title": title} for title in titles],
    }


def make_place_answer(query: str, *places: dict | None) -> dict:
    return {"query_text": query, "fetched_at": FETCHED_AT, "places": list(places)}


def make_mail_batch(batch_id: int, **bodies: str) -> dict:
    messages = "".join(
        f"\n\nMessage ID: {message_id}\n--- BODY ---\n{body}\n---\n\n"
        for message_id, body in bodies.items()
    )
    payload = f"<mail>{json.dumps({'result': 'Fetched:' + messages})}</mail>"
    return {
        "batch_id": batch_id,
        "item_id": "i1",
        "fetched_at": FETCHED_AT,
        "payload": payload,
    }


def make_df(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list: scalars for a single column, otherwise tuples."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def stored(spark: SparkSession, location: str, table: str, *columns: str) -> list:
    return values(Store(spark, location).read(table), *columns)


def read_report_metrics(spark: SparkSession, location: str, job: str) -> dict:
    """Return a job's report as a dict, keyed by metric for totals and by label for all other rows."""
    rows = Store(spark, location).report(job).collect()
    return {row.metric if row.label == "all" else row.label: row.value for row in rows}


@contextmanager
def stopped_before_commit(job: str):
    """Simulate a crash in the block after `job` has written its files but before it commits."""
    original_create_text = HadoopFolder.create_text

    def crash_on_commit(folder: HadoopFolder, name: str, text: str) -> None:
        if json.loads(text).get("job") == job:
            raise RuntimeError("simulated crash")
        original_create_text(folder, name, text)

    with patch.object(HadoopFolder, "create_text", crash_on_commit), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: dict) -> tuple[str, str]:
    return repr(
        [value for value in row.values() if not isinstance(value, float)]
    ), repr(row)


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs


def difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first difference between two tables, ignoring row order. Return None if they match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        if not all(map(_values_equal, actual_row.values(), expected_row.values())):
            return f"row {actual_row}, expected {expected_row}"
    return (
        None
        if len(actual) == len(expected)
        else f"{len(actual)} rows, expected {len(expected)}"
    )
