"""Helpers for quarantining invalid input with a reason instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallybrook.operators.joins import union_all
from tallybrook.sources.schemas import QUARANTINE_SCHEMA, get_table_spec
from tallybrook.sources.store import Store


def build_quarantine_rows(
    df: DataFrame,
    origin: str,
    record_id_column: str,
    content: Column | str,
    part: Column | str | None = None,
) -> DataFrame:
    """Convert rows with a non-null `problem` to the quarantine schema. `part` identifies an element of the record."""
    columns = (
        lit(origin),
        record_id_column,
        lit("") if part is None else part,
        "problem",
        content,
    )
    return df.filter("problem IS NOT NULL").select(*columns).toDF(*QUARANTINE_SCHEMA)


def get_new_quarantine_rows(store: Store, *quarantine_dfs: DataFrame) -> DataFrame:
    """Return the quarantine rows not recorded by a previous run, ready to append to `quarantine`."""
    return store.unseen("quarantine", union_all(quarantine_dfs))


def get_new_quarantine_rows_in_batch(
    store: Store, quarantine_df: DataFrame
) -> DataFrame:
    """Like `get_new_quarantine_rows`, but for a batch of recent records. `quarantine_df` is evaluated twice.

    The scan skips rows below the batch's minimum record_id, so its cost does not grow with the table's history.
    """
    join_keys = list(get_table_spec("quarantine").key)
    recent_df = store.read("quarantine").filter(
        col("record_id") >= quarantine_df.agg(F.min("record_id")).scalar()
    )
    return quarantine_df.join(recent_df.select(*join_keys), join_keys, "left_anti")
