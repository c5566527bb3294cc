"""Streaming state kept outside Spark's state store, as plain Parquet partitioned by day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallybrook.functions.strict_json import JsonSchema
from tallybrook.session import parallelism
from tallybrook.sources.files import HadoopFolder
from tallybrook.sources.schemas import conform_to_schema, to_ddl
from tallybrook.sources.store import Store

ROWS_PER_FILE = 2_000_000
# Every replay batch spans all days, so daily partitions could not be pruned and would only produce small files.
REPLAY_DAYS_PER_PARTITION = 64
_PARTITION_COLUMN = "unix_day"


class DayPartitionedState:
    """Rows persisted by a stream's micro-batches before `batch_id`, partitioned by their `date` column.

    A batch reads only the partitions it needs, so its cost does not grow with the history. Rows are appended before
    the batch commits: a batch retried after a crash ignores its first attempt, but later batches see duplicate rows.
    """

    def __init__(
        self,
        store: Store,
        stream_name: str,
        columns: dict[str, JsonSchema],
        batch_id: int,
        is_replay: bool,
    ):
        self._spark = store.spark
        self._columns = columns
        self._batch_id = batch_id
        span_days = REPLAY_DAYS_PER_PARTITION if is_replay else 1
        self._last_day_of_span = f"unix_date(date) + pmod(-unix_date(date), {span_days}) AS {_PARTITION_COLUMN}"
        self._folder = HadoopFolder(
            store.spark, store.folder.path(f"_streams/{stream_name}-days")
        )
        partition_specs = (name.partition("=") for name in self._folder.names())
        self.unix_days = {
            int(value)
            for column, _, value in partition_specs
            if column == _PARTITION_COLUMN
        }

    def read(self, dates_df: DataFrame) -> DataFrame:
        """Read the partitions covering each `date` in `dates_df`. The collect is bounded by the number of days."""
        partitions = (
            dates_df.selectExpr(self._last_day_of_span).distinct().collect()
            if self.unix_days
            else []
        )
        paths = [
            self._folder.path(f"{_PARTITION_COLUMN}={day}")
            for (day,) in partitions
            if day in self.unix_days
        ]
        if not paths:
            return conform_to_schema(
                self._spark.range(0).select().limit(0), self._columns
            )
        state_df = self._spark.read.schema(
            to_ddl(self._columns | {"batch_id": "bigint"})
        ).parquet(*paths)
        return state_df.filter(col("batch_id") < self._batch_id).drop("batch_id")

    def append(self, df: DataFrame) -> None:
        """Append `df`, evaluating it twice. Batches are skewed toward one day, so large ones are salted across files."""
        if num_files := math.ceil(df.count() / ROWS_PER_FILE):
            metadata_exprs = (f"{self._batch_id}L AS batch_id", self._last_day_of_span)
            state_df = conform_to_schema(df, self._columns).selectExpr(
                "*", *metadata_exprs
            )
            row_hash = F.hash(*self._columns)
            salted_df = state_df.repartition(
                parallelism(self._spark),
                _PARTITION_COLUMN,
                pmod(row_hash, lit(num_files)),
            )
            salted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                self._folder.uri, mode="append"
            )
