"""Helpers for running Arrow code in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
MAX_MODEL_FILE_BYTES = 64 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow`, setting the session's batch size limit to a few megabytes unless one is configured.

    Processing a batch takes many times its size in memory, so Spark's default limit is too high.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence],
    added_schema: StructType | str,
) -> DataFrame:
    """Replace `input_col` with the columns in `added_schema`, computed by applying `func` to it batch by batch."""
    added_schema = (
        StructType.fromDDL(added_schema)
        if isinstance(added_schema, str)
        else added_schema
    )
    schema = StructType(df.drop(input_col).schema.fields + added_schema.fields)
    names = schema.names

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [*batch.drop_columns(input_col).columns, *func(batch[input_col])],
                names=names,
            )

    return map_batches(df, transform_batches, schema)


def cache_model_per_worker(
    spark: SparkSession, path: str, load_model: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a model file and return a lazy loader for use in tasks. The file only needs to exist on the driver.

    Each Python worker loads the model once and retains it, along with its caches, as long as its tasks keep using it.
    """
    if Path(path).stat().st_size > MAX_MODEL_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor.")
    model_broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_model() -> T:
        cache = model_broadcast.value
        if "model" not in cache:
            cache["model"] = load_model(cache["content"])
        return cache["model"]

    return get_model
