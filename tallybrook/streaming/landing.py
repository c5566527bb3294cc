"""Streaming file sources for landing directories, and an exactly-once sink for the store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from tallybrook.sources.files import READER_OPTIONS, HadoopFolder, infer_format
from tallybrook.sources.schemas import TABLES, to_ddl
from tallybrook.sources.store import Store

# Maximum input bytes per micro-batch. Stateful streams run without adaptive query execution,
# so this limit also bounds the task size for a hot key.
BATCH_BYTES_SETTING = "spark.tallybrook.batchBytes"
DEFAULT_BATCH_BYTES = 1 << 30

REPLAY_PARTS = 3


def _prepare_replay_files(store: Store, table: str) -> HadoopFolder:
    """Return the directory of a copy of the stored table, with rows distributed round-robin across files.

    A copy is committed only once a manifest points to it, and a resumed stream reuses the same copy.
    """
    manifest_path = f"_replay/{table}.json"
    if not store.folder.exists(manifest_path):
        replay_path = f"_replay/{table}-{uuid.uuid4().hex}"
        replay_df = store.read(table).withColumn(
            "part", monotonically_increasing_id() % REPLAY_PARTS
        )
        replay_df.write.partitionBy("part").parquet(store.folder.path(replay_path))
        store.folder.create_text(
            manifest_path, json.dumps({"job": "replay", "folder": replay_path})
        )
    return HadoopFolder(
        store.spark,
        store.folder.path(json.loads(store.folder.read_text(manifest_path))["folder"]),
    )


def landed(store: Store, table: str, landing: str | None) -> DataFrame:
    """Stream the table's files as they arrive under `landing`, as Parquet unless that path ends in .json or .csv.

    If `landing` is None, replay the stored table in several unordered micro-batches, which allows testing
    a stream on historical data.
    """
    max_batch_bytes = int(
        store.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    )
    if landing is None:
        replay_dir = _prepare_replay_files(store, table)
        landing = replay_dir.uri
        max_batch_bytes = min(
            max_batch_bytes, int(replay_dir.size() / (REPLAY_PARTS - 0.5)) + 1
        )
    # By default, Spark ignores files more than a week older than the newest file.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFileAge": "36500d",
    }
    file_format = infer_format(landing)
    return store.spark.readStream.load(
        landing,
        file_format,
        to_ddl(TABLES[table].columns),
        **options,
        **READER_OPTIONS[file_format],
    )


def with_day_watermark(df: DataFrame, date_col: str, lag_days: int) -> DataFrame:
    """Add `event_time` as midnight UTC of `date_col`, with a watermark delay of `lag_days` days."""
    timestamped_df = df.withColumn(
        "event_time", expr(f"timestamp_seconds(unix_date({date_col}) * 86400L)")
    )
    return timestamped_df.withWatermark("event_time", f"{lag_days} days")


def write_stream_to_store(
    store: Store,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Store, DataFrame, int], None],
    *,
    mode: str = "append",
    every: str | None = None,
) -> Store:
    """Call `process_batch` on each micro-batch; it may commit once, as `job_name`, with the batch id as its mark.

    Spark retries the last batch after a crash; this high-water mark shows whether it was already committed. The
    stream stops once all available files are read, unless `every` sets a trigger interval such as '1 minute'.
    Returns the store, reopened after the stream stops.
    """
    checkpoint_path = f"_streams/{job_name}"
    if store.mark(job_name) >= 0 and not store.folder.exists(checkpoint_path):
        raise FileNotFoundError(
            f"{store.folder.path(checkpoint_path)} is gone; new batches would be taken for old ones"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        batch_store = store.reopened(batch_df.sparkSession)
        if batch_id > batch_store.mark(job_name):
            process_batch(batch_store, batch_df, batch_id)
        else:
            # An already committed batch must still be evaluated, or Spark would not checkpoint its state.
            batch_df.write.format("noop").mode("overwrite").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", store.folder.path(checkpoint_path)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.reopened()
