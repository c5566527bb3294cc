"""Helper for counting the rows a local Spark session reads from files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total input records of its stages, as reported by Spark's task metrics."""
    scala_context = spark.sparkContext._jsc.sc()
    first_stage_id = scala_context.dagScheduler().nextStageId()
    action()
    scala_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, scala_context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        scala_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )
