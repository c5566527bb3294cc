"""Run logging and progress tracking for pipelines that span multiple commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from tallybrook.sources.store import Store


class EnrichmentRun:
    """Builds a run's `enrichment_runs` row for each status: running, completed or failed."""

    def __init__(self, store: Store):
        latest_run = (
            store.read("enrichment_runs").select("id").orderBy(desc("id")).first()
        )
        self.id = latest_run.id + 1 if latest_run else 1
        self._started_at = store.now
        self._nothing = store.spark.range(0, 1, 1, 1)

    def _row(self, df: DataFrame, status: str) -> DataFrame:
        row = df.withColumns(
            {"id": lit(self.id), "started_at": self._started_at, "status": lit(status)}
        )
        utc_now = expr("convert_timezone('UTC', localtimestamp())")
        return row if status == "running" else row.withColumn("completed_at", utc_now)

    def running(self) -> DataFrame:
        return self._row(self._nothing, "running")

    def completed(self, counts: DataFrame) -> DataFrame:
        """Build the log row for a completed run.

        `counts` is a single row with transactions_processed, merchants_found and merchants_created. A count
        that overflows the log's int columns is logged as null; the job report keeps the full value.
        """
        return self._row(
            counts.select(*(col(name).try_cast("int") for name in counts.columns)),
            "completed",
        )

    def failed(self, error: Exception) -> DataFrame:
        return self._row(
            self._nothing.withColumn("error", lit(f"{type(error).__name__}: {error}")),
            "failed",
        )


@contextmanager
def logged_run(store: Store) -> Iterator[EnrichmentRun]:
    """Log a run as running on entry, and as failed if the block raises.

    The caller must publish `run.completed(...)` in the same commit as its results.
    """
    run = EnrichmentRun(store)
    store.publish("start_run", upsert={"enrichment_runs": run.running()})
    try:
        yield run
    except Exception as error:
        store.reopened().publish(
            "fail_run", upsert={"enrichment_runs": run.failed(error)}
        )
        raise


def has_run(store: Store, stage: str, *, since: str) -> bool:
    """Return whether `stage` committed after the last commit of job `since`, so a resumed pipeline can skip it."""
    return store.mark(stage) > store.mark(since)
