"""Test that a job writes the same tables, including generated IDs, when shuffle output is repeatedly lost."""

from __future__ import annotations

import threading
from contextlib import contextmanager

from tallybrook.jobs.enrich import enrich_transactions
from tests.support import stored


@contextmanager
def losing_shuffle_output(spark, times: int = 25):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(0.3):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def test_cascade_is_deterministic_after_shuffle_output_loss(spark, awkward, tmp_path):
    baseline_dir = str(tmp_path / "calm")
    faulted_dir = str(tmp_path / "shaken")
    enrich_transactions(spark, awkward, baseline_dir)
    with losing_shuffle_output(spark):
        enrich_transactions(spark, awkward, faulted_dir)
    for table_and_columns in (
        ("merchants", "id", "name"),
        ("transaction_merchants", "id", "transaction_id", "merchant_id"),
    ):
        assert stored(spark, faulted_dir, *table_and_columns) == stored(
            spark, baseline_dir, *table_and_columns
        )
