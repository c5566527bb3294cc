"""Helper for measuring shuffle size in a local Spark session."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the size in bytes of every shuffle partition written in the block."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_index_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.index")
        }

    seen = list_index_files()
    sizes = []
    sizes_by_shuffle = defaultdict(int)
    stop_event = threading.Event()

    def read_new_index_files() -> None:
        for path in list_index_files() - seen:
            seen.add(path)
            with suppress(FileNotFoundError):
                sizes_by_shuffle[path.name.split("_")[1]] += np.diff(
                    np.fromfile(path, ">i8")
                )

    # Spark deletes a shuffle's files once it is no longer referenced, so poll and read them as they appear.
    def poll() -> None:
        while not stop_event.wait(0.2):
            read_new_index_files()

    polling_thread = threading.Thread(target=poll)
    polling_thread.start()
    try:
        yield sizes
    finally:
        stop_event.set()
        polling_thread.join()
    read_new_index_files()
    sizes += [
        int(size)
        for partition_sizes in sizes_by_shuffle.values()
        for size in np.ravel(partition_sizes)
    ]
