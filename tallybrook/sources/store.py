"""A file-based table store with atomic multi-table commits.

Any folder of `<table>.parquet`, `.json` or `.csv` files is a store. Jobs never modify those files. They write
Parquet or JSON Lines to new folders under their output location and then add a small manifest to `_commits/`
listing the folders that make up each table. A job that fails before writing the manifest makes no visible changes.

A table that no commit has modified, such as `accounts`, is always read directly from the landing folder. The first
commit that modifies a table pins its list of landed files, so from then on it changes only through commits.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct

from tallybrook.functions.strict_json import JsonSchema
from tallybrook.operators.joins import apply_changes, union_all
from tallybrook.session import new_checkpoint_path
from tallybrook.sources.buckets import (
    BUCKET_KEY,
    repartition_by_bucket,
    read_bucketed,
    write_bucketed,
)
from tallybrook.sources.files import READER_OPTIONS, HadoopFolder, infer_format
from tallybrook.sources.schemas import (
    TableSpec,
    conform_to_schema,
    to_ddl,
    get_table_spec,
)

# Compaction threshold: this many appended or upserted folders of the same tier, counting the current write, are merged.
MERGED_FOLDERS = 8

Frames = Mapping[str, DataFrame]


class _TableManifest(NamedTuple):
    """The files that make up a table, in the order they are applied: `base`, `appended`, then `upserted`.

    `base` is a data folder, a manifest of pinned landed files, '' for a cleared table, or None to read the
    current landed files.
    """

    base: str | None = None
    buckets: int | None = None
    appended: Sequence[str] = ()
    appends: int = 0
    upserted: Sequence[str] = ()
    upserts: int = 0


_LANDED_MANIFEST_SUFFIX = "-landed.json"


def _get_commit_path(number: int) -> str:
    return f"_commits/{number:08d}.json"


def _find_latest_commit(folder: HadoopFolder) -> int:
    """Find the latest commit by binary search, avoiding a directory listing. Relies on contiguous commit numbers."""
    upper_bound = 1
    while folder.exists(_get_commit_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        upper_bound // 2,
        key=lambda number: not folder.exists(_get_commit_path(number)),
    )


def _count_folders_to_keep(folders: Sequence[str], write_count: int) -> int:
    """Return how many of the oldest folders are excluded from compaction on write number `write_count`.

    Compaction is tiered: merging a full tier can fill the next one, which is then merged in the same write.
    """
    keep_count = len(folders)
    while write_count % MERGED_FOLDERS == 0:
        keep_count = keep_count - (MERGED_FOLDERS - 1)
        write_count = write_count // MERGED_FOLDERS
    return keep_count


def _get_changelog_schema(table: TableSpec) -> dict[str, JsonSchema]:
    return {**table.columns, "removed": "boolean", "commit": "int"}


def _get_latest_changes(table: TableSpec, changes_df: DataFrame) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*table.key).orderBy(desc("commit")))
    return changes_df.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _write_table(
    rows: DataFrame, table: TableSpec, path: str, buckets: int | None
) -> None:
    if buckets:
        write_bucketed(rows, path, buckets, table.order)
    else:
        rows.write.format(table.format).option("ignoreNullFields", False).save(path)


class Store:
    """A snapshot of the tables at `location` as of its latest commit. Only one job may write to a location at a time."""

    def __init__(self, spark: SparkSession, location: str, source: str | None = None):
        self.spark = spark
        self.folder = HadoopFolder(spark, location)
        self._opened_at = datetime.now(timezone.utc).replace(tzinfo=None)
        self._commit = _find_latest_commit(self.folder)
        source = source and HadoopFolder(spark, source).uri
        if self._commit:
            self._manifest = json.loads(
                self.folder.read_text(_get_commit_path(self._commit))
            )
            if source not in (None, self.folder.uri, self._manifest["source"]):
                raise ValueError(
                    f"{location} builds on {self._manifest['source']}, not on {source}"
                )
        elif source not in (None, self.folder.uri):
            self._manifest = Store(spark, source)._as_source()
        elif self.folder.exists():
            self._manifest = {"source": None, "landed": None, "tables": {}, "marks": {}}
        else:
            raise FileNotFoundError(f"There are no tables at {location}")
        self._landed = (
            HadoopFolder(spark, self._manifest["landed"])
            if self._manifest["landed"]
            else self.folder
        )

    @classmethod
    def for_job(cls, spark: SparkSession, source: str, output: str | None) -> Store:
        """Open the store at `output`, or in a new scratch folder, with its tables initialized from `source`."""
        return cls(spark, output or new_checkpoint_path(spark), source)

    def reopened(self, spark: SparkSession | None = None) -> Store:
        """Return a fresh snapshot of the same location, optionally in another Spark session."""
        return Store(spark or self.spark, self.folder.uri, self._manifest["source"])

    @property
    def now(self) -> Column:
        """The time the store was opened, used as a consistent timestamp for everything a job writes."""
        return expr(f"TIMESTAMP_NTZ '{self._opened_at}'")

    def read(self, name: str, with_stale: bool = False) -> DataFrame:
        """Read a table with its declared schema, excluding stale rows by default. Columns missing from older files are null."""
        table = get_table_spec(name)
        table_manifest = self._parts(name)
        dfs = self._base(name) + self._scan(
            name, table.columns, table_manifest.appended
        )
        if table.required and not dfs:
            raise FileNotFoundError(
                f"The table {name} is missing at {self._landed.uri}"
            )
        df = union_all(dfs) if dfs else self.empty(name)
        for changes_df in self._scan(
            name, _get_changelog_schema(table), table_manifest.upserted
        ):
            changes_df = (
                _get_latest_changes(table, changes_df)
                if len(table_manifest.upserted) > 1
                else changes_df
            )
            df = apply_changes(
                df,
                changes_df,
                table.key,
                BUCKET_KEY if table_manifest.buckets else None,
            )
        if table.overlay and self._parts(table.overlay).base is not None:
            df = self._overlaid(df, table)
        return (
            df
            if with_stale or "stale_reason" not in table.columns
            else df.filter("stale_reason IS NULL")
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return conform_to_schema(
            self.spark.range(0).select().limit(0), get_table_spec(name).columns
        )

    def unseen(self, name: str, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table. `rows` must already be unique by key."""
        join_keys = list(get_table_spec(name).key)
        return rows.join(self.read(name).select(*join_keys), join_keys, "left_anti")

    def report(self, job: str) -> DataFrame:
        """Return the metrics (metric, label, value) from a job's latest run."""
        return self.read(f"reports/{job}")

    def mark(self, job: str) -> int:
        """Return the progress marker of a job's latest commit, or -1 if it has never committed."""
        return self._manifest["marks"].get(job, -1)

    def jobs_since(self, snapshot: Store) -> list[str]:
        """Return the jobs that have committed since an earlier `snapshot` of the same location."""
        return sorted(
            (
                job
                for job in self._manifest["marks"]
                if self.mark(job) != snapshot.mark(job)
            ),
            key=self.mark,
        )

    def was_replaced(self, name: str) -> bool:
        """Return whether a commit has replaced or cleared the table, superseding its landed rows."""
        base = self._parts(name).base
        return base is not None and not base.endswith(_LANDED_MANIFEST_SUFFIX)

    def holds(self, name: str) -> bool:
        """Return whether the table has files in this location, as opposed to only in the source store."""
        paths = [
            *self.file_sets(name),
            *map(self.folder.path, self._parts(name).upserted),
        ]
        return any(path.startswith(self.folder.path(name)) for path in paths)

    def file_sets(self, name: str) -> list[str]:
        """Return the table's data paths, excluding upsert folders."""
        table_manifest = self._parts(name)
        base_paths = (
            [table_manifest.base]
            if self.was_replaced(name)
            else self._landed_files(name)
        )
        return [
            self.folder.path(path)
            for path in (*base_paths, *table_manifest.appended)
            if path
        ]

    def publish(
        self,
        job: str,
        *,
        replace: Frames | None = None,
        append: Frames | None = None,
        upsert: Frames | None = None,
        clear: Sequence[str] = (),
        rewrite: Sequence[str] = (),
        buckets: Mapping[str, int] | None = None,
        report: Sequence[DataFrame] = (),
        mark: int | None = None,
    ) -> None:
        """Write all DataFrames concurrently, then make them visible in one atomic commit.

        Appended rows must have new keys. Upserted rows replace all rows with the same key, or delete them if `removed`
        is true. Upserts are merge-on-read unless the table is listed in `rewrite`. A replaced table keeps its bucket
        count unless overridden in `buckets`. `mark` is the job's progress marker and defaults to the commit number.
        """
        replace = dict(replace or {})
        append = append or {}
        upsert = upsert or {}
        if len({*replace, *append, *upsert, *clear}) < len(
            [*replace, *append, *upsert, *clear]
        ):
            raise ValueError("A commit can change a table in only one way")
        if report:
            replace[f"reports/{job}"] = union_all(report)
        commit_number = self._commit + 1
        version = f"{commit_number:08d}-{uuid.uuid4().hex[:8]}"
        write_tasks = []
        updated_tables = dict.fromkeys(clear, _TableManifest(base=""))

        def queue_write(
            name: str,
            rows: DataFrame,
            suffix: str = "",
            bucket_count: int | None = None,
        ) -> str:
            folder = f"{name}/{version}{suffix}"
            write_tasks.append(
                partial(
                    _write_table,
                    rows,
                    get_table_spec(name),
                    self.folder.path(folder),
                    bucket_count,
                )
            )
            return folder

        for name, df in append.items():
            columns, table_manifest = get_table_spec(name).columns, self._pinned(
                name, version
            )
            keep_count = _count_folders_to_keep(
                table_manifest.appended, table_manifest.appends + 1
            )
            df = union_all(
                [
                    conform_to_schema(df, columns),
                    *self._scan(name, columns, table_manifest.appended[keep_count:]),
                ]
            )
            folders = [*table_manifest.appended[:keep_count], queue_write(name, df)]
            updated_tables[name] = table_manifest._replace(
                appended=folders, appends=table_manifest.appends + 1
            )
        for name, df in upsert.items():
            table = get_table_spec(name)
            df = conform_to_schema(df, _get_changelog_schema(table)).fillna(
                {"removed": False, "commit": commit_number}
            )
            if name in rewrite:
                replace[name] = apply_changes(
                    self.read(name, with_stale=True), df, table.key
                )
                continue
            table_manifest = self._pinned(name, version)
            keep_count = _count_folders_to_keep(
                table_manifest.upserted, table_manifest.upserts + 1
            )
            for previous_changes_df in self._scan(
                name, _get_changelog_schema(table), table_manifest.upserted[keep_count:]
            ):
                df = _get_latest_changes(table, df.union(previous_changes_df))
            folders = [
                *table_manifest.upserted[:keep_count],
                queue_write(name, df, "-changes"),
            ]
            updated_tables[name] = table_manifest._replace(
                upserted=folders, upserts=table_manifest.upserts + 1
            )
        for name, df in replace.items():
            bucket_count = (buckets or {}).get(name, self._parts(name).buckets)
            updated_tables[name] = _TableManifest(
                queue_write(
                    name,
                    conform_to_schema(df, get_table_spec(name).columns),
                    bucket_count=bucket_count,
                ),
                bucket_count,
            )

        self._run_together(write_tasks)
        manifest = self._manifest | {
            "job": job,
            "tables": self._manifest["tables"]
            | {
                name: table_manifest._asdict()
                for name, table_manifest in updated_tables.items()
            },
            "marks": self._manifest["marks"]
            | {job: commit_number if mark is None else mark},
        }
        self.folder.create_text(
            _get_commit_path(commit_number), json.dumps(manifest, indent=1)
        )
        self._commit, self._manifest = commit_number, manifest

    def _run_together(self, write_tasks: Sequence[Callable[[], None]]) -> None:
        with ThreadPoolExecutor(max_workers=len(write_tasks) or 1) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(task))
                for task in write_tasks
            ]
        for future in futures:
            future.result()

    def _as_source(self) -> dict:
        """Build the initial manifest for a shallow clone of this store, referencing its folders by absolute path."""
        tables = {}
        for name in self._manifest["tables"]:
            table_manifest = self._parts(name)
            resolve_path = self.folder.path
            appended = list(map(resolve_path, table_manifest.appended))
            upserted = list(map(resolve_path, table_manifest.upserted))
            base = table_manifest.base and resolve_path(table_manifest.base)
            tables[name] = table_manifest._replace(
                base=base, appended=appended, upserted=upserted
            )._asdict()
        return {
            "source": self.folder.uri,
            "landed": self._landed.uri,
            "tables": tables,
            "marks": {},
        }

    def _parts(self, name: str) -> _TableManifest:
        return _TableManifest(**self._manifest["tables"].get(name, {}))

    def _landed_files(self, name: str) -> dict[str, list[str]]:
        """Map each of a table's landed paths to its pinned files, or to the path itself if the table is not pinned."""
        if landed_manifest_path := self._parts(name).base:
            return json.loads(self.folder.read_text(landed_manifest_path))
        paths = (
            self._landed.path(f"{name}.{file_format}") for file_format in READER_OPTIONS
        )
        return {path: [path] for path in paths if self._landed.exists(path)}

    def _pinned(self, name: str, version: str) -> _TableManifest:
        table_manifest = self._parts(name)
        if table_manifest.base is None:
            table_manifest = table_manifest._replace(
                base=f"_commits/{version}-{name}{_LANDED_MANIFEST_SUFFIX}"
            )
            files_by_path = {
                path: self._landed.data_files(path) for path in self._landed_files(name)
            }
            self.folder.create_text(table_manifest.base, json.dumps(files_by_path))
        return table_manifest

    def _base(self, name: str) -> list[DataFrame]:
        columns = get_table_spec(name).columns
        table_manifest = self._parts(name)
        if table_manifest.buckets:
            return [
                read_bucketed(
                    self.spark,
                    self.folder.path(table_manifest.base),
                    to_ddl(columns),
                    table_manifest.buckets,
                )
            ]
        if self.was_replaced(name):
            return self._scan(
                name, columns, [table_manifest.base] if table_manifest.base else []
            )
        landed_files = self._landed_files(name).items()
        return [
            df
            for path, files in landed_files
            for df in self._scan(name, columns, files, landed_at=path)
        ]

    def _scan(
        self,
        name: str,
        columns: dict[str, JsonSchema],
        paths: Sequence[str],
        landed_at: str | None = None,
    ) -> list[DataFrame]:
        """Return a list with one DataFrame that reads all `paths`, or an empty list if there are no paths."""
        if not paths:
            return []
        file_format = (
            infer_format(landed_at) if landed_at else get_table_spec(name).format
        )
        # Pinned files of a partitioned table need basePath so Spark can derive partition columns from their paths.
        options = READER_OPTIONS[file_format] | (
            {"basePath": landed_at} if landed_at and landed_at not in paths else {}
        )
        df = self.spark.read.load(
            list(map(self.folder.path, paths)), file_format, to_ddl(columns), **options
        )
        return [repartition_by_bucket(df, self._parts(name).buckets)]

    def _overlaid(self, rows: DataFrame, table: TableSpec) -> DataFrame:
        value_columns = [
            name
            for name in get_table_spec(table.overlay).columns
            if name not in table.key
        ]
        overlay_df = self.read(table.overlay).select(
            *table.key, struct(*value_columns).alias("_new")
        )
        updated_columns = {
            name: expr(f"if(_new IS NULL, {name}, _new.{name})")
            for name in value_columns
        }
        return (
            rows.join(overlay_df, list(table.key), "left")
            .withColumns(updated_columns)
            .drop("_new")
        )


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read several tables as of the same commit."""
    return Store(spark, location).read_all(*names)
