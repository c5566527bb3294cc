"""File operations for publishing tables on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Reader options per supported format. A row that does not match the schema fails the read instead of becoming nulls.
READER_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}


def infer_format(path: str, default: str = "parquet") -> str:
    """Infer the data format from a file or directory extension."""
    extension = path.rstrip("/").rpartition(".")[2]
    return extension if extension in READER_OPTIONS else default


class HadoopFolder:
    """A directory on a Hadoop file system. Names are resolved relative to it unless they include a URI scheme."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return name if re.match(r"[\w+.-]+:/", name) else f"{self.uri}/{name}"

    def _locate(self, name: str):
        return self._new_path(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self) -> list[str]:
        """List the directory's immediate children, or return an empty list if it does not exist."""
        return (
            [
                entry.getPath().getName()
                for entry in self._fs.listStatus(self._locate(""))
            ]
            if self.exists()
            else []
        )

    def data_files(self, name: str) -> list[str]:
        """Return the full paths of the files that Spark would read under `name`."""
        uris = self._spark.read.text(self.path(name)).inputFiles()
        return sorted(unquote(uri).replace(":///", ":/", 1) for uri in uris)

    def size(self, name: str = "") -> int:
        """Return the total size in bytes under `name`, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._locate(name)).getLength()
            if self.exists(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        path = self._locate(name)
        stream = path.getFileSystem(self._fs.getConf()).open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises FileExistsError instead of overwriting."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._locate(name)):
            raise FileExistsError(self.path(name))
