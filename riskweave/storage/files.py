"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import json
from bisect import bisect_left
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Subfolder for archived output of previous runs. Readers ignore names with a leading underscore.
SUPERSEDED_MARKER = "_superseded"

_MAX_VERSIONS = 10**10


class Files:
    """A wrapper around the Hadoop FileSystem API that resolves the file system from each path."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size of a regular file in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def is_mounted(self, path: str) -> bool:
        """Return whether the path is on a locally mounted file system rather than a remote store."""
        fs, _ = self._locate(path)
        return fs.getUri().getScheme() == "file"

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_version(self, path_for_version: Callable[[int], str]) -> int:
        """Return the latest version of files numbered consecutively from 1, or 0. Binary search avoids a full listing."""
        versions = range(1, _MAX_VERSIONS if self.exists(path_for_version(1)) else 1)
        return bisect_left(
            versions,
            True,
            key=lambda version: not self.exists(path_for_version(version)),
        )

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Create a small JSON file atomically."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, source_path: str, path: str) -> None:
        """Rename a fully written file or folder to its final path, which must not exist yet."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path(source_path), hadoop_path
        ):
            raise FileExistsError(f"{path} was created by another writer")


class OwnFolder:
    """A folder with a unique random name. Only these folders are ever deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only the given subpath."""
        fs, hadoop_path = Files(self._spark)._locate(f"{self.path}/{subpath}")
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, hadoop_path = Files(self._spark)._locate(self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
