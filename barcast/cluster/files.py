"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing the missing paths, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"required files are missing: {', '.join(missing)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already published {path}")


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named folder written by this process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class VersionLog:
    """A folder of small JSON records whose ``number`` increments from 1. The latest is the current version."""

    spark: SparkSession
    path: str

    def exists(self, version_number: int = 1) -> bool:
        """Return whether the given version (by default, any version) has been published."""
        return exists(self.spark, self._file(version_number))

    def newest(self) -> dict | None:
        """Return the latest version, if any. Numbers are contiguous, so a binary search avoids listing the folder."""
        upper_bound = 1
        while self.exists(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(
            range(1, upper_bound), True, key=lambda number: not self.exists(number)
        )
        return (
            read_json(self.spark, self._file(latest_number)) if latest_number else None
        )

    def publish(self, version: dict) -> None:
        """Atomically commit a new version."""
        publish_json(self.spark, self._file(version["number"]), version)

    def _file(self, version_number: int) -> str:
        return f"{self.path}/{version_number:012d}.json"


class TemporaryFolder:
    """A new, uniquely named folder that is deleted when the Spark application ends."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder early. Call this only when nothing reads from it anymore."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
