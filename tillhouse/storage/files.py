"""Helpers built on the Hadoop FileSystem API, so they work on any storage that Spark can read and write."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a folder exists at `path`."""
    file_system, hadoop_path = locate(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string to avoid a Py4J round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to `count` bytes from the start of a file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically write a small record to a new JSON file."""
    file_system, temp_path = locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, locate(spark, path)[1]):
        raise OSError(f"Could not write {path}.")


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON record written by `write_record`, or return `None` if the file does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _list_record_files(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_folder(spark, folder) if name.endswith(".json")]


def append_record(spark: SparkSession, folder: str, record: dict[str, Any]) -> None:
    """Append a record to the folder, storing its sequence number in the `number` field."""
    sequence_number = len(_list_record_files(spark, folder))
    write_record(
        spark,
        f"{folder}/{sequence_number:010d}.json",
        {"number": sequence_number, **record},
    )


def read_latest_record(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Read the latest record that `append_record` wrote to the folder, or return `None` if there is none."""
    names = _list_record_files(spark, folder)
    return read_record(spark, f"{folder}/{names[-1]}") if names else None
