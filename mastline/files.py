"""Directory listing and metadata file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Hadoop writes a hidden .crc file per local file, which doubles the file count and fails verification after an edit.
NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_location(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths refer to the same location, resolving local symlinks."""

    def canonicalize(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if fs.getScheme() == "file":
            return fs.pathToFile(hadoop_path).getCanonicalPath()
        return fs.makeQualified(hadoop_path).toString()

    return canonicalize(first) == canonicalize(second)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary staging folder and delete it on exit."""
    folder = f"{parent}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def folder_kept_on_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it if the ``with`` block raises."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    except BaseException:
        fs.delete(hadoop_path, True)
        raise


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(hadoop_path, glob_filter)) if fs.exists(hadoop_path) else 0


def all_names_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether every entry in a folder matches a glob pattern. True if the folder does not exist."""
    return count_matching(spark, folder, pattern) == count_matching(spark, folder, "*")


def find_first_file(
    spark: SparkSession, folder: str, endings: tuple[str, ...]
) -> str | None:
    """Return any file with one of the given suffixes in a folder or its ``column=value`` partitions, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if entry.isFile():
            if name.endswith(endings):
                return f"{folder}/{name}"
        elif "=" in name and (
            file_path := find_first_file(spark, f"{folder}/{name}", endings)
        ):
            return file_path
    return None


def read_first_line(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`, or return None if the file does not exist."""
    return json.loads(read_first_line(spark, path)) if exists(spark, path) else None


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value to a new file as single-line JSON."""
    write_bytes(spark, path, f"{json.dumps(value)}\n".encode())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(data)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")
