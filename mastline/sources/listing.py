"""Distributed file listing, so that the driver never stats or collects individual files."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import checkpoint_and_aggregate
from mastline.errors import InputError
from mastline.functions.numbers import sum_where
from mastline.sources.text_files import resolve_filesystem
from mastline.tuning import task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = "file_path string, is_file boolean, size bigint, modified bigint"
# Hadoop writes checksum files next to local files and also hides them from its own listings.
_CHECKSUM_GLOB = ".*.crc"


@dataclass(frozen=True)
class FileListing:
    """A snapshot of a folder's files: relative ``file_path``, ``size`` and last ``modified`` time."""

    folder: str
    files: DataFrame
    file_count: int
    byte_count: int


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*", subfolders: bool = False
) -> FileListing:
    """List all matching files, including hidden and empty ones. Subfolders at each depth are listed in parallel."""
    if not files.exists(spark, folder):
        raise InputError(f"{folder} does not exist")
    folder, levels, totals = (
        files.qualify_path(spark, folder),
        [],
        {"file_count": 0, "byte_count": 0},
    )
    aggregations = {
        "file_count": F.count_if("is_file"),
        "byte_count": sum_where("is_file", "size"),
    }
    # Spark treats a plain list as a source of unknown size, so it would never broadcast data read from the files.
    pending_dirs = spark.createDataFrame(
        spark.sparkContext.parallelize([("",)], 1), "file_path string"
    )
    while True:
        entries = list_children(folder, pending_dirs, pattern)
        level, level_stats = checkpoint_and_aggregate(
            entries, entries=F.count("*"), **aggregations
        )
        levels.append(level.where("is_file").drop("is_file"))
        totals = {name: total + level_stats[name] for name, total in totals.items()}
        if not (
            subfolders
            and (dir_count := level_stats["entries"] - level_stats["file_count"])
        ):
            return FileListing(folder, reduce(DataFrame.union, levels), **totals)
        pending_dirs = (
            level.where("NOT is_file")
            .select("file_path")
            .repartition(min(dir_count, task_count(level)))
        )


def list_children(folder: str, subfolders: DataFrame, pattern: str) -> DataFrame:
    """List the matching files and all directories directly under ``subfolders``. Directory paths end in a slash."""
    return subfolders.mapInArrow(partial(_list_entries, folder, pattern), _ENTRY_SCHEMA)


def _list_entries(
    folder: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    entries = (
        {
            "file_path": prefix + entry.base_name + ("" if entry.is_file else "/"),
            "is_file": entry.is_file,
            "size": entry.size or 0,
            "modified": entry.mtime_ns or 0,
        }
        for batch in batches
        for prefix in batch[0].to_pylist()
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{prefix}".rstrip("/"), allow_not_found=True)
        )
        if entry.type == fs.FileType.Directory
        or (
            entry.is_file
            and fnmatchcase(entry.base_name, pattern)
            and not fnmatchcase(entry.base_name, _CHECKSUM_GLOB)
        )
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(entries, 10_000)
    )
