"""Binary shard files written by Spark tasks, with an index of the committed byte ranges.

Each task writes to a temporary file and renames it to include a content hash, so a retried task can
only overwrite a file that holds the same records. Spark's own writer commits the index last.
Readers go through the index, so they never see output from a failed attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from mastline import files
from mastline.llm.tasks import Columns, records_to_columns
from mastline.sources.text_files import resolve_filesystem
from mastline.tuning import task_count

INDEX_DIR = "index"
LOCATION_SCHEMA = "file string, byte_offset long, byte_count long"


def resolve_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified output path. Raise ``FileExistsError`` if the directory is not empty."""
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    return files.qualify_path(spark, output_dir)


def write_shards(
    records: Iterable[tuple[bytes, dict[str, Any]]],
    output_dir: str,
    suffix: str,
    file_bytes: int,
    make_header: Callable[[], bytes] = bytes,
) -> Iterator[Columns]:
    """Write records to shards of about ``file_bytes`` and yield their metadata and locations.

    Must run inside a task. Each shard starts with ``make_header()``, which must have a fixed length.
    """
    fs, path = resolve_filesystem(output_dir)
    fs.create_dir(path)
    records = iter(records)
    for shard_idx, first_record in enumerate(records):
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        hasher = xxhash.xxh64()
        entries = []
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(make_header())
            for data, metadata in chain([first_record], records):
                entries.append(
                    {**metadata, "byte_offset": stream.tell(), "byte_count": len(data)}
                )
                stream.write(data)
                hasher.update(data)
                if stream.tell() >= file_bytes:
                    break
        file_name = f"part-{TaskContext.get().partitionId():07d}-{shard_idx:04d}-{hasher.hexdigest()}{suffix}"
        fs.move(temp_path, f"{path}/{file_name}")
        yield {**records_to_columns(entries), "file": [file_name] * len(entries)}


def read_shard_range(shard_dir: str, index_entry: dict[str, Any]) -> bytes:
    """Read the byte range referenced by an index entry."""
    fs, path = resolve_filesystem(shard_dir)
    with fs.open_input_file(f"{path}/{index_entry['file']}") as stream:
        return stream.read_at(index_entry["byte_count"], index_entry["byte_offset"])


def repartition_index(index: DataFrame) -> DataFrame:
    """Repartition the index across all tasks, since each small row represents megabytes of data to process."""
    return index.repartition(task_count(index), "file", "byte_offset")
