"""Write text files with explicit file names, which Spark's built-in writers do not support.

Tasks write sorted part files to a staging directory. Output files are published only after all parts exist,
so a failed job leaves no partial files and the input can be read from the files being overwritten.
"""

from __future__ import annotations

import shutil
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import checkpoint_to_parquet
from mastline.operators.parts import PART, repartition_in_order, with_skew_partitions
from mastline.tuning import task_count

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_lines(
    lines: DataFrame,
    folder: str,
    order_by: Sequence[str] = ("seq",),
    header: str | None = None,
) -> DataFrame:
    """Write each ``line_text`` to the file named by ``file_name``, overwriting any existing file.

    Strings are written as UTF-8 with a trailing newline; binary values are written unchanged. A null creates
    the file but adds no line. Large files are sorted and written by multiple tasks, then concatenated.
    Returns the remaining columns, checkpointed to avoid recomputation.
    """
    spark = lines.sparkSession
    folder = files.qualify_path(spark, folder)
    header_bytes = b"" if header is None else f"{header}\n".encode()
    keyed_df = (
        lines
        if "machine" in lines.columns
        else lines.withColumn("machine", F.col("file_name"))
    )
    sorted_df = repartition_in_order(
        with_skew_partitions(keyed_df, order_by)
    ).sortWithinPartitions("machine", *map(F.asc_nulls_last, order_by))
    line_ending = F.lit(b"" if dict(lines.dtypes)["line_text"] == "binary" else b"\n")
    encoded_df = sorted_df.drop(PART).withColumn(
        "line_text", F.concat(F.col("line_text").cast("binary"), line_ending)
    )
    schema = encoded_df.drop("line_text").withColumn("_piece", F.lit("")).schema
    with files.draft_folder(spark, folder) as staging_dir:
        written_df = checkpoint_to_parquet(
            encoded_df.mapInArrow(
                partial(_write_part_files, staging_dir, header_bytes), schema
            )
        )
        parts_by_file = written_df.groupBy("file_name").agg(
            F.sort_array(F.collect_set("_piece"))
        )
        _for_each_row(
            parts_by_file, partial(_publish, folder, staging_dir, len(header_bytes))
        )
    return written_df.drop("_piece")


def copy_files(file_names: DataFrame, source: str, folder: str) -> None:
    """Copy the named files from ``source`` to ``folder`` on executors, byte for byte, overwriting existing files."""
    spark = file_names.sparkSession
    source = files.qualify_path(spark, source)
    folder = files.qualify_path(spark, folder)
    with files.draft_folder(spark, folder) as staging_dir:
        _for_each_row(file_names, partial(_copy_file, source, folder, staging_dir))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path, for use on executors."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def _for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    df.repartition(task_count(df), df.columns[0]).foreach(lambda row: action(*row))


def _write_part_files(
    drafts: str, opening: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(drafts)
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()]
        )
    )
    for name, file_chunks in groupby(
        chunks, lambda chunk: chunk["file_name"][0].as_py()
    ):
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot be the name of a file")
        part_name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            f"{path}/{part_name}", compression=None
        ) as stream:
            stream.write(opening)
            for chunk in file_chunks:
                stream.write(b"".join(chunk["line_text"].drop_null().to_pylist()))
                yield chunk.drop_columns("line_text").append_column(
                    "_piece", pa.repeat(part_name, len(chunk))
                )


def _publish(
    folder: str, drafts: str, opening_bytes: int, name: str, pieces: list[str]
) -> None:
    staged_uri = f"{drafts}/{pieces[0]}"
    if len(pieces) > 1:
        remaining_parts = (
            (f"{drafts}/{part_name}", opening_bytes) for part_name in pieces[1:]
        )
        _concatenate_files(
            [(staged_uri, 0), *remaining_parts],
            staged_uri := f"{drafts}/{uuid.uuid4().hex}",
        )
    filesystem, path = resolve_filesystem(staged_uri)
    # On a task retry, an earlier attempt may have already moved the file.
    if filesystem.get_file_info(path).is_file:
        filesystem.move(path, resolve_filesystem(f"{folder}/{name}")[1])


def _copy_file(source: str, folder: str, drafts: str, name: str) -> None:
    part_name = uuid.uuid4().hex
    _concatenate_files([(f"{source}/{name}", 0)], f"{drafts}/{part_name}")
    _publish(folder, drafts, 0, name, [part_name])


def _concatenate_files(sources: Iterable[tuple[str, int]], target: str) -> None:
    """Concatenate files into ``target``, reading each source from its given byte offset."""
    filesystem, path = resolve_filesystem(target)
    with filesystem.open_output_stream(path, compression=None) as output:
        for uri, offset in sources:
            source_filesystem, source_path = resolve_filesystem(uri)
            with source_filesystem.open_input_file(source_path) as source:
                source.seek(offset)
                shutil.copyfileobj(source, output, 1 << 22)
