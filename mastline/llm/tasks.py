"""Helpers for running vectorized code in Spark tasks on Arrow chunks of bounded byte size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from mastline import files
from mastline.checkpoints import get_shared_dir
from mastline.llm.arrays import slice_by_weight

# Bytes of text or binary data a task processes at a time. A larger value gets its own chunk.
CHUNK_BYTES = 4 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of chunks. It must yield mappings of column name to values."""
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield _as_batch(columns, arrow_schema)
        # Python workers are reused, so their pools would otherwise retain memory freed by each type of task.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. It must return a mapping of column name to values."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each whole group. The caller must bound the group size."""
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_as_batch(columns, arrow_schema) for columns in func(group)], arrow_schema
        )

    return df.groupBy(key).applyInArrow(run, schema)


def map_texts(texts: Column, func: Callable[[pa.Array], Any], data_type: str) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time, producing one value per row."""
    _configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batch: pa.Array) -> pa.Array:
        results = [
            _as_array(func(chunk[0]), arrow_type)
            for chunk in _split_batch(pa.record_batch({"text": batch}))
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(run, spark_type)(to_valid_utf8(texts))


def to_valid_utf8(column: Column | str) -> Column:
    return F.make_valid_utf8(
        (F.col(column) if isinstance(column, str) else column).cast("string")
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        to_valid_utf8("text").alias("text"),
        *extra_cols,
    )


def records_to_columns(records: list[Mapping[str, Any]]) -> Columns:
    """Convert a non-empty list of records to a mapping of column name to values."""
    return {name: [record[name] for record in records] for name in records[0]}


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in slice_by_weight(row_sizes, CHUNK_BYTES))


def _as_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_as_array(columns[field.name], field.type) for field in schema], schema=schema
    )


@cache
def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at one chunk unless a limit is already set, as executors hold several copies of a batch."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, CHUNK_BYTES * 15 // 16)
    _ship_package_to_executors(spark)


def _ship_package_to_executors(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
