"""Helpers for starting streaming queries and running them to termination."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from mastline import files
from mastline.checkpoints import new_scratch_path
from mastline.settings import Polling
from mastline.sources.samples import normalize_samples
from mastline.sources.tables import SCHEMAS

StreamSource = str | DataFrame


def read_stream(
    spark: SparkSession, source: StreamSource, table: str, polling: Polling = Polling()
) -> DataFrame:
    """Stream Parquet files with a known table's schema, reading each file once, oldest first."""
    if not isinstance(source, str):
        return source
    if files.is_file(spark, source):
        # The file source requires a directory or a glob, so express a single file as a glob.
        directory, _, filename = files.qualify_path(spark, source).rpartition("/")
        source = f"{directory}/{{{filename}}}"
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", polling.max_files)
        if polling.max_files
        else reader
    ).parquet(source)


def read_sample_stream(
    spark: SparkSession, source: StreamSource, polling: Polling, *required_columns: str
) -> DataFrame:
    """Read the telemetry stream and normalize it for the operators."""
    return normalize_samples(
        read_stream(spark, source, "telemetry", polling), ("ts", *required_columns)
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: str,
    polling: Polling,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. After a failure, the last batch is replayed unchanged."""
    _run_query(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), store, polling
    )


def append_to_table(
    stream: DataFrame, store: str, name: str, polling: Polling
) -> DataFrame:
    """Append every row exactly once to the Parquet table ``<store>/<name>``, and return that table."""
    path = f"{store}/{name}"
    _run_query(
        stream.writeStream.format("parquet").option("path", path), store, polling
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def run_polling(
    spark: SparkSession, poll: Callable[[], None], interval_seconds: int | None
) -> None:
    """Run ``poll`` once, or periodically in a streaming query until stopped. ``poll`` must track its own offset."""
    if not interval_seconds:
        return poll()
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    for_each_batch(
        ticks,
        lambda *_: poll(),
        new_scratch_path(spark, "ticks"),
        Polling(interval_seconds),
    )


def _run_query(writer: DataStreamWriter, store: str, polling: Polling) -> None:
    interval_seconds = polling.poll_seconds
    trigger = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{store}/checkpoint").trigger(
        **trigger
    ).start().awaitTermination()
