"""Incrementally tail files that loggers are still writing, at a cost that depends only on the new data.

Each file has a stored offset: the byte after the last consumed line. A poll lists the directory and reads
each file whose size has changed from its offset to its last newline. The new rows and offsets are committed
in a single :mod:`journal <mastline.sources.journal>` transaction, so a failure at any point neither loses
nor duplicates a line.

A file that is replaced by a new one of the same name is read from the start, and line numbering continues.
Replacement is detected when the size is below the offset or when the fingerprint (``seam``, the bytes just
before the offset) changes. By default the fingerprint is only the newline, so no line is ever read twice.
If loggers rotate their files, set ``seam_bytes`` to about one line length to also detect a new file that
happens to have a newline at the same offset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import checkpoint, checkpoint_and_aggregate
from mastline.functions.numbers import null_as_false, sum_where
from mastline.sources.journal import Journal, StagedOutput
from mastline.sources.lines import read_preceding_bytes, line_spans, read_span_lines
from mastline.sources.listing import list_files
from mastline.sources.raw import filter_input_lines, parse_lines
from mastline.sources.tables import SCHEMAS, from_records
from mastline.streaming.runner import run_polling

_POSITIONS_SCHEMA = "file_path string, position bigint, lines_read bigint, size_seen bigint, seam binary"
_LEDGER_SCHEMA = (
    "machine string, poll_no int, start_byte bigint, end_byte bigint, held_bytes bigint, new_lines bigint, "
    "new_samples bigint, last_ts timestamp, mean_speed double"
)

# Callback that writes a poll's output, given the staging directory, poll number, new lines and per-file progress.
BatchWriter = Callable[[str, int, DataFrame, DataFrame], None]


def follow_raw_files(
    spark: SparkSession,
    source: str,
    store: str,
    poll_no: int | None = None,
    poll_seconds: int | None = None,
    seam_bytes: int = 1,
) -> DataFrame:
    """Parse newly completed lines in a directory's ``<machine>.csv`` files and append the samples exactly once.

    ``<store>/samples`` and ``<store>/ledger`` are plain Parquet tables. Returns the ledger, which has one row per
    machine and poll that consumed lines, with the byte range read, the number of trailing bytes left unconsumed
    and sample statistics. Polls that detect changes are numbered from 1, or from ``poll_no``.
    """

    def write_batch(
        staging_dir: str, batch_no: int, lines: DataFrame, progress: DataFrame
    ) -> None:
        samples = parse_lines(filter_input_lines(lines)).withColumn(
            "poll_no", F.lit(batch_no)
        )
        samples.write.options(**files.NO_LOCAL_CHECKSUMS).parquet(
            f"{staging_dir}/samples"
        )
        staged_samples = spark.read.schema(samples.schema).parquet(
            f"{staging_dir}/samples"
        )
        aggregations = (
            F.count("*").alias("new_samples"),
            F.max("ts").alias("last_ts"),
            F.avg("speed").alias("mean_speed"),
        )
        entries = filter_input_lines(progress.where("new_lines > 0")).withColumn(
            "poll_no", F.lit(batch_no)
        )
        ledger = entries.join(
            staged_samples.groupBy("machine").agg(*aggregations), "machine", "left"
        ).fillna({"new_samples": 0})
        ledger.to(from_records(spark, [], _LEDGER_SCHEMA).schema).write.parquet(
            f"{staging_dir}/ledger"
        )

    def poll_once() -> None:
        _poll(
            spark,
            source,
            "*.csv",
            False,
            store,
            lambda last_batch_no: max(last_batch_no + 1, poll_no or 0),
            write_batch,
            seam_bytes,
        )

    run_polling(spark, poll_once, poll_seconds)
    return _table(spark, f"{store}/ledger", _LEDGER_SCHEMA)


def deliver_new_lines(
    spark: SparkSession, source: str, lines: str, commit_no: int, seam_bytes: int = 1
) -> DataFrame:
    """Append newly completed lines from a store's files to the streaming source table, and return them."""
    # A table populated by other means has no offsets yet and may already contain some lines, so deduplicate against it.
    existing_lines = (
        None
        if Journal(spark, lines).last()
        else _table(spark, lines, SCHEMAS["raw_lines"])
    )

    def write_batch(
        staging_dir: str, batch_no: int, new_lines: DataFrame, progress: DataFrame
    ) -> None:
        deduplicated_df = (
            new_lines
            if existing_lines is None
            else new_lines.join(existing_lines, ["file_path", "seq"], "left_anti")
        )
        output_df = deduplicated_df.withColumn(
            "commit_no", F.lit(batch_no).cast("bigint")
        )
        output_df.write.options(**files.NO_LOCAL_CHECKSUMS).parquet(staging_dir)

    _poll(
        spark,
        source,
        "*",
        True,
        lines,
        lambda last_batch_no: commit_no,
        write_batch,
        seam_bytes,
    )
    return _table(spark, lines, SCHEMAS["raw_lines"]).where(
        F.col("commit_no") == commit_no
    )


def _poll(
    spark: SparkSession,
    source: str,
    pattern: str,
    recursive: bool,
    target: str,
    next_batch_no: Callable[[int], int],
    write_batch: BatchWriter,
    seam_bytes: int,
) -> None:
    if seam_bytes < 0:
        raise ValueError("seam_bytes cannot be negative")
    journal = Journal(spark, target)
    last_entry = journal.recover()
    listing = list_files(spark, source, pattern, recursive)
    empty_offsets = from_records(spark, [], _POSITIONS_SCHEMA)
    file_state = listing.files.join(
        last_entry.notes() if last_entry else empty_offsets, "file_path", "full"
    ).fillna(0, empty_offsets.columns)
    has_changed = null_as_false(F.col("size") != F.col("size_seen"))
    is_offset_in_range = F.col("size") >= F.col("position")
    fingerprint = read_preceding_bytes(
        listing, "position", F.when(has_changed & is_offset_in_range, F.length("seam"))
    )
    file_state = file_state.withColumn(
        "position",
        F.when(has_changed & (fingerprint != F.col("seam")), 0).otherwise(
            F.col("position")
        ),
    )
    aggregations = {
        "file_count": F.count_if(has_changed),
        "byte_count": sum_where(has_changed, F.expr("size - position")),
    }
    file_state, change_stats = checkpoint_and_aggregate(file_state, **aggregations)
    if not change_stats["file_count"]:
        return
    changed_listing = replace(
        listing, files=file_state.where(has_changed), **change_stats
    )
    batch_no = next_batch_no(last_entry.job if last_entry else 0)

    def stage_batch(staging_dir: str) -> StagedOutput:
        spans = line_spans(changed_listing, growing=True)
        consumed_by_file = spans.groupBy("file_path").agg(
            F.max("stop").alias("stop"), F.sum("lines").alias("lines")
        )
        progress = checkpoint(
            changed_listing.files.join(
                consumed_by_file, "file_path", "left"
            ).selectExpr(
                "file_path",
                "position AS start_byte",
                "coalesce(stop, position) AS end_byte",
                "size - coalesce(stop, position) AS held_bytes",
                "zeroifnull(lines) AS new_lines",
                "lines_read",
            )
        )
        write_batch(
            staging_dir, batch_no, read_span_lines(changed_listing, spans), progress
        )
        new_offsets = progress.selectExpr(
            "file_path", "end_byte", "lines_read + new_lines", "end_byte + held_bytes"
        )
        new_offsets = new_offsets.withColumn(
            "seam", read_preceding_bytes(listing, "end_byte", F.lit(seam_bytes))
        )
        return StagedOutput(
            file_state.where(~has_changed)
            .select(empty_offsets.columns)
            .union(new_offsets)
        )

    with journal.change(
        batch_no, stage_batch, after=last_entry.number if last_entry else 0
    ):
        pass


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else from_records(spark, [], schema)
    )
