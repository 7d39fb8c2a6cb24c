"""Read a folder of text files as numbered lines or CSV records, directly from the files.

Tasks first :mod:`scan <mastline.sources.blocks>` the files block by block. Running sums over the block
statistics give each block a *span*: the byte range of its complete lines or records, and the number of the first.
Only the spans are checkpointed. Any task can then read any span, as often as a job needs it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mastline.checkpoints import checkpoint
from mastline.functions.numbers import null_as_false
from mastline.functions.text import is_not_blank, concat_text
from mastline.operators.parts import with_size_hint
from mastline.sources import blocks
from mastline.sources.listing import FileListing, list_files
from mastline.tuning import BLOCK_BYTES, task_count

_BLOCKS_PER_TASK = 16


def read_lines(
    spark: SparkSession, folder: str, pattern: str = "*", subfolders: bool = False
) -> DataFrame:
    """Return one row per line: the relative ``file_path``, ``seq`` (the line number) and ``line_text``.

    Every matching file is included. An empty file yields a single row with ``seq`` 0 and null text.
    Data appended to a file after this call is not read.
    """
    listing = list_files(spark, folder, pattern, subfolders)
    empty_files = listing.files.where("size = 0").selectExpr(
        "file_path", "0L", "string(NULL)"
    )
    return read_span_lines(listing, line_spans(listing)).union(empty_files)


def line_spans(listing: FileListing, growing: bool = False) -> DataFrame:
    """Compute the spans of the listed files: ``file_path``, ``start``, ``stop``, ``lines`` and ``lines_before``.

    With ``growing``, each file resumes at its ``position`` offset, after ``lines_read`` lines, and is read only
    up to its last line feed. No byte before the line feed at that offset is read.
    """
    block_stats = _scan_blocks(
        listing,
        F.col("position") if growing else F.lit(0),
        quoted=False,
        growing=growing,
    )
    lines_before = _sum_over_previous_blocks("lines")
    if growing:
        block_stats = block_stats.join(
            listing.files.select("file_path", "lines_read"), "file_path"
        )
        lines_before += F.col("lines_read")
    spans = block_stats.select(
        "file_path",
        "start",
        "stop",
        "lines",
        "line_end",
        lines_before.alias("lines_before"),
    )
    return _checkpoint_spans(spans, listing)


def read_span_lines(listing: FileListing, spans: DataFrame) -> DataFrame:
    """Read the ``file_path``, ``seq`` and ``line_text`` of every line in the given :func:`line_spans`."""
    plain_text_defaults = {
        "quoted": F.lit(False),
        "encoding": F.lit("UTF-8"),
        "records_before": F.lit(0),
    }
    return _read_spans(listing, spans.withColumns(plain_text_defaults)).drop(
        "record_no"
    )


def read_preceding_bytes(
    listing: FileListing, offset_col: str, count: Column
) -> Column:
    """Read up to ``count`` bytes before the offset in ``offset_col`` from the file at each row's ``file_path``."""
    read_before = partial(blocks.read_before, listing.folder)

    def read(paths: pa.Array, offsets: pa.Array, counts: pa.Array) -> pa.Array:
        return read_before(paths, offsets, counts)

    return F.arrow_udf(read, "binary").asNondeterministic()(
        "file_path", offset_col, count
    )


@dataclass(frozen=True)
class CsvFiles:
    """CSV files whose quoted cells may contain line breaks, even across block boundaries.

    A file that is not valid UTF-8 is decoded with :data:`~mastline.sources.blocks.FALLBACK_ENCODING`, so that
    writing it in its ``encoding`` reproduces the original bytes. A file whose malformed quoting makes record
    boundaries ambiguous has a ``fault`` and is read line by line.
    """

    listing: FileListing
    spans: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str, pattern: str = "*") -> CsvFiles:
        listing = list_files(spark, folder, pattern)
        block_stats = _scan_blocks(listing, F.lit(0), quoted=True, growing=False)
        # These windows process only one row per block, regardless of file size.
        block_window = Window.partitionBy("file_path").orderBy("start")
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        file_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        # A block either resets the quote state regardless of its initial state, or preserves or toggles it.
        toggle_count = _sum_over_previous_blocks(
            F.col("outside.ends_inside").cast("int")
        )
        resets_state = F.col("outside.ends_inside") == F.col("inside.ends_inside")
        toggles_at_reset = F.zeroifnull(
            F.max(F.when(resets_state, F.col("reversals"))).over(preceding_window)
        )
        actual_stats = F.when(
            (F.col("reversals") - toggles_at_reset) % 2 == 1, F.col("inside")
        ).otherwise(F.col("outside"))
        resolved_blocks = block_stats.withColumn("reversals", toggle_count).withColumn(
            "actual", actual_stats
        )

        stray_quote_offset = F.min("actual.stray_quote").over(file_window)
        fault = F.coalesce(
            concat_text("text follows the closing quote at byte ", stray_quote_offset),
            F.when(
                F.last("actual.ends_inside").over(file_window),
                "a quoted cell is never closed",
            ),
        )
        file_stats = {
            name: F.min(name).over(file_window) for name in ("bad_byte", "first_text")
        }
        file_stats |= {
            name: F.first(name).over(file_window)
            for name in ("line_end", "byte_order_mark")
        }
        validated_blocks = resolved_blocks.withColumns(
            file_stats | {"fault": fault, "size": F.max("stop").over(file_window)}
        )

        has_valid_quoting = F.isnull("fault")
        numbered_blocks = validated_blocks.withColumns(
            {
                "quoted": has_valid_quoting,
                "encoding": F.when(F.isnull("bad_byte"), "UTF-8").otherwise(
                    blocks.FALLBACK_ENCODING
                ),
                "begins": F.when(
                    has_valid_quoting, F.col("actual.first_record")
                ).otherwise(F.col("start")),
                "lines_before": _sum_over_previous_blocks("lines")
                + F.when(has_valid_quoting, F.col("actual.skipped_lines")).otherwise(0),
                "records_before": _sum_over_previous_blocks("actual.records"),
            }
        )
        bounds = {
            "start": F.col("begins"),
            "stop": F.coalesce(F.lead("begins").over(block_window), "size"),
        }
        spans = numbered_blocks.where("begins IS NOT NULL").withColumns(bounds)
        return cls(
            listing,
            _checkpoint_spans(
                spans.drop("outside", "inside", "actual", "reversals", "begins"),
                listing,
            ),
        )

    def forms(self) -> DataFrame:
        """Return the format of each non-blank file, and its first ``bad_byte`` if it is not valid UTF-8."""
        return self._first_spans().select(
            "file_path", "encoding", "line_end", "byte_order_mark", "bad_byte", "fault"
        )

    def records(self) -> DataFrame:
        """Return every record: ``file_path``, ``seq`` (its first line number), ``record_no`` and ``line_text``.

        In a file without a ``fault``, ``record_no`` is the 0-based index among non-blank records.
        """
        return _read_spans(self.listing, self.spans)

    def first_records(self) -> DataFrame:
        """Return the first non-blank record of each file, reading only one block per file."""
        return _read_spans(self.listing, self._first_spans()).where(
            (F.col("record_no") == 0) & is_not_blank("line_text")
        )

    def _first_spans(self) -> DataFrame:
        return self.spans.where(
            null_as_false(
                F.col("first_text").between(F.col("start"), F.col("stop") - 1)
            )
        )


def _sum_over_previous_blocks(column: Column | str) -> Column:
    """Sum a column over the preceding blocks of the same file."""
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(column).over(preceding_window))


def _scan_blocks(
    listing: FileListing, start_offset: Column, quoted: bool, growing: bool
) -> DataFrame:
    size = F.col("size")
    block_size = BLOCK_BYTES.of(listing.files)
    starts = F.explode(F.sequence(start_offset, size - 1, F.lit(block_size))).alias(
        "start"
    )
    ranges = listing.files.where(start_offset < size).select(
        "file_path", "size", starts
    )
    ranges = _repartition_blocks(
        ranges.withColumn("stop", F.least(F.col("start") + block_size, size)), listing
    )
    return ranges.mapInArrow(
        partial(blocks.survey, listing.folder, quoted, growing),
        from_arrow_schema(blocks.BLOCK_STATS_SCHEMA),
    )


def _repartition_blocks(ranges: DataFrame, listing: FileListing) -> DataFrame:
    """Repartition block ranges, sizing the partition count to the amount of text they cover."""
    full_blocks = listing.byte_count // BLOCK_BYTES.of(ranges)
    num_partitions = max(
        min(listing.file_count + full_blocks, task_count(ranges)),
        full_blocks // _BLOCKS_PER_TASK,
        1,
    )
    return ranges.repartition(num_partitions, "file_path", "start")


def _checkpoint_spans(spans: DataFrame, listing: FileListing) -> DataFrame:
    return checkpoint(
        with_size_hint(_repartition_blocks(spans, listing), listing.byte_count)
    )


def _read_spans(listing: FileListing, spans: DataFrame) -> DataFrame:
    schema = "file_path string, seq bigint, record_no bigint, line_text binary"
    lines = spans.mapInArrow(partial(blocks.read_spans, listing.folder), schema)
    return lines.withColumn("line_text", F.col("line_text").cast("string"))
