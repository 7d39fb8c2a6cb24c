"""Raw logger files: headerless ``<machine>.csv`` files with eight semicolon-separated fields.

Jobs accept them as a folder path or as *lines*, a DataFrame of ``file_path`` (relative to the raw
folder), ``seq`` and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.errors import InputError
from mastline.functions.numbers import null_as_false, sum_where
from mastline.functions.text import is_not_blank
from mastline.sources.lines import read_lines
from mastline.sources.schema import FIELDS, parse_fields

# The data store prefix that the loggers upload to.
RAW_PREFIX = "real_data"

IS_INPUT_FILE = "endswith(file_path, '.csv') AND NOT contains(file_path, '/')"

RawSource = str | DataFrame


def filter_lines_by_prefix(lines: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Keep the lines of files under ``prefix``, and make their paths relative to it."""
    folder = f"{prefix.strip('/')}/".lstrip("/")
    matching_lines = lines.where(F.col("file_path").startswith(folder))
    return matching_lines.withColumn(
        "file_path", F.substr("file_path", F.lit(len(folder) + 1))
    )


def filter_input_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of top-level ``.csv`` logger files, and derive ``machine`` from the file name."""
    return lines.where(IS_INPUT_FILE).selectExpr(
        "*", "left(file_path, length(file_path) - length('.csv')) AS machine"
    )


def read_raw_lines(spark: SparkSession, source: RawSource) -> DataFrame:
    """Apply :func:`filter_input_lines` to a raw folder or a lines DataFrame. Raises if there are no logger files."""
    lines = filter_input_lines(
        read_lines(spark, source, "*.csv") if isinstance(source, str) else source
    )
    if lines.isEmpty():
        raise InputError("the raw input has no <machine>.csv file")
    return lines


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines."""
    return lines.where(is_not_blank("line_text"))


def parse_lines(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Parse each non-blank line into a sample. A malformed field becomes null without affecting other fields."""
    return _parse_cells(drop_blank_lines(lines), ["machine", "seq", *keep_columns])


def file_quality(lines: DataFrame) -> DataFrame:
    """Count, per logger file, the malformed lines and cells that lenient parsing would otherwise hide."""
    line_counts = lines.groupBy("machine", "line_text").agg(
        F.count("line_text").alias("copies")
    )
    parsed = _parse_cells(
        line_counts.withColumn("filled", is_not_blank("line_text")),
        ["machine", "copies", "filled", "cells"],
    )
    copies = F.col("copies")
    has_content = F.col("filled")
    cell_count = F.size("cells")
    bad_cells = sum(
        null_as_false(F.isnull(name) & is_not_blank(F.get("cells", position))).cast(
            "int"
        )
        for position, name in enumerate(FIELDS)
        if name != "fffid"
    )
    return parsed.groupBy("machine").agg(
        F.sum(copies).alias("line_count"),
        sum_where(~has_content, copies).alias("blank_lines"),
        sum_where(has_content & (cell_count < len(FIELDS)), copies).alias(
            "short_lines"
        ),
        sum_where(cell_count > len(FIELDS), copies).alias("long_lines"),
        sum_where(has_content, copies - 1).alias("repeated_lines"),
        F.sum(copies * bad_cells).alias("bad_cells"),
        sum_where(has_content & F.isnull("ts"), copies).alias("untimed_lines"),
    )


def _parse_cells(lines: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    cells = {name: F.get("cells", position) for position, name in enumerate(FIELDS)}
    return parse_fields(
        lines.withColumn("cells", F.split("line_text", ";")), keep_columns, cells
    )
