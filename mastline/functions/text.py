"""Expressions for parsing numbers and CSV cells from logger text and formatting metrics for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mastline.functions.columns import ColumnOrName, as_column

# Largest absolute epoch millisecond value that fits a 64-bit nanosecond timestamp (years 1677 to 2262).
MAX_EPOCH_MS = 9_223_372_036_854

# Possessive quantifiers prevent backtracking, so long malformed lines take linear time and cannot overflow the stack.
_DECIMAL_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_BOOLEAN_PATTERN = r"^\s*+(?i:true|false|1|0)\s*+\z"
_PLAIN_LINE_PATTERN = r"^[0-9.,;-]*+(?i:true|false)?+\z"
_RAW_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"(?=,)|[^,]*+),'
_CSV_CELL_PATTERN = r'"?((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return as_column(text).rlike(r"\S")


def is_plain_line(line: ColumnOrName) -> Column:
    """Check that a line contains nothing a cast could misparse as a number. This is true of nearly all lines."""
    return as_column(line).rlike(_PLAIN_LINE_PATTERN)


def parse_decimal(cell: ColumnOrName, in_plain_line: Column) -> Column:
    """Parse an ASCII decimal as a double, returning null if it is invalid.

    A cast alone also accepts ``1d`` and ``0x1p3``, so cells are validated unless :func:`is_plain_line` is true.
    """
    cell = as_column(cell)
    return F.when(
        F.when(in_plain_line, cell != "").otherwise(cell.rlike(_DECIMAL_PATTERN)),
        cell.try_cast("double"),
    )


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating any fraction. Out-of-range values become null."""
    return F.when(
        F.abs(epoch_ms) < MAX_EPOCH_MS + 1,
        F.timestamp_millis(as_column(epoch_ms).cast("bigint")),
    )


def parse_boolean(cell: ColumnOrName) -> Column:
    """Parse ``true``/``1`` or ``false``/``0`` case-insensitively, returning null for anything else."""
    cell = as_column(cell)
    return F.when(cell.rlike(_BOOLEAN_PATTERN), cell.try_cast("boolean"))


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into cells and strip their enclosing quotes. Inner quotes remain escaped as ``""``."""
    line = as_column(line)
    regex_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN)
    )
    return F.when(line.contains('"'), regex_cells).otherwise(F.split(line, ","))


def split_csv_line_raw(line: ColumnOrName) -> Column:
    """Split a CSV line into cells, preserving quotes so that joining with commas reproduces the line."""
    line = as_column(line)
    regex_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_RAW_CSV_CELL_PATTERN)
    )
    return F.when(line.contains('"'), regex_cells).otherwise(F.split(line, ","))


def quote_csv_cell(text: Column) -> Column:
    """Format text as a CSV cell, quoting it only when necessary. Null becomes an empty string."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def csv_text(cell: Column) -> Column:
    """Unescape the doubled quotes in a cell returned by :func:`split_csv_line`."""
    return F.replace(cell, F.lit('""'), F.lit('"'))


def format_fixed(value: ColumnOrName, decimals: int) -> Column:
    """Format a double's exact value with half-even rounding and no digit grouping, independent of locale."""
    return F.call_function("format_number", value, F.lit(f"{0:.{decimals}f}"))


def format_percent(fraction: ColumnOrName, decimals: int) -> Column:
    return F.concat(format_fixed(as_column(fraction) * 100.0, decimals), F.lit("%"))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and string columns."""
    return F.concat(*map(F.lit, parts))
