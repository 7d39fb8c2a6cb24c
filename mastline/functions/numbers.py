"""Numeric expressions for sensor readings and durations.

Durations are summed in microseconds and converted to other units last. These sums are exact in any order, so
metrics do not depend on partitioning, and a value exactly at a threshold compares as equal to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mastline.functions.clock import HOUR_US, SECOND_US
from mastline.functions.columns import ColumnOrName, as_column


def null_as_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    low = F.lit(low).cast("double")
    high = F.lit(high).cast("double")
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def micros_to_seconds(micros: ColumnOrName) -> Column:
    return as_column(micros) / SECOND_US


def micros_to_hours(micros: ColumnOrName) -> Column:
    return as_column(micros) / HOUR_US


def rate_per_hour(count: ColumnOrName, micros: ColumnOrName) -> Column:
    return safe_divide(as_column(count) * float(HOUR_US), micros)


def sum_columns(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Return a sum aggregate for each column, keyed by the same name."""
    return {name: F.sum(column) for name, column in columns.items()}


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum a value over the rows that match a condition, returning 0 if none match."""
    return F.zeroifnull(F.sum(F.when(as_column(condition), as_column(value))))


def sum_duration_where(condition: ColumnOrName) -> Column:
    """Sum ``duration_us`` over the rows that match a condition."""
    return sum_where(condition, "duration_us")
