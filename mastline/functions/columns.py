"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def collect_matching_values(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Given (condition, value) pairs, return an array of the values whose condition is true, in order."""
    return F.array_compact(
        F.array(*(F.when(condition, value) for condition, value in cases))
    )


def choose_by_index(index: ColumnOrName, choices: Iterable[Column]) -> Column:
    """Select the expression at a zero-based index without evaluating the others."""
    index = as_column(index)
    return F.coalesce(
        *(F.when(index == position, choice) for position, choice in enumerate(choices))
    )


def merge_column_dicts(
    column_dicts: Iterable[Mapping[str, Column]],
) -> dict[str, Column]:
    return {
        name: column for columns in column_dicts for name, column in columns.items()
    }
