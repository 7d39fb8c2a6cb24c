"""Per-machine window functions that stay exact when a machine is split into skew partitions.

Each function starts as an ordinary window expression, and nothing else runs if no machine is split.
For a split machine, that expression gives a partition-local result. The first and last values of every
skew partition then form a small table, from which the function derives cross-partition state, such as
the value preceding a partition's first row. That table is checkpointed, so each step costs one extra
pass over the split machines regardless of how many steps are chained, and it is joined back without
another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastline.functions.clock import micros_between
from mastline.functions.columns import (
    ColumnOrName,
    merge_column_dicts,
    alias_columns,
    quoted,
)
from mastline.functions.numbers import null_as_false
from mastline.operators.lookup import LookupTable
from mastline.operators.parts import (
    PART,
    in_split_machine,
    has_split_machines,
    get_order_columns,
    with_skew_partitions,
)

MACHINE_KEYS = ("machine",)

Columns = dict[str, Column]


class WindowSpecs:
    """Window specs for one partitioning and ordering. All share a single sort, except :meth:`later`."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]) -> None:
        self._group = Window.partitionBy(*keys)
        self._order = order
        self.ordered = self._group.orderBy(*map(F.asc_nulls_last, order))
        self.before = self.ordered.rowsBetween(Window.unboundedPreceding, -1)
        self.so_far = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.whole = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def earlier(self, value: ColumnOrName) -> Column:
        """Return the nearest non-null value before the current row."""
        return F.last(value, ignorenulls=True).over(self.before)

    def later(self, value: ColumnOrName) -> Column:
        """Return the nearest non-null value after the current row."""
        descending_window = self._group.orderBy(*map(F.desc_nulls_first, self._order))
        return F.last(value, ignorenulls=True).over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class SequenceFunction:
    """Base class for a window function and its correction at skew partition boundaries.

    Each step returns the columns it sets, keyed by name. Columns whose name starts with an underscore
    are temporary and are dropped from the output.
    """

    def requires(self) -> Sequence[SequenceFunction]:
        """Return the functions whose :meth:`first_pass` this one depends on."""
        return ()

    def first_pass(self, windows: WindowSpecs) -> Columns:
        """Return window expressions over the input columns."""
        return {}

    def second_pass(self, windows: WindowSpecs) -> Columns:
        """Return window expressions that may also reference first-pass columns."""
        return {}

    def edges(self) -> Sequence[str]:
        """Return the columns whose first and last non-null values are recorded per skew partition.

        See :func:`part_first_value` and :func:`part_last_value`.
        """
        return ()

    def tallied(self) -> Columns:
        """Return values to count per machine. :meth:`across` gets an extra row with ``_count`` per distinct value."""
        return {}

    def across(self, windows: WindowSpecs) -> Columns:
        """Return window expressions over a machine's skew partitions, with one input row per partition."""
        return {}

    def mend(self) -> Columns:
        """Return the results corrected with the :meth:`across` columns, which are null for unsplit machines."""
        return {}


def part_first_value(column: str) -> Column:
    return F.col(f"_first_{column}")


def part_last_value(column: str) -> Column:
    return F.col(f"_last_{column}")


def apply_sequence_functions(
    df: DataFrame, *functions: SequenceFunction, keys: Sequence[str] = MACHINE_KEYS
) -> DataFrame:
    """Add the functions' output columns to every row. ``keys`` may partition more finely than by machine.

    Rows are ordered by time, unless they come from :func:`~mastline.operators.parts.with_skew_partitions`
    with a different order.
    """
    functions = tuple(dict.fromkeys(_expand_dependencies(functions)))
    partitioned_df = df if PART in df.columns else with_skew_partitions(df)
    partition_keys = [*keys, PART] if has_split_machines(partitioned_df) else list(keys)
    windows = WindowSpecs(partition_keys, get_order_columns(partitioned_df))

    result = partitioned_df.withColumns(
        merge_column_dicts(function.first_pass(windows) for function in functions)
    )
    result = result.withColumns(
        merge_column_dicts(function.second_pass(windows) for function in functions)
    )
    if has_split_machines(partitioned_df):
        boundary_df = _compute_boundary_state(
            result.where(in_split_machine(partitioned_df)), keys, windows, functions
        )
        result = result.join(
            LookupTable.build(boundary_df, partition_keys).hinted("shuffle_hash"),
            partition_keys,
            "left",
        )
        result = result.withColumns(
            merge_column_dicts(function.mend() for function in functions)
        )

    input_columns = {name.lower() for name in df.columns}
    added_columns = [
        name
        for name in result.columns
        if name.lower() not in input_columns and not name.startswith("_")
    ]
    return result.selectExpr(*map(quoted, df.columns), *added_columns)


def with_machine_totals(
    samples: DataFrame,
    totals: Mapping[str, Column],
    keys: Sequence[str] = MACHINE_KEYS,
    unshuffled: DataFrame | None = None,
) -> DataFrame:
    """Add per-machine aggregates to every sample.

    If the samples are known to be unsplit, a window is enough, since they are about to be sorted by
    machine anyway. Otherwise the aggregates are precomputed, using ``unshuffled`` (the same rows before
    the shuffle) if given.
    """
    if PART in samples.columns and not has_split_machines(samples):
        unbounded_window = WindowSpecs(keys, get_order_columns(samples)).whole
        return samples.withColumns(
            {name: total.over(unbounded_window) for name, total in totals.items()}
        )
    source_df = samples if unshuffled is None else unshuffled
    return LookupTable.build(
        source_df.groupBy(*keys).agg(*alias_columns(totals)), keys
    ).attach(samples, *totals)


def _expand_dependencies(
    functions: Iterable[SequenceFunction],
) -> Iterator[SequenceFunction]:
    for function in functions:
        yield from _expand_dependencies(function.requires())
        yield function


def _compute_boundary_state(
    df: DataFrame,
    keys: Sequence[str],
    windows: WindowSpecs,
    functions: Sequence[SequenceFunction],
) -> DataFrame:
    """Return one row per skew partition, with the state the functions need from the machine's other partitions."""
    boundary_values = {}
    for name in dict.fromkeys(
        name for function in functions for name in function.edges()
    ):
        boundary_values[f"_first_{name}"] = F.first(name, ignorenulls=True).over(
            windows.so_far
        )
        boundary_values[f"_last_{name}"] = F.last(name, ignorenulls=True).over(
            windows.so_far
        )
    is_last_row = F.isnull(F.lead(PART).over(windows.ordered))
    counted_columns = merge_column_dicts(function.tallied() for function in functions)

    projected_df = df.select(
        *keys,
        *alias_columns(counted_columns),
        F.when(is_last_row, F.struct(PART, *alias_columns(boundary_values))).alias(
            "_edges"
        ),
    )
    grouped = projected_df.groupingSets(
        [[*keys, name] for name in (*counted_columns, "_edges")],
        *keys,
        *counted_columns,
        "_edges",
    )
    summary_df = grouped.agg(F.count("*").alias("_count")).select("*", "_edges.*")
    state_columns = merge_column_dicts(
        function.across(WindowSpecs(keys, [PART])) for function in functions
    )
    return summary_df.select(*keys, PART, *alias_columns(state_columns)).where(
        F.isnotnull(PART)
    )


@dataclass(frozen=True)
class PreviousValue(SequenceFunction):
    """Add ``previous_<column>``, the nearest non-null value before the current row."""

    column: str

    def first_pass(self, windows: WindowSpecs) -> Columns:
        return {f"previous_{self.column}": windows.earlier(self.column)}

    def edges(self) -> Sequence[str]:
        return [self.column]

    def across(self, windows: WindowSpecs) -> Columns:
        return {f"_before_{self.column}": windows.earlier(part_last_value(self.column))}

    def mend(self) -> Columns:
        return {
            f"previous_{self.column}": F.coalesce(
                f"previous_{self.column}", f"_before_{self.column}"
            )
        }


@dataclass(frozen=True)
class NextValue(SequenceFunction):
    """Add ``next_<column>``, the nearest non-null value after the current row."""

    column: str

    def first_pass(self, windows: WindowSpecs) -> Columns:
        return {
            f"next_{self.column}": F.expr(f"lead({self.column}) IGNORE NULLS").over(
                windows.ordered
            )
        }

    def edges(self) -> Sequence[str]:
        return [self.column]

    def across(self, windows: WindowSpecs) -> Columns:
        return {f"_after_{self.column}": windows.later(part_first_value(self.column))}

    def mend(self) -> Columns:
        return {
            f"next_{self.column}": F.coalesce(
                f"next_{self.column}", f"_after_{self.column}"
            )
        }


@dataclass(frozen=True)
class RowNumber(SequenceFunction):
    """Add the 1-based row number within each machine's history."""

    name: str

    def first_pass(self, windows: WindowSpecs) -> Columns:
        return {self.name: F.count("*").over(windows.so_far)}

    def edges(self) -> Sequence[str]:
        return [self.name]

    def across(self, windows: WindowSpecs) -> Columns:
        return {"_rows_before": F.sum(part_last_value(self.name)).over(windows.before)}

    def mend(self) -> Columns:
        return {self.name: F.zeroifnull("_rows_before") + F.col(self.name)}


@dataclass(frozen=True)
class RunningSum(SequenceFunction):
    """Add ``running_<column>``, the sum through the current row, and ``total_<column>``, the machine's total."""

    column: str

    def first_pass(self, windows: WindowSpecs) -> Columns:
        total = F.sum(self.column)
        return {
            f"running_{self.column}": total.over(windows.so_far),
            f"total_{self.column}": total.over(windows.whole),
        }

    def edges(self) -> Sequence[str]:
        return [f"running_{self.column}"]

    def across(self, windows: WindowSpecs) -> Columns:
        total = F.sum(part_last_value(f"running_{self.column}"))
        return {
            f"_offset_{self.column}": total.over(windows.before),
            f"_total_{self.column}": total.over(windows.whole),
        }

    def mend(self) -> Columns:
        return {
            f"running_{self.column}": F.zeroifnull(f"_offset_{self.column}")
            + F.col(f"running_{self.column}"),
            f"total_{self.column}": F.coalesce(
                f"_total_{self.column}", f"total_{self.column}"
            ),
        }


@dataclass(frozen=True)
class MinMax(SequenceFunction):
    """Add ``min_<column>`` and ``max_<column>``, the minimum and maximum per machine."""

    column: str

    def first_pass(self, windows: WindowSpecs) -> Columns:
        return {
            f"min_{self.column}": F.min(self.column).over(windows.whole),
            f"max_{self.column}": F.max(self.column).over(windows.whole),
        }

    def edges(self) -> Sequence[str]:
        return [f"min_{self.column}", f"max_{self.column}"]

    def across(self, windows: WindowSpecs) -> Columns:
        min_col, max_col = self.edges()
        return {
            f"_{min_col}": F.min(part_last_value(min_col)).over(windows.whole),
            f"_{max_col}": F.max(part_last_value(max_col)).over(windows.whole),
        }

    def mend(self) -> Columns:
        return {name: F.coalesce(f"_{name}", name) for name in self.edges()}


@dataclass(frozen=True)
class MedianGap(SequenceFunction):
    """Add ``median_gap_<time>``, the exact median gap in microseconds between consecutive non-null timestamps.

    Only a count per distinct gap is needed, and cardinality stays low: n distinct gaps span about n^2/2
    clock ticks and must fit within the history, so ten years at millisecond resolution has under a million.
    """

    time: str

    def requires(self) -> Sequence[SequenceFunction]:
        return [NextValue(self.time)]

    def second_pass(self, windows: WindowSpecs) -> Columns:
        return {
            f"median_gap_{self.time}": F.percentile(
                self.tallied()[f"_gap_{self.time}"], 0.5
            ).over(windows.whole)
        }

    def edges(self) -> Sequence[str]:
        return [self.time]

    def tallied(self) -> Columns:
        return {f"_gap_{self.time}": micros_between(self.time, f"next_{self.time}")}

    def across(self, windows: WindowSpecs) -> Columns:
        boundary_gap = micros_between(
            windows.earlier(part_last_value(self.time)), part_first_value(self.time)
        )
        gap = F.coalesce(f"_gap_{self.time}", boundary_gap)
        return {
            f"_median_{self.time}": F.percentile(gap, 0.5, F.col("_count")).over(
                windows.whole
            )
        }

    def mend(self) -> Columns:
        return {
            f"median_gap_{self.time}": F.coalesce(
                f"_median_{self.time}", f"median_gap_{self.time}"
            )
        }


@dataclass(frozen=True)
class RunNumber(SequenceFunction):
    """Add ``<state>_run``, the 1-based index of the row's run of consecutive equal states. Nulls are ignored."""

    state: str

    def requires(self) -> Sequence[SequenceFunction]:
        return [PreviousValue(self.state)]

    def second_pass(self, windows: WindowSpecs) -> Columns:
        state_changed = F.col(self.state) != F.col(f"previous_{self.state}")
        return {f"{self.state}_run": F.count_if(state_changed).over(windows.so_far) + 1}

    def edges(self) -> Sequence[str]:
        return [self.state, f"{self.state}_run"]

    def across(self, windows: WindowSpecs) -> Columns:
        changes_within_parts = F.zeroifnull(
            F.sum(part_last_value(f"{self.state}_run") - 1).over(windows.before)
        )
        starts_new_run = _part_starts_new_run(self.state, windows)
        return {
            f"_changes_{self.state}": changes_within_parts
            + F.count_if(starts_new_run).over(windows.before),
            f"_opens_{self.state}": starts_new_run,
        }

    def mend(self) -> Columns:
        boundary_increment = null_as_false(
            F.col(f"_opens_{self.state}") & _has_seen_state(self.state)
        ).cast("int")
        return {
            f"{self.state}_run": F.zeroifnull(f"_changes_{self.state}")
            + boundary_increment
            + F.col(f"{self.state}_run")
        }


@dataclass(frozen=True)
class NearestChanges(SequenceFunction):
    """Add the timestamps of the two nearest state changes on each side of the row, or null where there is none.

    The output columns are listed in :attr:`names`. Rows with a null state and time are ignored.
    """

    state: str
    time: str

    @property
    def names(self) -> tuple[str, str, str, str]:
        """Output column names in time order: previous run start, current run start and end, next run end."""
        return (
            f"previous_{self.state}_start",
            f"{self.state}_start",
            f"{self.state}_end",
            f"next_{self.state}_end",
        )

    def requires(self) -> Sequence[SequenceFunction]:
        return [PreviousValue(self.state)]

    def first_pass(self, windows: WindowSpecs) -> Columns:
        return {
            self._own("change"): F.when(
                F.col(self.state) != windows.earlier(self.state), F.col(self.time)
            )
        }

    def second_pass(self, windows: WindowSpecs) -> Columns:
        change_col = self._own("change")
        lag_1, lag_2, lead_1, lead_2 = (
            F.expr(f"{function_name}({change_col}, {offset}) IGNORE NULLS").over(
                windows.ordered
            )
            for function_name in ("lag", "lead")
            for offset in (1, 2)
        )
        change_times = (
            F.when(F.isnull(change_col), lag_2).otherwise(lag_1),
            F.coalesce(change_col, lag_1),
            lead_1,
            lead_2,
        )
        return dict(zip(self.names, change_times))

    def edges(self) -> Sequence[str]:
        return [self.state, self.time, *self.names]

    def across(self, windows: WindowSpecs) -> Columns:
        previous_start, start, end, next_end = self.names
        boundary_change = F.when(
            _part_starts_new_run(self.state, windows), part_first_value(self.time)
        )
        latest_changes = [
            part_last_value(start),
            part_last_value(previous_start),
            boundary_change,
        ]
        earliest_changes = [
            boundary_change,
            part_first_value(end),
            part_first_value(next_end),
        ]
        previous_change = windows.earlier(F.coalesce(*latest_changes))
        next_change = windows.later(F.coalesce(*earliest_changes))
        return {
            self._own("opening"): boundary_change,
            self._own("back"): previous_change,
            self._own("far_back"): windows.earlier(
                _second_non_null(*latest_changes, previous_change)
            ),
            self._own("ahead"): next_change,
            self._own("far_ahead"): windows.later(
                _second_non_null(*earliest_changes, next_change)
            ),
        }

    def mend(self) -> Columns:
        previous_start, start, end, next_end = self.names
        has_state = _has_seen_state(self.state)
        boundary_change = F.col(self._own("opening"))
        preceding = (
            start,
            previous_start,
            F.when(has_state, boundary_change),
            self._own("back"),
            self._own("far_back"),
        )
        following = (
            F.when(~has_state, boundary_change),
            end,
            next_end,
            self._own("ahead"),
            self._own("far_ahead"),
        )
        change_times = (
            _second_non_null(*preceding),
            F.coalesce(*preceding),
            F.coalesce(*following),
            _second_non_null(*following),
        )
        return dict(zip(self.names, change_times))

    def _own(self, name: str) -> str:
        return f"_{name}_{self.state}"


def true_run_number(state: str) -> Column:
    """Return the number of true runs started at or before the current row.

    Requires :class:`RunNumber` on a boolean state, and relies on true and false runs alternating.
    """
    return F.shiftright(F.col(f"{state}_run") + F.col(state).cast("int"), 1)


def _part_starts_new_run(state: str, windows: WindowSpecs) -> Column:
    """Return whether a skew partition's first state differs from the previous partition's last state."""
    return part_first_value(state) != windows.earlier(part_last_value(state))


def _has_seen_state(state: str) -> Column:
    """Return whether the row's skew partition has had a non-null state yet. Only valid before boundary correction."""
    return F.isnotnull(F.coalesce(state, f"previous_{state}"))


def _second_non_null(first: ColumnOrName, *rest: ColumnOrName) -> Column:
    second = F.when(F.isnotnull(first), F.coalesce(*rest))
    return second.otherwise(_second_non_null(*rest)) if len(rest) > 1 else second
