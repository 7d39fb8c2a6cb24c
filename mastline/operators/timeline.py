"""Time-series operators for per-machine sample durations and runs of consecutive equal states."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.functions.clock import SECOND_US, micros_between
from mastline.functions.columns import ColumnOrName, as_column, alias_columns
from mastline.functions.numbers import micros_to_seconds
from mastline.operators.sequences import (
    MACHINE_KEYS,
    MinMax,
    NextValue,
    MedianGap,
    NearestChanges,
    RunNumber,
    SequenceFunction,
    apply_sequence_functions,
)

HAS_TIMESTAMP = "ts IS NOT NULL"


def default_step(median_gap_us: ColumnOrName) -> Column:
    """Return the duration of a machine's last sample: the median gap, or one second if that is zero or null."""
    gap = as_column(median_gap_us)
    return F.when(gap > 0, gap).otherwise(float(SECOND_US))


@dataclass(frozen=True)
class Durations(SequenceFunction):
    """Compute each sample's duration as the time to the next sample, ignoring null timestamps.

    The last sample uses the step interval: the column named by ``step`` if set, otherwise :func:`default_step`.
    """

    time: str = "ts"
    step: str | None = None

    def requires(self) -> Sequence[SequenceFunction]:
        return [NextValue(self.time) if self.step else MedianGap(self.time)]

    def step_us(self) -> Column:
        return (
            F.col(self.step) if self.step else default_step(f"median_gap_{self.time}")
        )

    def sample_us(self) -> Column:
        gap = micros_between(self.time, f"next_{self.time}")
        return F.when(F.isnotnull(self.time), F.coalesce(gap, self.step_us()))


@dataclass(frozen=True)
class RunLengths(SequenceFunction):
    """Compute the durations of a sample's previous, current and next state runs, or null if there is no such run."""

    state: str
    time: str = "ts"
    step: str | None = None

    def requires(self) -> Sequence[SequenceFunction]:
        return [
            Durations(self.time, self.step),
            NearestChanges(self.state, self.time),
            MinMax(self.time),
        ]

    def previous_us(self) -> Column:
        return micros_between(
            F.coalesce(f"previous_{self.state}_start", f"min_{self.time}"),
            f"{self.state}_start",
        )

    def own_us(self) -> Column:
        return self._length(
            F.coalesce(f"{self.state}_start", f"min_{self.time}"), f"{self.state}_end"
        )

    def next_us(self) -> Column:
        return self._length(f"{self.state}_end", f"next_{self.state}_end")

    def _length(self, start: ColumnOrName, end: str) -> Column:
        last_run_us = (
            micros_between(start, f"max_{self.time}")
            + Durations(self.time, self.step).step_us()
        )
        return F.coalesce(micros_between(start, end), last_run_us)


def with_durations(
    samples: DataFrame,
    *functions: SequenceFunction,
    keys: Sequence[str] = MACHINE_KEYS,
    step: str | None = None,
) -> DataFrame:
    """Add ``duration_us`` and ``step_us`` from :class:`Durations`, evaluating ``functions`` in the same pass."""
    durations = Durations(step=step)
    sequenced_df = apply_sequence_functions(samples, durations, *functions, keys=keys)
    return sequenced_df.withColumns(
        {"duration_us": durations.sample_us(), "step_us": durations.step_us()}
    )


def sample_durations(samples: DataFrame) -> DataFrame:
    """Return each timestamped sample's duration in seconds, which is used to weight all rates and shares."""
    return with_durations(samples.where(HAS_TIMESTAMP)).select(
        "machine",
        "seq",
        "ts",
        micros_to_seconds("duration_us").alias("duration_s"),
        F.isnull("next_ts").alias("is_last"),
    )


def state_runs(
    samples: DataFrame,
    state: Column,
    *functions: SequenceFunction,
    step: str | None = None,
    **aggregations: Column,
) -> DataFrame:
    """Aggregate consecutive samples with the same state into one row per run. ``state`` must be non-null where ``ts`` is.

    Returns ``machine``, ``state_run`` (1-based), ``state``, ``start_ts`` and ``end_ts`` (the first and last
    sample timestamps), ``sample_count``, ``duration_us`` and ``aggregations``, which may reference columns
    added by ``functions``. Samples with a null timestamp form one extra row per machine, with a null state.
    """
    states_df = samples.withColumn("state", F.when(F.isnotnull("ts"), state))
    return (
        with_durations(states_df, RunNumber("state"), *functions, step=step)
        .groupBy("machine", "state_run", "state")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("sample_count"),
            F.sum("duration_us").alias("duration_us"),
            *alias_columns(aggregations),
        )
    )
