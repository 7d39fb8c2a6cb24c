"""Incremental processing that rereads only the part of a machine's history that a batch can affect.

New samples change a machine's results only from shortly before the earliest of them. A job therefore
processes the machine's *tail*: its samples from a *landmark* on, where a landmark is the timestamp of an
earlier sample at which the job can safely resume. Anything needed from before that point is stored as
per-machine totals, which are updated with the delta that the new samples cause in the tail.

Landmarks are retained at exponentially decreasing density: the first and last in each power-of-two age
bucket. An on-time batch thus rereads a handful of samples, and a late batch a small multiple of its
lateness, regardless of the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import checkpoint, checkpoint_to_parquet
from mastline.functions.clock import HOUR_US, floor_div, micros_between
from mastline.functions.columns import ColumnOrName, alias_columns
from mastline.functions.numbers import null_as_false
from mastline.operators.lookup import LookupTable
from mastline.operators.parts import (
    PART,
    has_split_machines,
    sort_task_count,
    with_skew_partitions,
)
from mastline.operators.sequences import (
    MACHINE_KEYS,
    NextValue,
    PreviousValue,
    apply_sequence_functions,
)
from mastline.operators.timeline import HAS_TIMESTAMP, default_step
from mastline.settings import Polling
from mastline.streaming.runner import for_each_batch
from mastline.streaming.store import EVER, NEVER, History, KeyedTable, HistorySnapshot

# A sample's position: its timestamp in epoch microseconds. Landmarks use the same unit.
POSITION_COLUMN = "place"
# The duration assigned to a machine's last sample, which cannot be derived from the tail alone.
STEP_COLUMN = "usual_step_us"

_STATE_SCHEMA = "machine string, landmarks array<bigint>, gaps map<bigint, bigint>, old_step_us double"
# This many machines with the longest lookback get their own scan predicates, so they do not widen the scan for the rest.
_MAX_NAMED_MACHINES = 32


@dataclass(frozen=True, eq=False)
class LookbackSpec:
    """The state and history that an incremental job requires."""

    # Column names and types of the job's per-machine totals.
    totals: Mapping[str, str]
    # Predicate for the timed samples whose gaps determine the step; None if the job needs no step.
    stepping: Column | bool | None = True
    # Predicate for the timed samples at which the job can resume.
    landmarks: Column | bool = True
    # Whether a full read of a machine's history includes null-timestamp samples. If False, they are never reread.
    untimed: bool = False
    # The job's settings. Totals computed with different settings cannot be reused.
    settings: Sequence[Any] = ()

    def place(self) -> Column:
        return F.coalesce(F.unix_micros("ts"), F.lit(EVER if self.untimed else None))


def landmark_before(position: ColumnOrName) -> Column:
    """Return the latest of a machine's ``landmarks`` before ``position``, or null if there is none."""
    return F.array_max(
        F.filter("landmarks", lambda landmark: landmark < F.coalesce(position))
    )


@dataclass(frozen=True)
class Tail:
    """The tails of the machines affected by a batch.

    ``machines`` has one row per machine, with its stored totals and the ``start`` of its tail. ``samples``
    has the same columns, plus an ``is_new`` flag.
    """

    machines: DataFrame
    samples: DataFrame
    has_past: bool
    # Each machine's updated landmarks and gap counts.
    marks: DataFrame

    def updated(
        self,
        aggregate: Callable[[DataFrame], DataFrame],
        stored: DataFrame | None = None,
        keys: Sequence[str] = MACHINE_KEYS,
    ) -> DataFrame:
        """Add the batch's change in ``aggregate`` over the tails to the stored sums, by default the machine totals."""
        current = aggregate(self.samples)
        if not self.has_past:
            return current
        value_columns = current.drop(*keys).columns
        previous = aggregate(
            self.samples.where("NOT is_new").withColumn(
                STEP_COLUMN, F.col("old_step_us")
            )
        )
        terms = (
            (self.machines if stored is None else stored)
            .select(current.columns)
            .union(current)
        )
        terms = terms.union(
            previous.withColumns({name: -F.col(name) for name in value_columns})
        )
        return terms.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )


@dataclass(frozen=True)
class StoredBatch:
    """A persisted micro-batch: its ``new`` samples joined to their machines' totals, plus prior history and state."""

    batch_id: int
    new: DataFrame
    recall: LookbackSpec
    past: HistorySnapshot
    state: DataFrame

    def machines(
        self, new_samples: DataFrame | None = None, **aggregates: Column
    ) -> DataFrame:
        """Return one row per machine in the batch, with totals, ``landmarks``, ``first_new`` and any extra aggregates.

        The totals are null for a machine that is seen for the first time.
        """
        ts_us = F.unix_micros("ts")
        bounds = {
            "first_new": F.coalesce(F.min(ts_us), F.lit(NEVER)),
            "last_new": F.max(ts_us),
        }
        all_aggregates = {**bounds, "new_rows": F.count("*"), **aggregates}
        machine_stats = (
            (self.new if new_samples is None else new_samples)
            .groupBy("machine")
            .agg(*alias_columns(all_aggregates))
        )
        return machine_stats.join(self.state.drop("gaps"), "machine", "left")

    def tail(self, machines: DataFrame, extra_samples: Column | None = None) -> Tail:
        """Load the samples of :meth:`machines` from each machine's ``start``, or its full history if that is null.

        ``extra_samples`` is evaluated on a machine's row and gives an array of earlier samples to add to its tail.
        """
        plan = LookupTable.build(
            machines.withColumn("start", F.coalesce("start", F.lit(EVER))), MACHINE_KEYS
        )
        samples = self.new.select(*self.past.schema.names, F.lit(True).alias("is_new"))
        if self.batch_id:
            past_samples = self._recalled(plan)
            if extra_samples is not None:
                extra_rows = plan.table.select("machine", F.inline(extra_samples))
                past_samples = past_samples.unionByName(
                    extra_rows, allowMissingColumns=True
                )
            samples = checkpoint_to_parquet(
                samples.union(past_samples.withColumn("is_new", F.lit(False)))
            )
        # The first batch has no history, so the row counts of its tails are already known.
        row_counts = (
            None
            if self.batch_id
            else plan.table.selectExpr("machine", "new_rows AS row_count")
        )
        samples = with_skew_partitions(samples, sizes=row_counts)

        next_state = checkpoint(self._marks(samples, plan))
        steps = next_state.select(
            "machine", default_step("median_gap").alias(STEP_COLUMN)
        )
        machine_lookup = LookupTable.build(
            plan.table.drop("landmarks", "new_rows").join(steps, "machine"),
            MACHINE_KEYS,
        )
        return Tail(
            machine_lookup.table,
            machine_lookup.attach(samples, *machine_lookup.table.columns[1:]),
            self.batch_id > 0,
            next_state,
        )

    def _recalled(self, plan: LookupTable) -> DataFrame:
        known_machines = plan.where("landmarks IS NOT NULL")
        earliest = (
            known_machines.table.select("machine", "start")
            .orderBy("start")
            .take(_MAX_NAMED_MACHINES + 1)
        )
        predicates = [
            (F.col("machine") == name) & (F.col(POSITION_COLUMN) >= start)
            for name, start in earliest[:_MAX_NAMED_MACHINES]
        ]
        predicates += [
            F.col(POSITION_COLUMN) >= start
            for _, start in earliest[_MAX_NAMED_MACHINES:]
        ]
        scanned = self.past.rows(earliest[0].start if earliest else NEVER).where(
            reduce(or_, predicates, F.lit(False))
        )
        return (
            known_machines.attach(scanned, "start")
            .where(F.col(POSITION_COLUMN) >= F.col("start"))
            .drop("start")
        )

    def _marks(self, samples: DataFrame, plan: LookupTable) -> DataFrame:
        """Compute each machine's ``landmarks`` (downsampled by age), ``gaps`` histogram and median gap.

        The stored values are updated in one pass over the tails. See ``MedianGap`` for why there are few distinct gaps.
        """
        latest = plan.having(
            plan.table.withColumn(
                "present", F.greatest("last_new", F.array_max("landmarks"))
            )
        )
        age_bucket = F.floor(F.log2(F.col("present") - F.col(POSITION_COLUMN) + 1))
        tail_entries = self._places_and_gaps(
            latest.attach(samples.where(HAS_TIMESTAMP), "present").withColumn(
                "age", age_bucket
            )
        )
        old_landmark = F.explode_outer(
            F.filter("landmarks", lambda landmark: landmark < F.col("start"))
        )
        old_entries = latest.table.select(
            "machine", "present", old_landmark.alias(POSITION_COLUMN)
        ).select("machine", age_bucket.alias("age"), POSITION_COLUMN)
        stored_gaps = plan.attach(self.state, spread=F.lit(0)).select(
            "machine", F.explode("gaps").alias("gap", "times")
        )

        entries = tail_entries.unionByName(
            old_entries, allowMissingColumns=True
        ).unionByName(stored_gaps, allowMissingColumns=True)
        buckets = entries.groupBy("machine", "age", "gap").agg(
            F.array(F.min(POSITION_COLUMN), F.max(POSITION_COLUMN)).alias("ends"),
            F.sum("times").alias("times"),
        )
        has_occurrences = F.col("times") > 0
        return buckets.groupBy("machine").agg(
            F.array_distinct(F.array_compact(F.flatten(F.collect_list("ends")))).alias(
                "landmarks"
            ),
            F.map_from_entries(
                F.collect_list(F.when(has_occurrences, F.struct("gap", "times")))
            ).alias("gaps"),
            F.percentile("gap", 0.5, F.when(has_occurrences, F.col("times"))).alias(
                "median_gap"
            ),
        )

    def _places_and_gaps(self, timed_samples: DataFrame) -> DataFrame:
        """Return two kinds of rows: positions where every sample is a valid landmark, with their ``age``, and gaps.

        ``times`` is +1 for each ``gap`` in the tail after the batch, and -1 for each one in it before the batch.
        """
        stepping = self.recall.stepping
        landmarks = self.recall.landmarks
        ts = F.col("ts")
        if stepping is None and landmarks is True:
            return timed_samples.select("machine", "age", POSITION_COLUMN)
        is_step_sample = F.lit(False if stepping is None else stepping)
        flags = {
            "step": is_step_sample,
            "old": is_step_sample & ~F.col("is_new"),
            "barred": ~null_as_false(F.lit(landmarks)),
        }
        # With skewed machines split, each task holds boundary values as well as its sort and counts, so give it half the rows.
        partitioning = (
            (2 * sort_task_count(timed_samples), "machine", PART)
            if has_split_machines(timed_samples)
            else MACHINE_KEYS
        )
        repartitioned = timed_samples.withColumns(flags).repartition(*partitioning)
        # Flags are smaller than timestamps, so derive the timestamp columns after the shuffle.
        ts_columns = {f"{flag}_ts": F.when(F.col(flag), ts) for flag in flags}
        ordered = apply_sequence_functions(
            repartitioned.withColumns(ts_columns),
            *map(NextValue, ts_columns),
            PreviousValue("barred_ts"),
        )
        is_excluded = null_as_false(
            ts.isin(*map(F.col, ("previous_barred_ts", "barred_ts", "next_barred_ts")))
        )
        null = F.lit(None)
        landmark_row = F.col("age"), F.when(~is_excluded, F.unix_micros(ts)), null, null
        current_gap_row = (
            null,
            null,
            micros_between("step_ts", "next_step_ts"),
            F.lit(1),
        )
        previous_gap_row = (
            null,
            null,
            micros_between("old_ts", "next_old_ts"),
            F.lit(-1),
        )
        entries = F.stack(
            F.lit(3), *landmark_row, *current_gap_row, *previous_gap_row
        ).alias("age", POSITION_COLUMN, "gap", "times")
        return ordered.select("machine", entries).where(
            F.isnotnull(POSITION_COLUMN) | F.isnotnull("gap")
        )


def for_each_tail(
    stream: DataFrame,
    lookback: LookbackSpec,
    process_batch: Callable[[StoredBatch], tuple[Tail, DataFrame]],
    store: str,
    polling: Polling,
) -> None:
    """Pass each batch to ``process_batch``, which writes its results and returns the tail and the new machine totals.

    The totals are committed last, so a batch replayed after a failure sees the same prior state. Raises
    ``ValueError`` if the store was written by a different job or with different settings.
    """
    spark = stream.sparkSession
    totals_ddl = [f"{name} {data_type}" for name, data_type in lookback.totals.items()]
    _init_or_validate_store(spark, store, lookback)
    history = History(spark, f"{store}/history", POSITION_COLUMN)
    state_table = KeyedTable(
        spark,
        f"{store}/machine_state",
        ", ".join([_STATE_SCHEMA, *totals_ddl]),
        MACHINE_KEYS,
        compact_after=4,
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has(batch_id):
            return
        if batch_id and not state_table.has(batch_id - 1):
            raise ValueError(
                f"{store} lacks the state of its machines; start the stream in a new store"
            )
        new_samples, snapshot = history.add(
            batch.withColumn(POSITION_COLUMN, lookback.place()),
            batch_id,
            [_hour_bucket(), "machine"],
        )
        state = state_table.read()
        if totals_ddl:
            new_samples = LookupTable.build(
                state.select("machine", *lookback.totals), MACHINE_KEYS
            ).attach(new_samples, *lookback.totals, how="left")
        tail, new_totals = process_batch(
            StoredBatch(batch_id, new_samples, lookback, snapshot, state)
        )
        next_state = tail.marks.withColumn("old_step_us", default_step("median_gap"))
        state_table.replace(
            batch_id,
            next_state.join(
                new_totals.select("machine", *lookback.totals), "machine", "left"
            ),
        )

    for_each_batch(stream, ingest_batch, store, polling)


def _init_or_validate_store(
    spark: SparkSession, store: str, lookback: LookbackSpec
) -> None:
    """Record the totals columns and settings in a new store, or validate that an existing store's match."""
    path, expected = f"{store}/settings.json", {"totals": list(lookback.totals)}
    for settings in lookback.settings:
        expected |= {
            f"{type(settings).__name__}.{name}": value
            for name, value in asdict(settings).items()
        }
    if (stored := files.read_json(spark, path)) is None:
        if files.exists(spark, f"{store}/history"):
            raise ValueError(
                f"{store} does not say which settings filled it; start the stream in a new store"
            )
        files.write_json(spark, path, expected)
    elif stored != expected:
        mismatches = ", ".join(
            f"{name} = {value}"
            for name, value in stored.items()
            if expected.get(name) != value
        )
        raise ValueError(
            f"{store} was filled with {mismatches}; use those again or start the stream in a new store"
        )


def _hour_bucket() -> Column:
    return floor_div(F.col(POSITION_COLUMN), HOUR_US)
