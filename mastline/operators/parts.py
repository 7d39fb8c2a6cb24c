"""Mitigate data skew by splitting a large machine's history into partitions that are sorted in parallel.

Order-dependent operators use one window per machine, and each window runs in a single task. That is
the cheapest plan until a machine has more rows than the target per task. Such skewed machines are
detected from a small sample. If there are few of them and they log at a steady rate, their time ranges
are split into equal-width buckets. Otherwise the sampled rows become range boundaries, which can fall
between any two rows and so also spread out bursts or repeated timestamps from a stuck clock. Results
do not depend on the choice of boundaries.

The number of rows per task is capped. Above the cap, rows are distributed over more tasks than the
session has shuffle partitions, so that memory per task does not grow with the fleet.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint
from mastline.tuning import BUSY_ROWS, SMALL_INPUT_BYTES, SORT_ROWS, task_count

PART = "_part"
BY_TIME = ("ts", "seq")

# Below this row count, splitting and boundary correction cost more than they can save on any cluster.
_MIN_BUSY_ROWS = 1_000_000
_DRAWS_PER_SHARE = 16
# Keeps the skew threshold at or above 1/_MAX_SHARES of the rows, limiting the collected sample to about 25 MB.
_MAX_SHARES = 1 << 14
_MAX_SLICED_MACHINES = 8
_MAX_NAMES_IN_FILTER = 100
_PARTS_PER_TASK = 4
_STANDS_FOR = "stands_for_bytes"


def with_skew_partitions(
    rows: DataFrame,
    order: Sequence[str] = BY_TIME,
    copies: int = 1,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``_part``: 0 for an unsplit machine, otherwise a positive ID that is non-decreasing in sort order.

    The last column of ``order`` must be unique within a machine. Skew detection eagerly counts and
    samples the rows. The IDs stay valid when rows are filtered or other columns change, so call this
    once before a chain of operators to let them share one shuffle. A DataFrame that already has skew
    partitions for this order is returned unchanged. If the rows will be replicated downstream, pass
    the replication factor as ``copies``.

    If ``sizes`` is given, as a stored table of ``machine`` and ``row_count``, the count is skipped and
    only large machines are sampled.
    """
    if PART in rows.columns and get_order_columns(rows) == tuple(order):
        return rows
    known_unsplit = PART in rows.columns and not has_split_machines(rows)
    if known_unsplit:
        row_count, cuts = _recorded_row_count(rows), None
    else:
        row_count, cuts = _draw_cuts(rows.drop(PART), order, max(copies, 1), sizes)
    rows = rows.drop(PART)
    metadata = {"order": list(order), "most_cuts": 0, "row_count": row_count}
    if not cuts:
        return rows.select("*", F.lit(0).alias(PART, metadata=metadata))
    metadata["most_cuts"] = pc.max(pc.list_value_length(cuts["_cuts"])).as_py()
    if len(cuts) <= _MAX_NAMES_IN_FILTER:
        metadata["machines"] = cuts["machine"].to_pylist()
    if (
        tuple(order) == BY_TIME
        and (time_bucket := _equal_width_part_id(cuts)) is not None
    ):
        return rows.select("*", time_bucket.alias(PART, metadata=metadata))
    return _split_at_sampled_bounds(
        rows, cuts, order, metadata["most_cuts"]
    ).withMetadata(PART, metadata)


def value_counts(samples: DataFrame, reading: str) -> DataFrame:
    """Count each distinct non-null value per machine as ``readings``, with skew partitions ordered by value."""
    counts = (
        samples.where(F.isnotnull(reading))
        .groupBy("machine", reading)
        .agg(F.count("*").alias("readings"))
    )
    return with_skew_partitions(
        counts if _is_small(samples) else checkpoint(counts), [reading]
    )


def get_order_columns(partitioned_df: DataFrame) -> tuple[str, ...]:
    """Return the columns that the skew partitions are ordered by (nulls last)."""
    return tuple(partitioned_df.schema[PART].metadata["order"])


def has_split_machines(partitioned_df: DataFrame) -> bool:
    """Return whether any machine was split into skew partitions."""
    return partitioned_df.schema[PART].metadata["most_cuts"] > 0


def in_split_machine(partitioned_df: DataFrame) -> Column:
    """Return a predicate for rows of split machines, by name where possible so the scan can skip the rest."""
    machine_names = partitioned_df.schema[PART].metadata.get("machines")
    return F.col("machine").isin(machine_names) if machine_names else F.col(PART) > 0


def sort_task_count(partitioned_df: DataFrame) -> int:
    """Return the number of tasks to use for sorting the DataFrame."""
    return _target_partition_count(partitioned_df, _recorded_row_count(partitioned_df))


def repartition_by_part(partitioned_df: DataFrame) -> DataFrame:
    """Repartition by the window keys across all tasks, for work that is costlier than the data size suggests."""
    return partitioned_df.repartition(
        sort_task_count(partitioned_df),
        *(("machine", PART) if has_split_machines(partitioned_df) else ("machine",)),
    )


def repartition_in_order(partitioned_df: DataFrame) -> DataFrame:
    """Repartition so that an unsplit machine goes to one task and a split machine to consecutive tasks."""
    num_tasks = sort_task_count(partitioned_df)
    if not has_split_machines(partitioned_df):
        return partitioned_df.repartition(num_tasks, "machine")
    extra_tasks = (
        partitioned_df.schema[PART].metadata["most_cuts"] // _PARTS_PER_TASK + 1
    )
    partition_id = F.pmod(F.hash("machine"), num_tasks) + (
        F.col(PART) / _PARTS_PER_TASK
    ).cast("int")
    return partitioned_df.repartitionById(num_tasks + extra_tasks, partition_id)


def with_size_hint(references_df: DataFrame, byte_count: int) -> DataFrame:
    """Tag rows about to be checkpointed with the size of the data they reference, overriding their size estimate."""
    return references_df.withMetadata(
        references_df.columns[-1], {_STANDS_FOR: byte_count}
    )


def _recorded_row_count(partitioned_df: DataFrame) -> int:
    """Return the row count recorded at partitioning time, or 0 for a small input or stored metadata without it."""
    return partitioned_df.schema[PART].metadata.get("row_count", 0)


def _target_partition_count(rows: DataFrame, row_count: int) -> int:
    return max(task_count(rows), math.ceil(row_count / SORT_ROWS.of(rows)))


def _is_small(rows: DataFrame, copies: int = 1) -> bool:
    """Return whether the plan's total input size is small. Spark reports a source of unknown size as huge."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        _source_bytes(sources.apply(index)) for index in range(sources.size())
    )
    return total_bytes * copies <= SMALL_INPUT_BYTES.of(rows)


def _source_bytes(source: Any) -> int:
    columns = source.output()
    if columns.nonEmpty() and (metadata := columns.last().metadata()).contains(
        _STANDS_FOR
    ):
        return metadata.getLong(_STANDS_FOR)
    return int(source.stats().sizeInBytes())


def _position(order: Sequence[str]) -> Column:
    return F.struct(
        *(
            field
            for name in order
            for field in (F.isnull(name).alias(f"no_{name}"), name)
        )
    )


def _draw_cuts(
    rows: DataFrame, order: Sequence[str], copies: int, sizes: DataFrame | None
) -> tuple[int, pa.Table | None]:
    """Return the row count, including copies, and the sampled sort keys of each skewed machine in order.

    The sample is only used to choose partition boundaries.
    """
    configured_threshold = BUSY_ROWS.of(rows)
    if not configured_threshold and _is_small(rows, copies):
        return 0, None
    row_count = (
        rows.count() if sizes is None else sizes.agg(F.sum("row_count")).first()[0] or 0
    ) * copies
    num_partitions = (
        _MAX_SHARES
        if configured_threshold
        else min(_target_partition_count(rows, row_count), _MAX_SHARES)
    )
    skew_threshold = (
        max(configured_threshold or _MIN_BUSY_ROWS, row_count // num_partitions)
        // copies
    )
    if sizes is not None:
        # A machine at or below half the threshold needs no split, and rarely has enough sampled rows to get one.
        large_machines = (
            sizes.where(F.col("row_count") > skew_threshold // 2)
            .select("machine")
            .take(_MAX_NAMES_IN_FILTER + 1)
        )
        if not large_machines:
            return row_count, None
        if len(large_machines) <= _MAX_NAMES_IN_FILTER:
            rows = rows.where(
                F.col("machine").isin([name for (name,) in large_machines])
            )
    # Unlike random sampling, a hash filter can be evaluated before the row is parsed.
    is_sampled = (
        F.pmod(
            F.xxhash64("machine", order[-1]), max(1, skew_threshold // _DRAWS_PER_SHARE)
        )
        == 0
    )
    return row_count, (
        rows.where(is_sampled)
        .groupBy("machine")
        .agg(F.sort_array(F.collect_set(_position(order))).alias("_cuts"))
        .where(F.size("_cuts") >= _DRAWS_PER_SHARE)
        .toArrow()
    )


def _equal_width_part_id(cuts: pa.Table) -> Column | None:
    """Return a skew partition ID based on equal-width time buckets, which avoids a join.

    Return None if too many machines are skewed or a bucket would reach half the target rows per task.
    """
    if len(cuts) > _MAX_SLICED_MACHINES:
        return None
    part_id = F.lit(0)
    bucket_limit = _DRAWS_PER_SHARE // 2
    for machine, bounds in zip(cuts["machine"].to_pylist(), cuts["_cuts"]):
        timestamps = (
            bounds.values.field("ts")
            .drop_null()
            .cast(pa.int64())
            .to_numpy()
            .astype(float)
        )
        num_buckets = len(bounds) - 1
        null_ts_count = len(bounds) - len(timestamps)
        if (
            null_ts_count >= bucket_limit
            or np.histogram(timestamps - timestamps[0], num_buckets)[0].max()
            >= bucket_limit
        ):
            return None
        bucket = F.width_bucket(
            F.unix_micros("ts"),
            F.lit(timestamps[0]),
            F.lit(timestamps[-1]),
            num_buckets,
        )
        part_id = F.when(
            F.col("machine") == machine, F.coalesce(bucket, F.lit(num_buckets + 1)) + 1
        ).otherwise(part_id)
    return part_id.cast("int")


def _split_at_sampled_bounds(
    rows: DataFrame, cuts: pa.Table, order: Sequence[str], most_cuts: int
) -> DataFrame:
    """Assign skew partition IDs by counting the machine's boundaries at or before each row with a binary search."""
    is_skewed = F.isnotnull("_cuts")
    bound_index = F.col("_passed")
    joined_df = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(cuts)), "machine", "left"
    )
    joined_df = joined_df.withColumns(
        {"_position": F.when(is_skewed, _position(order)), "_passed": F.lit(0)}
    )
    for bit in reversed(range(most_cuts.bit_length())):
        candidate_index = bound_index + (1 << bit)
        reaches_bound = F.try_element_at("_cuts", candidate_index) <= F.col("_position")
        joined_df = joined_df.withColumn(
            "_passed", F.when(reaches_bound, candidate_index).otherwise(bound_index)
        )
    # Emit the ID through a generator so the optimizer cannot inline the search into downstream filters.
    return joined_df.select(
        rows["*"],
        F.explode(F.array(F.when(is_skewed, bound_index + 1).otherwise(0))).alias(PART),
    )
