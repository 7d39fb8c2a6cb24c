"""Test window functions against a pure Python reference, with and without skew partitioning."""

import random
import statistics
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from mastline.operators.parts import PART, has_split_machines, with_skew_partitions
from mastline.operators.sequences import (
    MinMax,
    NextValue,
    MedianGap,
    NearestChanges,
    PreviousValue,
    RowNumber,
    RunningSum,
    RunNumber,
    apply_sequence_functions,
)
from mastline.tuning import BUSY_ROWS, SMALL_INPUT_BYTES
from tests.awkward_fleet import make_edge_case_samples
from tests.builders import make_fleet, tuned
from tests.compare import records


def nth(values, index):
    non_null = [value for value in values if value is not None]
    return non_null[index] if -len(non_null) <= index < len(non_null) else None


def expected_sequence_columns(history):
    """Yield each row of one machine's ordered history with the expected window columns added."""
    states, times, heights = (
        [row[name] for row in history] for name in ("state", "time", "height")
    )
    change_times = [
        time if state is not None and nth(states[:i], -1) == (not state) else None
        for i, (state, time) in enumerate(zip(states, times))
    ]
    gaps = [
        round((b - a).total_seconds() * 1e6) for a, b in pairwise(filter(None, times))
    ]
    non_null_heights = [height for height in heights if height is not None]
    for i, row in enumerate(history):
        past_changes, future_changes = change_times[: i + 1], change_times[i + 1 :]
        yield row | {
            "position": i + 1,
            "previous_height": nth(heights[:i], -1),
            "next_height": nth(heights[i + 1 :], 0),
            "min_height": min(non_null_heights, default=None),
            "max_height": max(non_null_heights, default=None),
            "running_seq": sum(other["seq"] for other in history[: i + 1]),
            "total_seq": sum(other["seq"] for other in history),
            "next_time": nth(times[i + 1 :], 0),
            "median_gap_time": statistics.median(gaps) if gaps else None,
            "previous_state": nth(states[:i], -1),
            "state_run": 1 + sum(change is not None for change in past_changes),
            "previous_state_start": nth(past_changes, -2),
            "state_start": nth(past_changes, -1),
            "state_end": nth(future_changes, 0),
            "next_state_end": nth(future_changes, 1),
        }


@pytest.mark.parametrize(
    "busy_rows",
    [0, 16, 40, 100],
    ids=["whole", "row by row", "short parts", "long parts"],
)
def test_sequence_functions_match_reference_for_any_partitioning(spark, busy_rows):
    df = make_fleet(spark, make_edge_case_samples(random.Random(busy_rows))).selectExpr(
        "machine",
        "seq",
        "ts",
        "height",
        "if(on_duty > 0 AND ts IS NOT NULL, load_value <=> 1, NULL) AS state",
        "if(on_duty > 0, ts, NULL) AS time",
    )
    functions = [
        RowNumber("position"),
        PreviousValue("height"),
        NextValue("height"),
        MinMax("height"),
        RunningSum("seq"),
        MedianGap("time"),
        RunNumber("state"),
        NearestChanges("state", "time"),
    ]
    with tuned(spark, {BUSY_ROWS.key: busy_rows}):
        assert has_split_machines(with_skew_partitions(df)) == bool(busy_rows)
        actual = records(
            apply_sequence_functions(df, *functions), "machine", "ts", "seq"
        )

    histories = groupby(
        records(df, "machine", "ts", "seq"), key=lambda row: row["machine"]
    )
    assert actual == [
        row
        for _, history in histories
        for row in expected_sequence_columns(list(history))
    ]


@pytest.mark.parametrize(
    "clock",
    [
        "timestamp(id)",
        "timestamp_micros(if(id < 1e6, id, id + 1000000000000))",
        "timestamp(0)",
        "timestamp(NULL)",
    ],
    ids=["steady", "two bursts", "stuck", "missing"],
)
def test_skewed_machine_is_split_for_any_timestamp_distribution(spark, clock):
    machine_expr = "if(id % 3 = 0, 'hub', string(id % 500))"
    df = spark.range(12_000_000).selectExpr(
        f"{machine_expr} machine", "id seq", f"{clock} ts"
    )
    with tuned(spark, {SMALL_INPUT_BYTES.key: 0, "spark.sql.shuffle.partitions": 12}):
        partitions = (
            with_skew_partitions(df)
            .groupBy("machine", PART)
            .agg(F.count("*"), F.min("seq"), F.max("seq"))
            .collect()
        )

    assert {name for name, partition_id, *_ in partitions if partition_id > 0} == {
        "hub"
    }
    assert max(size for _, _, size, _, _ in partitions) < 12_000_000 / 12 / 2
    hub_ranges = sorted(
        (partition_id, first, last)
        for name, partition_id, _, first, last in partitions
        if name == "hub"
    )
    assert all(earlier[2] < later[1] for earlier, later in pairwise(hub_ranges))


def test_machines_are_not_split_without_skew(spark):
    df = spark.range(2_000_000).selectExpr(
        "string(id % 500) machine", "id seq", "timestamp_seconds(id) ts"
    )
    with tuned(spark, {SMALL_INPUT_BYTES.key: 0}):
        assert not has_split_machines(with_skew_partitions(df))


def test_row_numbers_are_exact_with_many_machines_and_partitions(spark):
    df = spark.range(100_000).selectExpr(
        "string(if(id < 70000, -1, id div 200)) machine",
        "if(id < 70000, id, id % 200) + 1 seq",
        "timestamp_seconds(id div 7) ts",
    )
    with tuned(spark, {BUSY_ROWS.key: 16}):
        assert (
            apply_sequence_functions(df, RowNumber("position"))
            .where("position = seq")
            .count()
            == 100_000
        )
