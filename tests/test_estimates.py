"""Test quantile sketches, threshold calibration and hotspot zones against brute-force references."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pytest import approx

from mastline.operators.calibration import calibrate_load_thresholds
from mastline.operators.hotspots import hotspot_zones
from mastline.queries import height, load, load_sql, safety
from mastline.queries.inputs import read_telemetry
from mastline.tuning import TASK_ROWS
from tests.builders import make_fleet, machine, tuned
from tests.compare import records, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_values(rows, key_col, value_col):
    groups = defaultdict(list)
    for row in rows:
        if row[value_col] is not None:
            groups[row[key_col]].append(row[value_col])
    return groups


def assert_near_quantile(estimate, quantile, values):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - 0.001) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + 0.001) * len(values)


def test_height_quantiles(spark, folder):
    heights = group_values(
        records(read_telemetry(spark, folder).where("ts IS NOT NULL")),
        "machine",
        "height",
    )
    estimates = records(height.approx_height_range(spark, folder))
    assert len(estimates) == len(heights)
    for row in estimates:
        values = heights[row["machine"]]
        assert (row["sample_count"], row["min_height"], row["max_height"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert row["out_of_range_samples"] == sum(
            not 0 <= value <= 6.7 for value in values
        )
        for name, quantile in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert_near_quantile(row[name], quantile, values)


def test_run_duration_quantiles(spark, folder):
    durations = group_values(
        records(run_sql(load_sql.LOAD_STATE_RUNS, folder)), "loaded", "duration_s"
    )
    estimates = records(load.approx_run_duration_quantiles(spark, folder))
    assert {row["loaded"]: row["run_count"] for row in estimates} == {
        key: len(runs) for key, runs in durations.items()
    }
    for row in estimates:
        for pct in (10, 50, 90, 99):
            assert_near_quantile(row[f"p{pct}_s"], pct / 100, durations[row["loaded"]])


def reference_calibration(readings):
    threshold, low = 0.5, None
    while low != (low := [value for value in readings if value <= threshold]):
        high = [value for value in readings if value > threshold]
        if low and high:
            threshold = (statistics.fmean(low) + statistics.fmean(high)) / 2
    means = [statistics.fmean(group) if group else None for group in (low, high)]
    return [threshold, len(low), len(high), *means]


def assert_calibrated(samples_df):
    readings = group_values(records(samples_df), "machine", "load_value")
    actual = {
        name: stats for name, *stats in calibrate_load_thresholds(samples_df).collect()
    }
    assert actual == {
        name: approx(reference_calibration(values)) for name, values in readings.items()
    }


def test_calibration_on_realistic_fleet(spark, data_dir):
    assert_calibrated(read_telemetry(spark, data_dir))


def test_calibration_converges_far_above_and_below_initial_threshold(spark, either_way):
    rng = random.Random(2)
    readings = {
        "binary": [0.0, 1.0] * 30,
        "all low": [0.1, 0.5, None, math.nan],
        "all high": [0.6, 3.0],
        "on the midpoint": [0.0, 0.75, 1.5, 2.25],
        "no reading": [None],
        **{f"rising {i}": [rng.expovariate(0.2) for _ in range(80)] for i in range(10)},
        **{
            f"falling {i}": [1 - rng.expovariate(0.2) for _ in range(80)]
            for i in range(10)
        },
    }
    machines = (
        machine(name, [None] * len(values), load_value=values)
        for name, values in readings.items()
    )
    assert_calibrated(make_fleet(spark, *machines))


def zones_by_flood_fill(samples_df):
    def is_unsafe_with_valid_position(row):
        height_value, speed, y, x = (
            row[name] for name in ("height", "speed", "latitude", "longitude")
        )
        if (
            None in (height_value, speed, y, x)
            or abs(y) > 90
            or abs(x) > 180
            or y == x == 0
        ):
            return False
        return (height_value > 0.5 and speed > 8) or (height_value > 3.5 and speed > 1)

    unsafe_rows = filter(is_unsafe_with_valid_position, records(samples_df))
    counts = Counter(
        (math.floor(row["latitude"] * 10_000), math.floor(row["longitude"] * 10_000))
        for row in unsafe_rows
    )
    unvisited = {cell for cell, count in counts.items() if count >= 3}
    while unvisited:
        zone = [unvisited.pop()]
        for y, x in zone:
            neighbours = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbours
            zone += neighbours
        total = sum(counts[cell] for cell in zone)
        yield from (
            (*cell, counts[cell], *min(zone), len(zone), total) for cell in zone
        )


def test_zones_on_realistic_fleet(spark, data_dir):
    actual = safety.safety_hotspot_zones(spark, data_dir).collect()
    assert actual and sorted(actual) == sorted(
        zones_by_flood_fill(read_telemetry(spark, data_dir))
    )


def test_zones_above_broadcast_threshold(spark, data_dir, salted):
    samples_df = read_telemetry(spark, data_dir)
    assert sorted(hotspot_zones(samples_df).collect()) == sorted(
        zones_by_flood_fill(samples_df)
    )


@pytest.mark.parametrize(
    "task_rows", [TASK_ROWS.default, 1], ids=["one pass", "nested tiles"]
)
def test_zones_connect_across_tiles_but_not_across_antimeridian(spark, task_rows):
    rng = random.Random(4)
    cells = {(rng.randrange(-20, 20), rng.randrange(-20, 20)) for _ in range(600)}
    cells |= {(1000 + step, 2200 - step) for step in range(400)} | {
        (5, 1_799_999),
        (5, -1_800_000),
    }
    positions = [((y + 0.5) / 10_000, (x + 0.5) / 10_000) for y, x in cells] + [
        (0, 0),
        (91, 0),
        (90, 180),
        (None, 1),
    ]
    latitudes, longitudes = (
        list(axis) for axis in zip(*positions * 3, (40, 40), (40, 40))
    )
    samples_df = make_fleet(
        spark,
        machine(
            "m",
            [None] * len(latitudes),
            latitude=latitudes,
            longitude=longitudes,
            speed=9,
        ),
    )
    with tuned(spark, {TASK_ROWS.key: task_rows}):
        assert sorted(hotspot_zones(samples_df).collect()) == sorted(
            zones_by_flood_fill(samples_df)
        )
