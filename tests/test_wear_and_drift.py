"""Test lift cycles, hauls and feature drift against their definitions. All data is synthetic."""

import math
from collections import defaultdict
from itertools import groupby, pairwise
from random import Random

import pytest

from mastline.ml.drift import feature_drift
from mastline.operators.hauls import find_hauls, haul_flows
from mastline.operators.wear import lift_cycles
from mastline.queries.catalog import QUERIES
from mastline.queries.height_sql import SCALED
from tests.builders import make_fleet, machine, tuned
from tests.compare import run_sql


def reference_cycles(name, heights):
    points = [height for height, _ in groupby(heights)]
    turning_points = [
        b for a, b, c in zip(points, points[1:], points[2:]) if (a < b) != (b < c)
    ]
    points, bands, i = (
        points[:1] + turning_points + points[1:][-1:],
        defaultdict(lambda: [0, 0, 0.0]),
        0,
    )

    def record_cycle(start, end, is_half):
        band = bands[math.floor(abs(start - end) / 0.5)]
        band[is_half] += 1
        band[2] += abs(start - end) * (2 - is_half)

    while i + 4 <= len(points):
        a, b, c, d = points[i : i + 4]
        if min(a, d) <= min(b, c) and max(b, c) <= max(a, d):
            record_cycle(b, c, is_half=False)
            del points[i + 1 : i + 3]
            i = 0
        else:
            i += 1
    for start, end in pairwise(points):
        record_cycle(start, end, is_half=True)
    return [
        (name, band, full, half, pytest.approx(metres))
        for band, (full, half, metres) in sorted(bands.items())
    ]


def assert_cycles(actual, signals):
    expected = [
        row for name in sorted(signals) for row in reference_cycles(name, signals[name])
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_cycles_with_ties_plateaus_and_spirals(spark, either_way):
    rng = Random(1)
    signals = {
        f"random {i}": [rng.randrange(7) / 2 for _ in range(150)] for i in range(8)
    }
    spiral = [3 + (-1) ** step * step / 25 for step in range(70)]
    signals |= {
        "spiral": spiral + spiral[::-1] + spiral,
        "flat": [1.0] * 50,
        "ramp": list(range(50)),
        "one": [2.0],
    }
    samples = make_fleet(
        spark,
        *(
            machine(name, [0] * len(heights), height=heights)
            for name, heights in signals.items()
        ),
    )
    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_cycles(lift_cycles(samples), signals)


def test_cycles_match_reference_on_realistic_fleet(spark, data_dir):
    signals = run_sql(
        f"SELECT machine, list(height ORDER BY t, seq) FROM ({SCALED}) GROUP BY machine",
        data_dir,
    )
    assert_cycles(
        QUERIES["mast_wear_cycles"](spark, data_dir),
        dict(zip(*signals.to_pydict().values())),
    )


def test_haul_spans_first_to_last_gps_fix_across_breaks_and_dropouts(spark):
    samples = machine(
        "m",
        [0, 10, 20, 60, 61, 200, 300, 400, 500],
        load_value=[1, 1, 0, 0, 1, 1, 0, 1, 1],
        on_duty=[1, 1, 0, 1, 1, 1, 1, 1, 1],
        latitude=[0.0, -0.00005, 7.0, 7.0, 1.0, None, 7.0, 7.0, 91.0],
        longitude=0.0,
    )
    assert haul_flows(find_hauls(make_fleet(spark, samples))).collect() == [
        (-1, 0, 10_000, 0, 1, 1, 200.0, 200.0)
    ]


def test_drift_is_zero_for_equal_distributions_and_detects_shifts_in_both_directions(
    spark, either_way
):
    training_df = make_fleet(spark, machine("m", range(4), height=[0.0, 1.0, 2.0, 3.0]))
    heights = {1: [-0.0, None, 1, 1, 2, 2, 3, 3], 2: [2.5, 9], 3: [-1, 0.5]}
    incoming_df = make_fleet(
        spark,
        *(
            machine("d", range(len(values)), height=values, commit_no=n)
            for n, values in heights.items()
        ),
    )
    actual = (
        feature_drift(training_df, incoming_df)
        .where("feature = 'height'")
        .drop("feature")
    )
    assert sorted(actual.collect()) == [
        (1, 8, 1.5, 1.5, 0, 0),
        (2, 2, 1.5, 5.75, 1, 0.75),
        (3, 2, 1.5, -0.25, 1, 0.75),
    ]
    assert feature_drift(training_df.limit(0), incoming_df).collect() == []
