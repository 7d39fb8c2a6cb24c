"""Test every report on one synthetic machine against hand-calculated expected values."""

import pytest
from pytest import approx

from mastline.operators import (
    height,
    load_health,
    safety,
    standardize,
    timeline,
)
from mastline.settings import HeightCleaning
from tests.builders import at, make_fleet, machine
from tests.compare import column, records

EXAMPLE_SAMPLES = machine(
    "a",
    [0, 10, 40, 60, 61, 106, 116, 121, 131, 141, 165],
    height=[0.0, 1.0, 1.0, 1.0, 4.0, 4.0, 0.2, 0.0, 0.0, 0.0, 8.0],
    load_value=[0, 1, 1, 0, 1, 0, 1, 0, 0, 0, 0],
    on_duty=[1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 1],
    speed=[3, 0, 2, 0, 0, 9, 0, 0, 0, 0, 0],
)


@pytest.fixture(scope="module")
def samples(spark):
    return standardize.standardize(make_fleet(spark, EXAMPLE_SAMPLES))


def test_drops_repeated_parked_samples(samples):
    assert column(samples, "seq", "seq") == [1, 2, 3, 4, 5, 6, 7, 8, 11]
    assert set(column(samples, "vehicle_type")) == {"forklift"}


@pytest.mark.parametrize(
    ("mode", "heights"),
    [
        ("drop", [0, 1, 1, 1, 4, 4, 0.2, 0]),
        ("clip", [0, 1, 1, 1, 4, 4, 0.2, 0, 6.7]),
        ("scale", [0, 0.8375, 0.8375, 0.8375, 3.35, 3.35, 0.1675, 0, 6.7]),
    ],
)
def test_height_cleaning(samples, mode, heights):
    assert column(
        height.clean_heights(samples, HeightCleaning(mode)), "height", "seq"
    ) == approx(heights)


def test_last_sample_duration_is_median_gap(samples):
    assert column(timeline.sample_durations(samples), "duration_s", "seq") == [
        10,
        30,
        20,
        1,
        45,
        10,
        5,
        44,
        15,
    ]


def test_load_runs_and_intervals(samples):
    assert column(load_health.load_runs(samples), "duration_s", "run_no") == [
        10,
        50,
        1,
        45,
        10,
        5,
        59,
    ]
    intervals = records(load_health.load_intervals(samples), "interval_no")
    assert [(row["start_ts"], row["end_ts"]) for row in intervals] == [
        (at(10), at(55)),
        (at(61), at(76)),
        (at(116), at(131)),
    ]


def test_load_anomalies(samples):
    assert records(load_health.load_anomalies(samples)) == [
        {
            "machine": "a",
            "total_hours": 0.05,
            "duty_cycle": 100 / 180,
            "toggles_per_hour": 120,
            "load_segments": 3,
            "short_load_segments": 1,
            "short_load_ratio": 1 / 3,
            "median_load_duration_s": 45,
            "median_unload_duration_s": 10,
            "fast_flip_count": 5,
            "fast_flips_per_hour": 100,
            "anomaly_reasons": [
                "toggles/hour 120.00 >= 12.00",
                "fast flips/hour 100.00 >= 2.00",
            ],
            "is_anomaly": True,
        }
    ]


def test_safety(samples):
    (report,) = records(safety.with_alerts(safety.safety_summary(samples)))
    assert (report["overspeed_events"], report["overspeed_time_pct"]) == (1, 10 / 180)
    assert report["alerts"] == [
        "Overspeed w/raised forks 20.0/hr ≥ 4.0/hr",
        "Tall lift while moving 20.0/hr ≥ 2.0/hr",
        "Height toggles 60.0/hr ≥ 30.0/hr",
    ]
