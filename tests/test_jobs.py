"""End-to-end tests for batch job outputs, input validation and excluded machines. All inputs are synthetic."""

import json

import pytest

from mastline import HeightCleaning, InputError
from mastline.plans import reports
from tests.builders import (
    make_fleet,
    machine,
    raw_line,
    read_csv_folder,
    working_day_lines,
    write_files,
)
from tests.compare import column, records

TRUCK_LINES = [raw_line(second, height=0, duty=int(second == 0)) for second in range(4)]
RAW_FILES = {
    "lift.csv": working_day_lines(),
    "flat.csv": [raw_line(0), raw_line(9)],
    "truck.csv": TRUCK_LINES,
    "blank.csv": [" "],
}


@pytest.fixture
def raw(tmp_path):
    return write_files(tmp_path / "store" / "real_data", RAW_FILES)


@pytest.fixture
def samples(spark):
    return make_fleet(
        spark,
        machine("calm", [0, 3600, 7200], height=[0.0, 9.0, 0.0], load_value=[0, 1, 0]),
        machine(
            "noisy", range(4), height=[0.0, 4.0] * 2, load_value=[0, 1] * 2, speed=9
        ),
        machine("flat", [0, 60], height=8.0),
        machine("no speed", [0, 60], height=[1.0, 2.0], speed=None),
        machine("untimed", [None]),
    )


def read_column_by_machine(folder, column_name):
    return {row["machine"]: row[column_name] for row in read_csv_folder(folder)}


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (reports.report_load_sensors, "load_value"),
        (reports.report_load_anomalies, "load_value"),
        (reports.report_safety, "speed"),
        (reports.report_height_timeline, "height"),
        (reports.report_utilisation, "load_value"),
        (reports.report_carrying_share, "carrying"),
        (reports.report_carrying_diagnostics, "carrying"),
    ],
)
def test_job_fails_on_empty_input_or_missing_column(
    spark, samples, tmp_path, job, needed
):
    for invalid_df in (samples.limit(0), samples.drop("ts"), samples.drop(needed)):
        with pytest.raises(InputError):
            job(spark, invalid_df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_load_reports_are_sorted_by_rank_and_include_all_machines(
    spark, samples, tmp_path
):
    reports.report_load_sensors(spark, samples, str(tmp_path))
    assert list(
        read_column_by_machine(tmp_path / "load_sensors", "rank_no").items()
    ) == [
        (name, str(rank))
        for rank, name in enumerate(["noisy", "calm", "flat", "no speed", "untimed"], 1)
    ]
    _, flagged_df = reports.report_load_anomalies(spark, samples, str(tmp_path))
    assert (
        column(flagged_df, "machine")
        == list(read_column_by_machine(tmp_path / "flagged_machines", "is_anomaly"))
        == ["noisy"]
    )
    reasons = read_column_by_machine(tmp_path / "load_anomalies", "anomaly_reasons")
    assert (len(reasons), reasons["calm"], len(json.loads(reasons["noisy"]))) == (
        5,
        "[]",
        3,
    )


def test_safety_report_lists_exclusion_reasons(spark, samples, tmp_path):
    reports.report_safety(spark, samples, str(tmp_path), cleaning=HeightCleaning())
    assert list(read_column_by_machine(tmp_path / "safety", "alert_count").items()) == [
        ("noisy", "3"),
        ("calm", "0"),
    ]
    assert read_column_by_machine(tmp_path / "safety_left_out", "reason") == {
        "flat": "the source range is empty",
        "no speed": "no sample with a time, a height and a speed",
        "untimed": "no sample with both a time and a height",
    }


def test_height_timeline_reports_machines_without_timestamps(spark, samples, tmp_path):
    timeline_df, excluded_df = reports.report_height_timeline(
        spark, samples, str(tmp_path)
    )
    assert timeline_df.count() == 11
    assert column(excluded_df, "machine") == ["untimed"]
    assert read_column_by_machine(tmp_path / "height_timeline_left_out", "reason") == {
        "untimed": "no sample with a valid time"
    }
