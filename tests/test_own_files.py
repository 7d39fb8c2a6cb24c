"""Test that jobs preserve the names, columns and values of user-supplied files. All files are synthetic."""

import csv
from datetime import date

import pytest
from pyspark.errors import PythonException

from mastline import InputError
from mastline.plans import reports
from mastline.sources.lines import read_lines
from mastline.sources.samples import read_samples
from mastline.sources.text_files import write_lines
from tests.builders import (
    HEADER,
    snapshot_folder,
    raw_line,
    read_csv_folder,
    write_files,
)
from tests.compare import column, records


def read_lines_by_file(folder):
    return {
        path.name: path.read_text(encoding="utf-8").splitlines()
        for path in folder.iterdir()
        if path.is_file()
    }


def test_hidden_and_empty_files_are_not_skipped(spark, tmp_path):
    lines_by_file = {
        "a.csv": [raw_line(0)],
        "_b.csv": [raw_line(0), raw_line(1)],
        ".c.csv": [" "],
        "_x=1.csv": ["1"],
    }
    raw_dir = write_files(
        tmp_path / "raw", lines_by_file | {"empty.csv": [], "_old/x.csv": ["2"]}
    )
    report_df = reports.report_off_duty(spark, raw_dir, str(tmp_path / "out"))
    assert dict(report_df.select("machine", "total_rows").collect()) == {
        "a": 1,
        "_b": 2,
        ".c": 0,
        "_x=1": 1,
        "empty": 0,
    }
    assert ("_old/x.csv", 1, "2") in read_lines(
        spark, raw_dir, subfolders=True
    ).collect()


def test_missing_column_error_covers_all_invalid_files(spark, tmp_path):
    invalid_files = {
        f"{index:02d}_forklift.csv": ["Timestamp,Load"] for index in range(13)
    } | {"z_forklift.csv": []}
    expected = "09_forklift.csv lacks Height; 3 more lack Height; 1 more lack Timestamp, Height$"
    with pytest.raises(InputError, match=expected):
        read_samples(spark, write_files(tmp_path, invalid_files), "height_cleaning")


def test_write_lines_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="cannot be the name"):
        write_lines(
            spark.sql("SELECT '../x' file_name, 1L seq, 'text' line_text"),
            str(tmp_path / "out"),
        )
    assert snapshot_folder(tmp_path) == {}


def test_utilisation_report_writes_per_machine_files_and_handles_reclassification(
    spark, tmp_path
):
    output_dir, day_seconds = tmp_path / "out", 86_400
    lift_lines = [
        raw_line(0, "", 1),
        raw_line(day_seconds, 0, 0),
        raw_line(day_seconds + 60, 2, 1),
        raw_line(day_seconds + 180, 0, 0),
    ]
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "lift.csv": lift_lines,
            "flat.csv": [raw_line(0, 2)],
            "van.csv": [raw_line(0, 0)],
        },
    )
    for stage in ("with_headers", "height_cleaned", "carrying"):
        write_files(
            output_dir / stage, {"van_forklift.csv": [HEADER, "7,1,0,1,0", "7,2,0,1,1"]}
        )

    report_df, _ = reports.report_utilisation_from_raw(spark, raw_dir, str(output_dir))
    columns = "source_file", "total_s", "utilisation", "carrying_share", "segment_count"
    assert [
        tuple(map(row.get, columns))
        for row in records(report_df, "machine", "bucket_label")
    ] == [
        ("flat_forklift.csv", 1, 0, None, None),
        ("lift_forklift.csv", day_seconds, 1, None, None),
        ("lift_forklift.csv", 300, 120 / 300, 120 / 270, 1),
    ]
    assert max(column(report_df, "bucket_label")).date() == date(2024, 1, 2)
    excluded_rows = read_csv_folder(output_dir / "utilisation_left_out")
    assert {"machine": "flat", "reason": "the source range is empty"} in excluded_rows
    row_counts = {
        name: len(lines) - 1
        for name, lines in read_lines_by_file(output_dir / "with_headers").items()
    }
    assert row_counts == {
        "lift_forklift.csv": 4,
        "flat_forklift.csv": 1,
        "van_truck.csv": 1,
        "van_forklift.csv": 0,
    }
    assert read_lines_by_file(output_dir / "carrying")["van_forklift.csv"] == [
        f"{HEADER},Carrying"
    ]
