"""Test parsing, formatting and calendar expressions. The malformed values are synthetic."""

import csv
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from mastline.functions.clock import parse_frequency, to_utc_date
from mastline.functions.text import (
    split_csv_line,
    csv_text,
    format_fixed,
    parse_boolean,
    format_percent,
)
from mastline.sources.raw import parse_lines
from mastline.sources.tables import from_records
from tests.compare import column, records


def evaluate(spark, expression, data_type, values):
    df = from_records(
        spark,
        [{"i": i, "x": value} for i, value in enumerate(values)],
        f"i int, x {data_type}",
    )
    return column(df.select("i", expression.alias("y")), "y", "i")


def parse_to_records(spark, lines):
    rows = [
        {"machine": "m", "seq": seq, "line_text": text}
        for seq, text in enumerate(lines)
    ]
    return records(
        parse_lines(
            from_records(spark, rows, "machine string, seq bigint, line_text string")
        ),
        "seq",
    )


def test_parses_only_finite_ascii_decimals_as_numbers(spark):
    numbers = {
        "+1.5": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "2E3": 2000.0,
        " -7\t": -7.0,
        "007": 7.0,
        "1e-2": 0.01,
    }
    malformed = [
        "",
        " ",
        "-",
        ".",
        "1.2.3",
        "1-2",
        "nan",
        "Infinity",
        "1e999",
        "9" * 400,
        "1,25",
        "0x1p3",
        "1d",
        "1f",
        "１",
    ]
    rows = parse_to_records(spark, [f"7;{field};1" for field in [*numbers, *malformed]])
    assert [row["height"] for row in rows] == [
        *numbers.values(),
        *[None] * len(malformed),
    ]
    assert {row["load_value"] for row in rows} == {1.0}


def test_parses_timestamps_as_truncated_epoch_milliseconds(spark):
    timestamps = {
        "1704067200999.9": datetime(2024, 1, 1, 0, 0, 0, 999_000),
        "-1.9": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "9223372036854.5": datetime(2262, 4, 11, 23, 47, 16, 854_000),
        "9223372036855": None,
        "1704067200000000": None,
        "1e999": None,
    }
    assert [
        row["ts"]
        for row in parse_to_records(spark, [f";;;;{field}" for field in timestamps])
    ] == list(timestamps.values())


def test_skips_blank_lines_and_keeps_logger_id_as_string(spark):
    rows = parse_to_records(spark, ["", " \t", ' "007" ;1', ";1;;;;;;2;surplus", " "])
    assert [(row["seq"], row["fffid"], row["speed"]) for row in rows] == [
        (2, ' "007" ', None),
        (3, None, 2.0),
        (4, " ", None),
    ]


def test_split_csv_line_matches_csv_module(spark):
    rng = random.Random(3)
    fields = [
        "",
        "a",
        " 1 ",
        '""',
        '"x,y"',
        '"say ""hi"""',
        '""""',
        '","',
        '"' + '""x,' * 3000 + '"',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(300)]
    assert evaluate(
        spark, F.transform(split_csv_line("x"), csv_text), "string", lines
    ) == list(csv.reader(lines))


def test_parse_boolean_accepts_only_true_false_one_or_zero(spark):
    labels = {
        "True": True,
        " TRUE ": True,
        "1": True,
        "false": False,
        "0": False,
        "yes": None,
        "1.0": None,
        "": None,
    }
    assert evaluate(spark, parse_boolean("x"), "string", labels) == list(
        labels.values()
    )


def test_number_formatting_rounds_from_exact_binary_value(spark):
    rng = random.Random(5)
    values = [0.0, 0.125, 0.375, 2.675, 0.005, 0.0005, 0.05, 1234.5, 3.6e12]
    values += [rng.randrange(100_000) / 1000 for _ in range(3000)]
    formatted = evaluate(
        spark,
        F.array(
            format_fixed("x", 2),
            format_fixed("x", 1),
            format_percent("x", 0),
            format_percent("x", 1),
        ),
        "double",
        values,
    )
    assert formatted == [
        [f"{value:.2f}", f"{value:.1f}", f"{value:.0%}", f"{value:.1%}"]
        for value in values
    ]


def test_to_utc_date_before_and_after_epoch(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    assert evaluate(spark, to_utc_date("x"), "timestamp", timestamps) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


@pytest.mark.parametrize(
    ("frequency", "label"),
    [
        ("15min", datetime(2024, 2, 14, 22, 30)),
        ("7h", datetime(2024, 2, 14, 21)),
        ("1D", datetime(2024, 2, 14)),
        ("week", datetime(2024, 2, 18)),
        ("month", datetime(2024, 2, 29)),
        ("quarter", datetime(2024, 3, 31)),
        ("year", datetime(2024, 12, 31)),
    ],
)
def test_bucket_labels(spark, frequency, label):
    buckets = parse_frequency(frequency)
    expression = buckets.label(buckets.index("x", "x"), "x")
    assert evaluate(
        spark, expression, "timestamp", [datetime(2024, 2, 14, 22, 44)]
    ) == [label]


@pytest.mark.parametrize("frequency", ["", "0d", "fortnight", "-1h"])
def test_rejects_unknown_frequency(frequency):
    with pytest.raises(ValueError, match="unknown frequency"):
        parse_frequency(frequency)
