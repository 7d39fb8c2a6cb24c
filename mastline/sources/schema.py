"""The sample schema and its text serialization."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.functions.columns import alias_columns, quoted
from mastline.functions.text import parse_decimal, from_epoch_ms, is_plain_line

# The eight logger fields in file order, as a mapping from column name to CSV header.
FIELDS = {
    "fffid": "FFFID",
    "height": "Height",
    "load_value": "Load",
    "on_duty": "OnDuty",
    "ts": "Timestamp",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "speed": "Speed",
}
LABELLED_FIELDS = {**FIELDS, "carrying": "Carrying"}

# SQL expressions that serialize the columns whose text format differs from Spark's default.
TO_TEXT_EXPRS = {
    "ts": "if(unix_micros(ts) % 1000 = 0, string(unix_millis(ts)), string(unix_micros(ts) * 0.001BD))",
    "carrying": "CASE carrying WHEN true THEN 'True' WHEN false THEN 'False' END",
}

READING_COLUMNS = tuple(name for name in FIELDS if name not in ("fffid", "ts"))
SAMPLE_COLUMNS = ("machine", "seq", *FIELDS)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite readings with null, since they all indicate a missing reading."""
    return df.replace([math.nan, math.inf, -math.inf], None, list(READING_COLUMNS))


def parse_fields(
    lines: DataFrame, keep_columns: Sequence[str], cells: Mapping[str, Column]
) -> DataFrame:
    """Return ``keep_columns`` and the eight fields parsed from the cells of ``line_text``. Invalid values become null."""
    cells_df = lines.select(
        *map(quoted, keep_columns),
        *alias_columns(cells),
        is_plain_line("line_text").alias("_plain"),
    )
    is_plain = F.col("_plain")
    parsed_df = cells_df.withColumns(
        {name: parse_decimal(name, is_plain) for name in (*READING_COLUMNS, "ts")}
    ).drop("_plain")
    return nullify_non_finite(parsed_df).withColumns(
        {"fffid": F.nullif("fffid", F.lit("")), "ts": from_epoch_ms("ts")}
    )
