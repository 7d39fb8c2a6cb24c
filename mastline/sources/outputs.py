"""Write named reports and tables.

Writing again overwrites the previous output. A folder with any other content is rejected, not overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline import files

# File and directory names that a Spark write can leave behind, including an interrupted one.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_SUCCESS,_layout.json,_temporary,_draft-*,.*.crc}"


def validate_name(name: str) -> str:
    """Check that a run ID, version or table name is safe as a single path segment, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'"
        )
    return name


def write_report(report: DataFrame, folder: str, name: str) -> str:
    """Write CSV with a header to ``<folder>/<name>``, with unrounded numbers, JSON arrays and UTC timestamps.

    Sort order is preserved across part files. Returns the output path.
    """
    path = resolve_output_path(report, folder, name)
    json_columns = {
        column: F.to_json(column)
        for column, dtype in report.dtypes
        if dtype.startswith("array")
    }
    writer = report.withColumns(json_columns).write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.option("timeZone", "UTC").csv(
        path, mode="overwrite", header=True, escape='"'
    )
    return path


def save_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to ``<folder>/<name>`` and return a DataFrame that reads it back."""
    path = resolve_output_path(df, folder, name)
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_output_path(df: DataFrame, folder: str, name: str) -> str:
    """Return ``<folder>/<name>``. Raises if it contains anything other than previous Spark output."""
    path = f"{folder}/{validate_name(name)}"
    if not files.all_names_match(df.sparkSession, path, _SPARK_OUTPUT_GLOB):
        raise FileExistsError(
            f"{path} holds files that are not an earlier copy of this output"
        )
    return path
