"""Schemas and readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import fields
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastline.settings import HEIGHT_MODES, SafetyPolicy

log = logging.getLogger(__name__)

_SAMPLE_SCHEMA = (
    "machine string, seq bigint, fffid string, height double, load_value double, on_duty double, ts timestamp, "
    "latitude double, longitude double, speed double"
)
SCHEMAS = {
    "telemetry": f"{_SAMPLE_SCHEMA}, commit_no bigint",
    "labelled_samples": f"{_SAMPLE_SCHEMA}, carrying boolean",
    "raw_lines": "file_path string, seq bigint, line_text string, commit_no bigint",
    "headered_lines": "file_name string, seq bigint, line_text string",
    "data_commits": "commit_no bigint, commit_id string, commit_message string, created_at timestamp",
    "run_configs": (
        "config_name string, height_mode string, min_height double, max_height double, source_min double, "
        "source_max double, min_duration double, fill_gap double, height_threshold double, load_threshold double, "
        "max_speed double, allow_off_duty boolean"
    ),
    "safety_policies": "policy_name string, "
    + ", ".join(f"{field.name} double" for field in fields(SafetyPolicy)),
}

# Data version reported for a store with no commits yet.
DEFAULT_BRANCH = "main"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python records, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def data_version(commits: DataFrame) -> str:
    """Return the latest commit ID, ordering by ``commit_no`` because commit timestamps are unreliable."""
    latest_commit = (
        commits.select("commit_no", "commit_id").orderBy(F.desc("commit_no")).first()
    )
    return latest_commit.commit_id if latest_commit else DEFAULT_BRANCH


def run_configs(df: DataFrame) -> DataFrame:
    """Return the valid rows of a ``run_configs`` table. Invalid rows are logged and skipped."""
    constraint = F.col("height_mode").isin(*HEIGHT_MODES) & (
        F.col("min_height") <= F.col("max_height")
    )
    return _filter_valid_settings(
        df, ("source_min", "source_max", "max_speed"), constraint
    )


def safety_policies(df: DataFrame) -> DataFrame:
    """Return the valid rows of a ``safety_policies`` table. Invalid rows are logged and skipped."""
    return _filter_valid_settings(df, (), F.lit(True))


def _filter_valid_settings(
    df: DataFrame, optional_cols: Sequence[str], constraint: Column
) -> DataFrame:
    """Keep rows that satisfy ``constraint`` and have all required values. NaN and infinity are treated as null."""
    settings = df.replace([math.nan, math.inf, -math.inf], None)
    is_valid = F.least(
        constraint,
        *(F.isnotnull(name) for name in df.columns if name not in optional_cols),
    )
    for invalid_row in settings.where(~is_valid).toLocalIterator():
        log.warning(
            "skipping incomplete or senseless settings: %s", invalid_row.asDict()
        )
    return settings.where(is_valid)
