"""Helpers for loading the tables in a data directory as job inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mastline.operators.height import clean_heights
from mastline.operators.parts import with_skew_partitions
from mastline.sources.raw import filter_lines_by_prefix
from mastline.sources.samples import normalize_samples
from mastline.sources.tables import data_version, read_table


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_samples(read_table(spark, data_dir, "telemetry"))


def read_scaled_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read telemetry with scaled heights, partitioned so downstream window operations reuse the same shuffle."""
    return clean_heights(with_skew_partitions(read_telemetry(spark, data_dir)))


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_samples(read_table(spark, data_dir, "labelled_samples"))


def raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_lines_by_prefix(read_table(spark, data_dir, "raw_lines"))


def latest_data_version(spark: SparkSession, data_dir: str) -> str:
    return data_version(read_table(spark, data_dir, "data_commits"))


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex[:12]}"
