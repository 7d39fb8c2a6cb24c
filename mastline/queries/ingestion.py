"""Queries for reading, validating and standardizing logger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastline.checkpoints import new_scratch_path
from mastline.operators import audit, standardize
from mastline.plans.preparation import standardize_files
from mastline.plans.reports import report_file_fitness, report_off_duty
from mastline.plans.runs import prepare_dataset, prepare_with_manifest, snapshot_raw
from mastline.queries.inputs import new_run_id, latest_data_version, raw_folder
from mastline.sources.headered import HeaderedFiles
from mastline.sources.raw import (
    file_quality,
    filter_input_lines,
    read_raw_lines,
    parse_lines,
)
from mastline.sources.schema import FIELDS, SAMPLE_COLUMNS
from mastline.sources.tables import read_table


def parse_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw logger files into typed samples, setting unparseable values to null."""
    return parse_lines(read_raw_lines(spark, raw_folder(spark, data_dir)))


def raw_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, short, long and duplicate lines, missing timestamps and malformed values per raw file."""
    return file_quality(filter_input_lines(raw_folder(spark, data_dir)))


def standardize_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redundant off-duty rows, classify vehicles and write the samples partitioned by machine."""
    samples_df, _ = standardize_files(
        spark, raw_folder(spark, data_dir), new_scratch_path(spark, "standardized")
    )
    return samples_df.select("machine", "seq", "vehicle_type", *FIELDS)


def vehicle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vehicle as a forklift or truck, with supporting sample counts and its time range."""
    lines_df = filter_input_lines(raw_folder(spark, data_dir))
    return standardize.vehicle_classes(
        standardize.flag_redundant_samples(parse_lines(lines_df)), lines_df
    )


def off_duty_deletion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the off-duty rows that standardization drops from each raw file."""
    return report_off_duty(
        spark, raw_folder(spark, data_dir), new_scratch_path(spark, "reports")
    )


def off_duty_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the data dropped by the off-duty rule across the fleet."""
    lines_df = filter_input_lines(raw_folder(spark, data_dir))
    return standardize.off_duty_totals(
        standardize.off_duty_stats(
            standardize.flag_redundant_samples(parse_lines(lines_df)), lines_df
        )
    )


def read_headered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headered forklift files as typed samples, tolerating reordered, missing or extra columns."""
    headered_files = HeaderedFiles.open(
        spark, read_table(spark, data_dir, "headered_lines")
    ).require_any()
    return headered_files.samples().select(*SAMPLE_COLUMNS)


def validate_headered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and usable row counts per headered forklift file and job."""
    return report_file_fitness(spark, read_table(spark, data_dir, "headered_lines"))


def raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the raw directory for a new run and list its files, tagged with the latest commit."""
    lines_df = read_table(spark, data_dir, "raw_lines")
    version = latest_data_version(spark, data_dir)
    return snapshot_raw(
        spark,
        lines_df,
        new_scratch_path(spark, "runs"),
        new_run_id(),
        data_version=version,
    )


def prepare_carrying_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standardization, height scaling and labelling on the raw forklift samples, saving each stage."""
    return prepare_dataset(
        spark,
        raw_folder(spark, data_dir),
        new_scratch_path(spark, "runs"),
        new_run_id(),
    )


def stage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation pipeline and return the name, path, size and data version of each saved stage."""
    lines_df = read_table(spark, data_dir, "raw_lines")
    version = latest_data_version(spark, data_dir)
    return prepare_with_manifest(
        spark,
        lines_df,
        new_scratch_path(spark, "runs"),
        new_run_id(),
        data_version=version,
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late-arriving and duplicate samples per data commit."""
    return audit.delivery_audit(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "data_commits"),
    )
