"""Queries for profiling and cleaning fork height readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastline.checkpoints import new_scratch_path
from mastline.operators import height
from mastline.plans.preparation import clean_height_files
from mastline.plans.reports import report_height_timeline, report_mast_wear
from mastline.queries.inputs import read_telemetry
from mastline.settings import HeightCleaning
from mastline.sources.machine_csv import write_machine_csv
from mastline.sources.schema import SAMPLE_COLUMNS
from mastline.sources.tables import read_table


def clean_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each forklift's heights to the valid range and write the result partitioned by machine."""
    return _run_height_cleaning(spark, data_dir, HeightCleaning("scale"))


def height_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only samples with a height in the valid range and write them partitioned by machine."""
    return _run_height_cleaning(spark, data_dir, HeightCleaning("drop"))


def height_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip heights to the valid range, overwriting a working copy of the samples in place."""
    scratch_dir = new_scratch_path(spark, "working-copy")
    write_machine_csv(
        read_telemetry(spark, data_dir).select(*SAMPLE_COLUMNS),
        scratch_dir,
        read_back=False,
    )
    clipped_df, _ = clean_height_files(
        spark, scratch_dir, scratch_dir, HeightCleaning("clip"), overwrite=True
    )
    return clipped_df.select(*SAMPLE_COLUMNS)


def height_clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning mode would write, remove and adjust per forklift."""
    return height.compare_cleaning_modes(read_telemetry(spark, data_dir))


def height_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forklift's height time series before and after scaling."""
    samples_df = read_table(spark, data_dir, "telemetry")
    return report_height_timeline(
        spark, samples_df, new_scratch_path(spark, "reports")
    ).table


def height_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each forklift's heights to the min and max of 1,000 equal-width time buckets for plotting."""
    return height.height_envelope(read_telemetry(spark, data_dir))


def clean_height_robust_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale heights using each sensor's 1st and 99th percentiles as bounds."""
    return height.scale_by_percentiles(read_telemetry(spark, data_dir))


def approx_height_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quantiles of each height sensor."""
    return height.estimate_height_range(read_telemetry(spark, data_dir))


def mast_wear_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forklift's fork travel and lift cycle counts in 0.5 m bins, including nested cycles."""
    return report_mast_wear(spark, read_table(spark, data_dir, "telemetry"))


def _run_height_cleaning(
    spark: SparkSession, data_dir: str, cleaning: HeightCleaning
) -> DataFrame:
    source_df = read_table(spark, data_dir, "telemetry").select(*SAMPLE_COLUMNS)
    return clean_height_files(
        spark, source_df, new_scratch_path(spark, "height-cleaned"), cleaning
    ).samples
