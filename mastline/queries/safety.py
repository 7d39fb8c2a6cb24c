"""Queries for unsafe driving and mast wear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastline.checkpoints import new_scratch_path
from mastline.operators import fleet, hotspots, movement, safety, work_periods
from mastline.plans.reports import report_safety, report_safety_from_raw
from mastline.queries.inputs import raw_folder, read_scaled_telemetry, read_telemetry
from mastline.settings import HeightCleaning
from mastline.sources.tables import read_table, safety_policies


def safety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return safety metrics and alerts per forklift using scaled heights, ranked with the riskiest first."""
    samples = read_table(spark, data_dir, "telemetry")
    return report_safety(
        spark, samples, new_scratch_path(spark, "reports"), cleaning=HeightCleaning()
    ).table


def raw_to_safety_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per safety alert, computed directly from the raw logger files."""
    report = report_safety_from_raw(
        spark, raw_folder(spark, data_dir), new_scratch_path(spark, "reports")
    )
    return safety.alert_rows(report.table)


def safety_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return safety metrics per forklift using uncleaned heights."""
    return safety.safety_summary(read_telemetry(spark, data_dir))


def safety_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each sample for raised forks and unsafe driving."""
    flagged_df = safety.flag_conditions(read_telemetry(spark, data_dir))
    return flagged_df.select(
        "machine", "seq", "ts", "raised", "overspeed", "tall_moving"
    )


def safety_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unsafe driving episode with its time range, duration, and peak height and speed."""
    return safety.safety_episodes(read_telemetry(spark, data_dir))


def height_toggle_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forklifts by how often the forks are raised and lowered."""
    summary_df = safety.safety_summary(read_scaled_telemetry(spark, data_dir))
    return safety.rank_by_height_toggles(safety.with_alerts(summary_df))


def safety_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsafe episode counts per forklift and day, with trailing seven-day rates."""
    return safety.daily_trend(read_scaled_telemetry(spark, data_dir))


def loaded_trip_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded trip with its duration, peak height and speed, and time spent driving unsafely."""
    return work_periods.loaded_trips(read_scaled_telemetry(spark, data_dir))


def safety_by_cleaning_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forklift's safety rates and alerts under every height-cleaning mode."""
    return fleet.safety_by_cleaning_mode(read_telemetry(spark, data_dir))


def safety_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forklift's safety rates and alerts under every site policy."""
    policies = safety_policies(read_table(spark, data_dir, "safety_policies"))
    return fleet.compare_policies(read_scaled_telemetry(spark, data_dir), policies)


def safety_hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells where unsafe driving is concentrated, clustered into zones."""
    return hotspots.hotspot_zones(read_telemetry(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potential near misses, where two forklifts came within five metres while at least one was moving."""
    return movement.close_encounters(read_telemetry(spark, data_dir))
