"""Load-sensor health queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastline.checkpoints import new_scratch_path
from mastline.operators import calibration, load_health, timeline
from mastline.plans.reports import (
    report_load_anomalies,
    report_load_anomalies_from_raw,
    report_load_sensors,
)
from mastline.queries.inputs import raw_folder, read_telemetry
from mastline.sources.tables import read_table


def load_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load-sensor health metrics per forklift, ranked with the noisiest first."""
    return report_load_sensors(
        spark,
        read_table(spark, data_dir, "telemetry"),
        new_scratch_path(spark, "reports"),
    )


def load_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load-sensor metrics per forklift, with anomaly reasons if the sensor looks faulty."""
    samples = read_table(spark, data_dir, "telemetry")
    return report_load_anomalies(
        spark, samples, new_scratch_path(spark, "reports")
    ).table


def raw_to_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forklifts with a faulty load sensor, computed directly from the raw logger files."""
    _, anomalies_df = report_load_anomalies_from_raw(
        spark, raw_folder(spark, data_dir), new_scratch_path(spark, "reports")
    )
    metric_cols = ("total_hours", "duty_cycle", "short_load_ratio", "toggles_per_hour")
    return anomalies_df.select(
        "machine",
        *metric_cols,
        "fast_flip_count",
        "fast_flips_per_hour",
        "anomaly_reasons",
    )


def load_toggle_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forklifts by how often the load signal toggles."""
    return load_health.rank_by_toggles(
        load_health.load_anomalies(read_telemetry(spark, data_dir))
    )


def sample_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration covered by each sample."""
    return timeline.sample_durations(read_telemetry(spark, data_dir))


def load_state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forklift's load signal as alternating loaded and unloaded runs."""
    return load_health.load_runs(read_telemetry(spark, data_dir))


def load_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which each forklift's raw signal reports a load."""
    return load_health.load_intervals(read_telemetry(spark, data_dir))


def fast_flip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples where the load signal changed while the forklift was moving."""
    return load_health.fast_flips(read_telemetry(spark, data_dir))


def load_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load-sensor metrics and the anomaly flag per forklift and day."""
    return load_health.daily_load_health(read_telemetry(spark, data_dir))


def load_sensor_fault_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each load sensor was first flagged as anomalous, and for how many days."""
    return load_health.fault_onset(
        load_health.daily_load_health(read_telemetry(spark, data_dir))
    )


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate fleet-wide quantiles of loaded and unloaded run durations."""
    return load_health.estimate_run_quantiles(read_telemetry(spark, data_dir))


def load_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that best separates unloaded from loaded readings for each load sensor."""
    return calibration.calibrate_load_thresholds(read_telemetry(spark, data_dir))
