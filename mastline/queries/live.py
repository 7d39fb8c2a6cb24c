"""Streaming queries. Each starts from a fresh store and runs until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastline.checkpoints import new_scratch_path
from mastline.errors import MissingClassError
from mastline.plans.training import fit_model, get_model_registry
from mastline.queries.inputs import new_run_id
from mastline.settings import HeightCleaning
from mastline.sources.tables import from_records, read_table, table_path
from mastline.streaming import alerts, ingest, monitoring, refresh

_PREDICTIONS_SCHEMA = (
    "machine string, seq bigint, ts timestamp, probability double, prediction int"
)


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming raw lines as typed samples with exactly-once semantics."""
    return ingest.ingest_raw(spark, table_path(data_dir, "raw_lines"), _store(spark))


def stream_commit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one run per data commit and return the run ledger, with the raw data each run covers."""
    lines_path = table_path(data_dir, "raw_lines")
    commits_path = table_path(data_dir, "data_commits")
    return ingest.record_commit_runs(spark, lines_path, commits_path, _store(spark))


def retrain_on_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as raw lines arrive and return the report for the latest model."""
    lines_path = table_path(data_dir, "raw_lines")
    commits_path = table_path(data_dir, "data_commits")
    return ingest.retrain_on_arrival(spark, lines_path, commits_path, _store(spark))


def stream_refresh_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the standardized samples as raw lines arrive."""
    return refresh.refresh_standardized(
        spark, table_path(data_dir, "raw_lines"), _store(spark)
    )


def stream_refresh_carrying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh scaled heights and carrying labels as samples arrive."""
    return refresh.refresh_carrying(
        spark, table_path(data_dir, "telemetry"), _store(spark)
    )


def stream_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the load-sensor anomaly table as samples arrive."""
    return refresh.refresh_load_anomalies(
        spark, table_path(data_dir, "telemetry"), _store(spark)
    )


def stream_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh each forklift's daily load utilisation as samples arrive."""
    return refresh.refresh_daily_utilisation(
        spark, table_path(data_dir, "telemetry"), _store(spark)
    )


def stream_safety_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the log of unsafe-driving episodes as samples arrive."""
    return refresh.refresh_safety_episodes(
        spark, table_path(data_dir, "telemetry"), _store(spark)
    )


def stream_hourly_safety_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsafe samples per forklift and hour as they arrive."""
    return monitoring.count_hourly_safety(
        spark, table_path(data_dir, "telemetry"), _store(spark)
    )


def stream_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each forklift's latest reading, height range and height-sensor reliability."""
    return monitoring.track_machine_status(
        spark, table_path(data_dir, "telemetry"), _store(spark)
    )


def live_safety_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a forklift's running safety event rate, on scaled heights, crosses its threshold.

    Rates are computed over at least one hour, so a forklift with less data still needs an hour's worth of events.
    """
    telemetry_path = table_path(data_dir, "telemetry")
    return alerts.raise_safety_alerts(
        spark, telemetry_path, _store(spark), cleaning=HeightCleaning("scale")
    )


def stream_score_carrying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming sample with a saved classifier.

    Returns an empty DataFrame if a class is missing from the labels.
    """
    output_dir = new_scratch_path(spark, "training")
    version = new_run_id()
    try:
        fit_model(
            spark, read_table(spark, data_dir, "labelled_samples"), output_dir, version
        )
    except MissingClassError:
        return from_records(spark, [], _PREDICTIONS_SCHEMA)
    models_dir = get_model_registry(spark, output_dir).folder
    return monitoring.score_arrivals(
        spark, table_path(data_dir, "telemetry"), _store(spark), models_dir, version
    )


def _store(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
