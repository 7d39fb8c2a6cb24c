"""Compare every deterministic query with reference DuckDB SQL that uses only plain per-machine windows."""

import pytest

from mastline.queries import (
    carrying_sql,
    fleet_sql,
    height_sql,
    ingestion_sql,
    learning_sql,
    live_sql,
    load_sql,
    safety_sql,
)
from mastline.queries.catalog import QUERIES
from mastline.tuning import BUSY_ROWS
from tests.builders import tuned
from tests.compare import assert_same_rows, run_sql

BATCH_SQL = {
    name: getattr(module, name.upper())
    for module in (
        ingestion_sql,
        height_sql,
        carrying_sql,
        load_sql,
        safety_sql,
        fleet_sql,
        learning_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
STREAM_SQL = {
    "stream_raw_ingest": ingestion_sql.RAW_SAMPLES_WITH_COMMITS,
    "stream_commit_runs": ingestion_sql.COMMIT_LEDGER,
    "stream_refresh_standardized": ingestion_sql.STANDARDIZE_RAW_FILES,
    "stream_refresh_carrying": carrying_sql.SCALED_HEIGHTS_AND_LABELS,
    "stream_load_anomalies": load_sql.LOAD_ANOMALY_STATUS,
    "stream_daily_utilisation": fleet_sql.LOAD_UTILISATION_DAILY,
    "stream_safety_episodes": safety_sql.SAFETY_EPISODES,
    "stream_hourly_safety_counts": live_sql.HOURLY_SAFETY_COUNTS,
    "stream_machine_status": live_sql.MACHINE_STATUS,
}
SQL = BATCH_SQL | STREAM_SQL


def assert_query_matches_sql(spark, query_name, input_dir):
    expected = run_sql(SQL[query_name], input_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[query_name](spark, input_dir), expected)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_realistic_fleet(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", BATCH_SQL)
def test_query_matches_sql_on_edge_cases_with_split_machines(
    spark, awkward_dir, split, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["annotate_carrying", "load_anomaly_report", "safety_episodes", "height_timeline"],
)
def test_query_matches_sql_with_only_largest_machine_split(spark, data_dir, name):
    with tuned(spark, {BUSY_ROWS.key: 3000}):
        assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize(
    "name", ["carrying_candidates", "read_headered_files", "delivery_audit"]
)
def test_query_matches_sql_with_lookup_broadcast_disabled(
    spark, awkward_dir, salted, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


def test_stage_manifest_reports_counts_per_stage(spark, awkward_dir):
    manifest_df = QUERIES["stage_manifest"](spark, awkward_dir)
    assert_same_rows(
        manifest_df.drop("stage_path"), run_sql(ingestion_sql.STAGE_COUNTS, awkward_dir)
    )
    assert manifest_df.select("stage_path").distinct().count() == 4
