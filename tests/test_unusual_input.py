"""Test that column name collisions and large parameter sweeps do not affect results. All data is synthetic."""

from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from mastline.operators import carrying, fleet, height, load_health, safety, standardize
from mastline.queries.catalog import QUERIES
from mastline.queries.inputs import read_telemetry
from mastline.settings import CarryingRule, HeightCleaning, SafetyPolicy
from tests.builders import machine, write_parquet
from tests.compare import assert_same_rows, column

INTERNAL_COLUMN_NAMES = "step_us Trusted Eligible Candidate state duration_us Next_ts min_height load_samples parked".split()


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(f"my {name}") for name in INTERNAL_COLUMN_NAMES})


def test_preprocessing_preserves_user_columns(spark, awkward_dir, either_way):
    def preprocess(df):
        return carrying.label_carrying(
            height.clean_heights(standardize.standardize(df))
        )

    samples = read_telemetry(spark, awkward_dir)
    expected = with_clashing_columns(preprocess(samples))
    actual = preprocess(with_clashing_columns(samples))
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.select(expected.columns), expected)


@pytest.mark.parametrize(
    "report", [fleet.scorecard, load_health.load_intervals, safety.safety_episodes]
)
def test_user_columns_do_not_affect_reports(spark, awkward_dir, either_way, report):
    samples = read_telemetry(spark, awkward_dir)
    assert_same_rows(report(with_clashing_columns(samples)), report(samples))


def test_sweeps_support_many_configs(spark, tmp_path):
    names = [f"{i:04d}" for i in range(1001)]
    defaults = asdict(HeightCleaning()) | asdict(CarryingRule())
    tables = {
        "telemetry": machine(
            "m", [0, 600, 2200], load_value=[1, 0, 0], height=[0.0, 1.0, 0.0]
        ),
        "run_configs": [
            defaults | {"config_name": n, "height_mode": "clip", "min_duration": int(n)}
            for n in names
        ],
        "safety_policies": [
            asdict(SafetyPolicy(toggle_limit=int(n) / 100)) | {"policy_name": n}
            for n in names
        ],
    }
    for name, rows in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", name, rows)
    config_sweep_df = QUERIES["carrying_config_sweep"](spark, str(tmp_path))
    policy_sweep_df = QUERIES["safety_policy_sweep"](spark, str(tmp_path))
    assert (
        column(config_sweep_df, "carrying_samples", "config_name")
        == [1] * 601 + [0] * 400
    )
    # Two toggles in 3300 s is a rate of 2.18 per hour.
    assert (
        column(policy_sweep_df, "alert_count", "policy_name") == [1] * 219 + [0] * 782
    )
