"""Sessionize forklift telemetry into shifts and loaded trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.functions.numbers import (
    null_as_false,
    safe_divide,
    micros_to_seconds,
    sum_duration_where,
)
from mastline.operators.load_health import is_loaded
from mastline.operators.safety import EPISODE_KINDS, safety_conditions
from mastline.operators.sequences import PreviousValue, true_run_number
from mastline.operators.timeline import HAS_TIMESTAMP, state_runs
from mastline.settings import SafetyPolicy


def is_on_duty() -> Column:
    return null_as_false(F.col("on_duty") > 0)


def duty_shifts(samples: DataFrame) -> DataFrame:
    """Return one row per on-duty run with its loaded time and pickup count. Starting loaded counts as a pickup."""
    runs_df = state_runs(
        samples.where(HAS_TIMESTAMP).withColumn("hauling", is_on_duty() & is_loaded()),
        is_on_duty(),
        PreviousValue("hauling"),
        loaded_us=sum_duration_where("hauling"),
        pickups=F.expr("count_if(hauling AND previous_hauling IS NOT TRUE)"),
    )
    return runs_df.where("state").select(
        "machine",
        true_run_number("state").alias("shift_no"),
        "start_ts",
        "end_ts",
        micros_to_seconds("duration_us").alias("duration_s"),
        micros_to_seconds("loaded_us").alias("loaded_s"),
        safe_divide("loaded_us", "duration_us").alias("utilisation"),
        "pickups",
    )


def loaded_trips(
    samples: DataFrame, policy: SafetyPolicy = SafetyPolicy()
) -> DataFrame:
    """Return one row per loaded run with its maximum height, maximum speed and seconds of unsafe driving."""
    unsafe_conditions = safety_conditions(policy)
    aggregations = {
        "max_height": F.max("height"),
        "max_speed": F.max("speed"),
        **{
            f"{kind}_s": micros_to_seconds(sum_duration_where(unsafe_conditions[kind]))
            for kind in EPISODE_KINDS
        },
    }
    runs_df = state_runs(samples.where(HAS_TIMESTAMP), is_loaded(), **aggregations)
    return runs_df.where("state").select(
        "machine",
        true_run_number("state").alias("trip_no"),
        "start_ts",
        micros_to_seconds("duration_us").alias("duration_s"),
        *aggregations,
    )
