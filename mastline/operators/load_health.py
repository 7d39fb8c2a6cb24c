"""Health metrics and anomaly detection for forklift load sensors.

A healthy sensor toggles rarely, stays loaded for sustained periods, and changes state only at a standstill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastline.functions.clock import to_utc_date
from mastline.functions.columns import collect_matching_values
from mastline.functions.numbers import (
    null_as_false,
    micros_to_hours,
    rate_per_hour,
    safe_divide,
    micros_to_seconds,
    sum_columns,
    sum_duration_where,
)
from mastline.functions.text import format_fixed, format_percent, concat_text
from mastline.operators.ranking import with_global_rank
from mastline.operators.sequences import (
    PreviousValue,
    SequenceFunction,
    apply_sequence_functions,
    true_run_number,
)
from mastline.operators.timeline import (
    HAS_TIMESTAMP,
    RunLengths,
    state_runs,
    with_durations,
)
from mastline.settings import LoadLimits

HEALTH_COLUMNS = (
    "total_hours",
    "duty_cycle",
    "toggles_per_hour",
    "load_segments",
    "short_load_segments",
    "short_load_ratio",
    "median_load_duration_s",
    "median_unload_duration_s",
)

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 10000


def is_loaded() -> Column:
    """Return whether the load reading is above zero. The carrying rule uses a separate, higher threshold."""
    return null_as_false(F.col("load_value") > 0)


def load_runs(samples: DataFrame) -> DataFrame:
    """Segment the load signal into alternating loaded and unloaded runs."""
    return state_runs(samples.where(HAS_TIMESTAMP), is_loaded()).select(
        "machine",
        F.col("state_run").alias("run_no"),
        F.col("state").alias("loaded"),
        "start_ts",
        "sample_count",
        micros_to_seconds("duration_us").alias("duration_s"),
    )


def load_intervals(samples: DataFrame) -> DataFrame:
    """Return the loaded runs. Each ends one median sampling interval after its last sample, so gaps do not extend it."""
    runs_df = state_runs(
        samples.where(HAS_TIMESTAMP), is_loaded(), step_us=F.max("step_us")
    )
    return runs_df.where("state").select(
        "machine",
        true_run_number("state").alias("interval_no"),
        "start_ts",
        F.timestamp_micros(F.unix_micros("end_ts") + F.floor("step_us")).alias(
            "end_ts"
        ),
    )


def fast_flips(samples: DataFrame, limits: LoadLimits = LoadLimits()) -> DataFrame:
    """Return load state transitions that occur while moving. A machine's first sample counts as a transition."""
    states_df = _fill_missing_speed(samples.where(HAS_TIMESTAMP)).withColumn(
        "state", is_loaded()
    )
    flips_df = apply_sequence_functions(
        states_df, PreviousValue("state"), PreviousValue("speed")
    ).where(_is_fast_flip(limits))
    return flips_df.selectExpr(
        "machine",
        "seq",
        "ts",
        "state AS loaded",
        "speed",
        "zeroifnull(previous_speed) AS previous_speed",
    )


def load_metrics(
    samples: DataFrame,
    limits: LoadLimits = LoadLimits(),
    *functions: SequenceFunction,
    step: str | None = None,
    **sum_exprs: Column,
) -> DataFrame:
    """Compute health and fast-flip metrics per machine, even one without timestamps. Undefined metrics are 0.

    Other reports can share the pass: their ``functions`` are evaluated and their per-sample ``sum_exprs`` summed.
    """
    run_aggs = {"fast": F.max(_is_fast_flip(limits)), **sum_columns(sum_exprs)}
    runs_df = state_runs(
        _fill_missing_speed(samples),
        is_loaded(),
        PreviousValue("speed"),
        *functions,
        step=step,
        **run_aggs,
    )
    loaded = F.col("state")
    duration_us = F.col("duration_us")
    total_us = F.zeroifnull(F.sum(duration_us))
    loaded_run_count = F.count_if(loaded)
    short_run_count = F.count_if(
        loaded & (micros_to_seconds(duration_us) < limits.short_threshold)
    )
    flip_count = F.count_if(F.col("fast") & loaded.isNotNull())
    # An exact median buffers one count per distinct duration. This is bounded, as durations sum to at most the machine's history.
    return runs_df.groupBy("machine").agg(
        micros_to_hours(total_us).alias("total_hours"),
        safe_divide(sum_duration_where(loaded), total_us).alias("duty_cycle"),
        rate_per_hour(F.count(loaded) - 1, total_us).alias("toggles_per_hour"),
        loaded_run_count.alias("load_segments"),
        short_run_count.alias("short_load_segments"),
        safe_divide(short_run_count, loaded_run_count).alias("short_load_ratio"),
        micros_to_seconds(F.zeroifnull(F.median(F.when(loaded, duration_us)))).alias(
            "median_load_duration_s"
        ),
        micros_to_seconds(F.zeroifnull(F.median(F.when(~loaded, duration_us)))).alias(
            "median_unload_duration_s"
        ),
        flip_count.alias("fast_flip_count"),
        rate_per_hour(flip_count, total_us).alias("fast_flips_per_hour"),
        *(F.sum(name).alias(name) for name in sum_exprs),
    )


def load_anomalies(samples: DataFrame, limits: LoadLimits = LoadLimits()) -> DataFrame:
    """Return :func:`load_metrics` with ``anomaly_reasons`` and ``is_anomaly`` for all machines, flagged or not."""
    return with_anomaly_flags(load_metrics(samples, limits), limits)


def rank_by_noise(metrics_df: DataFrame) -> DataFrame:
    """Rank machines by their health metrics, noisiest sensor first."""
    health_df = metrics_df.select("machine", *HEALTH_COLUMNS)
    return with_global_rank(
        health_df, F.desc("short_load_ratio"), F.desc("toggles_per_hour"), "machine"
    )


def rank_by_toggles(anomalies_df: DataFrame) -> DataFrame:
    """Rank machines by load signal toggle rate, with ratios expressed as percentages."""
    metrics_df = anomalies_df.selectExpr(
        "machine",
        "toggles_per_hour",
        "fast_flips_per_hour",
        "100 * short_load_ratio AS short_load_ratio_pct",
        "100 * duty_cycle AS duty_cycle_pct",
        "is_anomaly",
    )
    return with_global_rank(metrics_df, F.desc("toggles_per_hour"), "machine").select(
        "machine", "rank_no", *metrics_df.columns[1:]
    )


def daily_load_health(
    samples: DataFrame, limits: LoadLimits = LoadLimits()
) -> DataFrame:
    """Apply the anomaly rules per machine and day with samples. Each run is attributed to its start date."""
    states_df = _fill_missing_speed(samples.where(HAS_TIMESTAMP)).withColumn(
        "state", is_loaded()
    )
    total_us = F.sum("duration_us")
    run_lengths = RunLengths("state")
    is_pickup = F.expr("state AND previous_state IS NOT TRUE")
    is_short_pickup = is_pickup & (
        micros_to_seconds(run_lengths.own_us()) < limits.short_threshold
    )
    daily_df = (
        with_durations(states_df, run_lengths, PreviousValue("speed"))
        .groupBy("machine", to_utc_date().alias("sample_day"))
        .agg(
            micros_to_hours(total_us).alias("total_hours"),
            safe_divide(F.count_if(is_short_pickup), F.count_if(is_pickup)).alias(
                "short_load_ratio"
            ),
            rate_per_hour(F.expr("count_if(state != previous_state)"), total_us).alias(
                "toggles_per_hour"
            ),
            rate_per_hour(F.count_if(_is_fast_flip(limits)), total_us).alias(
                "fast_flips_per_hour"
            ),
        )
    )
    return with_anomaly_flags(daily_df, limits).drop("anomaly_reasons")


def fault_onset(daily_health_df: DataFrame) -> DataFrame:
    """Find each sensor's first and last flagged day and its longest flagged streak, ignoring days without samples."""
    is_flagged = F.col("is_anomaly")
    flagged_day = F.when(is_flagged, F.col("sample_day"))
    # Each partition has one row per calendar day, so high-volume machines do not skew this window.
    cumulative_window = (
        Window.partitionBy("machine")
        .orderBy("sample_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = daily_health_df.withColumn(
        "day_no", F.count("*").over(cumulative_window)
    )
    last_healthy_day_no = F.zeroifnull(
        F.max(F.when(~is_flagged, F.col("day_no"))).over(cumulative_window)
    )
    return (
        numbered_df.withColumn("streak", F.col("day_no") - last_healthy_day_no)
        .groupBy("machine")
        .agg(
            F.count("*").alias("observed_days"),
            F.count_if(is_flagged).alias("flagged_days"),
            F.min(flagged_day).alias("first_flagged_day"),
            F.max(flagged_day).alias("last_flagged_day"),
            F.max("streak").alias("longest_streak"),
        )
    )


def estimate_run_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate fleet-wide quantiles of loaded and unloaded run durations, for tuning the pulse thresholds."""
    percentiles = (10, 50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_s", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(f"p{pct}_s") for index, pct in enumerate(percentiles)
    )
    return (
        load_runs(samples)
        .groupBy("loaded")
        .agg(F.count("*").alias("run_count"), *quantile_columns)
    )


def _fill_missing_speed(samples: DataFrame) -> DataFrame:
    return samples.withColumn("speed", F.zeroifnull("speed"))


def _is_fast_flip(limits: LoadLimits) -> Column:
    is_run_start = F.expr("state IS DISTINCT FROM previous_state")
    return is_run_start & (
        F.greatest("speed", F.zeroifnull("previous_speed")) > limits.speed_threshold
    )


def with_anomaly_flags(metrics_df: DataFrame, limits: LoadLimits) -> DataFrame:
    """Add ``anomaly_reasons``, with one message per limit reached in reporting order, and ``is_anomaly``."""
    rules = [
        (
            F.col("short_load_ratio") >= limits.short_ratio_limit,
            concat_text(
                "short load ratio ",
                format_percent("short_load_ratio", 0),
                f" >= {limits.short_ratio_limit:.0%}",
            ),
        ),
        (
            F.col("toggles_per_hour") >= limits.toggle_limit,
            concat_text(
                "toggles/hour ",
                format_fixed("toggles_per_hour", 2),
                f" >= {limits.toggle_limit:.2f}",
            ),
        ),
        (
            F.col("fast_flips_per_hour") >= limits.fast_flip_limit,
            concat_text(
                "fast flips/hour ",
                format_fixed("fast_flips_per_hour", 2),
                f" >= {limits.fast_flip_limit:.2f}",
            ),
        ),
    ]
    is_anomaly = F.greatest(*(condition for condition, _ in rules))
    return metrics_df.withColumns(
        {"anomaly_reasons": collect_matching_values(rules), "is_anomaly": is_anomaly}
    )
