"""Fleet-wide views that combine several reports or compare several configurations."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.functions.clock import to_utc_date
from mastline.functions.text import format_fixed, format_percent
from mastline.operators.carrying import CarryingLabeller, debounce
from mastline.operators.height import IS_CLEANABLE, cleaned_height, observed_range
from mastline.operators.load_health import is_loaded, load_metrics, with_anomaly_flags
from mastline.operators.parts import (
    repartition_by_part,
    has_split_machines,
    with_skew_partitions,
)
from mastline.operators.safety import (
    RATE_COLUMNS,
    SafetyMeasureInputs,
    safety_measures,
    safety_summary,
    summary_by_policy,
    with_alerts,
)
from mastline.operators.sequences import SequenceFunction, with_machine_totals
from mastline.operators.timeline import HAS_TIMESTAMP
from mastline.operators.variants import VARIANT_KEYS, ConfigVariants
from mastline.operators.work_periods import is_on_duty
from mastline.settings import (
    HEIGHT_MODES,
    CarryingRule,
    HeightCleaning,
    LoadLimits,
    SafetyPolicy,
)

# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

_DISPLAY_COLUMNS = (
    "total_hours",
    "duty_cycle",
    "short_load_ratio",
    "toggles_per_hour",
    "median_load_duration_s",
    "median_unload_duration_s",
    "fast_flip_count",
    "fast_flips_per_hour",
    "anomaly_reasons",
    "hours_observed",
    "overspeed_time_pct",
    "overspeed_rate_per_hr",
    "tall_moving_time_pct",
    "tall_moving_rate_per_hr",
    "height_toggle_rate_per_hr",
    "alerts",
)
_PERCENT_COLUMNS = (
    "duty_cycle",
    "short_load_ratio",
    "overspeed_time_pct",
    "tall_moving_time_pct",
)
_MESSAGE_COLUMNS = ("anomaly_reasons", "alerts")


def scorecard(
    samples: DataFrame,
    limits: LoadLimits = LoadLimits(),
    rule: CarryingRule = CarryingRule(),
    cleaning: HeightCleaning = HeightCleaning(),
    policy: SafetyPolicy = SafetyPolicy(),
) -> DataFrame:
    """Summarise sensor health, carrying and safety per machine. Null safety metrics also set ``needs_attention``."""
    labeller = CarryingLabeller(rule)
    totals_df = with_machine_totals(
        with_skew_partitions(samples), observed_range() | labeller.trust_counts()
    )
    pulses_df = totals_df.withColumns(labeller.pulses(samples))
    sum_exprs = {
        "all_samples": F.lit(1),
        "trusted_samples": labeller.is_trusted().cast("int"),
        "carrying_samples": labeller.is_carrying().cast("int"),
    }
    return _load_and_safety_metrics(
        pulses_df, limits, cleaning, policy, labeller.runs, **sum_exprs
    ).selectExpr(
        "machine",
        "all_samples AS sample_count",
        "total_hours",
        "duty_cycle",
        "bigint(size(anomaly_reasons)) AS anomaly_count",
        "trusted_samples > 0 AS height_trusted",
        "carrying_samples",
        "alert_count",
        "is_anomaly OR alert_count IS DISTINCT FROM 0 AS needs_attention",
    )


def display_table(
    samples: DataFrame,
    limits: LoadLimits = LoadLimits(),
    cleaning: HeightCleaning = HeightCleaning(),
    policy: SafetyPolicy = SafetyPolicy(),
) -> DataFrame:
    """Format each machine's load and safety metrics as strings. Safety metrics that cannot be computed are null."""

    def format_column(name: str) -> Column:
        if name in _MESSAGE_COLUMNS:
            return F.array_join(name, "; ")
        return (
            format_percent(name, 1)
            if name in _PERCENT_COLUMNS
            else format_fixed(name, 2)
        )

    metrics_df = _load_and_safety_metrics(
        with_machine_totals(with_skew_partitions(samples), observed_range()),
        limits,
        cleaning,
        policy,
    )
    return metrics_df.select(
        "machine", *(format_column(name).alias(name) for name in _DISPLAY_COLUMNS)
    )


def safety_by_cleaning_mode(
    samples: DataFrame, policy: SafetyPolicy = SafetyPolicy()
) -> DataFrame:
    """Compute each machine's safety rates and alert count under every height cleaning mode."""
    defaults = {
        name: F.lit(value).cast("double")
        for name, value in asdict(HeightCleaning()).items()
        if name != "mode"
    }
    modes_df = samples.sparkSession.range(1).select(
        F.explode(F.lit(list(HEIGHT_MODES))).alias("mode")
    )
    variants = ConfigVariants(modes_df.withColumns(defaults))
    cleaned_df, _ = _clean_per_variant(samples, variants)
    summary_df = with_alerts(safety_summary(cleaned_df, policy, VARIANT_KEYS), policy)
    return variants.describe(summary_df).select(
        "machine",
        F.col("mode").alias("height_mode"),
        "hours_observed",
        *RATE_COLUMNS,
        "alert_count",
    )


def compare_policies(cleaned_df: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute each machine's safety rates and alert count for every row of ``policies``."""
    return summary_by_policy(cleaned_df, ConfigVariants(policies)).select(
        "policy_name", "machine", *RATE_COLUMNS, "alert_count"
    )


def compare_run_configs(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """Summarise each machine's cleaning and labelling results for every row of ``configs``."""
    variants = ConfigVariants(
        configs.withColumnsRenamed({"height_mode": "mode", "max_speed": "speed_cap"})
    )
    labeller, (cleaned_df, unshuffled_df) = CarryingLabeller(
        variants
    ), _clean_per_variant(samples, variants)
    labelled_df = debounce(
        cleaned_df, labeller, keys=VARIANT_KEYS, unshuffled=unshuffled_df
    )
    summary_df = labelled_df.groupBy(*VARIANT_KEYS).agg(
        F.count("*").alias("sample_count"),
        F.avg("height").alias("mean_height"),
        F.max(labeller.is_trusted()).alias("height_trusted"),
        F.count_if("carrying").alias("carrying_samples"),
    )
    return variants.describe(summary_df).select(
        "config_name", *summary_df.drop("variant").columns
    )


def estimate_active_machines(samples: DataFrame) -> DataFrame:
    """Estimate the distinct reporting, on-duty and loaded machines per day, week and month.

    Weekly and monthly counts merge the daily HyperLogLog sketches instead of rescanning the samples.
    """
    conditions = {
        "reporting_machines": F.lit(True),
        "on_duty_machines": is_on_duty(),
        "loaded_machines": is_loaded(),
    }
    sample_count = F.sum("sample_count").alias("sample_count")
    machine_days_df = (
        samples.where(HAS_TIMESTAMP)
        .groupBy(to_utc_date().alias("day"), "machine")
        .agg(
            F.count("*").alias("sample_count"),
            *(F.max(is_active).alias(name) for name, is_active in conditions.items()),
        )
    )
    daily_sketches_df = machine_days_df.groupBy("day").agg(
        sample_count,
        *(
            F.hll_sketch_agg(
                F.when(F.col(name), F.xxhash64("machine")), _HLL_LG_CONFIG_K
            ).alias(name)
            for name in conditions
        ),
    )
    return (
        daily_sketches_df.withColumns(
            {"week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
        )
        .unpivot(
            ["sample_count", *conditions],
            ["day", "week", "month"],
            "frequency",
            "period_start",
        )
        .groupBy("frequency", "period_start")
        .agg(
            sample_count,
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in conditions
            ),
        )
    )


def _load_and_safety_metrics(
    with_range_df: DataFrame,
    limits: LoadLimits,
    cleaning: HeightCleaning,
    policy: SafetyPolicy,
    *functions: SequenceFunction,
    **sum_exprs: Column,
) -> DataFrame:
    """Compute load and safety metrics in one sort, masking the samples the safety report would filter out."""
    safety_inputs = SafetyMeasureInputs("observed_")
    height = cleaned_height(cleaning)
    is_observed = F.isnotnull(height) & F.isnotnull("speed")
    readings = {
        "observed_ts": F.col("ts"),
        "observed_height": height,
        "observed_speed": F.col("speed"),
    }
    masked_df = with_range_df.withColumns(
        {name: F.when(is_observed, reading) for name, reading in readings.items()}
    )
    totals_df = load_metrics(
        masked_df,
        limits,
        safety_inputs,
        *functions,
        **safety_inputs.amounts(policy),
        **sum_exprs,
    )
    safety_exprs = safety_measures()
    flagged_df = with_alerts(
        with_anomaly_flags(totals_df, limits).withColumns(safety_exprs), policy
    )
    safety_columns = (*safety_exprs, "alerts", "alert_count")
    return flagged_df.withColumns(
        {
            name: F.when(F.isnotnull("observed_us"), F.col(name))
            for name in safety_columns
        }
    )


def _clean_per_variant(
    samples: DataFrame, variants: ConfigVariants
) -> tuple[DataFrame, DataFrame]:
    """Return the samples cleaned per variant, expanded after a single shuffle, and the same rows unshuffled."""

    def expand_and_clean(df: DataFrame) -> DataFrame:
        return (
            variants.expand(df)
            .withColumn("height", cleaned_height(variants))
            .where("height IS NOT NULL")
        )

    with_range_df = with_machine_totals(
        with_skew_partitions(samples, copies=len(variants)).where(IS_CLEANABLE),
        observed_range(),
    )
    # If no machine is split for skew, computing the ranges has already shuffled the samples.
    return expand_and_clean(
        repartition_by_part(with_range_df)
        if has_split_machines(with_range_df)
        else with_range_df
    ), expand_and_clean(with_range_df)
