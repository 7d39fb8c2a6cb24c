"""Unsafe driving and mast wear metrics, derived only from fork height and speed.

*Overspeed* is driving fast with raised forks; *tall moving* is any movement during a tall lift.
Frequent raising and lowering wears the mast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastline.functions.clock import epoch_day_to_date, to_epoch_day
from mastline.functions.columns import (
    ColumnOrName,
    alias_columns,
    collect_matching_values,
)
from mastline.functions.numbers import (
    null_as_false,
    micros_to_hours,
    rate_per_hour,
    safe_divide,
    micros_to_seconds,
    sum_columns,
)
from mastline.functions.text import format_fixed, concat_text
from mastline.operators.ranking import with_global_rank
from mastline.operators.sequences import (
    MACHINE_KEYS,
    PreviousValue,
    RunNumber,
    SequenceFunction,
    apply_sequence_functions,
    true_run_number,
)
from mastline.operators.timeline import Durations, with_durations
from mastline.operators.variants import VARIANT_KEYS, ConfigVariants
from mastline.settings import SafetyPolicy

HAS_SAFETY_READINGS = "ts IS NOT NULL AND height IS NOT NULL AND speed IS NOT NULL"
EPISODE_KINDS = ("overspeed", "tall_moving")

PolicyConfig = SafetyPolicy | ConfigVariants


@dataclass(frozen=True)
class AlertRule:
    """An alert definition: event kind, hourly rate column, name of the policy threshold, and display title."""

    kind: str
    rate: str
    limit: str
    title: str

    def breached(self, policy: PolicyConfig) -> Column:
        return F.col(self.rate) >= getattr(policy, self.limit)

    def message(self, policy: SafetyPolicy) -> Column:
        return concat_text(
            f"{self.title} ",
            format_fixed(self.rate, 1),
            f"/hr ≥ {getattr(policy, self.limit):.1f}/hr",
        )

    def alert(self, policy: SafetyPolicy) -> Column:
        """Return the rule's alert as a struct column."""
        return F.struct(
            F.lit(self.kind).alias("alert_kind"),
            F.col(self.rate).alias("rate_per_hr"),
            F.lit(float(getattr(policy, self.limit))).alias("limit_per_hr"),
            "hours_observed",
            self.message(policy).alias("alert_text"),
        )


ALERT_RULES = (
    AlertRule(
        "overspeed",
        "overspeed_rate_per_hr",
        "overspeed_limit_rate",
        "Overspeed w/raised forks",
    ),
    AlertRule(
        "tall_moving",
        "tall_moving_rate_per_hr",
        "tall_move_limit_rate",
        "Tall lift while moving",
    ),
    AlertRule(
        "height_toggles", "height_toggle_rate_per_hr", "toggle_limit", "Height toggles"
    ),
)
RATE_COLUMNS = tuple(rule.rate for rule in ALERT_RULES)


def safety_conditions(
    policy: PolicyConfig, height_col: str = "height", speed_col: str = "speed"
) -> dict[str, Column]:
    """Return the ``raised``, ``overspeed`` and ``tall_moving`` predicates. All thresholds are exclusive."""
    is_raised = F.col(height_col) > policy.raised_threshold
    return {
        "raised": is_raised,
        "overspeed": is_raised & (F.col(speed_col) > policy.overspeed_limit),
        "tall_moving": (F.col(height_col) > policy.tall_threshold)
        & (F.col(speed_col) > policy.tall_move_speed),
    }


@dataclass(frozen=True)
class SafetyMeasureInputs(SequenceFunction):
    """Compute each sample's contribution to the safety measures.

    Reads ``ts``, ``height`` and ``speed``, each prefixed with ``prefix``. A sample in which all three
    are null contributes nothing.
    """

    prefix: str = ""

    def requires(self) -> Sequence[SequenceFunction]:
        return [
            Durations(f"{self.prefix}ts"),
            PreviousValue(f"{self.prefix}height"),
            PreviousValue(f"{self.prefix}speed"),
        ]

    def amounts(self, policy: PolicyConfig) -> dict[str, Column]:
        """Return per-sample durations in microseconds and event counts.

        The first sample can start an episode but never counts as a height toggle.
        """
        height_col = f"{self.prefix}height"
        speed_col = f"{self.prefix}speed"
        current = safety_conditions(policy, height_col, speed_col)
        previous = safety_conditions(
            policy, f"previous_{height_col}", f"previous_{speed_col}"
        )
        duration = Durations(f"{self.prefix}ts").sample_us()
        amounts = {
            "observed_us": duration,
            "height_toggles": null_as_false(
                current["raised"] != previous["raised"]
            ).cast("int"),
        }
        for kind in EPISODE_KINDS:
            amounts[f"{kind}_events"] = (
                null_as_false(current[kind]) & ~null_as_false(previous[kind])
            ).cast("int")
            amounts[f"{kind}_us"] = F.when(current[kind], duration)
        return amounts


def safety_measures() -> dict[str, Column]:
    """Return the summary measures, derived from the sums of :meth:`SafetyMeasureInputs.amounts`."""
    measures = {"hours_observed": micros_to_hours("observed_us")}
    for kind in EPISODE_KINDS:
        measures[f"{kind}_events"] = F.col(f"{kind}_events")
        measures[f"{kind}_time_pct"] = safe_divide(f"{kind}_us", "observed_us")
        measures[f"{kind}_rate_per_hr"] = rate_per_hour(f"{kind}_events", "observed_us")
    return measures | {
        "height_toggle_rate_per_hr": rate_per_hour("height_toggles", "observed_us")
    }


def flag_conditions(
    samples: DataFrame, policy: SafetyPolicy = SafetyPolicy()
) -> DataFrame:
    """The samples with a time, a height and a speed, each with the three :func:`conditions`."""
    return samples.where(HAS_SAFETY_READINGS).withColumns(safety_conditions(policy))


def safety_summary(
    samples: DataFrame,
    policy: SafetyPolicy = SafetyPolicy(),
    keys: Sequence[str] = MACHINE_KEYS,
) -> DataFrame:
    """Summarize the frequency and duration of unsafe driving per machine. ``_pct`` columns range from 0 to 1."""
    inputs_df = apply_sequence_functions(
        samples.where(HAS_SAFETY_READINGS), SafetyMeasureInputs(), keys=keys
    )
    return _aggregate_safety_totals(inputs_df, policy, *keys).select(
        *keys, *alias_columns(safety_measures())
    )


def summary_by_policy(samples: DataFrame, policies: ConfigVariants) -> DataFrame:
    """Compute :func:`safety_summary` and ``alert_count`` for each named policy.

    The samples are sorted once; rows are only replicated per policy just before the aggregation.
    """
    expanded_df = policies.expand(
        apply_sequence_functions(
            samples.where(HAS_SAFETY_READINGS), SafetyMeasureInputs()
        )
    )
    summary_df = policies.describe(
        _aggregate_safety_totals(expanded_df, policies, *VARIANT_KEYS)
    ).withColumns(safety_measures())
    return summary_df.withColumn("alert_count", _alert_count(policies))


def with_alerts(
    summary_df: DataFrame, policy: SafetyPolicy = SafetyPolicy()
) -> DataFrame:
    """Add ``alerts``, the messages of the breached rules, and ``alert_count``."""
    alerts = collect_matching_values(
        (rule.breached(policy), rule.message(policy)) for rule in ALERT_RULES
    )
    return summary_df.withColumns(
        {"alerts": alerts, "alert_count": _alert_count(policy)}
    )


def alert_rows(
    summary_df: DataFrame, policy: SafetyPolicy = SafetyPolicy()
) -> DataFrame:
    """Return one row per machine and breached rule."""
    alerts = collect_matching_values(
        (rule.breached(policy), rule.alert(policy)) for rule in ALERT_RULES
    )
    return summary_df.select("machine", F.inline(alerts))


def rank_by_risk(summary_with_alerts: DataFrame) -> DataFrame:
    """Rank machines by alert count, then overspeed rate, then tall-moving rate, all descending."""
    sort_columns = ("alert_count", "overspeed_rate_per_hr", "tall_moving_rate_per_hr")
    return with_global_rank(summary_with_alerts, *map(F.desc, sort_columns), "machine")


def rank_by_height_toggles(summary_with_alerts: DataFrame) -> DataFrame:
    """Rank machines by descending height toggle rate, with their alerts concatenated into one string."""
    measures_df = summary_with_alerts.selectExpr(
        "machine",
        "height_toggle_rate_per_hr",
        "overspeed_rate_per_hr",
        "tall_moving_rate_per_hr",
        "alert_count",
        "alert_count > 0 AS has_alert",
        "array_join(alerts, '; ') AS alerts_text",
    )
    ranked_df = with_global_rank(
        measures_df, F.desc("height_toggle_rate_per_hr"), "machine"
    )
    return ranked_df.select("machine", "rank_no", *measures_df.columns[1:])


def safety_episodes(
    samples: DataFrame, policy: SafetyPolicy = SafetyPolicy(), step: str | None = None
) -> DataFrame:
    """Return one row per run of unsafe samples, with its time range, duration and peak height and speed.

    Episodes of the two kinds may overlap.
    """
    durations_df = with_durations(
        flag_conditions(samples, policy), *map(RunNumber, EPISODE_KINDS), step=step
    )
    numbered_df = durations_df.where("overspeed OR tall_moving").withColumns(
        {kind: F.when(F.col(kind), true_run_number(kind)) for kind in EPISODE_KINDS}
    )
    id_columns = ["machine", "ts", "duration_us", "height", "speed"]
    return (
        numbered_df.unpivot(
            id_columns, list(EPISODE_KINDS), "episode_kind", "episode_no"
        )
        .where("episode_no IS NOT NULL")
        .groupBy("machine", "episode_kind", "episode_no")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            micros_to_seconds(F.sum("duration_us")).alias("duration_s"),
            F.max("height").alias("max_height"),
            F.max("speed").alias("max_speed"),
        )
    )


def daily_trend(samples: DataFrame, policy: SafetyPolicy = SafetyPolicy()) -> DataFrame:
    """Count episodes per machine and day with samples, and add rolling rates over seven calendar days."""
    daily_df = _aggregate_safety_totals(
        apply_sequence_functions(
            samples.where(HAS_SAFETY_READINGS), SafetyMeasureInputs()
        ),
        policy,
        "machine",
        to_epoch_day().alias("day"),
    )
    # Skew is not a concern here: the window has at most one row per calendar day for each machine.
    window_7d = Window.partitionBy("machine").orderBy("day").rangeBetween(-6, 0)
    return daily_df.select(
        "machine",
        epoch_day_to_date("day").alias("sample_day"),
        micros_to_hours("observed_us").alias("hours_observed"),
        *(f"{kind}_events" for kind in EPISODE_KINDS),
        *(
            rate_per_hour(
                F.sum(f"{kind}_events").over(window_7d),
                F.sum("observed_us").over(window_7d),
            ).alias(f"{kind}_rate_7d")
            for kind in EPISODE_KINDS
        ),
    )


def _aggregate_safety_totals(
    inputs_df: DataFrame, policy: PolicyConfig, *keys: ColumnOrName
) -> DataFrame:
    return inputs_df.groupBy(*keys).agg(
        *alias_columns(sum_columns(SafetyMeasureInputs().amounts(policy)))
    )


def _alert_count(policy: PolicyConfig) -> Column:
    return sum(rule.breached(policy).cast("bigint") for rule in ALERT_RULES)
