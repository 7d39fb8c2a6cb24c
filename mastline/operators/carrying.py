"""Debouncing of the noisy load signal into a stable carrying flag.

A sample is a *candidate* when the load is above its threshold, the speed is not above the cap
and, if the height sensor is trusted, the forks are lifted. Candidate runs that meet the minimum
duration are *kept*, and a short gap between two kept runs is *bridged*.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.functions.columns import alias_columns
from mastline.functions.numbers import null_as_false, safe_divide, micros_to_seconds
from mastline.operators.other_columns import sparing_other_columns
from mastline.operators.parts import with_skew_partitions
from mastline.operators.sequences import (
    MACHINE_KEYS,
    RunNumber,
    SequenceFunction,
    apply_sequence_functions,
    with_machine_totals,
)
from mastline.operators.timeline import RunLengths
from mastline.operators.variants import ConfigVariants
from mastline.settings import CarryingRule

# Minimum count and fraction of loaded samples that must show lifted forks for a height sensor to be
# trusted. With up to 200 loaded samples, meeting the count also satisfies the ratio.
TRUST_MIN_OVERLAP = 10
TRUST_MIN_RATIO = 0.05


@dataclass(frozen=True, eq=False)
class CarryingLabeller:
    """Builds the carrying rule as column expressions, so it can share a pass over the samples with other operators.

    Add each machine's :meth:`trust_counts`, then the :meth:`pulses` columns, then evaluate :attr:`runs` in order.
    The height is read from ``<prefix>height``, and the intermediate columns use the same prefix.
    Samples that do not match the ``among`` predicate are ignored. ``step`` optionally names a column holding
    the duration of the last sample.
    """

    rule: CarryingRule | ConfigVariants = CarryingRule()
    prefix: str = ""
    among: Column | bool = True
    step: str | None = None

    @property
    def runs(self) -> RunLengths:
        return RunLengths(f"{self.prefix}pulse", f"{self.prefix}pulse_ts", self.step)

    def trust_counts(self) -> dict[str, Column]:
        return {
            f"{self.prefix}load_samples": F.count_if(self._has_weight()),
            f"{self.prefix}overlap_samples": F.count_if(
                self._has_weight() & self._is_lifted()
            ),
        }

    def is_trusted(self) -> Column:
        load_count = F.col(f"{self.prefix}load_samples")
        overlap_count = F.col(f"{self.prefix}overlap_samples")
        return (overlap_count >= TRUST_MIN_OVERLAP) & (
            safe_divide(overlap_count, load_count) >= TRUST_MIN_RATIO
        )

    def is_candidate(self) -> Column:
        within_speed_cap = ~null_as_false(F.col("speed") > self.rule.speed_cap)
        return (
            self._has_weight()
            & (self._is_lifted() | ~self.is_trusted())
            & within_speed_cap
        )

    def is_eligible(self, samples: DataFrame) -> Column:
        """Return whether a sample has a timestamp and is on duty.

        A false ``logs_duty`` marks a logger without a duty channel, whose samples count as on duty.
        """
        on_duty = null_as_false(F.col("on_duty") > 0) | self.rule.allow_off_duty
        if "logs_duty" in samples.columns:
            on_duty |= null_as_false(~F.col("logs_duty"))
        return F.isnotnull("ts") & on_duty & self.among

    def pulses(self, samples: DataFrame) -> dict[str, Column]:
        """Return the candidate flag and timestamp columns for run detection. Both are null for ineligible samples."""
        eligible = self.is_eligible(samples)
        return {
            self.runs.state: F.when(eligible, self.is_candidate()),
            self.runs.time: F.when(eligible, F.col("ts")),
        }

    def is_kept(self) -> Column:
        return F.col(self.runs.state) & self._is_long(self.runs.own_us())

    def is_bridged(self) -> Column:
        """Return whether a sample is in a short gap between two kept runs.

        Runs alternate, so both neighbours of a gap are candidate runs and only their durations need checking.
        """
        is_short = (micros_to_seconds(self.runs.own_us()) <= self.rule.fill_gap) & (
            self.rule.fill_gap > 0
        )
        between_kept_runs = self._is_long(self.runs.previous_us()) & self._is_long(
            self.runs.next_us()
        )
        return ~F.col(self.runs.state) & is_short & between_kept_runs

    def is_carrying(self) -> Column:
        return null_as_false(self.is_kept() | self.is_bridged())

    def label(
        self,
        samples_with_counts: DataFrame,
        *functions: SequenceFunction,
        keys: Sequence[str] = MACHINE_KEYS,
    ) -> DataFrame:
        """Add ``carrying`` and the intermediate columns. The input must include the per-machine :meth:`trust_counts`."""
        samples_with_runs = apply_sequence_functions(
            samples_with_counts.withColumns(self.pulses(samples_with_counts)),
            self.runs,
            *functions,
            keys=keys,
        )
        return samples_with_runs.withColumn("carrying", self.is_carrying())

    def _has_weight(self) -> Column:
        return (
            null_as_false(F.col("load_value") > self.rule.load_threshold) & self.among
        )

    def _is_lifted(self) -> Column:
        return null_as_false(F.col(f"{self.prefix}height") > self.rule.height_threshold)

    def _is_long(self, duration_us: Column) -> Column:
        return micros_to_seconds(duration_us) >= self.rule.min_duration


def height_sensor_trust(
    samples: DataFrame, rule: CarryingRule = CarryingRule()
) -> DataFrame:
    """Report whether each machine's height sensor agrees with its load sensor, based on all of its samples."""
    labeller = CarryingLabeller(rule)
    return (
        samples.groupBy("machine")
        .agg(
            F.count("height").alias("height_samples"),
            *alias_columns(labeller.trust_counts()),
        )
        .withColumns(
            {
                "overlap_ratio": safe_divide("overlap_samples", "load_samples"),
                "trusted": labeller.is_trusted(),
            }
        )
    )


def mark_candidates(
    samples: DataFrame, rule: CarryingRule = CarryingRule()
) -> DataFrame:
    """Add the ``trusted``, ``candidate`` and ``eligible`` flags, which are the inputs to debouncing."""
    labeller = CarryingLabeller(rule)
    counts = labeller.trust_counts()
    flags = {
        "trusted": labeller.is_trusted(),
        "candidate": labeller.is_candidate(),
        "eligible": labeller.is_eligible(samples),
    }
    return with_machine_totals(samples, counts).withColumns(flags).drop(*counts)


def debounce(
    samples: DataFrame,
    labeller: CarryingLabeller,
    *functions: SequenceFunction,
    keys: Sequence[str] = MACHINE_KEYS,
    unshuffled: DataFrame | None = None,
) -> DataFrame:
    """Add ``carrying`` and the labeller's intermediate columns, evaluating any extra ``functions`` in the same pass."""
    samples_with_counts = with_machine_totals(
        with_skew_partitions(samples), labeller.trust_counts(), keys, unshuffled
    )
    return labeller.label(samples_with_counts, *functions, keys=keys)


@sparing_other_columns
def label_carrying(
    samples: DataFrame, rule: CarryingRule = CarryingRule()
) -> DataFrame:
    """Add a non-null ``carrying`` flag to every sample, replacing any existing label."""
    unlabelled = samples.drop("carrying")
    return debounce(unlabelled, CarryingLabeller(rule)).select(
        *unlabelled.columns, "carrying"
    )


def debounce_verdicts(
    samples: DataFrame, rule: CarryingRule = CarryingRule()
) -> DataFrame:
    """Return one row per run with its debounce outcome: ``kept``, ``rejected``, ``bridged`` or ``idle``."""
    labeller = CarryingLabeller(rule)
    samples_with_counts = with_machine_totals(
        with_skew_partitions(samples), labeller.trust_counts()
    )
    eligible_samples = samples_with_counts.where(
        labeller.is_eligible(samples)
    ).withColumns(labeller.pulses(samples))
    verdict = (
        F.when(labeller.is_kept(), "kept")
        .when(F.col("pulse"), "rejected")
        .when(labeller.is_bridged(), "bridged")
    )
    return (
        apply_sequence_functions(eligible_samples, labeller.runs, RunNumber("pulse"))
        .groupBy(
            "machine",
            F.col("pulse_run").alias("run_no"),
            verdict.otherwise("idle").alias("verdict"),
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.count("*").alias("sample_count"),
            micros_to_seconds(F.max(labeller.runs.own_us())).alias("duration_s"),
        )
        .select(
            "machine", "run_no", "start_ts", "sample_count", "duration_s", "verdict"
        )
    )
