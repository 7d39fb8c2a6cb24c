"""Calibration of the threshold that separates empty from loaded readings on each load sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.operators.parts import value_counts
from mastline.operators.sequences import NextValue, RunningSum, apply_sequence_functions
from mastline.settings import CarryingRule


def calibrate_load_thresholds(
    samples: DataFrame, initial_threshold: float = CarryingRule.load_threshold
) -> DataFrame:
    """Compute each machine's load threshold with the isodata method (Ridler and Calvard, 1978).

    Isodata moves the threshold to the midpoint of the low and high group means until it converges.
    No iteration is needed here: the midpoint is non-decreasing in the split point, so the threshold moves
    monotonically and stops at the first fixed point. Running sums give the midpoint of every possible
    split in one pass. A machine whose readings all lie on one side of the initial threshold keeps it.
    """
    histogram = value_counts(samples, "load_value").withColumn(
        "mass", F.expr("load_value * readings")
    )
    # Each row is a candidate split whose low group contains all readings up to and including its value.
    splits = apply_sequence_functions(
        histogram, RunningSum("readings"), RunningSum("mass"), NextValue("load_value")
    ).selectExpr(
        "*",
        "running_readings AS low_count",
        "total_readings - running_readings AS high_count",
        "running_mass / low_count AS low_mean",
        "try_divide(total_mass - running_mass, high_count) AS high_mean",
        "(low_mean + high_mean) / 2 AS midpoint",
    )
    split = F.struct("low_count", "high_count", "low_mean", "high_mean", "midpoint")
    moves_up = F.expr("midpoint >= next_load_value")
    moves_down = F.expr("midpoint < load_value")
    at_or_below_initial = F.col("load_value") <= initial_threshold
    at_or_above_initial = F.col("next_load_value") > initial_threshold
    initially_moves_up = F.max(
        F.when(at_or_below_initial & at_or_above_initial, moves_up)
    )
    upper_split = F.min(F.when(at_or_above_initial & ~moves_up, split))
    lower_split = F.max(F.when(at_or_below_initial & ~moves_down, split))
    converged = splits.groupBy("machine").agg(
        F.when(initially_moves_up, upper_split)
        .when(~initially_moves_up, lower_split)
        .alias("split"),
        (F.max("load_value") <= initial_threshold).alias("all_low"),
        F.max("total_readings").alias("readings"),
        (F.max("total_mass") / F.max("total_readings")).alias("mean"),
    )
    return converged.withColumn(
        "load_threshold", F.coalesce("split.midpoint", F.lit(float(initial_threshold)))
    ).selectExpr(
        "machine",
        "load_threshold",
        "coalesce(split.low_count, if(all_low, readings, 0)) AS low_count",
        "coalesce(split.high_count, if(all_low, 0, readings)) AS high_count",
        "coalesce(split.low_mean, if(all_low, mean, NULL)) AS low_mean",
        "coalesce(split.high_mean, if(all_low, NULL, mean)) AS high_mean",
    )
