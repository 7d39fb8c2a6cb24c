"""Haul detection and origin-destination flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint_to_parquet
from mastline.functions.clock import micros_between
from mastline.functions.geo import HAS_GPS_FIX
from mastline.functions.numbers import micros_to_seconds
from mastline.operators.carrying import CarryingLabeller, debounce
from mastline.operators.parts import BY_TIME, PART, value_counts
from mastline.operators.sequences import RunningSum, RunNumber, apply_sequence_functions
from mastline.settings import CarryingRule

_FLOW_KEYS = ("from_y", "from_x", "to_y", "to_x")


def find_hauls(
    samples: DataFrame,
    rule: CarryingRule = CarryingRule(),
    cells_per_degree: int = 10_000,
) -> DataFrame:
    """Return each carrying run with at least two GPS fixes, with its ``duration_us`` and start and end grid cells.

    Only samples eligible for the carrying rule are considered, so an off-duty break does not split a haul.
    """
    labeller = CarryingLabeller(rule)
    labelled_df = debounce(samples, labeller).where(labeller.is_eligible(samples))
    y, x = (
        F.floor(F.col(name) * float(cells_per_degree))
        for name in ("latitude", "longitude")
    )
    fix = F.when(
        F.expr(HAS_GPS_FIX), F.struct(*BY_TIME, y.alias("y"), x.alias("x"))
    ).alias("fix")
    endpoint_coords = (
        agg_fn("fix")[axis] for agg_fn in (F.min, F.max) for axis in "yx"
    )
    return (
        apply_sequence_functions(
            labelled_df.select("machine", PART, *BY_TIME, "carrying", fix),
            RunNumber("carrying"),
        )
        .where("carrying")
        .groupBy("machine", "carrying_run")
        .agg(
            F.min("ts").alias("start_ts"),
            micros_between(F.min("ts"), F.max("ts")).alias("duration_us"),
            F.count("fix").alias("fixes"),
            *(coord.alias(name) for coord, name in zip(endpoint_coords, _FLOW_KEYS)),
        )
        .where("fixes >= 2")
        .drop("carrying_run", "fixes")
    )


def haul_flows(hauls: DataFrame) -> DataFrame:
    """Aggregate haul count, distinct machines and durations per origin-destination cell pair."""
    checkpointed_df = checkpoint_to_parquet(
        hauls.withColumn("flow", F.concat_ws(" ", *_FLOW_KEYS))
    )
    totals_df = checkpointed_df.groupBy("flow", *_FLOW_KEYS).agg(
        F.count("*").alias("haul_count"),
        F.count_distinct("machine").alias("machine_count"),
        micros_to_seconds(F.sum(F.col("duration_us").cast("double"))).alias(
            "total_duration_s"
        ),
    )
    return totals_df.join(_median_durations(checkpointed_df), "flow").drop("flow")


def _median_durations(hauls: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative counts, aliasing ``flow`` as ``machine`` to reuse its skew handling."""

    def middle_value(offset: int) -> Column:
        return F.min(
            F.when(
                2 * F.col("running_readings") >= F.col("total_readings") + offset,
                F.col("duration_us"),
            )
        )

    counts_df = value_counts(
        hauls.select(F.col("flow").alias("machine"), "duration_us"), "duration_us"
    )
    by_flow = apply_sequence_functions(counts_df, RunningSum("readings")).groupBy(
        F.col("machine").alias("flow")
    )
    return by_flow.agg(
        micros_to_seconds((middle_value(0) + middle_value(1)) / 2).alias(
            "median_duration_s"
        )
    )
