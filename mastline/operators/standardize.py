"""Drop redundant samples from parked vehicles and classify machines as forklifts or trucks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.functions.numbers import null_as_false, safe_divide
from mastline.operators.other_columns import sparing_other_columns
from mastline.operators.sequences import (
    Columns,
    PreviousValue,
    SequenceFunction,
    WindowSpecs,
    part_first_value,
    apply_sequence_functions,
    part_last_value,
)

IS_FORKLIFT = "vehicle_type = 'forklift'"


class _HasMast(SequenceFunction):
    """Add ``has_mast``, which is true if any of the machine's non-redundant samples has a non-zero height."""

    def requires(self) -> Sequence[SequenceFunction]:
        return [PreviousValue("parked")]

    def second_pass(self, windows: WindowSpecs) -> Columns:
        return {
            "has_mast": F.expr(
                "max(lifts AND NOT (parked AND previous_parked IS TRUE))"
            ).over(windows.whole),
            # Whether a skew partition's first sample is redundant may depend on the previous partition.
            "_certain": F.expr(
                "max(lifts AND NOT (parked AND previous_parked IS NOT FALSE))"
            ).over(windows.whole),
        }

    def edges(self) -> Sequence[str]:
        return ["parked", "lifts", "_certain"]

    def across(self, windows: WindowSpecs) -> Columns:
        starts_with_lift = part_first_value("lifts") & ~null_as_false(
            windows.earlier(part_last_value("parked"))
        )
        return {
            "_has_mast": F.max(part_last_value("_certain") | starts_with_lift).over(
                windows.whole
            )
        }

    def mend(self) -> Columns:
        return {"has_mast": F.coalesce("_has_mast", "has_mast")}


def flag_redundant_samples(samples: DataFrame) -> DataFrame:
    """Add the machine's ``vehicle_type`` and a ``redundant`` flag to every sample.

    Parked vehicles keep reporting, so an off-duty sample that directly follows another is redundant.
    A null ``on_duty`` does not count as off duty. Trucks have no mast and report a height of 0 or null.
    """
    states_df = samples.selectExpr(
        "*", "on_duty <=> 0 AS parked", "coalesce(height != 0, false) AS lifts"
    )
    return (
        apply_sequence_functions(states_df, _HasMast())
        .withColumn("vehicle_type", vehicle_type_label(F.col("has_mast")))
        .withColumn("redundant", F.expr("parked AND previous_parked IS TRUE"))
        .drop("parked", "lifts", "previous_parked", "has_mast")
    )


def drop_redundant(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.where("NOT redundant").drop("redundant")


@sparing_other_columns
def standardize(samples: DataFrame) -> DataFrame:
    """Drop redundant samples and add ``vehicle_type``."""
    return drop_redundant(flag_redundant_samples(samples))


def filter_forklifts(standardized_df: DataFrame) -> DataFrame:
    return standardized_df.where(IS_FORKLIFT).drop("vehicle_type")


def off_duty_stats(flagged_df: DataFrame, fleet_df: DataFrame) -> DataFrame:
    """Count the samples that standardization drops for each machine in ``fleet_df``."""
    return _deletion_stats(
        _pad_missing_machines(flagged_df, fleet_df),
        F.count("redundant"),
        F.count_if("redundant"),
    )


def off_duty_stats_from_counts(
    standardized_df: DataFrame, lines_df: DataFrame, is_sample: Column
) -> DataFrame:
    """Compute :func:`off_duty_stats` from row counts of the standardized samples and their source lines."""
    combined_df = lines_df.select("machine", is_sample.alias("is_sample")).union(
        standardized_df.select("machine", F.lit(None))
    )
    total_count = F.count_if("is_sample")
    return _deletion_stats(
        combined_df, total_count, total_count - F.count_if(F.isnull("is_sample"))
    )


def off_duty_totals(stats_df: DataFrame) -> DataFrame:
    """Aggregate :func:`off_duty_stats` into a single row. The mean weights all machines equally."""
    total_count, deleted_count, kept_count = (
        F.zeroifnull(F.sum(name))
        for name in ("total_rows", "deleted_rows", "kept_rows")
    )
    return stats_df.agg(
        F.count("*").alias("file_count"),
        total_count.alias("total_rows"),
        deleted_count.alias("deleted_rows"),
        kept_count.alias("kept_rows"),
        F.avg("percentage_deleted").alias("mean_pct_deleted"),
        F.max("percentage_deleted").alias("max_pct_deleted"),
        F.min("percentage_deleted").alias("min_pct_deleted"),
        F.count_if(F.col("deleted_rows") == 0).alias("files_without_deletion"),
        safe_divide(100.0 * deleted_count, total_count).alias("overall_deleted_pct"),
        safe_divide(100.0 * kept_count, total_count).alias("overall_kept_pct"),
    )


def vehicle_classes(flagged_df: DataFrame, fleet_df: DataFrame) -> DataFrame:
    """Return the vehicle type, supporting sample counts and time range for each machine in ``fleet_df``."""
    lift_count = F.count_if(F.col("height") != 0)
    return (
        _pad_missing_machines(drop_redundant(flagged_df), fleet_df)
        .groupBy("machine")
        .agg(
            vehicle_type_label(lift_count > 0).alias("vehicle_type"),
            F.count("seq").alias("sample_count"),
            lift_count.alias("lift_samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _deletion_stats(
    df: DataFrame, total_count: Column, deleted_count: Column
) -> DataFrame:
    return df.groupBy("machine").agg(
        total_count.alias("total_rows"),
        deleted_count.alias("deleted_rows"),
        (total_count - deleted_count).alias("kept_rows"),
        safe_divide(100.0 * deleted_count, total_count).alias("percentage_deleted"),
    )


def vehicle_type_label(has_mast: Column) -> Column:
    return F.when(has_mast, "forklift").otherwise("truck")


def _pad_missing_machines(samples: DataFrame, fleet_df: DataFrame) -> DataFrame:
    """Append a null-filled row per machine so that machines without samples appear in per-machine aggregates."""
    return samples.unionByName(fleet_df.select("machine"), allowMissingColumns=True)
