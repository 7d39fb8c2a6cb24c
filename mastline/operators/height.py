"""Cleaning of the fork-height signal, which sensors may report in metres, volts or raw counts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.functions.clock import floor_div, micros_between
from mastline.functions.columns import alias_columns
from mastline.functions.numbers import clamp
from mastline.operators.lookup import LookupTable
from mastline.operators.other_columns import sparing_other_columns
from mastline.operators.parts import value_counts
from mastline.operators.sequences import (
    MACHINE_KEYS,
    MinMax,
    RowNumber,
    RunningSum,
    apply_sequence_functions,
    with_machine_totals,
)
from mastline.operators.timeline import HAS_TIMESTAMP
from mastline.operators.variants import ConfigVariants
from mastline.settings import HEIGHT_MODES, HeightCleaning

IS_CLEANABLE = "ts IS NOT NULL AND height IS NOT NULL"

_OBSERVED_RANGE_COLUMNS = ("min_height", "max_height")

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 5000

CleaningConfig = HeightCleaning | ConfigVariants


def observed_range(height_col: str = "height") -> dict[str, Column]:
    """Return the ``min_<height_col>`` and ``max_<height_col>`` aggregates over timestamped samples."""
    reading = F.when(F.isnotnull("ts"), F.col(height_col))
    return {f"min_{height_col}": F.min(reading), f"max_{height_col}": F.max(reading)}


def extend_observed_range(
    cleaning: HeightCleaning, new_min_col: str, new_max_col: str
) -> dict[str, Column]:
    """Extend a stored :func:`observed_range` with new readings and flag if all the machine's heights are ``rescaled``."""
    extended_range = {
        "min_height": F.least("min_height", new_min_col),
        "max_height": F.greatest("max_height", new_max_col),
    }
    configured_bounds = {
        "min_height": cleaning.source_min,
        "max_height": cleaning.source_max,
    }
    needs_rescale = F.isnull("min_height")
    for name in extended_range:
        if cleaning.mode == "scale" and configured_bounds[name] is None:
            needs_rescale |= extended_range[name] != F.col(name)
    return {"rescaled": needs_rescale, **extended_range}


def cleaned_height(cleaning: CleaningConfig, height_col: str = "height") -> Column:
    """Return the cleaned height, or null if the sample is dropped. May require the :func:`observed_range` columns."""
    return F.when(
        F.isnotnull("ts") & _is_kept(cleaning, height_col),
        _scale_or_clip(cleaning, height_col),
    )


def clean_heights(
    samples: DataFrame, cleaning: HeightCleaning = HeightCleaning()
) -> DataFrame:
    """Clean the height column, dropping samples with a null timestamp or height.

    Scale mode rescales every machine to the full target range, even one already within it, and excludes
    machines whose source range is empty.
    """
    return _apply_cleaning(
        samples,
        cleaning,
        lambda valid_df: with_machine_totals(valid_df, observed_range()),
    )


def clean_and_report(
    samples: DataFrame, cleaning: HeightCleaning = HeightCleaning()
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`clean_heights` result and a per-machine report of row counts and exclusion reasons.

    The report counts rows written, removed and adjusted. Both results share one eagerly computed profile.
    """
    profile = LookupTable.build(_profile_heights(samples, cleaning), MACHINE_KEYS)
    cleaned_df = _apply_cleaning(
        samples,
        cleaning,
        lambda valid_df: profile.attach(valid_df, *_OBSERVED_RANGE_COLUMNS),
    )

    counts = _cleaning_counts(cleaning)
    failure_message = (
        "no height within the bounds"
        if cleaning.mode == "drop"
        else "the source range is empty"
    )
    reason = F.when(
        F.col("valid_rows") == 0, "no sample with both a time and a height"
    ).when(counts["failed"], failure_message)
    return cleaned_df, profile.table.select(
        "machine", *alias_columns(counts), reason.alias("left_out_reason")
    )


def compare_cleaning_modes(
    samples: DataFrame, cleaning: HeightCleaning = HeightCleaning()
) -> DataFrame:
    """Count the rows each mode would write, remove and adjust per machine with the given bounds."""
    mode_structs = (
        F.struct(*alias_columns(_cleaning_counts(replace(cleaning, mode=mode))))
        for mode in HEIGHT_MODES
    )
    return _profile_heights(samples, cleaning).select(
        "machine", F.inline(F.array(*mode_structs))
    )


def height_timeline(
    samples: DataFrame, cleaning: HeightCleaning = HeightCleaning()
) -> DataFrame:
    """Return numbered, timestamped samples with raw and cleaned heights, to help identify unscaled sensors."""
    return apply_sequence_functions(
        samples.where(HAS_TIMESTAMP), RowNumber("sample_no"), MinMax("height")
    ).select(
        "machine",
        "seq",
        "sample_no",
        "ts",
        F.col("height").alias("raw_height"),
        F.when(_is_kept(cleaning), _scale_or_clip(cleaning)).alias("cleaned_height"),
    )


def height_envelope(samples: DataFrame, num_buckets: int = 1000) -> DataFrame:
    """Downsample each machine's heights to the min and max of each non-empty, equal-width time bucket.

    This preserves spikes and all the detail that a chart ``num_buckets`` pixels wide can display.
    """
    if num_buckets < 1:
        raise ValueError("slots must be at least 1")
    with_span_df = with_machine_totals(
        samples.where(IS_CLEANABLE), {"first_ts": F.min("ts"), "last_ts": F.max("ts")}
    )
    bucket_width_us = floor_div(micros_between("first_ts", "last_ts"), num_buckets) + 1
    bucket_no = floor_div(micros_between("first_ts", "ts"), bucket_width_us) + 1
    return with_span_df.groupBy("machine", bucket_no.alias("slot_no")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("sample_count"),
        *alias_columns(observed_range()),
    )


def scale_by_percentiles(
    samples: DataFrame, cleaning: HeightCleaning = HeightCleaning(), tail_pct: int = 1
) -> DataFrame:
    """Scale between each machine's exact lower and upper percentiles, so outliers do not compress real lifts."""
    cleaning = replace(cleaning, mode="scale")
    valid_df = samples.where(IS_CLEANABLE)

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(
                F.col("running_readings") * 100 >= F.col("total_readings") * pct,
                F.col("height"),
            )
        )

    bounds_df = (
        apply_sequence_functions(
            value_counts(valid_df, "height"), RunningSum("readings")
        )
        .groupBy("machine")
        .agg(
            percentile(tail_pct).alias("min_height"),
            percentile(100 - tail_pct).alias("max_height"),
        )
    )
    with_bounds_df = LookupTable.build(
        bounds_df.where(_has_range(cleaning)), MACHINE_KEYS
    ).attach(valid_df, *_OBSERVED_RANGE_COLUMNS)
    source_min, source_max = _source_range(cleaning)
    return with_bounds_df.select(
        "machine",
        "seq",
        source_min.alias("source_min"),
        source_max.alias("source_max"),
        _scale_or_clip(cleaning).alias("height"),
        (~F.col("height").between(source_min, source_max)).alias("capped"),
    )


def estimate_height_range(
    samples: DataFrame, cleaning: HeightCleaning = HeightCleaning()
) -> DataFrame:
    """Compute each sensor's exact min and max and approximate percentiles in one pass, using mergeable sketches."""
    quantiles = F.percentile_approx("height", [0.01, 0.5, 0.99], _QUANTILE_ACCURACY)
    return (
        samples.where(IS_CLEANABLE)
        .groupBy("machine")
        .agg(
            F.count("*").alias("sample_count"),
            *alias_columns(observed_range()),
            F.count_if(~_is_in_bounds(cleaning)).alias("out_of_range_samples"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p01", "p50", "p99"))
            ),
        )
    )


@sparing_other_columns
def _apply_cleaning(
    samples: DataFrame,
    cleaning: HeightCleaning,
    with_own_range: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    valid_df = samples.where(IS_CLEANABLE)
    with_range_df = with_own_range(valid_df) if cleaning.needs_own_range else valid_df
    return (
        with_range_df.where(_is_kept(cleaning))
        .withColumn("height", _scale_or_clip(cleaning))
        .drop(*_OBSERVED_RANGE_COLUMNS)
    )


def _is_in_bounds(cleaning: CleaningConfig, height_col: str = "height") -> Column:
    return F.col(height_col).between(cleaning.min_height, cleaning.max_height)


def _source_range(
    cleaning: CleaningConfig, height_col: str = "height"
) -> tuple[Column, ...]:
    configured_bounds = (
        F.lit(bound).cast("double")
        for bound in (cleaning.source_min, cleaning.source_max)
    )
    return tuple(
        map(F.coalesce, configured_bounds, observed_range(height_col))
        if cleaning.needs_own_range
        else configured_bounds
    )


def _has_range(cleaning: CleaningConfig, height_col: str = "height") -> Column:
    source_min, source_max = _source_range(cleaning, height_col)
    return source_max > source_min


def _is_kept(cleaning: CleaningConfig, height_col: str = "height") -> Column:
    mode = F.lit(cleaning.mode)
    in_bounds = _is_in_bounds(cleaning, height_col)
    return (
        F.when(mode == "scale", _has_range(cleaning, height_col))
        .when(mode == "drop", in_bounds)
        .otherwise(True)
    )


def _scale_or_clip(cleaning: CleaningConfig, height_col: str = "height") -> Column:
    (source_min, source_max), target_min, target_max = (
        _source_range(cleaning, height_col),
        cleaning.min_height,
        cleaning.max_height,
    )
    scaled = (
        clamp(
            F.try_divide(F.col(height_col) - source_min, source_max - source_min), 0, 1
        )
        * (target_max - target_min)
        + target_min
    )
    return F.when(F.lit(cleaning.mode) == "scale", scaled).otherwise(
        clamp(height_col, target_min, target_max)
    )


def _profile_heights(samples: DataFrame, cleaning: HeightCleaning) -> DataFrame:
    is_valid = F.expr(IS_CLEANABLE)
    return samples.groupBy("machine").agg(
        F.count_if(~is_valid).alias("null_rows"),
        F.count_if(is_valid).alias("valid_rows"),
        F.count_if(is_valid & ~_is_in_bounds(cleaning)).alias("outliers"),
        *alias_columns(observed_range()),
    )


def _cleaning_counts(cleaning: HeightCleaning) -> dict[str, Column]:
    """Build the report columns for one cleaning mode from the output of :func:`_profile_heights`."""
    valid_rows = F.col("valid_rows")
    outliers = F.col("outliers")
    zero = F.lit(0).cast("bigint")
    if cleaning.mode == "drop":
        written = valid_rows - outliers
        removed = outliers
        adjusted = zero
        failed = valid_rows == outliers
    elif cleaning.mode == "clip":
        written = valid_rows
        removed = zero
        adjusted = outliers
        failed = F.lit(False)
    else:
        scaled_rows = F.when(_has_range(cleaning), valid_rows).otherwise(zero)
        written = scaled_rows
        removed = zero
        adjusted = scaled_rows
        failed = scaled_rows < valid_rows
    return {
        "height_mode": F.lit(cleaning.mode),
        "null_rows": F.col("null_rows"),
        "written": written,
        "removed": removed,
        "adjusted": adjusted,
        "failed": failed,
    }
