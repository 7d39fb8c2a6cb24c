"""Report jobs. Each returns its main table and writes its tables as CSV to the output directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint, checkpoint_to_parquet
from mastline.ml.drift import feature_drift
from mastline.operators import (
    carrying_review,
    hauls,
    height,
    load_health,
    safety,
    standardize,
    utilisation,
    wear,
)
from mastline.operators.parts import PART, with_skew_partitions
from mastline.plans import preparation
from mastline.plans.runs import CLEANED, LABELLED, STANDARDIZED
from mastline.settings import CarryingRule, HeightCleaning, LoadLimits, SafetyPolicy
from mastline.sources.headered import FORKLIFT_SUFFIX, HeaderedFiles, HeaderedSource
from mastline.sources.outputs import write_report
from mastline.sources.raw import RawSource, file_quality, read_raw_lines, parse_lines
from mastline.sources.samples import (
    JOB_REQUIREMENTS,
    SampleSource,
    read_forklifts,
    read_samples,
    require_forklifts,
    validate_files,
)


class ReportResult(NamedTuple):
    """A report table and the machines excluded from it, with the reason for each."""

    table: DataFrame
    left_out: DataFrame


class AnomalyReport(NamedTuple):
    """Load-sensor metrics for all machines, and the subset flagged as anomalous."""

    table: DataFrame
    flagged: DataFrame


def report_raw_quality(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Count the malformed lines and cells in each raw logger file."""
    return _publish(file_quality(read_raw_lines(spark, source)), output, "raw_quality")


def report_file_fitness(
    spark: SparkSession, source: HeaderedSource, output: str | None = None
) -> DataFrame:
    """Report which headered forklift files are missing the columns or rows required by each job."""
    return _publish(
        validate_files(HeaderedFiles.open(spark, source)), output, "file_fitness"
    )


def report_off_duty(spark: SparkSession, source: RawSource, output: str) -> DataFrame:
    """Report how many off-duty rows standardization drops, per raw file and for the whole fleet."""
    lines_df = read_raw_lines(spark, source)
    flagged_df = standardize.flag_redundant_samples(parse_lines(lines_df))
    stats_df = _publish(
        standardize.off_duty_stats(flagged_df, lines_df), output, "off_duty"
    )
    write_report(standardize.off_duty_totals(stats_df), output, "off_duty_totals")
    return stats_df


def report_load_sensors(
    spark: SparkSession,
    source: SampleSource,
    output: str,
    limits: LoadLimits = LoadLimits(),
) -> DataFrame:
    """Summarize each forklift's load-sensor health, noisiest first."""
    ranked_df = load_health.rank_by_noise(
        load_health.load_metrics(read_samples(spark, source, "load_health"), limits)
    )
    write_report(ranked_df, output, "load_sensors")
    return ranked_df


def report_load_anomalies(
    spark: SparkSession,
    source: SampleSource,
    output: str,
    limits: LoadLimits = LoadLimits(),
) -> AnomalyReport:
    """Flag forklifts with anomalous load-sensor readings and report the reasons."""
    samples = read_forklifts(spark, source, JOB_REQUIREMENTS["load_health"].columns)
    metrics_df = require_forklifts(
        checkpoint(load_health.load_anomalies(samples, limits))
    )
    flagged_df = metrics_df.where("is_anomaly")
    write_report(metrics_df, output, "load_anomalies")
    write_report(flagged_df, output, "flagged_machines")
    return AnomalyReport(metrics_df, flagged_df)


def report_safety(
    spark: SparkSession,
    source: SampleSource,
    output: str,
    policy: SafetyPolicy = SafetyPolicy(),
    cleaning: HeightCleaning | None = None,
) -> ReportResult:
    """Report unsafe driving and mast wear, highest risk first. Heights are cleaned only if ``cleaning`` is set."""
    samples = read_samples(spark, source, "safety")
    if cleaning:
        samples, machines_df = height.clean_and_report(
            with_skew_partitions(samples), cleaning
        )
    else:
        machines_df = samples.selectExpr(
            "machine", "string(NULL) AS left_out_reason"
        ).distinct()
    ranked_df = safety.rank_by_risk(
        safety.with_alerts(safety.safety_summary(samples, policy), policy)
    )
    excluded_df = machines_df.join(ranked_df, "machine", "left_anti").selectExpr(
        "machine",
        "coalesce(left_out_reason, 'no sample with a time, a height and a speed') AS reason",
    )
    write_report(ranked_df, output, "safety")
    write_report(excluded_df, output, "safety_left_out")
    return ReportResult(ranked_df, excluded_df)


def report_load_anomalies_from_raw(
    spark: SparkSession,
    source: RawSource,
    output: str,
    limits: LoadLimits = LoadLimits(),
) -> AnomalyReport:
    """Standardize raw logger files and flag forklifts with anomalous load-sensor readings."""
    return report_load_anomalies(
        spark, _read_raw_forklifts(spark, source), output, limits
    )


def report_safety_from_raw(
    spark: SparkSession,
    source: RawSource,
    output: str,
    policy: SafetyPolicy = SafetyPolicy(),
    cleaning: HeightCleaning = HeightCleaning(),
) -> ReportResult:
    """Standardize raw logger files, clean the forklifts' heights and report unsafe driving."""
    forklifts_df = checkpoint_to_parquet(
        _read_raw_forklifts(spark, source).select(
            "machine", "seq", PART, "ts", "height", "speed"
        )
    )
    return report_safety(spark, forklifts_df, output, policy, cleaning)


def report_height_timeline(
    spark: SparkSession,
    source: SampleSource,
    output: str,
    cleaning: HeightCleaning = HeightCleaning(),
) -> ReportResult:
    """Return each forklift's raw and scaled height over time, and list forklifts with no valid timestamp."""
    samples = read_samples(spark, source, "height_cleaning")
    no_timestamp_df = (
        samples.groupBy("machine").agg(F.count("ts").alias("timed")).where("timed = 0")
    )
    excluded_df = no_timestamp_df.select(
        "machine", F.lit("no sample with a valid time").alias("reason")
    )
    write_report(excluded_df, output, "height_timeline_left_out")
    return ReportResult(height.height_timeline(samples, cleaning), excluded_df)


def report_utilisation(
    spark: SparkSession,
    source: SampleSource,
    output: str | None = None,
    frequency: str = "1d",
) -> DataFrame:
    """Report the share of time each forklift is loaded, per time bucket of width ``frequency``."""
    samples = read_samples(spark, source, "load_health")
    return _publish(
        utilisation.load_utilisation(samples, [frequency]), output, "utilisation"
    )


def report_utilisation_from_raw(
    spark: SparkSession,
    source: RawSource,
    output: str,
    cleaning: HeightCleaning = HeightCleaning(),
    rule: CarryingRule = CarryingRule(),
    frequency: str = "1d",
) -> ReportResult:
    """Standardize, clean and label raw logger files, then report each forklift's loaded and carrying share per bucket.

    Each stage writes ``<machine>_forklift.csv`` files. The first also writes truck files, which later stages ignore.
    """
    standardized_dir, cleaned_dir, labelled_dir = (
        f"{output}/{stage}" for stage in (STANDARDIZED, CLEANED, LABELLED)
    )
    samples, _ = preparation.standardize_files(
        spark, source, standardized_dir, named_files=True
    )
    forklifts_df = require_forklifts(standardize.filter_forklifts(samples))
    _, counts_df = preparation.clean_height_files(
        spark, standardized_dir, cleaned_dir, cleaning
    )
    labelled_df = preparation.annotate_files(spark, cleaned_dir, labelled_dir, rule)
    overview_df = carrying_review.work_overview(forklifts_df, labelled_df, frequency)
    source_file = F.concat("machine", F.lit(FORKLIFT_SUFFIX)).alias("source_file")
    excluded_df = counts_df.selectExpr("machine", "left_out_reason AS reason").where(
        "reason IS NOT NULL"
    )
    write_report(excluded_df, output, "utilisation_left_out")
    return ReportResult(
        _publish(
            overview_df.select("machine", source_file, *overview_df.columns[1:]),
            output,
            "utilisation",
        ),
        excluded_df,
    )


def report_carrying_share(
    spark: SparkSession,
    source: SampleSource,
    output: str | None = None,
    frequency: str = "1d",
) -> DataFrame:
    """Report the share of time each labelled forklift is carrying, per time bucket of width ``frequency``."""
    labelled_df = read_samples(spark, source, "carrying_report")
    return _publish(
        carrying_review.carrying_share(labelled_df, [frequency]),
        output,
        "carrying_share",
    )


def report_carrying_diagnostics(
    spark: SparkSession, source: SampleSource, output: str | None = None, bins: int = 30
) -> DataFrame:
    """Report daily carrying statistics per labelled forklift, and write a segment duration histogram if ``output`` is set."""
    labelled_df = read_samples(spark, source, "carrying_diagnostics")
    if output:
        write_report(
            carrying_review.duration_histogram(labelled_df, bins),
            output,
            "carrying_durations",
        )
    return _publish(
        carrying_review.daily_diagnostics(labelled_df), output, "carrying_days"
    )


def report_mast_wear(
    spark: SparkSession,
    source: SampleSource,
    output: str | None = None,
    cleaning: HeightCleaning = HeightCleaning(),
    band_m: float = 0.5,
) -> DataFrame:
    """Report lift cycle counts and fork travel per forklift and range band, using cleaned heights."""
    samples = with_skew_partitions(
        read_forklifts(spark, source, JOB_REQUIREMENTS["height_cleaning"].columns)
    )
    cleaned_df, _ = height.clean_and_report(samples, cleaning)
    return _publish(wear.lift_cycles(cleaned_df, band_m), output, "mast_wear")


def report_haul_flows(
    spark: SparkSession,
    source: SampleSource,
    output: str | None = None,
    rule: CarryingRule = CarryingRule(),
    cells_per_degree: int = 10_000,
) -> DataFrame:
    """Report the fleet's haul counts and durations by origin and destination grid cell."""
    samples = read_forklifts(
        spark, source, (*JOB_REQUIREMENTS["carrying"].columns, "latitude", "longitude")
    )
    return _publish(
        hauls.haul_flows(hauls.find_hauls(samples, rule, cells_per_degree)),
        output,
        "haul_flows",
    )


def report_feature_drift(
    spark: SparkSession,
    labelled: SampleSource,
    source: SampleSource,
    output: str | None = None,
    cleaning: HeightCleaning = HeightCleaning(),
) -> DataFrame:
    """Measure each commit's feature drift against the labelled samples, after cleaning the commit's heights."""
    training_df = read_forklifts(spark, labelled, ("carrying",)).where(
        "carrying IS NOT NULL"
    )
    incoming_df = height.clean_heights(
        read_forklifts(spark, source, ("ts", "height", "commit_no")), cleaning
    )
    return _publish(feature_drift(training_df, incoming_df), output, "feature_drift")


def _publish(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write the report if ``output`` is set, checkpointing first so the caller does not recompute it."""
    if output:
        df = checkpoint(df)
        write_report(df, output, name)
    return df


def _read_raw_forklifts(spark: SparkSession, source: RawSource) -> DataFrame:
    return standardize.filter_forklifts(
        standardize.standardize(
            with_skew_partitions(parse_lines(read_raw_lines(spark, source)))
        )
    )
