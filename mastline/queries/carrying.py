"""Queries for the debounced carrying flag and for reports on labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastline.checkpoints import new_scratch_path
from mastline.operators import carrying, carrying_review, fleet
from mastline.operators.utilisation import by_day
from mastline.plans.preparation import (
    annotate_files,
    annotate_usable_files,
    rewrite_folder,
)
from mastline.plans.reports import report_carrying_diagnostics, report_carrying_share
from mastline.queries.inputs import labelled_samples, read_telemetry
from mastline.sources.tables import read_table, run_configs
from mastline.sources.text_files import write_lines

_LABEL_COLUMNS = ("machine", "seq", "ts", "carrying")


def annotate_carrying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's carrying flag and write the labelled samples, partitioned by machine."""
    samples = read_table(spark, data_dir, "telemetry")
    return annotate_files(spark, samples, new_scratch_path(spark, "labelled")).select(
        *_LABEL_COLUMNS
    )


def annotate_headered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrying flag for samples from headered files with differing schemas."""
    lines_df = read_table(spark, data_dir, "headered_lines")
    return annotate_usable_files(
        spark, lines_df, new_scratch_path(spark, "labelled")
    ).samples.select(*_LABEL_COLUMNS)


def rewrite_headered_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label the forklifts in a working copy of the headered files in place, and return the resulting rows."""
    working_dir = new_scratch_path(spark, "working-copy")
    write_lines(read_table(spark, data_dir, "headered_lines"), working_dir)
    return rewrite_folder(spark, working_dir, overwrite=True).samples


def height_sensor_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each forklift's height sensor is consistent enough with its load sensor to use for labelling."""
    return carrying.height_sensor_trust(read_telemetry(spark, data_dir))


def carrying_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debounce inputs for each sample: whether it is eligible and whether it is a carrying candidate."""
    candidates_df = carrying.mark_candidates(read_telemetry(spark, data_dir))
    return candidates_df.select(
        "machine", "seq", "ts", "trusted", "eligible", "candidate"
    )


def debounce_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pulses that the carrying rule kept or rejected, and the dropouts it filled."""
    return carrying.debounce_verdicts(read_telemetry(spark, data_dir))


def load_carrying_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time per forklift during which the raw load state and the carrying flag agree or disagree."""
    return carrying_review.load_agreement(read_telemetry(spark, data_dir))


def carrying_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the existing labels that changed with each forklift's latest commit."""
    return carrying_review.label_changes(read_telemetry(spark, data_dir))


def carrying_config_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaning and labelling results across all valid run configs."""
    configs_df = run_configs(read_table(spark, data_dir, "run_configs"))
    return fleet.compare_run_configs(read_telemetry(spark, data_dir), configs_df)


def carrying_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled forklift's alternating carrying and non-carrying segments."""
    return carrying_review.carrying_segments(labelled_samples(spark, data_dir))


def carrying_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw load state and the carrying label for each sample."""
    return carrying_review.carrying_timeline(labelled_samples(spark, data_dir))


def carrying_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of time that each labelled forklift is carrying."""
    return by_day(
        report_carrying_share(
            spark, read_table(spark, data_dir, "labelled_samples"), frequency="1d"
        )
    )


def carrying_daily_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of carrying samples and the number of segments started, per labelled forklift and day."""
    return report_carrying_diagnostics(
        spark, read_table(spark, data_dir, "labelled_samples")
    )


def carrying_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of carrying segment durations for each labelled forklift."""
    return carrying_review.duration_histogram(labelled_samples(spark, data_dir))
