"""Queries for training, applying and evaluating the carrying classifier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.checkpoints import new_scratch_path
from mastline.errors import MissingClassError
from mastline.ml import evaluation, features, sampling
from mastline.ml.classifier import TERMS_SCHEMA
from mastline.plans import training
from mastline.plans.reports import report_feature_drift
from mastline.queries.inputs import labelled_samples, new_run_id, latest_data_version
from mastline.sources.tables import from_records, read_table

_CAPS = (1_000, 100_000)
_SCORES_SCHEMA = "machine string, seq bigint, rule_carrying boolean, probability double, prediction int"


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all labelled headered forklift files into one saved table of four features and a target."""
    lines_df = read_table(spark, data_dir, "headered_lines")
    return training.build_training_table(
        spark, lines_df, new_scratch_path(spark, "tables")
    ).rows


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the training rows to a small and a large row limit using deterministic uniform sampling."""
    training_df = _training_rows(spark, data_dir)

    def sample_rows(max_rows: int) -> DataFrame:
        return sampling.capped_sample(training_df, max_rows).select(
            F.lit(max_rows).cast("bigint").alias("max_rows"), "*"
        )

    return reduce(DataFrame.union, map(sample_rows, _CAPS))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the labelled samples to the test set, stratified by class."""
    return sampling.stratified_split(_training_rows(spark, data_dir)).select(
        "machine", "seq", "target", "is_test"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every sample's features using the mean and standard deviation of the labelled samples."""
    return features.standardize_features(labelled_samples(spark, data_dir))


def train_carrying_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then return its predictions for the training and test rows."""
    samples_df = read_table(spark, data_dir, "labelled_samples")
    scored_df, _ = training.train_model(
        spark, samples_df, new_scratch_path(spark, "training"), new_run_id()
    )
    return scored_df.select(
        "machine", "seq", "target", "is_test", "probability", "prediction"
    )


def raw_to_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw logger files to a saved classifier and return its report."""
    lines_df = read_table(spark, data_dir, "raw_lines")
    version = latest_data_version(spark, data_dir)
    report = training.train_from_raw(
        spark,
        lines_df,
        new_scratch_path(spark, "runs"),
        new_run_id(),
        data_version=version,
    )
    return training.report_table(spark, report)


def fit_carrying_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all labelled samples and return its scaling parameters and coefficients.

    Returns an empty DataFrame if a class is missing from the labels.
    """
    samples_df = read_table(spark, data_dir, "labelled_samples")
    try:
        return training.fit_model(
            spark, samples_df, new_scratch_path(spark, "training"), new_run_id()
        ).terms(spark)
    except MissingClassError:
        return from_records(spark, [], TERMS_SCHEMA)


def score_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled telemetry with a saved classifier, alongside the carrying rule's labels.

    Returns an empty DataFrame if no model can be fitted because a class is missing from the labels.
    """
    output_dir = new_scratch_path(spark, "training")
    version = new_run_id()
    try:
        training.fit_model(
            spark, read_table(spark, data_dir, "labelled_samples"), output_dir, version
        )
    except MissingClassError:
        return from_records(spark, [], _SCORES_SCHEMA)
    return training.score_samples(
        spark, read_table(spark, data_dir, "telemetry"), output_dir, version
    )


def per_machine_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a separate classifier for each forklift that has both classes."""
    samples_df = read_table(spark, data_dir, "labelled_samples")
    fit_result = training.fit_machine_models(
        spark, samples_df, new_scratch_path(spark, "training"), new_run_id()
    )
    return fit_result.models.drop("means", "scales")


def per_machine_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each forklift's classifier on its held-out samples."""
    return evaluation.evaluate_per_machine_models(_training_rows(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the raw load flag and the debounced rule."""
    return evaluation.score_rules(labelled_samples(spark, data_dir))


def machine_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier on unseen forklifts using 5-fold cross-validation grouped by machine."""
    return evaluation.cross_validate_by_machine(_training_rows(spark, data_dir))


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four regularization strengths by their loss on held-out forklifts."""
    return evaluation.sweep_regularization(_training_rows(spark, data_dir))


def decision_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's precision and recall at decision thresholds from 5% to 95%."""
    return evaluation.threshold_curve(_training_rows(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each data commit's feature drift from the training data to help decide when to retrain."""
    labelled_df = read_table(spark, data_dir, "labelled_samples")
    return report_feature_drift(
        spark, labelled_df, read_table(spark, data_dir, "telemetry")
    )


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_training_rows(labelled_samples(spark, data_dir))
