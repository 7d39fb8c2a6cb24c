"""Training and scoring jobs. Models are saved to ``models/<version>`` and their reports to ``metrics``."""

from __future__ import annotations

import logging
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.errors import InputError
from mastline.ml.classifier import Classifier, ModelRegistry, fit
from mastline.ml.evaluation import confusion_metrics
from mastline.ml.features import FEATURE_HEADERS, to_weighted_rows, select_training_rows
from mastline.ml.per_machine import MachineModels, fit_per_machine, score_per_machine
from mastline.ml.sampling import capped_sample, stratified_split
from mastline.operators.carrying import label_carrying
from mastline.operators.height import clean_heights
from mastline.operators.parts import with_skew_partitions
from mastline.plans.runs import LABELLED, Run
from mastline.settings import CarryingRule, HeightCleaning, Training
from mastline.sources.headered import (
    FORKLIFT_SUFFIX,
    FORKLIFT_REVISIONS_GLOB,
    HeaderedFiles,
    HeaderedSource,
)
from mastline.sources.machine_csv import is_sample_folder
from mastline.sources.outputs import validate_name, save_table, write_report
from mastline.sources.raw import RAW_PREFIX, RawSource
from mastline.sources.samples import SampleSource, read_forklifts
from mastline.sources.tables import DEFAULT_BRANCH, from_records

log = logging.getLogger(__name__)

TRAINING_TABLE = "training_table"

_PER_MACHINE_MODELS_DIR = "per_machine"
_REPORT_SCHEMA = (
    "data_version string, features array<string>, row_count bigint, positive_count bigint, test_size bigint, "
    "tp bigint, fp bigint, fn bigint, test_precision double, test_recall double, f1 double, "
    "model_version string, model_path string"
)


class TrainingTable(NamedTuple):
    """The rows read back from the saved table, the row count, and the feature header names."""

    rows: DataFrame
    row_count: int
    features: list[str]


class TrainingResult(NamedTuple):
    """All training and test rows scored by the saved model, and the model's report."""

    scored: DataFrame
    report: dict[str, Any]


def get_model_registry(spark: SparkSession, output: str) -> ModelRegistry:
    return ModelRegistry(spark, f"{output}/models")


def report_path(output: str, version: str) -> str:
    return f"{output}/metrics/{validate_name(version)}.json"


def report_table(spark: SparkSession, *reports: dict[str, Any]) -> DataFrame:
    """Flatten model reports into a DataFrame with one row per report."""
    column_mapping = {
        "version": "model_version",
        "precision": "test_precision",
        "recall": "test_recall",
    }
    rows = [
        {
            column_mapping.get(key, key): value
            for key, value in (report | report["metrics"]).items()
        }
        for report in reports
    ]
    return from_records(spark, rows, _REPORT_SCHEMA)


def build_training_table(
    spark: SparkSession,
    source: HeaderedSource,
    output: str,
    name: str = TRAINING_TABLE,
    max_rows: int | None = None,
) -> TrainingTable:
    """Combine all labelled forklift files into one Parquet table of features and target."""
    training_df = select_training_rows(
        _read_labelled_files(spark, source), "source_file"
    )
    saved_df = save_table(
        capped_sample(training_df, max_rows, identity=("source_file", "seq")),
        output,
        name,
    )
    table = TrainingTable(saved_df, saved_df.count(), FEATURE_HEADERS)
    log.info(
        "%s has %d rows with the features %s",
        name,
        table.row_count,
        ", ".join(table.features),
    )
    return table


def train_model(
    spark: SparkSession,
    source: SampleSource,
    output: str,
    version: str,
    training: Training = Training(),
    data_version: str = DEFAULT_BRANCH,
) -> TrainingResult:
    """Train on a stratified split of labelled samples, and save the model with its test metrics."""
    if get_model_registry(spark, output).has(version):
        raise FileExistsError(f"model version {version} already exists in {output}")
    return _train_and_report(
        _read_training_rows(spark, source, training),
        output,
        version,
        training,
        data_version,
    )


def train_from_raw(
    spark: SparkSession,
    source: RawSource,
    output: str,
    run_id: str,
    prefix: str = RAW_PREFIX,
    cleaning: HeightCleaning = HeightCleaning(),
    rule: CarryingRule = CarryingRule(),
    training: Training = Training(),
    data_version: str = DEFAULT_BRANCH,
) -> dict[str, Any]:
    """Run the end-to-end pipeline: snapshot a store's raw data, prepare and label it, train, and return the report.

    Rerunning with the same ``run_id`` resumes after the last completed stage.
    """
    run = Run(spark, output, run_id, data_version)
    labelled_df = run.prepare(run.snapshot(source, prefix), cleaning, rule)[LABELLED]
    training_df = run.stage(
        TRAINING_TABLE,
        lambda: capped_sample(select_training_rows(labelled_df), training.max_rows),
        settings=asdict(training),
    )
    existing_report = files.read_json(spark, report_path(output, run_id))
    return (
        existing_report
        or _train_and_report(
            training_df, output, run_id, training, run.data_version
        ).report
    )


def fit_model(
    spark: SparkSession,
    source: SampleSource,
    output: str,
    version: str,
    training: Training = Training(),
) -> Classifier:
    """Fit the classifier on all labelled samples, without a holdout set, and save it."""
    model = fit(
        to_weighted_rows(_read_training_rows(spark, source, training)), training
    )
    get_model_registry(spark, output).save(model, version)
    return model


def fit_machine_models(
    spark: SparkSession,
    source: SampleSource,
    output: str,
    version: str,
    training: Training = Training(),
) -> MachineModels:
    """Fit one classifier per forklift, save them as one table, and report forklifts skipped for a missing class."""
    model_dir = get_model_registry(spark, output).folder_of(version)
    if files.exists(spark, f"{model_dir}/{_PER_MACHINE_MODELS_DIR}/_SUCCESS"):
        raise FileExistsError(f"model version {version} already exists in {output}")
    fit_result = fit_per_machine(_read_training_rows(spark, source, training), training)
    write_report(fit_result.skipped, model_dir, "skipped_machines")
    return MachineModels(
        save_table(fit_result.models, model_dir, _PER_MACHINE_MODELS_DIR),
        fit_result.skipped,
    )


def score_samples(
    spark: SparkSession,
    source: SampleSource,
    output: str,
    version: str,
    cleaning: HeightCleaning = HeightCleaning(),
    rule: CarryingRule = CarryingRule(),
) -> DataFrame:
    """Score cleaned samples with a saved classifier and write the predictions and rule-based labels to ``scores``."""
    model = get_model_registry(spark, output).load(version)
    cleaned_df = clean_heights(
        with_skew_partitions(
            read_forklifts(spark, source, ("ts", "height", "load_value"))
        ),
        cleaning,
    )
    scores_df = model.score(label_carrying(cleaned_df, rule)).selectExpr(
        "machine", "seq", "carrying AS rule_carrying", "probability", "prediction"
    )
    return save_table(scores_df, f"{output}/scores", version)


def score_by_machine(
    spark: SparkSession, source: SampleSource, output: str, version: str
) -> DataFrame:
    """Score each forklift's samples, without cleaning, using its own saved classifier, and write to ``machine_scores``."""
    path = f"{get_model_registry(spark, output).folder_of(version)}/{_PER_MACHINE_MODELS_DIR}"
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    scored_df = score_per_machine(
        read_forklifts(spark, source, ()), spark.read.parquet(path)
    )
    scores_df = scored_df.select("machine", "seq", "probability", "prediction")
    return save_table(scores_df, f"{output}/machine_scores", version)


def _read_labelled_files(spark: SparkSession, source: HeaderedSource) -> DataFrame:
    """Read samples from a sample folder, or from the headered files with a label column, and add ``source_file``."""
    if isinstance(source, str) and is_sample_folder(spark, source):
        samples = read_forklifts(spark, source, ("carrying",))
        return samples.withColumn(
            "source_file", F.concat("machine", F.lit(FORKLIFT_SUFFIX))
        )
    headered_files = HeaderedFiles.open(spark, source, FORKLIFT_REVISIONS_GLOB)
    if not headered_files.any_labelled:
        raise InputError("no forklift file has a Carrying column")
    return (
        headered_files.having(["carrying"])
        .samples()
        .withColumnRenamed("file_name", "source_file")
    )


def _read_training_rows(
    spark: SparkSession, source: SampleSource, training: Training
) -> DataFrame:
    return capped_sample(
        select_training_rows(read_forklifts(spark, source, ("carrying",))),
        training.max_rows,
    )


def _train_and_report(
    df: DataFrame, output: str, version: str, training: Training, data_version: str
) -> TrainingResult:
    spark = df.sparkSession
    registry = get_model_registry(spark, output)
    split_df = stratified_split(df, training.test_size, training.seed)
    weighted_df = to_weighted_rows(split_df, "is_test")
    if not registry.has(version):
        registry.save(fit(weighted_df.where("NOT is_test"), training), version)
    model = registry.load(version)

    train_metrics, test_metrics = sorted(
        confusion_metrics(model.score(weighted_df).groupBy("is_test")).collect()
    )
    train_size, test_size = (
        row.tp + row.fp + row.fn + row.tn for row in (train_metrics, test_metrics)
    )
    report = {
        "model_path": registry.path(version),
        "version": version,
        "data_version": data_version,
        "features": FEATURE_HEADERS,
        "row_count": train_size + test_size,
        "positive_count": train_metrics.tp
        + train_metrics.fn
        + test_metrics.tp
        + test_metrics.fn,
        "metrics": {
            "precision": test_metrics.precision_score,
            "recall": test_metrics.recall_score,
            "f1": test_metrics.f1,
            "test_size": test_size,
            "tp": test_metrics.tp,
            "fp": test_metrics.fp,
            "fn": test_metrics.fn,
        },
    }
    files.write_json(spark, report_path(output, version), report)
    return TrainingResult(model.score(split_df), report)
