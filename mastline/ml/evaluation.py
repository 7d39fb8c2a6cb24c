"""Evaluation of the carrying rules and the classifier against ground-truth labels."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from mastline.functions.numbers import null_as_false, sum_where
from mastline.ml.classifier import fit_concurrently, log_loss, with_prediction
from mastline.ml.features import class_counts, to_weighted_rows
from mastline.ml.per_machine import fit_per_machine, score_per_machine
from mastline.ml.sampling import stratified_split
from mastline.operators.carrying import label_carrying
from mastline.operators.lookup import LookupTable
from mastline.operators.ranking import with_global_rank
from mastline.operators.sequences import MACHINE_KEYS
from mastline.settings import CarryingRule, Training
from mastline.sources.tables import from_records

SCORE_COLUMNS = ("precision_score", "recall_score", "f1")

_SWEEP_FOLDS = 5
_SWEEP_SCHEMA = "c_value double, train_rows bigint, test_rows bigint, test_log_loss double, weight_norm double, is_best boolean"


def confusion_metrics(grouped: GroupedData) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and the precision, recall and F1 of the carrying class per group.

    The input needs binary ``prediction`` and ``target`` columns and a ``weight``. Undefined metrics are 0.
    """
    counts = grouped.agg(
        F.expr("zeroifnull(sum(weight * prediction * target)) AS tp"),
        F.expr("zeroifnull(sum(weight * prediction * (1 - target))) AS fp"),
        F.expr("zeroifnull(sum(weight * (1 - prediction) * target)) AS fn"),
        F.expr("zeroifnull(sum(weight * (1 - prediction) * (1 - target))) AS tn"),
    )
    return counts.selectExpr(
        "*",
        "zeroifnull(try_divide(tp, tp + fp)) AS precision_score",
        "zeroifnull(try_divide(tp, tp + fn)) AS recall_score",
        "zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)) AS f1",
    )


def score_rules(labelled: DataFrame, rule: CarryingRule = CarryingRule()) -> DataFrame:
    """Evaluate the raw load flag and the debounced rule against the labels."""
    predictors = {
        "raw_load": null_as_false(F.col("load_value") > rule.load_threshold),
        "debounced": F.col("carrying"),
    }
    predictions = (
        label_carrying(labelled.selectExpr("*", "int(carrying) AS target"), rule)
        .groupBy(
            "target",
            *(
                prediction.cast("int").alias(name)
                for name, prediction in predictors.items()
            ),
        )
        .agg(F.count("*").alias("weight"))
        .unpivot(["target", "weight"], list(predictors), "predictor", "prediction")
    )
    # Add a placeholder row per predictor so that it appears in the result even when there are no samples.
    placeholders = from_records(
        labelled.sparkSession,
        [{"predictor": name} for name in predictors],
        "predictor string",
    )
    return confusion_metrics(
        predictions.unionByName(placeholders, allowMissingColumns=True).groupBy(
            "predictor"
        )
    )


def threshold_curve(
    rows: DataFrame, config: Training = Training(), step_pct: int = 5
) -> DataFrame:
    """Compute training precision and recall at each decision threshold. The result is empty if a class is missing."""
    weighted_rows = to_weighted_rows(rows)
    (model,) = fit_concurrently(rows.sparkSession, [(weighted_rows, config)])
    scored = (
        model.score(weighted_rows)
        if model
        else weighted_rows.limit(0).withColumn("probability", F.lit(0.0))
    )
    predictions = scored.withColumn(
        "threshold_pct", F.explode(F.lit(list(range(step_pct, 100, step_pct))))
    ).withColumn("prediction", F.expr("int(probability > threshold_pct / 100)"))
    return confusion_metrics(predictions.groupBy("threshold_pct")).selectExpr(
        "threshold_pct",
        "tp + fn AS positives",
        "fp + tn AS negatives",
        "tp",
        "fp",
        *SCORE_COLUMNS,
    )


def cross_validate_by_machine(
    rows: DataFrame, num_folds: int = 5, config: Training = Training()
) -> DataFrame:
    """Run k-fold cross-validation grouped by machine, to measure performance on unseen forklifts.

    A fold is omitted if its training data is missing a class.
    """
    weighted_rows = _aggregate_by_fold(rows, num_folds)
    fold_no = F.col("fold_no")
    models = fit_concurrently(
        rows.sparkSession,
        [(weighted_rows.where(fold_no != fold), config) for fold in range(num_folds)],
    )
    margin = F.get(
        F.array(
            *(
                model.margin() if model else F.lit(None).cast("double")
                for model in models
            )
        ),
        fold_no,
    )
    scored = with_prediction(weighted_rows, margin)
    total_rows = weighted_rows.agg(*class_counts()).first().row_count
    test_rows = F.expr("tp + fp + fn + tn")
    return (
        confusion_metrics(scored.groupBy("fold_no"))
        .where(test_rows > 0)
        .withColumns(
            {
                "train_rows": total_rows - test_rows,
                "test_rows": test_rows,
                "test_positives": F.expr("tp + fn"),
            }
        )
        .select(
            "fold_no",
            "train_rows",
            "test_rows",
            "test_positives",
            "tp",
            "fp",
            "fn",
            *SCORE_COLUMNS,
        )
    )


def evaluate_per_machine_models(
    rows: DataFrame, config: Training = Training()
) -> DataFrame:
    """Fit one classifier per machine and evaluate it on that machine's held-out test rows."""
    split = stratified_split(rows, config.test_size, config.seed)
    models, _ = fit_per_machine(split.where("NOT is_test"), config)
    scored = score_per_machine(split.where("is_test"), models).where(
        "prediction IS NOT NULL"
    )
    return confusion_metrics(scored.withColumn("weight", F.lit(1)).groupBy("machine"))


def sweep_regularization(
    rows: DataFrame,
    c_values: Sequence[float] = (0.0001, 0.01, 1.0, 100.0),
    config: Training = Training(),
) -> DataFrame:
    """Compute the test log-loss for each value of ``c``, holding out every fifth machine and training on the rest."""
    spark, c_values = rows.sparkSession, sorted(set(c_values))
    weighted_rows = _aggregate_by_fold(rows, _SWEEP_FOLDS)
    is_test = F.col("fold_no") == 0
    models = fit_concurrently(
        spark, [(weighted_rows.where(~is_test), replace(config, c=c)) for c in c_values]
    )
    if not models or None in models:
        return from_records(spark, [], _SWEEP_SCHEMA)

    train_rows, test_rows, *losses = weighted_rows.agg(
        sum_where(~is_test, "weight"),
        sum_where(is_test, "weight"),
        *(
            sum_where(is_test, F.col("weight") * log_loss(model.margin()))
            for model in models
        ),
    ).first()
    results = [
        {
            "c_value": c,
            "train_rows": train_rows,
            "test_rows": test_rows,
            "test_log_loss": loss / test_rows,
            "weight_norm": math.hypot(*model.weights),
        }
        for c, model, loss in zip(c_values, models, losses)
    ]
    best = min(results, key=lambda result: result["test_log_loss"])
    return from_records(
        spark,
        [result | {"is_best": result is best} for result in results],
        _SWEEP_SCHEMA,
    )


def _aggregate_by_fold(rows: DataFrame, num_folds: int) -> DataFrame:
    """Assign machines to folds round-robin in name order, then aggregate each fold into weighted rows."""
    machines = with_global_rank(rows.select("machine").distinct(), "machine")
    machine_folds = machines.select(
        "machine", F.pmod(F.col("rank_no") - 1, num_folds).cast("int").alias("fold_no")
    )
    return to_weighted_rows(
        LookupTable.build(machine_folds, MACHINE_KEYS).attach(rows, "fold_no"),
        "fold_no",
    )
