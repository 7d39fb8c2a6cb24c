"""Test sampling, training and evaluation against exact counts and an in-memory reference model with the same objective."""

import json
import math
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pytest import approx

from mastline import InputError, Training
from mastline.errors import MissingClassError
from mastline.ml import sampling
from mastline.ml.evaluation import score_rules
from mastline.ml.features import FEATURES, select_training_rows
from mastline.plans import training
from mastline.queries import carrying_sql, height_sql, learning, learning_sql, live
from mastline.queries.inputs import labelled_samples, read_telemetry
from mastline.sources.machine_csv import write_machine_csv
from mastline.tuning import TASK_ROWS
from tests.builders import (
    HEADER,
    snapshot_folder,
    make_fleet,
    machine,
    raw_line,
    read_csv_folder,
    tuned,
    working_day_lines,
    write_files,
    write_parquet,
)
from tests.compare import column, records, run_sql
from tests.optimum import ReferenceLogisticRegression, targets

TOLERANCE = 1e-3


@pytest.fixture(scope="module")
def rows(data_dir):
    return records(run_sql(learning_sql.TRAINING_ROWS, data_dir), "machine", "seq")


def assert_uniform(sampled, population, key):
    sample_counts = Counter(row[key] for row in sampled)
    population_counts = Counter(row[key] for row in population)
    for group, size in population_counts.items():
        expected = size * len(sampled) / len(population)
        assert abs(sample_counts[group] - expected) <= 5 * math.sqrt(expected) + 3


def assert_uniform_by_day(sampled, population, data_dir):
    dated_rows = records(
        run_sql(
            "SELECT machine, seq, ts::DATE AS sample_day FROM labelled_samples",
            data_dir,
        )
    )
    rows_by_key = {(row["machine"], row["seq"]): row for row in dated_rows}
    sampled, population = (
        [rows_by_key[row["machine"], row["seq"]] for row in rows]
        for rows in (sampled, population)
    )
    assert_uniform(sampled, population, "sample_day")


def assert_count_between_thresholds(count, probabilities, threshold):
    assert (
        (probabilities > threshold + TOLERANCE).sum()
        <= count
        <= (probabilities > threshold - TOLERANCE).sum()
    )


def test_capped_sample_is_uniform_and_has_exact_size(spark, data_dir, rows):
    sampled_df = learning.capped_sample(spark, data_dir)
    small_sample = records(sampled_df.where("max_rows = 1000").drop("max_rows"))
    large_sample = records(
        sampled_df.where("max_rows = 100000").drop("max_rows"), "machine", "seq"
    )
    assert large_sample == rows
    assert (
        len(
            {tuple(row.values()) for row in small_sample}
            & {tuple(row.values()) for row in rows}
        )
        == len(small_sample)
        == 1000
    )
    assert_uniform(small_sample, rows, "machine")
    assert_uniform(small_sample, rows, "target")
    assert_uniform_by_day(small_sample, rows, data_dir)


def test_capped_sample_depends_on_seed_but_not_partitioning_or_fetch_limit(
    spark, data_dir, monkeypatch
):
    training_df = select_training_rows(labelled_samples(spark, data_dir))
    baseline = sorted(sampling.capped_sample(training_df, 777).collect())
    assert (
        sorted(sampling.capped_sample(training_df, 777, seed=1).collect()) != baseline
    )
    monkeypatch.setattr(sampling, "_FETCH_LIMIT", 1)
    assert (
        sorted(sampling.capped_sample(training_df.repartition(7), 777).collect())
        == baseline
    )


@pytest.mark.parametrize(
    ("negatives", "positives", "held_out"),
    [(12, 3, (2, 1)), (9, 2, (2, 1)), (1, 0, (1, 0))],
)
def test_stratified_split_allocates_extra_row_by_largest_remainder(
    spark, negatives, positives, held_out
):
    labels = [False] * negatives + [True] * positives + [None]
    split_df = sampling.stratified_split(
        select_training_rows(
            make_fleet(spark, machine("m", range(len(labels)), carrying=labels))
        )
    )
    test_targets = column(split_df.where("is_test"), "target")
    assert (test_targets.count(0), test_targets.count(1)) == held_out


def test_stratified_split_holds_out_one_fifth_of_each_machine(spark, data_dir, rows):
    test_rows = records(learning.stratified_split(spark, data_dir).where("is_test"))
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert targets(test_rows).sum() == approx(
        len(test_rows) * targets(rows).mean(), abs=0.5
    )
    assert_uniform(test_rows, rows, "machine")
    assert_uniform_by_day(test_rows, rows, data_dir)


def test_fitted_classifier_matches_reference_model(spark, data_dir, rows):
    terms = {
        row["term"]: row
        for row in records(learning.fit_carrying_classifier(spark, data_dir))
    }
    reference = ReferenceLogisticRegression(rows)
    assert [terms[name]["weight"] for name in (*FEATURES, "intercept")] == approx(
        reference.coefficients, abs=TOLERANCE
    )
    assert [terms[name]["feature_mean"] for name in FEATURES] == approx(reference.means)
    assert [terms[name]["feature_scale"] for name in FEATURES] == approx(
        reference.scales
    )


def test_constant_feature_has_unit_scale_and_zero_weight_and_model_round_trips(
    spark, tmp_path
):
    labels = [False, False, True] * 3
    samples = make_fleet(
        spark,
        machine("m", range(9), height=0.1, load_value=[0, 0, 1] * 3, carrying=labels),
    )
    model = training.fit_model(spark, samples, str(tmp_path), "v1")
    assert (model.scaling.means[0], model.scaling.scales[0], model.weights[0]) == (
        0.1,
        1.0,
        0.0,
    )
    assert [*model.weights, model.intercept] == approx(
        ReferenceLogisticRegression(
            records(select_training_rows(samples))
        ).coefficients,
        abs=TOLERANCE,
    )
    assert training.get_model_registry(spark, str(tmp_path)).load("v1") == model


def test_training_fits_on_train_set_and_reports_test_metrics(
    spark, data_dir, rows, tmp_path
):
    result = training.train_model(
        spark,
        f"{data_dir}/labelled_samples.parquet",
        str(tmp_path),
        "v1",
        Training(c=0.01),
    )
    scored_rows = records(result.scored, "machine", "seq")
    reference = ReferenceLogisticRegression(
        [row for row in scored_rows if not row["is_test"]], c=0.01
    )
    assert [row["probability"] for row in scored_rows] == approx(
        reference.probabilities(rows), abs=TOLERANCE
    )

    confusion_matrix = Counter(
        (row["prediction"], row["target"]) for row in scored_rows if row["is_test"]
    )
    tp = confusion_matrix[1, 1]
    fp = confusion_matrix[1, 0]
    fn = confusion_matrix[0, 1]
    report = json.loads((tmp_path / "metrics" / "v1.json").read_text())
    assert report == result.report
    assert (report["version"], report["features"]) == (
        "v1",
        ["Height", "Load", "Speed", "OnDuty"],
    )
    expected_metrics = {
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
        "f1": 2 * tp / (2 * tp + fp + fn),
    }
    assert report["metrics"] == approx(
        expected_metrics
        | {"test_size": confusion_matrix.total(), "tp": tp, "fp": fp, "fn": fn}
    )
    with pytest.raises(FileExistsError):
        training.train_model(
            spark, f"{data_dir}/labelled_samples.parquet", str(tmp_path), "v1"
        )


@pytest.mark.parametrize("label", [None, True])
def test_training_fails_without_both_classes(spark, tmp_path, label):
    with pytest.raises(MissingClassError):
        training.train_model(
            spark,
            make_fleet(spark, machine("m", range(9), carrying=label)),
            str(tmp_path),
            "v1",
        )
    assert not snapshot_folder(tmp_path)


def test_score_fleet_returns_model_predictions_and_rule_labels(spark, data_dir, rows):
    scored_rows = records(learning.score_fleet(spark, data_dir), "machine", "seq")
    cleaned_rows = records(run_sql(height_sql.CLEAN_HEIGHT, data_dir), "machine", "seq")
    labels = column(
        run_sql(carrying_sql.SCALED_HEIGHTS_AND_LABELS, data_dir),
        "carrying",
        "machine",
        "seq",
    )
    np.testing.assert_allclose(
        [row["probability"] for row in scored_rows],
        ReferenceLogisticRegression(rows).probabilities(cleaned_rows),
        atol=TOLERANCE,
    )
    assert [row["rule_carrying"] for row in scored_rows] == labels
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in scored_rows)


def test_stream_scoring_clips_heights_and_keeps_all_samples(spark, data_dir, rows):
    samples = records(read_telemetry(spark, data_dir), "machine", "seq")
    clipped_rows = [
        sample | {"height": min(max(sample["height"] or 0, 0), 6.7)}
        for sample in samples
    ]
    probabilities = column(
        live.stream_score_carrying(spark, data_dir), "probability", "machine", "seq"
    )
    np.testing.assert_allclose(
        probabilities,
        ReferenceLogisticRegression(rows).probabilities(clipped_rows),
        atol=TOLERANCE,
    )


@pytest.mark.parametrize(
    "task_rows", [TASK_ROWS.default, 150], ids=["in one task", "across tasks"]
)
def test_per_machine_models_match_reference_models(
    spark, data_dir, rows, tmp_path, task_rows
):
    with tuned(spark, {TASK_ROWS.key: task_rows}):
        models_df, _ = training.fit_machine_models(
            spark, labelled_samples(spark, data_dir), str(tmp_path), "v1"
        )
    models_by_machine = {row["machine"]: row for row in records(models_df)}
    skipped = {
        row["machine"]
        for row in read_csv_folder(tmp_path / "models/v1/skipped_machines")
    }
    for name, group in groupby(rows, key=lambda row: row["machine"]):
        machine_rows = list(group)
        assert (
            (name in models_by_machine)
            == (name not in skipped)
            == (len(set(targets(machine_rows))) == 2)
        )
        if name in models_by_machine:
            model = models_by_machine[name]
            reference = ReferenceLogisticRegression(machine_rows)
            assert (model["row_count"], model["positive_count"]) == (
                len(machine_rows),
                targets(machine_rows).sum(),
            )
            assert [*model["weights"], model["intercept"]] == approx(
                reference.coefficients, abs=TOLERANCE
            )
            assert [*model["means"], *model["scales"]] == approx(
                [*reference.means, *reference.scales]
            )
            assert model["log_loss"] == approx(
                reference.log_loss(machine_rows), abs=1e-5
            )


def test_score_by_machine_uses_each_machines_saved_model(spark, tmp_path, salted):
    loads = [0, 1] * 10
    samples = make_fleet(
        spark,
        machine(
            "usual", range(20), load_value=loads, carrying=[load == 1 for load in loads]
        ),
        machine(
            "wired backwards",
            range(20),
            load_value=loads,
            carrying=[load == 0 for load in loads],
        ),
        machine("without labels", [0]),
    )
    training.fit_machine_models(spark, samples, str(tmp_path), "v1")
    scored_df = training.score_by_machine(
        spark, samples.where("seq <= 2"), str(tmp_path), "v1"
    )
    assert column(scored_df, "prediction", "machine", "seq") == [0, 1, 1, 0, None]


def test_per_machine_validation_evaluates_on_held_out_rows(spark, data_dir):
    split_rows = records(
        sampling.stratified_split(
            select_training_rows(labelled_samples(spark, data_dir))
        ),
        "machine",
    )
    metrics_by_machine = {
        row["machine"]: row
        for row in records(learning.per_machine_validation(spark, data_dir))
    }
    for name, group in groupby(split_rows, key=lambda row: row["machine"]):
        machine_rows = list(group)
        train_rows, test_rows = (
            [row for row in machine_rows if row["is_test"] == is_test]
            for is_test in (False, True)
        )
        assert (name in metrics_by_machine) == (
            len(set(targets(train_rows))) == 2 and len(test_rows) > 0
        )
        if name in metrics_by_machine:
            probabilities = ReferenceLogisticRegression(train_rows).probabilities(
                test_rows
            )
            labels = targets(test_rows)
            assert (
                metrics_by_machine[name]["tp"] + metrics_by_machine[name]["fn"]
                == labels.sum()
            )
            assert_count_between_thresholds(
                metrics_by_machine[name]["tp"], probabilities[labels == 1], 0.5
            )
            assert_count_between_thresholds(
                metrics_by_machine[name]["fp"], probabilities[labels == 0], 0.5
            )


@pytest.mark.parametrize(
    "query",
    [
        learning.fit_carrying_classifier,
        learning.score_fleet,
        learning.per_machine_classifiers,
        learning.machine_holdout_validation,
        learning.regularization_sweep,
        learning.decision_threshold_curve,
        live.stream_score_carrying,
    ],
)
def test_query_returns_no_rows_for_single_class_labels(spark, tmp_path, query):
    for table in ("labelled_samples", "telemetry"):
        write_parquet(
            tmp_path / f"{table}.parquet",
            table,
            machine("m", range(3), height=[0, 1, 2], carrying=True),
        )
    assert query(spark, str(tmp_path)).collect() == []


def split_by_fold(rows, fold):
    test_machines = set(sorted({row["machine"] for row in rows})[fold::5])
    return [row for row in rows if row["machine"] not in test_machines], [
        row for row in rows if row["machine"] in test_machines
    ]


def test_cross_validation_folds_are_grouped_by_machine(spark, data_dir, rows):
    folds = records(learning.machine_holdout_validation(spark, data_dir), "fold_no")
    assert [fold["fold_no"] for fold in folds] == [0, 1, 2, 3, 4]
    for fold in folds:
        train_rows, test_rows = split_by_fold(rows, fold["fold_no"])
        probabilities = ReferenceLogisticRegression(train_rows).probabilities(test_rows)
        labels = targets(test_rows)
        assert (fold["train_rows"], fold["test_rows"], fold["test_positives"]) == (
            len(train_rows),
            len(test_rows),
            labels.sum(),
        )
        assert_count_between_thresholds(fold["tp"], probabilities[labels == 1], 0.5)
        assert_count_between_thresholds(fold["fp"], probabilities[labels == 0], 0.5)


def test_regularization_sweep_marks_lowest_test_loss_as_best(spark, data_dir, rows):
    train_rows, test_rows = split_by_fold(rows, 0)
    sweep = records(
        learning.regularization_sweep(spark, data_dir), "test_log_loss", "c_value"
    )
    assert [row["is_best"] for row in sweep] == [True, False, False, False]
    for row in sweep:
        reference = ReferenceLogisticRegression(train_rows, row["c_value"])
        assert (row["train_rows"], row["test_rows"]) == (
            len(train_rows),
            len(test_rows),
        )
        assert row["test_log_loss"] == approx(reference.log_loss(test_rows), abs=1e-4)
        assert row["weight_norm"] == approx(
            np.linalg.norm(reference.coefficients[:4]), abs=TOLERANCE
        )


def test_threshold_curve_matches_reference_model(spark, data_dir, rows):
    probabilities = ReferenceLogisticRegression(rows).probabilities(rows)
    labels = targets(rows)
    curve = records(learning.decision_threshold_curve(spark, data_dir), "threshold_pct")
    assert [point["threshold_pct"] for point in curve] == list(range(5, 100, 5))
    for point in curve:
        assert (point["positives"], point["negatives"]) == (
            labels.sum(),
            len(rows) - labels.sum(),
        )
        assert_count_between_thresholds(
            point["tp"], probabilities[labels == 1], point["threshold_pct"] / 100
        )
        assert_count_between_thresholds(
            point["fp"], probabilities[labels == 0], point["threshold_pct"] / 100
        )


def test_metrics_are_zero_without_positive_predictions(spark):
    metrics_df = score_rules(
        make_fleet(spark, machine("m", range(3), carrying=[True, False, None]))
    )
    assert sorted(metrics_df.collect()) == [
        (name, 0, 0, 1, 1, 0.0, 0.0, 0.0) for name in ("debounced", "raw_load")
    ]


def test_training_table_reads_sample_folders_and_requires_label_column(spark, tmp_path):
    write_machine_csv(
        make_fleet(spark, machine("m", range(5), carrying=[True, False] * 2 + [None])),
        str(tmp_path / "in"),
    )
    table = training.build_training_table(
        spark, str(tmp_path / "in"), str(tmp_path), max_rows=3
    )
    assert (table.row_count, set(column(table.rows, "source_file"))) == (
        3,
        {"m_forklift.csv"},
    )
    unlabelled_dir = write_files(tmp_path / "plain", {"a_forklift.csv": [HEADER]})
    with pytest.raises(InputError, match="Carrying"):
        training.build_training_table(spark, unlabelled_dir, str(tmp_path))


def test_train_from_raw_saves_every_stage_and_is_idempotent(spark, tmp_path):
    raw_files = {
        "real_data/lift.csv": working_day_lines(),
        "real_data/truck.csv": [raw_line(0, 0)],
    }
    store_dir = write_files(tmp_path / "store", raw_files)
    output_dir = tmp_path / "runs"
    report = training.train_from_raw(
        spark, store_dir, str(output_dir), "first", data_version="c7"
    )
    assert (report["row_count"], report["positive_count"], report["data_version"]) == (
        60,
        30,
        "c7",
    )
    assert (report["metrics"]["test_size"], report["metrics"]["f1"]) == (12, 1.0)
    stages = {
        json.loads(path.read_text())["name"]
        for path in output_dir.glob("*/first/_stage.json")
    }
    assert stages == {
        "raw_csv",
        "with_headers",
        "height_cleaned",
        "carrying",
        "training_table",
    }

    snapshot = snapshot_folder(output_dir)
    assert training.train_from_raw(spark, store_dir, str(output_dir), "first") == report
    assert snapshot_folder(output_dir) == snapshot
