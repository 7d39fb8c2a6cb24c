"""Per-machine carrying classifiers, all fitted in one job.

MLlib fits one model at a time, which does not scale to a fleet, so this module uses Newton's method.
Machines with few enough distinct training rows are each solved within a single task. For larger machines
the rows stay distributed, and each iteration computes the gradient and Hessian with a regular aggregation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.ml.classifier import log_loss, probability, with_prediction
from mastline.ml.features import (
    FEATURES,
    class_counts,
    to_weighted_rows,
    tally_mean,
    tally_variance,
)
from mastline.operators.lookup import LookupTable
from mastline.operators.sequences import MACHINE_KEYS
from mastline.settings import Training
from mastline.tuning import TASK_ROWS

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A coefficient vector is the four weights followed by the intercept, which is not penalized.
_PENALTY_MASK = np.array([1.0] * len(FEATURES) + [0.0])
_NUM_PARAMS = len(_PENALTY_MASK)
_HESSIAN_INDEX_PAIRS = list(combinations_with_replacement(range(_NUM_PARAMS), 2))
_STEP_TOLERANCE = 1e-5

# Per-machine solver state: the next trial coefficients, and the best so far with their objective and total loss.
_SOLVER_STATE_SCHEMA = (
    "machine string, row_count bigint, positive_count bigint, means array<double>, scales array<double>, "
    "trial array<double>, best array<double>, objective double, loss double, done boolean"
)
_INITIAL_STATE = {
    "trial": [0.0] * _NUM_PARAMS,
    "best": [0.0] * _NUM_PARAMS,
    "objective": np.inf,
    "loss": 0.0,
    "done": False,
}

SolverState = dict[str, Any]


class MachineModels(NamedTuple):
    """``models`` has one row per fitted machine; ``skipped`` lists the machines that are missing a class."""

    models: DataFrame
    skipped: DataFrame


def fit_per_machine(rows: DataFrame, config: Training = Training()) -> MachineModels:
    """Fit a separate feature scaler and logistic regression for each machine."""
    weighted_rows = to_weighted_rows(rows, "machine")
    has_both_classes = F.expr("positive_count > 0 AND positive_count < row_count")
    is_large = F.col("distinct_rows") > TASK_ROWS.of(rows)
    machine_counts = weighted_rows.groupBy("machine").agg(
        *class_counts(), F.count("*").alias("distinct_rows")
    )
    machines = LookupTable.build(
        machine_counts, MACHINE_KEYS, large=F.count_if(has_both_classes & is_large)
    )

    c, max_iter = config.c, config.max_iter
    small_machine_rows = machines.where(has_both_classes & ~is_large).attach(
        weighted_rows, spread=F.xxhash64(*FEATURES)
    )
    fits = small_machine_rows.groupBy("machine").applyInPandas(
        lambda pdf: _solve_in_task(pdf, c, max_iter), _SOLVER_STATE_SCHEMA
    )
    if machines.measures["large"]:
        large_machine_rows = machines.where(has_both_classes & is_large).attach(
            weighted_rows, spread=F.xxhash64(*FEATURES)
        )
        fits = fits.unionByName(_solve_distributed(large_machine_rows, c, max_iter))

    models = fits.select(
        "machine",
        "row_count",
        "positive_count",
        F.slice("best", 1, len(FEATURES)).alias("weights"),
        F.element_at("best", -1).alias("intercept"),
        F.expr("loss / row_count").alias("log_loss"),
        "means",
        "scales",
    )
    return MachineModels(
        models, machines.table.where(~has_both_classes).drop("distinct_rows")
    )


def score_per_machine(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` using each machine's model. Both are null for machines without one."""
    model_cols = ("means", "scales", "weights", "intercept")
    margin = sum(
        (z * F.get("weights", index) for index, z in enumerate(_z_scores())),
        F.col("intercept"),
    )
    model_lookup = LookupTable.build(
        models.select("machine", *model_cols), MACHINE_KEYS
    )
    return with_prediction(
        model_lookup.attach(samples, *model_cols, how="left"), margin
    ).drop(*model_cols)


def _z_scores() -> list[Column]:
    """Return the features standardized by each row's ``means`` and ``scales`` columns."""
    return [
        (F.col(name) - F.get("means", index)) / F.get("scales", index)
        for index, name in enumerate(FEATURES)
    ]


def _newton_step(
    state: SolverState, loss: float, gradient: np.ndarray, hessian: np.ndarray, c: float
) -> SolverState:
    """Return the next solver state, given the total loss, gradient and Hessian at ``trial``.

    If the objective did not increase, accept the trial and take a Newton step. Otherwise, backtrack by halving the step.
    """
    trial = np.asarray(state["trial"])
    best = np.asarray(state["best"])
    objective = c * loss + _PENALTY_MASK @ trial**2 / 2
    if objective <= state["objective"]:
        step = np.linalg.solve(
            c * hessian + np.diag(_PENALTY_MASK), c * gradient + _PENALTY_MASK * trial
        )
        state = state | {
            "trial": trial - step,
            "best": trial,
            "objective": objective,
            "loss": loss,
        }
    else:
        state = state | {"trial": (trial + best) / 2}
    return state | {
        "done": bool(np.abs(state["trial"] - state["best"]).max() < _STEP_TOLERANCE)
    }


def _solve_in_task(pdf: pd.DataFrame, c: float, max_iter: int) -> pd.DataFrame:
    features = pdf[list(FEATURES)].to_numpy()
    target = pdf["target"].to_numpy()
    weight = pdf["weight"].to_numpy()
    is_constant = np.ptp(features, axis=0) == 0
    means = np.where(
        is_constant, features[0], np.average(features, axis=0, weights=weight)
    )
    stddevs = np.sqrt(np.average((features - means) ** 2, axis=0, weights=weight))
    scales = np.where(stddevs > 0, stddevs, 1.0)
    design_matrix = np.column_stack([(features - means) / scales, np.ones(len(pdf))])

    counts = {
        "machine": pdf["machine"].iloc[0],
        "row_count": weight.sum(),
        "positive_count": weight @ target,
    }
    state = counts | {"means": means, "scales": scales} | _INITIAL_STATE
    for _ in range(max_iter):
        margin = design_matrix @ state["trial"]
        softplus = np.logaddexp(0, margin)
        prob = np.exp(margin - softplus)
        gradient = design_matrix.T @ (weight * (prob - target))
        hessian = (design_matrix.T * (weight * prob * (1 - prob))) @ design_matrix
        state = _newton_step(
            state, weight @ (softplus - target * margin), gradient, hessian, c
        )
        if state["done"]:
            break
    return pd.DataFrame([state])


def _solve_distributed(weighted_rows: DataFrame, c: float, max_iter: int) -> DataFrame:
    salt = F.xxhash64(*FEATURES)
    design_exprs = [*_z_scores(), F.lit(1.0)]
    z = [F.col(f"z{index}") for index in range(_NUM_PARAMS)]
    margin, weight = F.col("margin"), F.col("weight")
    prob = probability(margin)
    agg_exprs = [
        F.sum(weight * log_loss(margin)).alias("trial_loss"),
        F.array(*(F.sum(F.col("residual") * term) for term in z)).alias("gradient"),
        F.array(
            *(
                F.sum(F.col("curvature") * z[row] * z[column])
                for row, column in _HESSIAN_INDEX_PAIRS
            )
        ).alias("hessian"),
    ]

    states = _compute_scaling_stats(weighted_rows).withColumns(
        {name: F.lit(value) for name, value in _INITIAL_STATE.items()}
    )
    for _ in range(max_iter):
        state_lookup = LookupTable.build(
            states, MACHINE_KEYS, unfinished=F.expr("count_if(NOT done)")
        )
        if not state_lookup.measures["unfinished"]:
            return state_lookup.table
        trial_stats = (
            state_lookup.where("NOT done")
            .attach(weighted_rows, "means", "scales", "trial", spread=salt)
            .withColumns({f"z{index}": term for index, term in enumerate(design_exprs)})
            .withColumn(
                "margin",
                sum(F.get("trial", index) * term for index, term in enumerate(z)),
            )
            .withColumns(
                {
                    "residual": weight * (prob - F.col("target")),
                    "curvature": weight * prob * (1 - prob),
                }
            )
            .groupBy("machine")
            .agg(*agg_exprs)
        )
        states = state_lookup.table.join(trial_stats, "machine", "left").mapInPandas(
            partial(_newton_step_batches, c=c), _SOLVER_STATE_SCHEMA
        )
    return states


def _compute_scaling_stats(weighted_rows: DataFrame) -> DataFrame:
    """Compute each machine's class counts, ``means`` and ``scales`` in two passes over the weighted rows."""
    means = weighted_rows.groupBy("machine").agg(
        F.array(*map(tally_mean, FEATURES)).alias("means")
    )
    stddevs = (
        F.sqrt(tally_variance(name, F.get("means", index)))
        for index, name in enumerate(FEATURES)
    )
    scales = F.array(*(F.when(stddev > 0, stddev).otherwise(1.0) for stddev in stddevs))
    rows_with_means = LookupTable.build(means, MACHINE_KEYS).attach(
        weighted_rows, "means", spread=F.xxhash64(*FEATURES)
    )
    return rows_with_means.groupBy("machine", "means").agg(
        *class_counts(), scales.alias("scales")
    )


def _newton_step_batches(
    batches: Iterator[pd.DataFrame], c: float
) -> Iterator[pd.DataFrame]:
    upper_indices = tuple(zip(*_HESSIAN_INDEX_PAIRS))
    for batch in batches:
        states = []
        for state in batch.to_dict("records"):
            loss, gradient, upper_triangle = (
                state.pop(name) for name in ("trial_loss", "gradient", "hessian")
            )
            if not state["done"]:
                hessian = np.zeros((_NUM_PARAMS, _NUM_PARAMS))
                hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
                state = _newton_step(state, loss, gradient, hessian, c)
            states.append(state)
        yield pd.DataFrame(states)
