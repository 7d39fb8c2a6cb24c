"""Logistic regression for the carrying flag, trained with MLlib and scored as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.errors import MissingClassError
from mastline.ml.features import (
    FEATURES,
    Scaling,
    class_counts,
    tally_mean,
    tally_variance,
    fill_missing_features,
)
from mastline.settings import Training
from mastline.sources.outputs import validate_name
from mastline.sources.tables import from_records

TERMS_SCHEMA = "term string, feature_mean double, feature_scale double, weight double"

_SOLVER_TOLERANCE = 1e-9
_CONCURRENT_FITS = 5


def log_loss(margin: Column) -> Column:
    """Return the per-row log-loss (natural log) against ``target``, in a stable form that needs no clipping."""
    return (
        F.greatest(margin, F.lit(0.0))
        - F.col("target") * margin
        + F.log1p(F.exp(-F.abs(margin)))
    )


def probability(margin: Column) -> Column:
    """Convert log-odds to the probability of carrying."""
    return 1 / (1 + F.exp(-margin))


def with_prediction(samples: DataFrame, margin: Column) -> DataFrame:
    """Fill missing features with 0, then add ``probability`` and ``prediction`` from the log-odds ``margin``."""
    scored = fill_missing_features(samples).withColumn(
        "probability", probability(margin)
    )
    return scored.withColumn("prediction", F.expr("int(probability > 0.5)"))


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression model: a feature scaler and the coefficients for the scaled features."""

    scaling: Scaling
    weights: tuple[float, ...]
    intercept: float

    def margin(self) -> Column:
        """Return the log-odds of carrying as a column expression."""
        return sum(
            (
                z * weight
                for z, weight in zip(self.scaling.z_scores().values(), self.weights)
            ),
            self.intercept,
        )

    def score(self, samples: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to a batch or streaming DataFrame."""
        return with_prediction(samples, self.margin())

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its mean, scale and weight, plus one row for the intercept."""
        rows = [
            {
                "term": name,
                "feature_mean": mean,
                "feature_scale": scale,
                "weight": weight,
            }
            for name, mean, scale, weight in zip(
                FEATURES, self.scaling.means, self.scaling.scales, self.weights
            )
        ]
        return from_records(
            spark,
            [*rows, {"term": "intercept", "weight": self.intercept}],
            TERMS_SCHEMA,
        )


def fit(weighted_rows: DataFrame, config: Training = Training()) -> Classifier:
    """Fit an L2-regularized logistic regression on weighted training rows.

    The objective is ``c`` times the total log-loss plus half the sum of the squared coefficients.
    """
    row_count, positive_count, *means = weighted_rows.agg(
        *class_counts(), *map(tally_mean, FEATURES)
    ).first()
    if not 0 < positive_count < row_count:
        raise MissingClassError(
            f"training needs both classes, but {positive_count} of {row_count} rows are carrying"
        )
    scaler = Scaling.from_variances(
        means, weighted_rows.agg(*map(tally_variance, FEATURES, means)).first()
    )

    # MLlib averages the loss over the rows, so regParam must be divided by the row count.
    estimator = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=1 / (config.c * row_count),
        standardization=False,
        maxIter=config.max_iter,
        tol=_SOLVER_TOLERANCE,
    )
    model = estimator.fit(
        weighted_rows.withColumn(
            "features", array_to_vector(F.array(*scaler.z_scores().values()))
        )
    )
    return Classifier(
        scaler, tuple(model.coefficients.toArray().tolist()), model.intercept
    )


def fit_concurrently(
    spark: SparkSession, fit_args: Sequence[tuple[DataFrame, Training]]
) -> list[Classifier | None]:
    """Fit several models in a thread pool, returning None for any whose training data is missing a class."""

    @inheritable_thread_target(spark)
    def try_fit(args: tuple[DataFrame, Training]) -> Classifier | None:
        try:
            return fit(*args)
        except MissingClassError:
            return None

    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        return list(pool.map(try_fit, fit_args))


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned storage for classifiers, with one folder per version. A version is never overwritten."""

    spark: SparkSession
    folder: str

    def folder_of(self, version: str) -> str:
        return f"{self.folder}/{validate_name(version)}"

    def path(self, version: str) -> str:
        return f"{self.folder_of(version)}/model.json"

    def has(self, version: str) -> bool:
        return files.exists(self.spark, self.path(version))

    def save(self, model: Classifier, version: str) -> str:
        """Write the scaler and the coefficients to a single JSON file and return its path."""
        record = {
            "features": FEATURES,
            "means": model.scaling.means,
            "scales": model.scaling.scales,
            "weights": model.weights,
            "intercept": model.intercept,
        }
        files.write_json(self.spark, self.path(version), record)
        return self.path(version)

    def load(self, version: str) -> Classifier:
        record = files.read_json(self.spark, self.path(version))
        if record is None:
            raise FileNotFoundError(self.path(version))
        if tuple(record["features"]) != FEATURES:
            raise ValueError(
                f"model {version} was trained on other features: {record['features']}"
            )
        scaler = Scaling(tuple(record["means"]), tuple(record["scales"]))
        return Classifier(scaler, tuple(record["weights"]), record["intercept"])
