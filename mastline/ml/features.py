"""Training data preparation and feature scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint
from mastline.functions.columns import alias_columns
from mastline.sources.schema import FIELDS

FEATURES = ("height", "load_value", "speed", "on_duty")
FEATURE_HEADERS = [FIELDS[name] for name in FEATURES]


def fill_missing_features(samples: DataFrame) -> DataFrame:
    """Fill missing feature values with 0."""
    return samples.fillna(0.0, list(FEATURES))


def select_training_rows(samples: DataFrame, source_col: str = "machine") -> DataFrame:
    """Select the source column, ``seq``, the four features and a binary ``target`` from the labelled samples."""
    labelled = fill_missing_features(samples.where("carrying IS NOT NULL"))
    return labelled.selectExpr(source_col, "seq", *FEATURES, "int(carrying) AS target")


def to_weighted_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate training rows, recording each row's count as its ``weight``, and checkpoint the result.

    Sensor readings have low cardinality, so each solver iteration scans far fewer rows than there are
    samples. A weighted fit on the result has the same optimum as a fit on the original rows.
    """
    return checkpoint(
        rows.groupBy(*keys, *FEATURES, "target").agg(F.count("*").alias("weight"))
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions for ``row_count`` and ``positive_count`` over weighted rows."""
    return [
        F.expr("zeroifnull(sum(weight)) AS row_count"),
        F.expr("zeroifnull(sum(weight * target)) AS positive_count"),
    ]


def tally_mean(feature: str) -> Column:
    """Return an aggregate expression for a feature's weighted mean, which is exact if the feature is constant."""
    mean = F.sum(F.col(feature) * F.col("weight")) / F.sum("weight")
    return F.when(F.min(feature) == F.max(feature), F.min(feature)).otherwise(mean)


def tally_variance(feature: str, mean: Column | float) -> Column:
    """Return an aggregate expression for a feature's weighted population variance, given its mean."""
    return F.sum((F.col(feature) - mean) ** 2 * F.col("weight")) / F.sum("weight")


@dataclass(frozen=True)
class Scaling:
    """Standardizes features by their mean and population standard deviation. Constant features use a scale of 1."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_variances(
        cls, means: Sequence[float], variances: Sequence[float]
    ) -> Scaling:
        return cls(
            tuple(means), tuple(math.sqrt(variance) or 1.0 for variance in variances)
        )

    def z_scores(self) -> dict[str, Column]:
        """Return a z-score expression for each feature, keyed by ``z_<feature>``."""
        feature_stats = zip(FEATURES, self.means, self.scales)
        return {
            f"z_{name}": (F.col(name) - mean) / scale
            for name, mean, scale in feature_stats
        }


def standardize_features(samples: DataFrame) -> DataFrame:
    """Compute z-scores for all samples using the labelled samples' statistics. The result is empty without labels."""
    rows = fill_missing_features(samples).withColumn(
        "is_training", F.isnotnull("carrying")
    )
    stat_exprs = (
        F.array(F.min(name), F.max(name), F.avg(name), F.var_pop(name))
        for name in FEATURES
    )
    train_count, *feature_stats = (
        rows.where("is_training").agg(F.count("*"), *stat_exprs).first()
    )
    means, variances = zip(
        *(
            (low or 0.0, 0.0) if low == high else moments
            for low, high, *moments in feature_stats
        )
    )
    scaled = rows.select(
        "machine",
        "seq",
        "is_training",
        *alias_columns(Scaling.from_variances(means, variances).z_scores()),
    )
    return scaled if train_count else scaled.limit(0)
