"""Feature drift between incoming batches of samples and the classifier's training data.

The Kolmogorov-Smirnov distance is the maximum difference between two empirical CDFs. Between consecutive
values of a batch, the batch CDF is constant and the training CDF is non-decreasing, so the maximum occurs
at one of those values or just before it. Each batch therefore looks up only its own distinct values in the
training CDF, which avoids a cross join of batches and training values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint_to_parquet
from mastline.functions.numbers import sum_where
from mastline.ml.features import FEATURES, fill_missing_features
from mastline.operators.parts import PART, with_skew_partitions
from mastline.operators.sequences import RunningSum, apply_sequence_functions


def feature_drift(
    training_rows: DataFrame, samples: DataFrame, batch_col: str = "commit_no"
) -> DataFrame:
    """Compare each batch of samples with the training data, feature by feature.

    Reports both means, the number of samples outside the training range, and the exact ``ks_distance``.
    Missing readings are filled with 0, as in the classifier. The result is empty if there are no training rows.
    """
    train_counts = _value_counts(training_rows)
    batch_counts = _value_counts(samples, batch_col)
    lookup_values = batch_counts.select("feature", "value", F.lit(0))
    padded_counts = (
        train_counts.union(lookup_values)
        .groupBy("feature", "value")
        .agg(F.sum("rows").alias("trained"))
    )
    train_cumulative = _cumulative_counts(padded_counts, "trained", "feature").where(
        "total_trained > 0"
    )
    # Join key skew is bounded: each value has one row per batch, regardless of its sample count.
    joined = _cumulative_counts(batch_counts, "rows", "feature", batch_col).join(
        train_cumulative, ["feature", "value"]
    )

    batch_n, batch_cum, train_n, train_cum = (
        F.col(name) for name in ("rows", "running_rows", "trained", "running_trained")
    )
    d_plus = batch_cum / F.col("total_rows") - train_cum / F.col("total_trained")
    d_minus = (train_cum - train_n) / F.col("total_trained") - (
        batch_cum - batch_n
    ) / F.col("total_rows")
    mean = F.sum(F.col("value") * batch_n) / F.sum(batch_n)
    drift = joined.groupBy(batch_col, "feature").agg(
        F.sum(batch_n).alias("sample_count"),
        mean.alias("commit_mean"),
        sum_where(
            (train_cum == 0) | (train_cum - train_n == F.col("total_trained")), batch_n
        ).alias("outside_samples"),
        F.max(F.greatest(d_plus, d_minus)).alias("ks_distance"),
    )
    train_means = F.broadcast(
        train_counts.groupBy("feature").agg(mean.alias("training_mean"))
    )
    return drift.join(train_means, "feature").select(
        *drift.columns[:3], "training_mean", *drift.columns[3:]
    )


def _value_counts(samples: DataFrame, *keys: str) -> DataFrame:
    values = fill_missing_features(samples).unpivot(
        list(keys), list(FEATURES), "feature", "value"
    )
    return checkpoint_to_parquet(
        values.groupBy("feature", "value", *keys).agg(F.count("*").alias("rows"))
    )


def _cumulative_counts(counts: DataFrame, count_col: str, *keys: str) -> DataFrame:
    """Add running and total counts per group, ordered by value.

    The group keys are encoded as a synthetic ``machine`` column to reuse skew partitioning for large groups.
    """
    partitioned = with_skew_partitions(
        counts.withColumn("machine", F.to_json(F.struct(*keys))), ["value"]
    )
    return apply_sequence_functions(partitioned, RunningSum(count_col)).drop(
        "machine", PART
    )
