"""Ingestion audit metrics for each data commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastline.functions.clock import micros_between
from mastline.functions.numbers import micros_to_seconds
from mastline.operators.lookup import LookupTable
from mastline.operators.ranking import with_running_totals
from mastline.operators.timeline import HAS_TIMESTAMP


def delivery_audit(samples: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the total, late-arriving and resent samples for each commit found in either input.

    A sample is late if an earlier commit contains a later timestamp for its machine, and resent if
    it duplicates the machine and timestamp of an earlier sample.
    """
    keys = ["machine", "commit_no"]
    commit_stats = samples.groupBy(*keys).agg(
        F.count("*").alias("samples"),
        F.count("ts").alias("timed"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
    )
    # Each window partition has only one row per commit, so high-volume machines do not cause skew.
    prior_commits = (
        Window.partitionBy("machine")
        .orderBy("commit_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    commit_lookup = LookupTable.build(
        commit_stats.withColumn("known_until", F.max("latest").over(prior_commits)),
        keys,
    )

    timestamped = samples.where(HAS_TIMESTAMP)
    late_samples = (
        commit_lookup.where("earliest < known_until")
        .attach(timestamped, "known_until")
        .where("ts < known_until")
    )
    # Deduplicate on machine and timestamp, attributing the original to the first commit that contains it.
    first_occurrences = timestamped.groupBy("machine", "ts").agg(
        F.min("commit_no").alias("commit_no")
    )
    combined = (
        commit_lookup.table.unionByName(
            late_samples.selectExpr("commit_no", "true AS late"),
            allowMissingColumns=True,
        )
        .unionByName(
            first_occurrences.selectExpr("commit_no", "true AS original"),
            allowMissingColumns=True,
        )
        .unionByName(
            commits.select("commit_no", "created_at"), allowMissingColumns=True
        )
    )
    sample_count = F.zeroifnull(F.sum("samples"))
    timestamped_count = F.zeroifnull(F.sum("timed"))
    totals = combined.groupBy("commit_no").agg(
        sample_count.alias("sample_count"),
        F.count("samples").alias("machine_count"),
        (sample_count - timestamped_count).alias("untimed_samples"),
        F.count("late").alias("late_samples"),
        (timestamped_count - F.count("original")).alias("resent_samples"),
        micros_to_seconds(micros_between(F.min("earliest"), F.min("created_at"))).alias(
            "max_delay_s"
        ),
    )
    commit_ids = commits.select("commit_no", "commit_id").distinct()
    return totals.join(commit_ids, "commit_no", "left").select(
        "commit_no", "commit_id", *totals.columns[1:]
    )


def commit_coverage(commits: DataFrame, lines: DataFrame) -> DataFrame:
    """Return incremental and cumulative counts of input lines and files for each distinct commit."""
    is_first_commit = F.col("commit_no") == F.min("commit_no").over(
        Window.partitionBy("machine")
    )
    per_commit = (
        lines.groupBy("machine", "commit_no")
        .agg(F.count("*").alias("lines"))
        .withColumn("new_file", is_first_commit)
        .unionByName(commits.select("commit_no"), allowMissingColumns=True)
        .groupBy("commit_no")
        .agg(
            F.zeroifnull(F.sum("lines")).alias("new_lines"),
            F.count("lines").alias("touched_files"),
            F.count_if("new_file").alias("new_files"),
        )
    )
    totals = with_running_totals(
        per_commit, "commit_no", total_lines="new_lines", total_files="new_files"
    )
    runs = commits.selectExpr(
        "commit_no",
        "commit_id AS run_key",
        "coalesce(commit_message, '') AS run_message",
    )
    return runs.distinct().join(totals.drop("new_files"), "commit_no")
