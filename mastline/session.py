"""SparkSession factory with default configuration for mastline jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs rerun the same plans in every micro-batch, and they overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, partition discovery launches one listing task per machine folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(
    app_name: str = "mastline", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Query results do not depend on this configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
