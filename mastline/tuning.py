"""Size thresholds that select between equivalent execution strategies.

Each can be overridden in the Spark session config. They affect performance only, never results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SizeLimit:
    """A Spark session config key and its default value."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the DataFrame's session."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


def task_count(df: DataFrame) -> int:
    """Return the number of tasks to use after a shuffle."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


# Approximate sample count above which a machine is skewed and sorted by several tasks. 0 means the average rows per task.
BUSY_ROWS = SizeLimit("spark.mastline.busyRows", 0)

# Maximum average rows per task when sorting for files and buckets. Larger inputs use more tasks.
SORT_ROWS = SizeLimit("spark.mastline.sortRows", 1_000_000)

# Inputs up to this size skip skew detection, since a single task could sort all of the data.
SMALL_INPUT_BYTES = SizeLimit("spark.mastline.smallInputBytes", 16 << 20)

# Maximum size of a lookup table to broadcast. Larger tables use a salted join.
BROADCAST_BYTES = SizeLimit("spark.mastline.broadcastBytes", 64 << 20)

# Maximum rows passed to a Python task as one group.
TASK_ROWS = SizeLimit("spark.mastline.taskRows", 200_000)

# Bytes of a text file that a task holds in memory at a time.
BLOCK_BYTES = SizeLimit("spark.mastline.blockBytes", 8 << 20)

# Number of samples in a spatiotemporal grid cell that one task compares pairwise.
CELL_ROWS = SizeLimit("spark.mastline.cellRows", 2000)

# Stream history directories larger than this are never rewritten by compaction.
HISTORY_BYTES = SizeLimit("spark.mastline.historyBytes", 32 << 20)
