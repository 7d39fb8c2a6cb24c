"""Global ranks and running totals, computed without a single-partition sort.

The table is range-partitioned and then checkpointed to keep the partitions stable. Each partition is
offset by the total of the preceding partitions; only one row per partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint_and_aggregate
from mastline.functions.columns import ColumnOrName

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_global_rank(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add ``rank_no``, the 1-based row number under the given total order."""
    # A global sort samples its input first. Shuffling beforehand avoids running the last stage twice.
    sorted_df, offsets = _range_partition_with_offsets(
        df.hint("rebalance"), order, {"rank_no": F.lit(1)}
    )
    return sorted_df.select(
        *df.columns, (offsets["rank_no"] + F.col("_position") + 1).alias("rank_no")
    )


def with_running_totals(df: DataFrame, order: str, **totals: str) -> DataFrame:
    """Add cumulative sums ordered by a unique column. ``totals`` maps output names to non-null integer columns."""
    sorted_df, offsets = _range_partition_with_offsets(df, [order], totals)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = (
        (offsets[name] + F.sum(column).over(running_window)).alias(name)
        for name, column in totals.items()
    )
    return sorted_df.select(*df.columns, *running_sums)


def _range_partition_with_offsets(
    df: DataFrame, order: Sequence[ColumnOrName], totals: Mapping[str, ColumnOrName]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the sorted rows with ``_range`` and ``_position``, and each total's sum over preceding partitions."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed_df = df.orderBy(*order).withColumns(
        {"_range": F.spark_partition_id(), "_position": position}
    )
    sorted_df, stats = checkpoint_and_aggregate(
        indexed_df, last=F.zeroifnull(F.max("_range"))
    )
    partition_sums = {}
    if stats["last"] > 0:
        sums_df = sorted_df.groupBy("_range").agg(
            *(F.sum(column).alias(name) for name, column in totals.items())
        )
        partition_sums = {row["_range"]: row for row in sums_df.collect()}

    def build_offset(name: str) -> Column:
        prefix_sums = accumulate(
            (
                partition_sums[index][name] if index in partition_sums else 0
                for index in range(stats["last"])
            ),
            initial=0,
        )
        return F.expr(
            f"array({', '.join(f'{offset}L' for offset in prefix_sums)})[_range]"
        )

    return sorted_df, {name: build_offset(name) for name in totals}
