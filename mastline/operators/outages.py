"""Detection of sensor and logger outages, which the other reports fill in implicitly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.functions.numbers import micros_to_seconds
from mastline.operators.sequences import RowNumber, RunNumber
from mastline.operators.timeline import HAS_TIMESTAMP, with_durations
from mastline.operators.work_periods import is_on_duty

CHANNELS = ("height", "load_value", "on_duty", "speed")


def sensor_outages(samples: DataFrame, max_gap_intervals: float = 10) -> DataFrame:
    """Return each run of null readings per channel, marked ``ongoing`` if it includes the machine's last sample.

    An on-duty sample lasting more than ``max_gap_intervals`` median sampling intervals is a ``logger`` outage.
    """
    null_flags = {f"no_{channel}": F.isnull(channel) for channel in CHANNELS}
    durations_df = with_durations(
        samples.where(HAS_TIMESTAMP).withColumns(null_flags),
        RowNumber("sample_no"),
        *map(RunNumber, null_flags),
    )
    is_logger_outage = is_on_duty() & (
        F.col("duration_us") > max_gap_intervals * F.col("step_us")
    )
    outage_ids = {
        channel: F.when(F.isnull(channel), F.col(f"no_{channel}_run"))
        for channel in CHANNELS
    }
    outage_ids["logger"] = F.when(is_logger_outage, F.col("sample_no"))
    return (
        durations_df.withColumns(outage_ids)
        .where(F.isnotnull(F.coalesce(*outage_ids)))
        .unpivot(
            ["machine", "seq", "ts", "next_ts", "sample_no", "duration_us"],
            list(outage_ids),
            "channel",
            "outage",
        )
        .where("outage IS NOT NULL")
        .groupBy("machine", "channel", "outage")
        .agg(
            F.min_by("seq", "sample_no").alias("start_seq"),
            F.min("ts").alias("start_ts"),
            F.count("*").alias("sample_count"),
            micros_to_seconds(F.sum("duration_us")).alias("duration_s"),
            F.max(F.isnull("next_ts")).alias("ongoing"),
        )
        .drop("outage")
    )
