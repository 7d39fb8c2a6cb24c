"""Live views of the fleet: hourly counts, each machine's status, and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint
from mastline.functions.clock import HOUR_US, floor_timestamp
from mastline.functions.columns import alias_columns
from mastline.functions.numbers import clamp
from mastline.ml.classifier import ModelRegistry
from mastline.operators.carrying import CarryingLabeller
from mastline.operators.height import observed_range
from mastline.operators.safety import HAS_SAFETY_READINGS, safety_conditions
from mastline.operators.sequences import MACHINE_KEYS
from mastline.settings import CarryingRule, HeightCleaning, Polling, SafetyPolicy
from mastline.streaming.runner import (
    StreamSource,
    append_to_table,
    for_each_batch,
    read_sample_stream,
)
from mastline.streaming.store import KeyedTable, filter_by_keys

_HOURLY_SCHEMA = (
    "machine string, hour_start timestamp, sample_count bigint, raised_samples bigint, overspeed_samples bigint, "
    "tall_moving_samples bigint, max_speed double"
)
_STATUS_SCHEMA = (
    "machine string, sample_count bigint, last_ts timestamp, last_height double, last_load_value double, "
    "last_on_duty double, last_speed double, min_height double, max_height double, height_trusted boolean"
)


def count_hourly_safety(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    policy: SafetyPolicy = SafetyPolicy(),
    polling: Polling = Polling(),
) -> DataFrame:
    """Count unsafe samples per forklift and UTC hour.

    Late data can update any past hour, so a streaming aggregation would need unbounded state.
    Instead, each batch's counts are added to the stored counts and upserted.
    """
    keys = ("machine", "hour_start")
    table = KeyedTable(spark, f"{store}/hourly_safety", _HOURLY_SCHEMA, keys)
    count_aggs = {"sample_count": F.count("*")}
    count_aggs |= {
        f"{name}_samples": F.count_if(condition)
        for name, condition in safety_conditions(policy).items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        by_hour = batch_df.groupBy(
            "machine", floor_timestamp("ts", HOUR_US).alias("hour_start")
        )
        hourly_df = by_hour.agg(
            *alias_columns(count_aggs), F.max("speed").alias("max_speed")
        )
        if batch_id:
            hourly_df = checkpoint(hourly_df)
            existing_df = filter_by_keys(
                table.read(), hourly_df.select(*keys), F.col("hour_start")
            )
            sum_aggs = (F.sum(name).alias(name) for name in count_aggs)
            hourly_df = (
                hourly_df.unionByName(existing_df)
                .groupBy(*keys)
                .agg(*sum_aggs, F.max("max_speed").alias("max_speed"))
            )
        table.replace(batch_id, hourly_df)

    for_each_batch(
        read_sample_stream(spark, source, polling, "height", "speed").where(
            HAS_SAFETY_READINGS
        ),
        process_batch,
        store,
        polling,
    )
    return table.read()


def track_machine_status(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    rule: CarryingRule = CarryingRule(),
    polling: Polling = Polling(),
) -> DataFrame:
    """Maintain each forklift's latest reading, height range and height-sensor trust flag.

    This is a streaming aggregation with one small state row per machine. The latest reading is
    chosen by event time, so a late sample never overwrites a newer reading.
    """
    table = KeyedTable(spark, f"{store}/machine_status", _STATUS_SCHEMA, MACHINE_KEYS)
    labeller = CarryingLabeller(rule)
    reading_cols = ("height", "load_value", "on_duty", "speed")
    latest_reading = F.max(
        F.when(F.isnotnull("ts"), F.struct("ts", "seq", *reading_cols))
    )
    status_df = (
        read_sample_stream(spark, source, polling)
        .groupBy("machine")
        .agg(
            F.count("*").alias("sample_count"),
            latest_reading.alias("latest"),
            *alias_columns(observed_range() | labeller.trust_counts()),
        )
        .withColumns(
            {f"last_{name}": F.col(f"latest.{name}") for name in ("ts", *reading_cols)}
        )
        .withColumn("height_trusted", labeller.is_trusted())
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The state store only advances when the batch is consumed, so evaluate it even if it is already stored.
            updates_df.write.format("noop").mode("overwrite").save()
        table.replace(batch_id, updates_df)

    for_each_batch(status_df, process_batch, store, polling, mode="update")
    return table.read()


def score_arrivals(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    models: str,
    version: str,
    min_height: float = HeightCleaning.min_height,
    max_height: float = HeightCleaning.max_height,
    polling: Polling = Polling(),
) -> DataFrame:
    """Score each incoming sample with a saved carrying classifier and append the predictions to a table.

    Heights are clipped to the given bounds, since clipping is the only stateless cleaning step.
    """
    model = ModelRegistry(spark, models).load(version)
    clipped_df = read_sample_stream(spark, source, polling).withColumn(
        "height", clamp("height", min_height, max_height)
    )
    predictions = model.score(clipped_df).select(
        "machine", "seq", "ts", "probability", "prediction"
    )
    return append_to_table(predictions, store, "predictions", polling)
