"""Incrementally maintained tables that always match the batch result over all data received so far.

A late sample can split a run or shift a median, which changes rows written much earlier. Each micro-batch
reruns the batch operator on the :mod:`tails <mastline.streaming.tails>` of the affected machines and
replaces their rows from that point on. A machine is fully recomputed only when all of its rows change:
when its vehicle type, its height range or the trust status of its height sensor changes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint
from mastline.functions.clock import DAY_US, SECOND_US, epoch_day_to_date, floor_div
from mastline.functions.columns import alias_columns
from mastline.functions.numbers import (
    null_as_false,
    micros_to_hours,
    rate_per_hour,
    safe_divide,
)
from mastline.operators.carrying import CarryingLabeller
from mastline.operators.height import (
    IS_CLEANABLE,
    cleaned_height,
    extend_observed_range,
)
from mastline.operators.load_health import is_loaded, load_metrics, with_anomaly_flags
from mastline.operators.lookup import LookupTable
from mastline.operators.safety import (
    EPISODE_KINDS,
    HAS_SAFETY_READINGS,
    safety_conditions,
    safety_episodes,
)
from mastline.operators.sequences import MACHINE_KEYS
from mastline.operators.standardize import (
    vehicle_type_label,
    drop_redundant,
    flag_redundant_samples,
)
from mastline.operators.timeline import HAS_TIMESTAMP
from mastline.operators.utilisation import by_day, loaded_shares, time_in_state
from mastline.settings import (
    CarryingRule,
    HeightCleaning,
    LoadLimits,
    Polling,
    SafetyPolicy,
)
from mastline.sources.raw import (
    RAW_PREFIX,
    filter_input_lines,
    filter_lines_by_prefix,
    parse_lines,
)
from mastline.sources.schema import READING_COLUMNS
from mastline.streaming.runner import StreamSource, read_stream, read_sample_stream
from mastline.streaming.store import EVER, NEVER, KeyedTable, filter_by_keys
from mastline.streaming.tails import (
    POSITION_COLUMN,
    STEP_COLUMN,
    StoredBatch,
    LookbackSpec,
    Tail,
    for_each_tail,
    landmark_before,
)

_STANDARDIZED_SCHEMA = (
    "machine string, seq bigint, vehicle_type string, fffid string, height double, load_value double, "
    "on_duty double, ts timestamp, latitude double, longitude double, speed double, _place bigint"
)
# Fields of a sample with a null timestamp. seq comes first, so these structs sort in file order.
_UNTIMED_FIELDS = {
    "seq": "bigint",
    "fffid": "string",
    **dict.fromkeys(READING_COLUMNS, "double"),
}
_UNTIMED_STRUCT = f"struct<{', '.join(map(' '.join, _UNTIMED_FIELDS.items()))}>"
_LABELLED_SCHEMA = (
    "machine string, seq bigint, ts timestamp, height double, carrying boolean"
)
_ANOMALIES_SCHEMA = (
    "machine string, total_hours double, short_load_ratio double, toggles_per_hour double, "
    "fast_flips_per_hour double, anomaly_reasons array<string>, is_anomaly boolean"
)
_UTILISATION_SCHEMA = "machine string, sample_day date, loaded_s double, total_s double, utilisation double"
_EPISODES_SCHEMA = (
    "machine string, episode_kind string, episode_no bigint, start_ts timestamp, end_ts timestamp, "
    "duration_s double, max_height double, max_speed double"
)


def refresh_standardized(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    prefix: str = RAW_PREFIX,
    polling: Polling = Polling(),
) -> DataFrame:
    """Incrementally update the standardized samples, partitioned by vehicle type.

    If a vehicle's type changes, all of its rows move to the new partition.

    Untimed samples (null timestamp) sort last, in file order. Only the first depends on a timed sample, and
    new ones depend only on the last, so those two are stored with the totals and the rest are not reread.
    An untimed sample that arrives out of file order triggers a full recompute of its machine.
    """
    totals_schema = {
        "lift_samples": "bigint",
        "first_untimed": _UNTIMED_STRUCT,
        "last_untimed": _UNTIMED_STRUCT,
    }
    lookback = LookbackSpec(totals_schema, stepping=None, untimed=True)
    table = KeyedTable(
        spark,
        f"{store}/standardized",
        _STANDARDIZED_SCHEMA,
        MACHINE_KEYS,
        ("vehicle_type",),
        along="_place",
    )
    is_incremental = F.col("start") > EVER
    has_mast = null_as_false(F.col("lift_samples") > 0)

    def load_tail(
        batch: StoredBatch, machines: DataFrame, needs_recompute: Column
    ) -> Tail:
        # Without a landmark, the tail starts before every timestamp but after the untimed samples.
        start = F.when(
            ~needs_recompute, F.coalesce(landmark_before("first_new"), F.lit(EVER + 1))
        )
        untimed_bounds = F.when(
            is_incremental, F.array_compact(F.array("first_untimed", "last_untimed"))
        )
        return batch.tail(machines.withColumn("start", start), untimed_bounds)

    def get_changed_samples(samples: DataFrame) -> DataFrame:
        """Return non-redundant samples that are new or may have changed. The rest are context for the redundancy check."""
        follows_timed = F.expr("ts IS NULL AND seq = first_now.seq AND on_duty = 0")
        position = F.when(follows_timed, NEVER - 1).otherwise(F.col(POSITION_COLUMN))
        deduplicated = drop_redundant(flag_redundant_samples(samples)).withColumn(
            "_place", position
        )
        return deduplicated.where(
            ~is_incremental | F.col("is_new") | (F.col("_place") > F.col("start"))
        )

    def count_lift_samples(samples: DataFrame) -> DataFrame:
        return (
            get_changed_samples(samples)
            .groupBy("machine")
            .agg(F.count_if(F.col("height") != 0).alias("lift_samples"))
        )

    def process_batch(batch: StoredBatch) -> tuple[Tail, DataFrame]:
        machines = _with_untimed_bounds(batch.machines(), batch.new)
        tail = load_tail(batch, machines, F.col("out_of_order"))
        untimed_bounds = F.col("first_now").alias("first_untimed"), F.col(
            "last_now"
        ).alias("last_untimed")
        previous = tail.machines.select(
            "machine",
            *untimed_bounds,
            has_mast.alias("had_mast"),
            is_incremental.alias("resumed"),
        )
        current = previous.join(
            tail.updated(count_lift_samples), "machine", "left"
        ).withColumns(
            {
                "vehicle_type": vehicle_type_label(has_mast),
                "moves": F.col("resumed") & (has_mast != F.col("had_mast")),
            }
        )
        vehicle_types = LookupTable.build(
            current, MACHINE_KEYS, moving=F.count_if("moves")
        )
        if vehicle_types.measures["moving"]:
            flagged_machines = machines.join(
                vehicle_types.table.select("machine", "moves"), "machine"
            )
            tail = load_tail(
                batch, flagged_machines, F.col("out_of_order") | F.col("moves")
            )
        rows = vehicle_types.attach(get_changed_samples(tail.samples), "vehicle_type")
        table.replace(
            batch.batch_id,
            rows,
            tail.machines.withColumn(
                "since", F.col("start") + is_incremental.cast("int")
            ),
        )
        return tail, vehicle_types.table

    lines = filter_input_lines(
        filter_lines_by_prefix(read_stream(spark, source, "raw_lines", polling), prefix)
    )
    for_each_tail(parse_lines(lines), lookback, process_batch, store, polling)
    return table.read()


def refresh_carrying(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    cleaning: HeightCleaning = HeightCleaning(),
    rule: CarryingRule = CarryingRule(),
    polling: Polling = Polling(),
) -> DataFrame:
    """Incrementally update cleaned heights and carrying labels, revising older rows as needed."""
    table = KeyedTable(
        spark,
        f"{store}/carrying",
        _LABELLED_SCHEMA,
        MACHINE_KEYS,
        along="unix_micros(ts)",
    )
    samples = read_sample_stream(spark, source, polling, "height", "load_value").where(
        IS_CLEANABLE
    )
    if not cleaning.needs_own_range:
        samples = samples.where(cleaned_height(cleaning).isNotNull())
    labeller = CarryingLabeller(rule, step=STEP_COLUMN)
    height_columns = {"reading": F.col("height"), "height": cleaned_height(cleaning)}
    is_eligible = labeller.is_eligible(samples)
    trust_counts = labeller.trust_counts()
    totals_schema = {
        "min_height": "double",
        "max_height": "double",
        **dict.fromkeys(trust_counts, "bigint"),
    }

    def process_batch(batch: StoredBatch) -> tuple[Tail, DataFrame]:
        machine_stats = batch.machines(
            batch.new.withColumns(height_columns),
            lowest=F.min("reading"),
            highest=F.max("reading"),
            first_eligible=F.min(F.when(is_eligible, F.col(POSITION_COLUMN))),
            **{f"new_{name}": count for name, count in trust_counts.items()},
        )
        tail = batch.tail(_plan_relabelling(machine_stats, cleaning, labeller))
        cleaned = tail.samples.withColumns(height_columns)
        aggregates = {name: F.max(name) for name in totals_schema}
        aggregates |= {
            name: F.when(F.max("rescaled"), count).otherwise(aggregates[name])
            for name, count in trust_counts.items()
        }
        totals_lookup = LookupTable.build(
            cleaned.groupBy("machine").agg(*alias_columns(aggregates)), MACHINE_KEYS
        )
        labelled = labeller.label(totals_lookup.attach(cleaned, *trust_counts))
        revised = labelled.where(
            F.isnotnull("height")
            & (F.col("is_new") | (F.col(POSITION_COLUMN) >= F.col("since")))
        )
        table.replace(batch.batch_id, revised, tail.machines)
        return tail, totals_lookup.table

    stream = _select_readings(
        samples, "height", "load_value", "on_duty", "speed", "logs_duty"
    )
    for_each_tail(
        stream,
        LookbackSpec(
            totals_schema, is_eligible, is_eligible, settings=(cleaning, rule)
        ),
        process_batch,
        store,
        polling,
    )
    return table.read()


def refresh_load_anomalies(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    limits: LoadLimits = LoadLimits(),
    polling: Polling = Polling(),
) -> DataFrame:
    """Incrementally update the load-sensor anomaly table, removing reasons that no longer apply."""
    table = KeyedTable(
        spark, f"{store}/load_anomalies", _ANOMALIES_SCHEMA, MACHINE_KEYS
    )
    count_columns = "toggles", "load_segments", "short_load_segments", "fast_flip_count"
    lookback = LookbackSpec(
        {"observed_us": "double", **dict.fromkeys(count_columns, "bigint")},
        settings=[limits],
    )
    additive_columns = {
        "observed_us": F.col("duration_us"),
        "toggles": F.expr("bigint(state != previous_state)"),
    }
    derived_metrics = {
        "total_hours": micros_to_hours("observed_us"),
        "short_load_ratio": safe_divide("short_load_segments", "load_segments"),
        "toggles_per_hour": rate_per_hour("toggles", "observed_us"),
        "fast_flips_per_hour": rate_per_hour("fast_flip_count", "observed_us"),
    }

    def compute_totals(samples: DataFrame) -> DataFrame:
        return load_metrics(
            samples, limits, step=STEP_COLUMN, **additive_columns
        ).select("machine", *lookback.totals)

    def process_batch(batch: StoredBatch) -> tuple[Tail, DataFrame]:
        # Look back far enough that a run truncated by the tail and changed by the batch is not counted as short.
        start = landmark_before(
            landmark_before("first_new") - _lookback_micros(limits.short_threshold)
        )
        tail = batch.tail(batch.machines().withColumn("start", start))
        totals = checkpoint(tail.updated(compute_totals).fillna(0))
        table.replace(
            batch.batch_id,
            with_anomaly_flags(totals.withColumns(derived_metrics), limits),
        )
        return tail, totals

    stream = _select_readings(
        read_sample_stream(spark, source, polling, "load_value"), "load_value", "speed"
    )
    for_each_tail(stream, lookback, process_batch, store, polling)
    return table.read()


def refresh_daily_utilisation(
    spark: SparkSession, source: StreamSource, store: str, polling: Polling = Polling()
) -> DataFrame:
    """Incrementally update each forklift's daily share of time loaded, correcting past days."""
    table = KeyedTable(
        spark,
        f"{store}/daily_utilisation",
        _UTILISATION_SCHEMA,
        MACHINE_KEYS,
        along="unix_date(sample_day)",
    )
    # Durations are multiples of half a microsecond, so rounding recovers the exact sums.
    duration_columns = {"state_us": "loaded_s", "total_us": "total_s"}
    exact_micros = {
        name: F.rint(F.col(stored_name) * 2 * SECOND_US) / 2
        for name, stored_name in duration_columns.items()
    }

    def compute_daily_durations(samples: DataFrame) -> DataFrame:
        return by_day(time_in_state(samples, is_loaded(), ["1d"], STEP_COLUMN))

    def process_batch(batch: StoredBatch) -> tuple[Tail, DataFrame]:
        tail = batch.tail(
            batch.machines().withColumn("start", landmark_before("first_new"))
        )
        changed_keys = tail.machines.withColumn(
            "since", floor_div(F.col("start"), DAY_US)
        )
        partial_days = changed_keys.where(F.col("start") > EVER).select(
            "machine", epoch_day_to_date("since").alias("sample_day")
        )
        # Only a tail's first day has samples outside the tail. Later days are recomputed in full.
        first_days = LookupTable.build(partial_days, partial_days.columns)
        stored = filter_by_keys(table.read(), first_days.table, F.lit(0)).withColumns(
            exact_micros
        )
        merged = first_days.attach(
            tail.updated(compute_daily_durations, stored, first_days.keys),
            spread=F.lit(0),
        )
        later_days = compute_daily_durations(tail.samples).join(
            first_days.hinted("merge"), partial_days.columns, "left_anti"
        )
        table.replace(
            batch.batch_id,
            merged.union(later_days).withColumns(loaded_shares()),
            changed_keys,
        )
        return tail, changed_keys

    stream = _select_readings(
        read_sample_stream(spark, source, polling, "load_value").where(HAS_TIMESTAMP),
        "load_value",
    )
    for_each_tail(stream, LookbackSpec({}), process_batch, store, polling)
    return table.read()


def refresh_safety_episodes(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    policy: SafetyPolicy = SafetyPolicy(),
    polling: Polling = Polling(),
) -> DataFrame:
    """Incrementally update the unsafe-driving episodes, extending, splitting and renumbering them as needed."""
    table = KeyedTable(
        spark,
        f"{store}/safety_episodes",
        _EPISODES_SCHEMA,
        MACHINE_KEYS,
        along="unix_micros(start_ts)",
    )
    _, overspeed, tall_moving = safety_conditions(policy).values()
    totals_schema = {f"{kind}_count": "bigint" for kind in EPISODE_KINDS}
    # Start tails only at safe-driving samples so that no episode is truncated.
    lookback = LookbackSpec(
        totals_schema, landmarks=~(overspeed | tall_moving), settings=[policy]
    )

    def count_episodes(episodes: DataFrame, suffix: str) -> DataFrame:
        counts = (
            F.count_if(F.col("episode_kind") == kind).alias(f"{kind}_{suffix}")
            for kind in EPISODE_KINDS
        )
        return episodes.groupBy("machine").agg(*counts)

    def process_batch(batch: StoredBatch) -> tuple[Tail, DataFrame]:
        tail = batch.tail(
            batch.machines().withColumn("start", landmark_before("first_new"))
        )
        episodes = checkpoint(safety_episodes(tail.samples, policy, STEP_COLUMN))
        totals = tail.updated(
            lambda samples: count_episodes(
                safety_episodes(samples, policy, STEP_COLUMN), "count"
            )
        )
        counts_lookup = LookupTable.build(
            totals.join(count_episodes(episodes, "in_tail"), "machine", "left"),
            MACHINE_KEYS,
        )
        episode_offsets = (
            F.when(
                F.col("episode_kind") == kind, F.expr(f"{kind}_count - {kind}_in_tail")
            )
            for kind in EPISODE_KINDS
        )
        with_counts = counts_lookup.attach(
            episodes,
            *counts_lookup.table.columns[1:],
            spread=F.shiftright("episode_no", 16),
        )
        renumbered = with_counts.withColumn(
            "episode_no", F.col("episode_no") + F.coalesce(*episode_offsets)
        )
        table.replace(
            batch.batch_id,
            renumbered,
            tail.machines.withColumnRenamed("start", "since"),
        )
        return tail, counts_lookup.table

    stream = _select_readings(
        read_sample_stream(spark, source, polling, "height", "speed").where(
            HAS_SAFETY_READINGS
        ),
        "height",
        "speed",
    )
    for_each_tail(stream, lookback, process_batch, store, polling)
    return table.read()


def _with_untimed_bounds(machines: DataFrame, new_samples: DataFrame) -> DataFrame:
    """Add each machine's first and last untimed sample (``first_now``, ``last_now``) and an ``out_of_order`` flag."""
    sample = F.struct(*_UNTIMED_FIELDS)
    untimed = new_samples.where("ts IS NULL").groupBy("machine")
    bounds = untimed.agg(
        F.min(sample).alias("first_now"), F.max(sample).alias("last_now")
    )
    return machines.join(bounds, "machine", "left").withColumns(
        {
            "out_of_order": null_as_false(
                F.col("first_now.seq") <= F.col("last_untimed.seq")
            ),
            "first_now": F.least("first_untimed", "first_now"),
            "last_now": F.greatest("last_untimed", "last_now"),
        }
    )


def _plan_relabelling(
    machine_stats: DataFrame, cleaning: HeightCleaning, labeller: CarryingLabeller
) -> DataFrame:
    """Update each machine's height range and counts, and add ``since``, the position from which labels may change.

    A label depends only on samples within a margin of one dropout plus the minimum pulse duration on either
    side. Labels can therefore change within that margin of the last eligible sample before the new ones. To
    recompute them, the tail must ``start`` more than one additional margin earlier.
    """
    range_columns = extend_observed_range(cleaning, "lowest", "highest")
    counts = {
        name: F.col(name) + F.col(f"new_{name}") for name in labeller.trust_counts()
    }
    updated = machine_stats.withColumns(
        {"was_trusted": labeller.is_trusted(), **range_columns, **counts}
    )

    needs_recompute = F.col("rescaled") | (
        F.col("was_trusted") != labeller.is_trusted()
    )
    margin_us = _lookback_micros(labeller.rule.min_duration) + _lookback_micros(
        labeller.rule.fill_gap
    )
    since = F.coalesce(landmark_before("first_eligible") - margin_us, F.lit(EVER))
    sentinel = F.when(needs_recompute, EVER).when(F.isnull("first_eligible"), NEVER)
    return updated.withColumns(
        {
            "since": sentinel.otherwise(since),
            "start": sentinel.otherwise(landmark_before(since - margin_us)),
        }
    )


def _lookback_micros(seconds: float) -> Column:
    """Convert a threshold to a lookback in microseconds that fully covers it, clamping infinite values."""
    return F.lit(math.ceil(min(max(seconds, 0), 1e11) * SECOND_US) + 1).cast("bigint")


def _select_readings(samples: DataFrame, *readings: str) -> DataFrame:
    return samples.select(
        "machine", "seq", "ts", *(name for name in readings if name in samples.columns)
    )
