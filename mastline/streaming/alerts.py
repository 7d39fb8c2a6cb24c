"""Alert a supervisor when a forklift's running safety event rates exceed their limits.

Event counts are stored per machine, so each batch only needs to evaluate its :mod:`tail <mastline.streaming.tails>`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint
from mastline.functions.clock import HOUR_US, micros_between
from mastline.functions.columns import alias_columns, collect_matching_values
from mastline.functions.numbers import null_as_false, micros_to_hours, rate_per_hour
from mastline.operators.height import (
    IS_CLEANABLE,
    cleaned_height,
    extend_observed_range,
)
from mastline.operators.safety import (
    ALERT_RULES,
    EPISODE_KINDS,
    safety_conditions,
    flag_conditions,
)
from mastline.operators.sequences import (
    MinMax,
    NextValue,
    PreviousValue,
    RunningSum,
    apply_sequence_functions,
)
from mastline.settings import HeightCleaning, Polling, SafetyPolicy
from mastline.streaming.runner import StreamSource, read_sample_stream
from mastline.streaming.store import EVER, KeyedTable
from mastline.streaming.tails import (
    StoredBatch,
    LookbackSpec,
    Tail,
    for_each_tail,
    landmark_before,
)

log = logging.getLogger(__name__)

_ALERTS_SCHEMA = (
    "machine string, alert_kind string, batch_id bigint, seq bigint, ts timestamp, rate_per_hr double, "
    "limit_per_hr double, hours_observed double, alert_text string"
)
_HEIGHT_RANGE_FIELDS = {"min_height": "double", "max_height": "double"}
# Per-machine state: event counts since the first sample, the last evaluated sample, and which limits it exceeded.
_ALERT_STATE_FIELDS = {
    **{f"{rule.kind}_count": "bigint" for rule in ALERT_RULES},
    "first_ts": "timestamp",
    "judged_ts": "timestamp",
    "judged_seq": "bigint",
    "was_over": "array<boolean>",
}


def announce(alerts: DataFrame, lines: int = 100) -> None:
    """Log the forklift, time and rule of a batch's earliest ``lines`` alerts, followed by a count of the rest."""
    earliest_alerts = alerts.orderBy("ts", "machine", "seq", "alert_kind").take(
        lines + 1
    )
    for alert in earliest_alerts[:lines]:
        log.info(
            "%s at %s: %s", alert.machine, alert.ts.astimezone(UTC), alert.alert_text
        )
    if len(earliest_alerts) > lines:
        log.info("%d more in the alerts table", alerts.count() - lines)


def raise_safety_alerts(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    policy: SafetyPolicy = SafetyPolicy(),
    min_hours: float = 1.0,
    polling: Polling = Polling(),
    notify: Callable[[DataFrame], None] = announce,
    cleaning: HeightCleaning = HeightCleaning("clip"),
) -> DataFrame:
    """Raise an alert for each sample at which one of a forklift's running safety rates crosses its limit.

    A running rate is the cumulative event count divided by the hours since the machine's first sample. The
    denominator is at least ``min_hours``, so a single early event does not trigger an alert. A rule fires again
    only after its rate has dropped below the limit. Late samples count towards the rates, but history is not
    re-evaluated: if they push a machine over a limit, the alert is raised at or after its last evaluated sample.

    Heights are cleaned first. Use clipping for sensors that report metres and scaling for volts or counts.
    Without explicit bounds, each sensor's observed range is stored, and the machine's event counts are
    recomputed whenever it widens. Until a sensor has recorded a full lift, small lifts are treated as large ones.

    Alerts are written to the ``alerts`` table exactly once. ``notify`` is called with each batch's alerts before
    they are written (at-least-once delivery), so after a failure it may receive duplicates with the same
    ``machine``, ``alert_kind``, ``batch_id`` and ``seq``.
    """
    if not min_hours > 0:
        raise ValueError("min_hours must be positive")
    table = KeyedTable(spark, f"{store}/alerts", _ALERTS_SCHEMA, ("batch_id",))
    triggered_alerts = collect_matching_values(
        (F.get("crossed", index), rule.alert(policy))
        for index, rule in enumerate(ALERT_RULES)
    )

    def process_batch(batch: StoredBatch) -> tuple[Tail, DataFrame]:
        batch_ranges = batch.machines(lowest=F.min("height"), highest=F.max("height"))
        updated_ranges = batch_ranges.withColumns(
            extend_observed_range(cleaning, "lowest", "highest")
        )
        tail = batch.tail(
            updated_ranges.withColumn(
                "start", F.when(~F.col("rescaled"), landmark_before("first_new"))
            )
        )
        counts_df = _count_events(
            tail.samples.withColumn("height", cleaned_height(cleaning)), policy
        )
        alert_and_state_rows = checkpoint(
            _judge(counts_df, policy, min_hours).where(
                "is_last OR array_contains(crossed, true)"
            )
        )

        batch_id_col = F.lit(batch.batch_id).cast("bigint").alias("batch_id")
        alerts = alert_and_state_rows.select(
            "machine", batch_id_col, "seq", "ts", F.inline(triggered_alerts)
        )
        if not table.has(batch.batch_id):
            notify(alerts)
        table.replace(batch.batch_id, alerts)
        return tail, tail.machines.select("machine", *_HEIGHT_RANGE_FIELDS).join(
            alert_and_state_rows.where("is_last"), "machine", "left"
        )

    samples = read_sample_stream(spark, source, polling, "height", "speed").where(
        IS_CLEANABLE
    )
    if not cleaning.needs_own_range:
        samples = samples.where(cleaned_height(cleaning).isNotNull())
    # Samples with no speed only contribute to the sensor range. Nulling their timestamp excludes them from lookback.
    input_df = samples.selectExpr(
        "machine", "seq", "if(speed IS NULL, NULL, ts) AS ts", "height", "speed"
    )
    lookback = LookbackSpec(
        _HEIGHT_RANGE_FIELDS | _ALERT_STATE_FIELDS,
        stepping=None,
        settings=(policy, cleaning),
    )
    for_each_tail(input_df, lookback, process_batch, store, polling)
    return table.read()


def _count_events(tail_samples: DataFrame, policy: SafetyPolicy) -> DataFrame:
    """Add an ``_event`` indicator and a cumulative ``_count`` since the machine's ``first_ts`` for each rule.

    The count before a tail is the stored count minus the events computed from the tail's old samples alone.
    """
    conditions = list(safety_conditions(policy))
    old_flags = {
        f"old_{condition}": F.when(~F.col("is_new"), F.col(condition))
        for condition in conditions
    }
    sequence_functions = (
        *map(PreviousValue, (*conditions, *old_flags, "ts", "seq")),
        NextValue("ts"),
        MinMax("ts"),
    )
    lagged_df = apply_sequence_functions(
        flag_conditions(tail_samples, policy).withColumns(old_flags),
        *sequence_functions,
    )

    event_cols = _events("") | _events("old_")
    running_sums_df = apply_sequence_functions(
        lagged_df.withColumns(event_cols), *map(RunningSum, event_cols)
    )
    has_history = F.col("start") > EVER
    count_cols = {
        "first_ts": F.when(has_history, F.col("first_ts")).otherwise(F.col("min_ts"))
    }
    for kind in (rule.kind for rule in ALERT_RULES):
        prior_count = F.when(
            has_history, F.col(f"{kind}_count") - F.col(f"total_old_{kind}_event")
        ).otherwise(0)
        count_cols[f"{kind}_count"] = prior_count + F.col(f"running_{kind}_event")
    return running_sums_df.withColumns(count_cols)


def _events(prefix: str) -> dict[str, Column]:
    """Build a 0/1 event column per rule from the prefixed flags. A first sample can start an episode but not a toggle."""
    events = {
        kind: F.col(prefix + kind) & ~null_as_false(F.col(f"previous_{prefix}{kind}"))
        for kind in EPISODE_KINDS
    }
    events["height_toggles"] = F.col(f"{prefix}raised") != F.col(
        f"previous_{prefix}raised"
    )
    return {
        f"{prefix}{kind}_event": null_as_false(event).cast("int")
        for kind, event in events.items()
    }


def _judge(counts_df: DataFrame, policy: SafetyPolicy, min_hours: float) -> DataFrame:
    """Compute rates, newly ``crossed`` limits and updated state from each machine's last evaluated sample onwards."""
    pending_df = counts_df.where(
        "judged_ts IS NULL OR (ts, seq) >= (judged_ts, judged_seq)"
    )
    # Late samples may have changed the last evaluated sample's rates, so compare it with its stored state.
    is_resume_point = F.expr(
        "previous_ts IS NULL OR (previous_ts, previous_seq) < (judged_ts, judged_seq)"
    )

    def running_rate(count: Column, end_ts_col: str) -> Column:
        return rate_per_hour(
            count,
            F.greatest(
                micros_between("first_ts", end_ts_col), F.lit(min_hours * HOUR_US)
            ),
        )

    columns = {"hours_observed": micros_to_hours(micros_between("first_ts", "ts"))}
    over_limit = []
    crossed = []
    for index, rule in enumerate(ALERT_RULES):
        count, limit = F.col(f"{rule.kind}_count"), getattr(policy, rule.limit)
        previous_over_limit = (
            running_rate(count - F.col(f"{rule.kind}_event"), "previous_ts") >= limit
        )
        was_over = F.when(is_resume_point, F.get("was_over", index)).otherwise(
            previous_over_limit
        )
        columns[rule.rate] = running_rate(count, "ts")
        over_limit.append(columns[rule.rate] >= limit)
        crossed.append(over_limit[-1] & ~null_as_false(was_over))
    columns |= {"crossed": F.array(*crossed), "is_last": F.isnull("next_ts")}
    state_cols = {
        "judged_ts": F.col("ts"),
        "judged_seq": F.col("seq"),
        "was_over": F.array(*over_limit),
    }
    return pending_df.withColumns(columns | state_cols).select(
        "machine", "seq", "ts", *columns, *_ALERT_STATE_FIELDS
    )
