"""DuckDB SQL for the queries in :mod:`mastline.queries.load`."""

from __future__ import annotations

from mastline.queries.common_sql import (
    DAY,
    LOADED,
    TELEMETRY,
    hourly_rate,
    with_state_runs,
    runs,
    safe_divide,
    non_null_list,
    with_sample_durations,
)
from mastline.queries.ingestion_sql import RAW_FORKLIFTS

_FAST_FLIP = "changed AND (speed > 0.2e0 OR previous_speed > 0.2e0)"
_REASONS = non_null_list(
    "if(short_load_ratio >= 0.35e0, printf('short load ratio %.0f%% >= 35%%', 100 * short_load_ratio), NULL)",
    "if(toggles_per_hour >= 12, printf('toggles/hour %.2f >= 12.00', toggles_per_hour), NULL)",
    "if(fast_flips_per_hour >= 2, printf('fast flips/hour %.2f >= 2.00', fast_flips_per_hour), NULL)",
)


def _anomalies_sql(samples: str) -> str:
    return f"""
    SELECT *, {_REASONS} AS anomaly_reasons, len(anomaly_reasons) > 0 AS is_anomaly FROM (
        SELECT machine, coalesce(sum(length), 0) / 3600e6 AS total_hours,
               {safe_divide("sum(length) FILTER (state)", "sum(length)")} AS duty_cycle,
               {hourly_rate("count(run_no) - 1", "sum(length)")} AS toggles_per_hour,
               count(*) FILTER (state) AS load_segments,
               count(*) FILTER (state AND duration_s < 10) AS short_load_segments,
               {safe_divide("short_load_segments", "load_segments")} AS short_load_ratio,
               coalesce(median(length) FILTER (state), 0) / 1e6 AS median_load_duration_s,
               coalesce(median(length) FILTER (NOT state), 0) / 1e6 AS median_unload_duration_s,
               count(*) FILTER (fast) AS fast_flip_count,
               {hourly_rate("fast_flip_count", "sum(length)")} AS fast_flips_per_hour
        FROM (SELECT DISTINCT machine FROM ({samples}))
        LEFT JOIN ({runs(samples, LOADED, f"bool_or({_FAST_FLIP}) AS fast")}) USING (machine) GROUP BY machine)"""


LOAD_ANOMALY_REPORT = _anomalies_sql(TELEMETRY)

LOAD_SENSOR_REPORT = f"""
SELECT * EXCLUDE (fast_flip_count, fast_flips_per_hour, anomaly_reasons, is_anomaly),
       row_number() OVER (ORDER BY short_load_ratio DESC, toggles_per_hour DESC, machine) AS rank_no
FROM ({LOAD_ANOMALY_REPORT})"""

LOAD_TOGGLE_RANKING = f"""
SELECT machine, row_number() OVER (ORDER BY toggles_per_hour DESC, machine) AS rank_no, toggles_per_hour,
       fast_flips_per_hour, 100 * short_load_ratio AS short_load_ratio_pct, 100 * duty_cycle AS duty_cycle_pct,
       is_anomaly
FROM ({LOAD_ANOMALY_REPORT})"""

LOAD_ANOMALY_STATUS = f"""
SELECT machine, total_hours, short_load_ratio, toggles_per_hour, fast_flips_per_hour, anomaly_reasons, is_anomaly
FROM ({LOAD_ANOMALY_REPORT})"""

RAW_TO_LOAD_ANOMALIES = f"""
SELECT machine, total_hours, duty_cycle, short_load_ratio, toggles_per_hour, fast_flip_count, fast_flips_per_hour,
       anomaly_reasons
FROM ({_anomalies_sql(RAW_FORKLIFTS)}) WHERE is_anomaly"""

SAMPLE_DURATIONS = f"""
SELECT machine, seq, make_timestamp(t) AS ts, duration / 1e6 AS duration_s, gap IS NULL AS is_last
FROM ({with_sample_durations(TELEMETRY)})"""

LOAD_STATE_RUNS = f"""
SELECT machine, run_no, state AS loaded, start_ts, sample_count, duration_s FROM ({runs(TELEMETRY, LOADED)})"""

LOAD_INTERVALS = f"""
SELECT machine, stretch_no AS interval_no, start_ts, make_timestamp(reach) AS end_ts
FROM ({runs(TELEMETRY, LOADED, "max(t) + floor(max(step))::BIGINT AS reach")}) WHERE state"""

FAST_FLIP_EVENTS = f"""
SELECT machine, seq, make_timestamp(t) AS ts, state AS loaded, coalesce(speed, 0) AS speed, previous_speed
FROM ({with_state_runs(TELEMETRY, LOADED)}) WHERE {_FAST_FLIP}"""

LOAD_HEALTH_DAILY = f"""
SELECT machine, {DAY} AS sample_day, sum(duration) / 3600e6 AS total_hours,
       {safe_divide("count(*) FILTER (state AND changed AND length < 10e6)", "count(*) FILTER (state AND changed)")}
           AS short_load_ratio,
       {hourly_rate("count(*) FILTER (changed AND run_no > 1)", "sum(duration)")} AS toggles_per_hour,
       {hourly_rate(f"count(*) FILTER ({_FAST_FLIP})", "sum(duration)")} AS fast_flips_per_hour,
       short_load_ratio >= 0.35e0 OR toggles_per_hour >= 12 OR fast_flips_per_hour >= 2 AS is_anomaly
FROM (SELECT *, sum(duration) OVER (PARTITION BY machine, run_no) AS length FROM ({with_state_runs(TELEMETRY, LOADED)}))
GROUP BY machine, sample_day"""

LOAD_SENSOR_FAULT_ONSET = f"""
SELECT machine, count(*) AS observed_days, count(*) FILTER (is_anomaly) AS flagged_days,
       min(sample_day) FILTER (is_anomaly) AS first_flagged_day,
       max(sample_day) FILTER (is_anomaly) AS last_flagged_day,
       max(day_no - last_healthy) AS longest_streak
FROM (SELECT *, max(if(is_anomaly, 0, day_no)) OVER (PARTITION BY machine ORDER BY day_no) AS last_healthy
      FROM (SELECT *, row_number() OVER (PARTITION BY machine ORDER BY sample_day) AS day_no
            FROM ({LOAD_HEALTH_DAILY})))
GROUP BY machine"""
