"""DuckDB SQL for the queries in :mod:`mastline.queries.fleet`."""

from __future__ import annotations

from mastline.queries.common_sql import (
    DAY,
    LOADED,
    TELEMETRY,
    fill_missing_days,
    with_default_carrying_flag,
    with_state_runs,
    safe_divide,
    sum_duration_where,
    with_sample_durations,
)
from mastline.queries.load_sql import LOAD_ANOMALY_REPORT
from mastline.queries.safety_sql import SAFETY_REPORT

LOAD_UTILISATION_DAILY = fill_missing_days(
    f"""SELECT machine, {DAY} AS sample_day, {sum_duration_where(LOADED)} AS loaded, sum(duration) AS total
        FROM ({with_sample_durations(TELEMETRY)}) GROUP BY machine, sample_day""",
    f"""coalesce(loaded, 0) / 1e6 AS loaded_s, coalesce(total, 0) / 1e6 AS total_s,
        {safe_divide("loaded", "total")} AS utilisation""",
)

# Pad with a zero-duration sample every eight hours so that empty buckets appear in the output.
LOAD_UTILISATION_PERIODS = f"""
WITH samples AS (
    SELECT machine, make_timestamp(t) AS moment, duration, {LOADED} AS loaded FROM ({with_sample_durations(TELEMETRY)})),
padded AS (
    SELECT *, date_trunc('day', min(moment) OVER (PARTITION BY machine))::TIMESTAMP AS origin
    FROM (SELECT * FROM samples
          UNION ALL SELECT machine, unnest(generate_series(min(moment), max(moment), INTERVAL 8 HOUR)), 0, false
                    FROM samples GROUP BY machine))
SELECT machine, frequency, bucket_label, {safe_divide(sum_duration_where("loaded"), "sum(duration)")} AS utilisation
FROM (SELECT *, unnest(['8h', '3d', 'week', 'month']) AS frequency,
             unnest([time_bucket(INTERVAL 8 HOUR, moment, origin), time_bucket(INTERVAL 3 DAY, moment, origin),
                     date_trunc('week', moment) + INTERVAL 6 DAY, last_day(moment)::TIMESTAMP]) AS bucket_label
      FROM padded)
GROUP BY machine, frequency, bucket_label"""

DUTY_SHIFTS = f"""
SELECT machine, row_number() OVER (PARTITION BY machine ORDER BY run_no) AS shift_no,
       make_timestamp(min(t)) AS start_ts, make_timestamp(max(t)) AS end_ts, sum(duration) / 1e6 AS duration_s,
       {sum_duration_where(LOADED)} / 1e6 AS loaded_s, {safe_divide(sum_duration_where(LOADED), "sum(duration)")} AS utilisation,
       count(*) FILTER ({LOADED} AND NOT was_loaded) AS pickups
FROM (SELECT *, lag({LOADED}, 1, false) OVER (PARTITION BY machine, run_no ORDER BY t, seq) AS was_loaded
      FROM ({with_state_runs(TELEMETRY, "coalesce(on_duty > 0, false)")}) WHERE state)
GROUP BY machine, run_no"""

FLEET_PEAK_LOADED = f"""
WITH spans AS (SELECT t, t + ceil(duration)::BIGINT AS stop FROM ({with_sample_durations(TELEMETRY)}) WHERE {LOADED}),
days AS (SELECT unnest(generate_series(min({DAY}), max({DAY}), INTERVAL 1 DAY)) AS midnight FROM ({TELEMETRY})),
levels AS (
    SELECT t, sum(sum(change)) OVER (ORDER BY t)::BIGINT AS machines
    FROM (SELECT t, 1 AS change FROM spans UNION ALL SELECT stop, -1 FROM spans
          UNION ALL SELECT epoch_us(midnight), 0 FROM days)
    GROUP BY t)
SELECT {DAY} AS sample_day, max(machines) AS peak_machines,
       make_timestamp(first(t ORDER BY machines DESC, t)) AS peak_ts
FROM levels WHERE {DAY} IN (SELECT midnight::DATE FROM days) GROUP BY sample_day"""

FLEET_SCORECARD = f"""
SELECT machine, sample_count, total_hours, duty_cycle, len(anomaly_reasons) AS anomaly_count, height_trusted,
       carrying_samples, alert_count, is_anomaly OR alert_count IS DISTINCT FROM 0 AS needs_attention
FROM (SELECT machine, count(*) AS sample_count, bool_or(trusted) AS height_trusted,
             count(*) FILTER (flag) AS carrying_samples
      FROM ({with_default_carrying_flag(TELEMETRY)}) GROUP BY machine)
JOIN ({LOAD_ANOMALY_REPORT}) USING (machine) LEFT JOIN ({SAFETY_REPORT}) USING (machine)"""

FORMATTED_REPORTS = f"""
SELECT machine, printf('%.2f', total_hours) AS total_hours, printf('%.1f%%', duty_cycle * 100) AS duty_cycle,
       printf('%.1f%%', short_load_ratio * 100) AS short_load_ratio,
       printf('%.2f', toggles_per_hour) AS toggles_per_hour,
       printf('%.2f', median_load_duration_s) AS median_load_duration_s,
       printf('%.2f', median_unload_duration_s) AS median_unload_duration_s,
       printf('%.2f', fast_flip_count::DOUBLE) AS fast_flip_count,
       printf('%.2f', fast_flips_per_hour) AS fast_flips_per_hour,
       if(is_anomaly, array_to_string(anomaly_reasons, '; '), '') AS anomaly_reasons,
       printf('%.2f', hours_observed) AS hours_observed,
       printf('%.1f%%', overspeed_time_pct * 100) AS overspeed_time_pct,
       printf('%.2f', overspeed_rate_per_hr) AS overspeed_rate_per_hr,
       printf('%.1f%%', tall_moving_time_pct * 100) AS tall_moving_time_pct,
       printf('%.2f', tall_moving_rate_per_hr) AS tall_moving_rate_per_hr,
       printf('%.2f', height_toggle_rate_per_hr) AS height_toggle_rate_per_hr,
       if(alert_count = 0, '', array_to_string(alerts, '; ')) AS alerts
FROM ({LOAD_ANOMALY_REPORT}) LEFT JOIN ({SAFETY_REPORT}) USING (machine)"""

_ELIGIBLE = f"SELECT machine, seq, t, speed, latitude, longitude, flag FROM ({with_default_carrying_flag(TELEMETRY)}) WHERE on_duty > 0"
HAUL_FLOWS = f"""
SELECT cells[1][1] AS from_y, cells[1][2] AS from_x, cells[-1][1] AS to_y, cells[-1][2] AS to_x, count(*) AS haul_count,
       count(DISTINCT machine) AS machine_count, sum(length) / 1e6 AS total_duration_s,
       median(length::DOUBLE) / 1e6 AS median_duration_s
FROM (SELECT machine, max(t) - min(t) AS length,
             list([floor(latitude * 10000), floor(longitude * 10000)]::BIGINT[] ORDER BY t, seq)
                 FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)) AS cells
      FROM ({with_state_runs(_ELIGIBLE, "flag")}) WHERE state GROUP BY machine, run_no)
WHERE len(cells) >= 2 GROUP BY ALL"""
