"""DuckDB SQL for the queries in :mod:`mastline.queries.safety`."""

from __future__ import annotations

from mastline.queries.common_sql import (
    DAY,
    MACHINE_WINDOW,
    LOADED,
    OVERSPEED,
    TALL_MOVING,
    TELEMETRY,
    hourly_rate,
    runs,
    with_scaled_height,
    non_null_list,
    sum_duration_where,
    with_sample_durations,
)
from mastline.queries.height_sql import CLIPPED, DROPPED, SCALED
from mastline.queries.ingestion_sql import RAW_FORKLIFTS

_RATES = "overspeed_rate_per_hr, tall_moving_rate_per_hr, height_toggle_rate_per_hr"

# Alert definitions as (kind, rate column, default limit, message template).
_ALERTS = (
    (
        "overspeed",
        "overspeed_rate_per_hr",
        4,
        "Overspeed w/raised forks %.1f/hr ≥ 4.0/hr",
    ),
    (
        "tall_moving",
        "tall_moving_rate_per_hr",
        2,
        "Tall lift while moving %.1f/hr ≥ 2.0/hr",
    ),
    (
        "height_toggles",
        "height_toggle_rate_per_hr",
        30,
        "Height toggles %.1f/hr ≥ 30.0/hr",
    ),
)


def _flagged_samples_sql(samples: str) -> str:
    return f"""
    SELECT *, height > 0.5 AS raised, {OVERSPEED} AS overspeed, {TALL_MOVING} AS tall_moving
    FROM ({samples}) WHERE t IS NOT NULL AND height IS NOT NULL AND speed IS NOT NULL"""


def _transitions_sql(flagged_samples: str) -> str:
    return f"""
    SELECT *, raised != lag(raised) OVER {MACHINE_WINDOW} AS toggled,
           overspeed AND NOT lag(overspeed, 1, false) OVER {MACHINE_WINDOW} AS overspeed_began,
           tall_moving AND NOT lag(tall_moving, 1, false) OVER {MACHINE_WINDOW} AS tall_moving_began
    FROM ({with_sample_durations(flagged_samples)})"""


def _summary_sql(flagged_samples: str, keys: str = "machine") -> str:
    episode_aggs = "".join(
        f"""count(*) FILTER ({kind}_began) AS {kind}_events, {sum_duration_where(kind)} / sum(duration) AS {kind}_time_pct,
            {hourly_rate(f"{kind}_events", "sum(duration)")} AS {kind}_rate_per_hr, """
        for kind in ("overspeed", "tall_moving")
    )
    return f"""
    SELECT {keys}, sum(duration) / 3600e6 AS hours_observed, {episode_aggs}
           {hourly_rate("count(*) FILTER (toggled)", "sum(duration)")} AS height_toggle_rate_per_hr
    FROM ({_transitions_sql(flagged_samples)}) GROUP BY {keys}"""


def _alerts_sql(samples: str) -> str:
    alerts = non_null_list(
        *(
            f"if({rate} >= {limit}, printf('{template}', {rate}), NULL)"
            for _, rate, limit, template in _ALERTS
        )
    )
    return f"SELECT *, {alerts} AS alerts, len(alerts) AS alert_count FROM ({_summary_sql(_flagged_samples_sql(samples))})"


SAFETY_FLAGS = f"""
SELECT machine, seq, make_timestamp(t) AS ts, raised, overspeed, tall_moving FROM ({_flagged_samples_sql(TELEMETRY)})"""

SAFETY_SUMMARY = _summary_sql(_flagged_samples_sql(TELEMETRY))

SAFETY_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY alert_count DESC, overspeed_rate_per_hr DESC, tall_moving_rate_per_hr DESC,
                                      machine) AS rank_no
FROM ({_alerts_sql(SCALED)})"""

HEIGHT_TOGGLE_RANKING = f"""
SELECT machine, row_number() OVER (ORDER BY height_toggle_rate_per_hr DESC, machine) AS rank_no,
       height_toggle_rate_per_hr, overspeed_rate_per_hr, tall_moving_rate_per_hr, alert_count,
       alert_count > 0 AS has_alert, coalesce(array_to_string(alerts, '; '), '') AS alerts_text
FROM ({_alerts_sql(SCALED)})"""

RAW_TO_SAFETY_ALERTS = (
    f"WITH summary AS ({_summary_sql(_flagged_samples_sql(with_scaled_height(RAW_FORKLIFTS)))})"
    + " UNION ALL ".join(
        f"""SELECT machine, '{kind}' AS alert_kind, {rate} AS rate_per_hr, {limit}e0 AS limit_per_hr, hours_observed,
               printf('{template}', {rate}) AS alert_text
        FROM summary WHERE {rate} >= {limit}"""
        for kind, rate, limit, template in _ALERTS
    )
)

SAFETY_EPISODES = " UNION ALL ".join(
    f"""SELECT machine, '{kind}' AS episode_kind, stretch_no AS episode_no, start_ts, end_ts, duration_s,
               max_height, max_speed
        FROM ({runs(_flagged_samples_sql(TELEMETRY), kind, "max(height) AS max_height, max(speed) AS max_speed")}) WHERE state"""
    for kind in ("overspeed", "tall_moving")
)

SAFETY_BY_CLEANING_MODE = " UNION ALL ".join(
    f"SELECT machine, '{mode}' AS height_mode, hours_observed, {_RATES}, alert_count FROM ({_alerts_sql(samples)})"
    for mode, samples in (("drop", DROPPED), ("clip", CLIPPED), ("scale", SCALED))
)

# Use (policy, machine) as a composite machine key so each pair is aggregated independently.
_OBSERVED_PER_POLICY = f"""
SELECT [policy.policy_name, machine] AS machine, policy, seq, t, height > policy.raised_threshold AS raised,
       raised AND speed > policy.overspeed_limit AS overspeed,
       height > policy.tall_threshold AND speed > policy.tall_move_speed AS tall_moving
FROM (SELECT *, unnest((SELECT list(p) FROM safety_policies p
                        WHERE isfinite(COLUMNS(* EXCLUDE (policy_name))))) AS policy
      FROM ({SCALED}) WHERE speed IS NOT NULL)"""
SAFETY_POLICY_SWEEP = f"""
SELECT policy.policy_name, machine[2] AS machine, {_RATES},
       (overspeed_rate_per_hr >= policy.overspeed_limit_rate)::BIGINT
           + (tall_moving_rate_per_hr >= policy.tall_move_limit_rate)::BIGINT
           + (height_toggle_rate_per_hr >= policy.toggle_limit)::BIGINT AS alert_count
FROM ({_summary_sql(_OBSERVED_PER_POLICY, "machine, policy")})"""

SAFETY_DAILY_TREND = f"""
SELECT machine, sample_day, total / 3600e6 AS hours_observed, overspeed_events, tall_moving_events,
       {hourly_rate("sum(overspeed_events) OVER week", "sum(total) OVER week")} AS overspeed_rate_7d,
       {hourly_rate("sum(tall_moving_events) OVER week", "sum(total) OVER week")} AS tall_moving_rate_7d
FROM (SELECT machine, {DAY} AS sample_day, sum(duration) AS total,
             count(*) FILTER (overspeed_began) AS overspeed_events,
             count(*) FILTER (tall_moving_began) AS tall_moving_events
      FROM ({_transitions_sql(_flagged_samples_sql(SCALED))}) GROUP BY machine, sample_day)
WINDOW week AS (PARTITION BY machine ORDER BY sample_day RANGE INTERVAL 6 DAY PRECEDING)"""

_TRIP_MEASURES = f"""max(height) AS max_height, max(speed) AS max_speed, {sum_duration_where(OVERSPEED)} / 1e6 AS overspeed_s,
                     {sum_duration_where(TALL_MOVING)} / 1e6 AS tall_moving_s"""
LOADED_TRIP_SAFETY = f"""
SELECT machine, stretch_no AS trip_no, start_ts, duration_s, max_height, max_speed, overspeed_s, tall_moving_s
FROM ({runs(SCALED, LOADED, _TRIP_MEASURES)}) WHERE state"""
