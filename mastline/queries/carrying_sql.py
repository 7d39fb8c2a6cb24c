"""DuckDB SQL for the queries in :mod:`mastline.queries.carrying`."""

from __future__ import annotations

from mastline.queries.common_sql import (
    DAY,
    MACHINE_WINDOW,
    LABELLED,
    LOADED,
    TELEMETRY,
    build_debounce_query,
    fill_missing_days,
    with_default_carrying_flag,
    with_carrying_flag,
    with_state_runs,
    runs,
    with_scaled_height,
    safe_divide,
    sum_duration_where,
    with_sample_durations,
    with_default_rule,
)
from mastline.queries.height_sql import SCALED, VALID
from mastline.queries.ingestion_sql import HEADERED_FORKLIFTS

_CARRYING = "coalesce(carrying, false)"
_LABELS = "machine, seq, make_timestamp(t) AS ts, flag AS carrying"

ANNOTATE_CARRYING = f"SELECT {_LABELS} FROM ({with_default_carrying_flag(TELEMETRY)})"

_ACCEPTED = f"SELECT * FROM ({HEADERED_FORKLIFTS}) WHERE list_has_all(header, ['Timestamp', 'Load'])"
_HEADERED_WITH_RULE = with_default_rule(
    _ACCEPTED, any_duty="NOT list_contains(header, 'OnDuty')"
)
ANNOTATE_HEADERED_FILES = (
    f"SELECT {_LABELS} FROM ({with_carrying_flag(_HEADERED_WITH_RULE)})"
)

SCALED_HEIGHTS_AND_LABELS = f"""
SELECT machine, seq, make_timestamp(t) AS ts, height, flag AS carrying FROM ({with_default_carrying_flag(SCALED)})"""

HEIGHT_SENSOR_TRUST = f"""
SELECT machine, count(height) AS height_samples, count(*) FILTER (load_value > 0.5) AS load_samples,
       count(*) FILTER (load_value > 0.5 AND height > 0.35e0) AS overlap_samples,
       {safe_divide("overlap_samples", "load_samples")} AS overlap_ratio,
       overlap_samples >= 10 AND (load_samples < 100 OR overlap_ratio >= 0.05e0) AS trusted
FROM ({TELEMETRY}) GROUP BY machine"""

CARRYING_CANDIDATES = build_debounce_query(
    with_default_rule(TELEMETRY),
    """SELECT machine, seq, make_timestamp(t) AS ts, trusted,
              coalesce(t IS NOT NULL AND on_duty > 0, false) AS eligible, candidate FROM marked""",
)

DEBOUNCE_VERDICTS = build_debounce_query(
    with_default_rule(TELEMETRY),
    "SELECT machine, run_no, start_ts, sample_count, duration_s, verdict FROM verdicts",
)

LOAD_CARRYING_AGREEMENT = f"""
SELECT machine, {sum_duration_where("loaded AND flag")} / 1e6 AS both_s,
       {sum_duration_where("loaded AND NOT flag")} / 1e6 AS loaded_only_s,
       {sum_duration_where("flag AND NOT loaded")} / 1e6 AS carrying_only_s,
       {sum_duration_where("NOT loaded AND NOT flag")} / 1e6 AS neither_s,
       {sum_duration_where("loaded = flag")} / sum(duration) AS agreement
FROM ({with_sample_durations(f"SELECT machine, seq, t, flag, {LOADED} AS loaded FROM ({with_default_carrying_flag(TELEMETRY)})")}) GROUP BY machine"""

_OLD_SAMPLES = f"SELECT * FROM ({TELEMETRY}) QUALIFY commit_no < max(commit_no) OVER (PARTITION BY machine)"
CARRYING_LABEL_CHANGES = f"""
SELECT machine, max(commit_no) AS last_commit_no, count(earlier) FILTER (later IS NOT NULL) AS compared_samples,
       count(*) FILTER (later AND NOT earlier) AS turned_true, count(*) FILTER (earlier AND NOT later) AS turned_false,
       count(later) FILTER (earlier IS NULL) AS newly_labelled
FROM telemetry
LEFT JOIN (SELECT machine, seq, flag AS earlier FROM ({with_default_carrying_flag(with_scaled_height(_OLD_SAMPLES))})) USING (machine, seq)
LEFT JOIN (SELECT machine, seq, flag AS later FROM ({with_default_carrying_flag(SCALED)})) USING (machine, seq)
GROUP BY machine"""

# Use (config, machine) as a composite machine key so that each pair is labelled independently.
_CLEANED_PER_CONFIG = f"""
WITH configs AS (
    SELECT list(c) AS configs FROM (
        SELECT * REPLACE (if(isfinite(source_min), source_min, NULL) AS source_min,
                          if(isfinite(source_max), source_max, NULL) AS source_max,
                          if(isfinite(max_speed), max_speed, NULL) AS max_speed)
        FROM run_configs
        WHERE height_mode IN ('drop', 'clip', 'scale') AND min_height <= max_height
          AND isfinite(COLUMNS('^(min_height|max_height|min_duration|fill_gap|height_threshold|load_threshold)$'))) c),
paired AS (
    SELECT *, coalesce(source_min, own_min) AS a, coalesce(source_max, own_max) AS b
    FROM (SELECT *, min(height) OVER (PARTITION BY machine) AS own_min,
                 max(height) OVER (PARTITION BY machine) AS own_max,
                 unnest((SELECT configs FROM configs), recursive := true)
          FROM ({VALID})))
SELECT * REPLACE ([config_name, machine] AS machine,
                  if(height_mode = 'scale',
                     least(greatest((height - a) / (b - a), 0), 1) * (max_height - min_height) + min_height,
                     least(greatest(height, min_height), max_height)) AS height)
FROM paired
WHERE CASE height_mode WHEN 'drop' THEN height BETWEEN min_height AND max_height
                       WHEN 'scale' THEN b > a ELSE true END"""
CARRYING_CONFIG_SWEEP = f"""
SELECT config_name, pair[2] AS machine, count(*) AS sample_count, avg(height) AS mean_height,
       bool_or(trusted) AS height_trusted, count(*) FILTER (flag) AS carrying_samples
FROM (SELECT * RENAME (machine AS pair) FROM ({with_carrying_flag(_CLEANED_PER_CONFIG)})) GROUP BY config_name, pair"""

CARRYING_SEGMENTS = f"""
SELECT machine, run_no AS segment_no, state AS carrying, start_ts, end_ts, duration_s
FROM ({runs(LABELLED, _CARRYING)})"""

CARRYING_TIMELINE = f"""
SELECT machine, seq, row_number() OVER {MACHINE_WINDOW} AS sample_no, make_timestamp(t) AS ts, {LOADED} AS raw_loaded,
       {_CARRYING} AS carrying
FROM ({LABELLED}) WHERE t IS NOT NULL"""

_DAYS = f"""
SELECT machine, {DAY} AS sample_day, {sum_duration_where("state")} AS carried, sum(duration) AS total,
       avg(state::INT) FILTER (duration > 0) AS fraction, count(*) FILTER (state AND changed) AS begun
FROM ({with_state_runs(LABELLED, _CARRYING)}) GROUP BY machine, sample_day"""

CARRYING_SHARE_DAILY = fill_missing_days(
    _DAYS, f"{safe_divide('carried', 'total')} AS carrying_share"
)

CARRYING_DAILY_DIAGNOSTICS = fill_missing_days(
    _DAYS, "coalesce(fraction, 0) AS sample_share, coalesce(begun, 0) AS segment_count"
)

CARRYING_DURATION_HISTOGRAM = f"""
SELECT machine, bin_no::INT AS bin_no, min(low / 60e6 - if(low = high, 0.5e0, 0)) AS low_minutes,
       min(high / 60e6 + if(low = high, 0.5e0, 0)) AS high_minutes, count(*) FILTER (own_bin = bin_no) AS segment_count
FROM (SELECT *, unnest(range(1, 31)) AS bin_no,
             if(low = high, 16,
                least((2 * (length - low))::HUGEINT * 30 // (2 * (high - low))::HUGEINT + 1, 30)) AS own_bin
      FROM (SELECT machine, length, min(length) OVER (PARTITION BY machine) AS low,
                   max(length) OVER (PARTITION BY machine) AS high
            FROM ({runs(LABELLED, _CARRYING)}) WHERE state))
GROUP BY machine, bin_no"""
