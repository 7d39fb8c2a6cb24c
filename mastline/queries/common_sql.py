"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

Queries are composed by nesting subqueries. Timestamps are stored in column ``t`` as epoch microseconds.
"""

from __future__ import annotations

MACHINE_WINDOW = (
    "(PARTITION BY machine ORDER BY t NULLS LAST, seq ROWS UNBOUNDED PRECEDING)"
)
DAY = "make_timestamp(t)::DATE"
LOADED = "coalesce(load_value > 0, false)"
OVERSPEED = "(height > 0.5 AND speed > 8)"
TALL_MOVING = "(height > 3.5 AND speed > 1)"
SAMPLE_FIELDS = "fffid, height, load_value, on_duty, make_timestamp(t) AS ts, latitude, longitude, speed"

_READING_COLUMNS = ("height", "load_value", "on_duty", "latitude", "longitude", "speed")
_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _select_samples(table: str) -> str:
    readings = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in _READING_COLUMNS
    )
    return f"SELECT * EXCLUDE (ts) REPLACE ({readings}), epoch_us(ts) AS t FROM {table}"


TELEMETRY = _select_samples("telemetry")
LABELLED = _select_samples("labelled_samples")
DATA_VERSION = (
    "(SELECT coalesce(arg_max(commit_id, commit_no), 'main') FROM data_commits)"
)


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def hourly_rate(count: str, duration_us: str) -> str:
    return safe_divide(f"({count}) * 3600e6", duration_us)


def sum_duration_where(condition: str) -> str:
    return f"coalesce(sum(duration) FILTER ({condition}), 0)"


def non_null_list(*exprs: str) -> str:
    return f"list_filter([{', '.join(exprs)}], lambda entry: entry IS NOT NULL)"


def trim_whitespace(expr: str) -> str:
    return f"trim({expr}, {_WHITESPACE})"


def number(expr: str) -> str:
    value = f"try_cast({trim_whitespace(expr)} AS DOUBLE)"
    pattern = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, {pattern}) AND isfinite({value}) THEN {value} END"


def with_parsed_fields(rows_sql: str, field_exprs: list[str]) -> str:
    """Add the eight sample fields, parsed from the given SQL expressions."""
    fffid, height, load, duty, millis, latitude, longitude, speed = field_exprs
    return f"""
    SELECT *, CASE WHEN abs(trunc(millis)) <= 9223372036854 THEN trunc(millis)::BIGINT * 1000 END AS t
    FROM (SELECT *, nullif({fffid}, '') AS fffid, {number(height)} AS height, {number(load)} AS load_value,
                 {number(duty)} AS on_duty, {number(millis)} AS millis, {number(latitude)} AS latitude,
                 {number(longitude)} AS longitude, {number(speed)} AS speed
          FROM ({rows_sql}))"""


def with_sample_durations(samples_sql: str) -> str:
    """Drop samples with a null timestamp and add ``step`` (the median sampling interval) and ``duration``."""
    return f"""
    SELECT *, coalesce(gap, step) AS duration
    FROM (SELECT *, coalesce(nullif(median(gap::DOUBLE) OVER (PARTITION BY machine), 0), 1e6) AS step
          FROM (SELECT *, lead(t) OVER {MACHINE_WINDOW} - t AS gap FROM ({samples_sql}) WHERE t IS NOT NULL))"""


def with_state_runs(samples_sql: str, condition: str) -> str:
    """Drop samples with a null timestamp and add ``state``, ``changed``, ``run_no`` and ``previous_speed``."""
    return f"""
    SELECT *, count(*) FILTER (changed) OVER {MACHINE_WINDOW} AS run_no
    FROM (SELECT *, {condition} AS state, {condition} IS DISTINCT FROM lag({condition}) OVER {MACHINE_WINDOW} AS changed,
                 coalesce(lag(speed) OVER {MACHINE_WINDOW}, 0) AS previous_speed
          FROM ({with_sample_durations(samples_sql)}))"""


def runs(samples_sql: str, condition: str, aggregations: str = "") -> str:
    """Aggregate to one row per run. ``stretch_no`` numbers the runs within each machine and state."""
    return f"""
    SELECT machine, run_no, state, make_timestamp(min(t)) AS start_ts, make_timestamp(max(t)) AS end_ts,
           count(*) AS sample_count, sum(duration) AS length, sum(duration) / 1e6 AS duration_s,
           row_number() OVER (PARTITION BY machine, state ORDER BY run_no) AS stretch_no, {aggregations}
    FROM ({with_state_runs(samples_sql, condition)}) GROUP BY machine, run_no, state"""


def with_scaled_height(samples_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (a, b) REPLACE (((height - a) / (b - a)) * 6.7e0 AS height)
    FROM (SELECT *, min(height) OVER (PARTITION BY machine) AS a, max(height) OVER (PARTITION BY machine) AS b
          FROM ({samples_sql}) WHERE t IS NOT NULL AND height IS NOT NULL)
    WHERE b > a"""


def with_default_rule(samples_sql: str, any_duty: str = "false") -> str:
    return f"""
    SELECT *, 45e0 AS min_duration, 1e0 AS fill_gap, 0.35e0 AS height_threshold, 0.5e0 AS load_threshold,
           7.2e0 AS max_speed, {any_duty} AS allow_off_duty
    FROM ({samples_sql})"""


def build_debounce_query(samples_with_rule_sql: str, select_sql: str) -> str:
    """Build a query that evaluates ``select_sql`` against the debounce CTEs.

    The CTEs are ``marked`` (all samples), ``members`` (samples in runs) and ``verdicts`` (one row per run).
    """
    eligible_sql = "SELECT * FROM marked WHERE on_duty > 0 OR allow_off_duty"
    return f"""
    WITH marked AS (
        SELECT *, k >= 10 AND (n < 100 OR k / n >= 0.05e0) AS trusted,
               coalesce(load_value > load_threshold AND (NOT trusted OR height > height_threshold), false)
                   AND coalesce(speed <= max_speed, true) AS candidate
        FROM (SELECT *, count(*) FILTER (load_value > load_threshold) OVER (PARTITION BY machine) AS n,
                     count(*) FILTER (load_value > load_threshold AND height > height_threshold)
                         OVER (PARTITION BY machine) AS k
              FROM ({samples_with_rule_sql}))),
    members AS ({with_state_runs(eligible_sql, "candidate")}),
    verdicts AS (
        SELECT *, CASE WHEN kept THEN 'kept' WHEN state THEN 'rejected'
                       WHEN fill_gap > 0 AND duration_s <= fill_gap AND lag(kept) OVER w AND lead(kept) OVER w
                       THEN 'bridged' ELSE 'idle' END AS verdict
        FROM (SELECT machine, run_no, state, fill_gap, make_timestamp(min(t)) AS start_ts, count(*) AS sample_count,
                     sum(duration) / 1e6 AS duration_s, state AND sum(duration) / 1e6 >= min_duration AS kept
              FROM members GROUP BY machine, run_no, state, fill_gap, min_duration)
        WINDOW w AS (PARTITION BY machine ORDER BY run_no))
    {select_sql}"""


def with_carrying_flag(samples_with_rule_sql: str) -> str:
    """Add ``flag``, the label assigned by the carrying rule, to every sample."""
    return build_debounce_query(
        samples_with_rule_sql,
        """SELECT marked.*, coalesce(verdict IN ('kept', 'bridged'), false) AS flag
           FROM marked LEFT JOIN (SELECT machine, seq, verdict FROM members JOIN verdicts USING (machine, run_no))
                       USING (machine, seq)""",
    )


def with_default_carrying_flag(samples_sql: str) -> str:
    return with_carrying_flag(with_default_rule(samples_sql))


def fill_missing_days(daily_sql: str, metric_exprs: str) -> str:
    """Select metrics from a table keyed by ``machine`` and ``sample_day``, adding rows for missing days."""
    return f"""
    WITH days AS ({daily_sql})
    SELECT machine, sample_day, {metric_exprs}
    FROM (SELECT machine, unnest(generate_series(min(sample_day), max(sample_day), INTERVAL 1 DAY))::DATE AS sample_day
          FROM days GROUP BY machine)
    LEFT JOIN days USING (machine, sample_day)"""
