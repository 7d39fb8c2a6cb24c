"""DuckDB SQL for the queries in :mod:`mastline.queries.ingestion`."""

from __future__ import annotations

from mastline.queries.common_sql import (
    DATA_VERSION,
    MACHINE_WINDOW,
    SAMPLE_FIELDS,
    TELEMETRY,
    with_default_carrying_flag,
    with_scaled_height,
    safe_divide,
    trim_whitespace,
    with_parsed_fields,
)

_INPUT_LINES = f"""
SELECT *, file_path[11:-5] AS machine, string_split(line_text, ';') AS cells, {trim_whitespace("line_text")} != '' AS filled
FROM raw_lines WHERE regexp_full_match(file_path, 'real_data/[^/]*[.]csv')"""
_FILES = f"SELECT DISTINCT machine FROM ({_INPUT_LINES})"
_PARSED_LINES = with_parsed_fields(
    _INPUT_LINES, [f"cells[{position}]" for position in range(1, 9)]
)
_PARSED = f"SELECT * EXCLUDE (file_path, line_text, cells, filled, millis) FROM ({_PARSED_LINES}) WHERE filled"
_MARKED = f"SELECT *, coalesce(on_duty = 0 AND lag(on_duty) OVER {MACHINE_WINDOW} = 0, false) AS redundant FROM ({_PARSED})"
_STANDARDIZED = f"""
SELECT *, if(count(*) FILTER (height != 0) OVER (PARTITION BY machine) > 0, 'forklift', 'truck') AS vehicle_type
FROM ({_MARKED}) WHERE NOT redundant"""
RAW_FORKLIFTS = f"SELECT * FROM ({_STANDARDIZED}) WHERE vehicle_type = 'forklift'"

PARSE_RAW_FILES = f"SELECT machine, seq, {SAMPLE_FIELDS} FROM ({_PARSED})"

RAW_SAMPLES_WITH_COMMITS = (
    f"SELECT machine, seq, commit_no, {SAMPLE_FIELDS} FROM ({_PARSED})"
)

STANDARDIZE_RAW_FILES = (
    f"SELECT machine, seq, vehicle_type, {SAMPLE_FIELDS} FROM ({_STANDARDIZED})"
)

RAW_FILE_QUALITY = f"""
SELECT machine, count(*) AS line_count, count(*) FILTER (NOT filled) AS blank_lines,
       count(*) FILTER (filled AND len(cells) < 8) AS short_lines, count(*) FILTER (len(cells) > 8) AS long_lines,
       count(*) FILTER (filled) - count(DISTINCT line_text) FILTER (filled) AS repeated_lines,
       sum(len(list_filter(cells[2:8], lambda cell: {trim_whitespace("cell")} != ''))
           - list_count([height, load_value, on_duty, t, latitude, longitude, speed]))::BIGINT AS bad_cells,
       count(*) FILTER (filled AND t IS NULL) AS untimed_lines
FROM ({_PARSED_LINES}) GROUP BY machine"""

VEHICLE_CLASSES = f"""
SELECT machine, coalesce(min(vehicle_type), 'truck') AS vehicle_type, count(seq) AS sample_count,
       count(*) FILTER (height != 0) AS lift_samples,
       make_timestamp(min(t)) AS first_ts, make_timestamp(max(t)) AS last_ts
FROM ({_FILES}) LEFT JOIN ({_STANDARDIZED}) USING (machine) GROUP BY machine"""

OFF_DUTY_DELETION_REPORT = f"""
SELECT machine, count(seq) AS total_rows, count(*) FILTER (redundant) AS deleted_rows,
       total_rows - deleted_rows AS kept_rows, {safe_divide("100 * deleted_rows", "total_rows")} AS percentage_deleted
FROM ({_FILES}) LEFT JOIN ({_MARKED}) USING (machine) GROUP BY machine"""

OFF_DUTY_FLEET_SUMMARY = f"""
SELECT count(*) AS file_count, coalesce(sum(total_rows), 0)::BIGINT AS total_rows,
       coalesce(sum(deleted_rows), 0)::BIGINT AS deleted_rows, coalesce(sum(kept_rows), 0)::BIGINT AS kept_rows,
       avg(percentage_deleted) AS mean_pct_deleted, max(percentage_deleted) AS max_pct_deleted,
       min(percentage_deleted) AS min_pct_deleted, count(*) FILTER (deleted_rows = 0) AS files_without_deletion,
       {safe_divide("100 * sum(deleted_rows)", "sum(total_rows)")} AS overall_deleted_pct,
       {safe_divide("100 * sum(kept_rows)", "sum(total_rows)")} AS overall_kept_pct
FROM ({OFF_DUTY_DELETION_REPORT})"""

PREPARE_CARRYING_DATASET = f"""
SELECT machine, seq, {SAMPLE_FIELDS}, flag AS carrying FROM ({with_default_carrying_flag(with_scaled_height(RAW_FORKLIFTS))})"""

STAGE_COUNTS = f"""
SELECT *, {DATA_VERSION} AS data_version FROM (
    SELECT 'raw_csv' AS stage_name, (SELECT count(*) FROM ({_FILES})) AS file_count, count(*) AS row_count
    FROM ({_PARSED})
    UNION ALL SELECT 'with_headers', (SELECT count(*) FROM ({_FILES})), count(*) FROM ({_STANDARDIZED})
    UNION ALL SELECT unnest(['height_cleaned', 'carrying']), count(DISTINCT machine), count(*)
              FROM ({with_scaled_height(RAW_FORKLIFTS)}))"""

RAW_SNAPSHOT = f"""
SELECT file_path[11:] AS relative_path, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_count,
       regexp_full_match(file_path, 'real_data/[^/]*[.]csv') AS is_input, {DATA_VERSION} AS data_version
FROM raw_lines WHERE starts_with(file_path, 'real_data/') GROUP BY file_path"""

DELIVERY_AUDIT = f"""
WITH judged AS (
    SELECT *, t < max(t) OVER (PARTITION BY machine ORDER BY commit_no
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late,
           t IS NOT NULL AND row_number() OVER (PARTITION BY machine, t ORDER BY commit_no, seq) > 1 AS resent
    FROM ({TELEMETRY}))
SELECT commit_no, min(commit_id) AS commit_id, count(seq) AS sample_count, count(DISTINCT machine) AS machine_count,
       count(seq) - count(t) AS untimed_samples, count(*) FILTER (late) AS late_samples,
       count(*) FILTER (resent) AS resent_samples, (min(epoch_us(created_at)) - min(t)) / 1e6 AS max_delay_s
FROM judged FULL JOIN (SELECT DISTINCT * FROM data_commits) USING (commit_no) GROUP BY commit_no"""

COMMIT_LEDGER = f"""
WITH deliveries AS (SELECT machine, commit_no AS added_by, count(*) AS lines FROM ({_INPUT_LINES}) GROUP BY ALL)
SELECT commit_no, commit_id AS run_key, coalesce(commit_message, '') AS run_message,
       coalesce(sum(lines) FILTER (added_by = commit_no), 0)::BIGINT AS new_lines,
       count(*) FILTER (added_by = commit_no) AS touched_files,
       coalesce(sum(lines), 0)::BIGINT AS total_lines, count(DISTINCT machine) AS total_files
FROM (SELECT DISTINCT * FROM data_commits) LEFT JOIN deliveries ON added_by <= commit_no
GROUP BY commit_no, commit_id, commit_message"""

_HEADERED_LINES = f"""
SELECT file_name, seq, cells, arg_min(cells, seq) OVER (PARTITION BY file_name) AS header,
       seq = min(seq) OVER (PARTITION BY file_name) AS is_header
FROM (SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
      FROM headered_lines WHERE {trim_whitespace("line_text")} != '')"""
_HEADER_NAMES = (
    "FFFID",
    "Height",
    "Load",
    "OnDuty",
    "Timestamp",
    "Latitude",
    "Longitude",
    "Speed",
)
HEADERED_ROWS = with_parsed_fields(
    f"SELECT * FROM ({_HEADERED_LINES}) WHERE NOT is_header",
    [f"cells[list_position(header, '{name}')]" for name in _HEADER_NAMES],
)
HEADERED_FORKLIFTS = f"""
SELECT *, file_name[:-14] AS machine FROM ({HEADERED_ROWS}) WHERE suffix(file_name, '_forklift.csv')"""

READ_HEADERED_FILES = (
    f"SELECT machine, seq, {SAMPLE_FIELDS} FROM ({HEADERED_FORKLIFTS})"
)

VALIDATE_HEADERED_FILES = f"""
WITH checks AS (
    SELECT file_name, job.name AS job_name,
           list_filter(job.needs, lambda name: NOT coalesce(list_contains(header, name), false)) AS missing_columns
    FROM (SELECT DISTINCT file_name, unnest([
              {{'name': 'height_cleaning', 'needs': ['Timestamp', 'Height']}},
              {{'name': 'load_health', 'needs': ['Timestamp', 'Load']}},
              {{'name': 'carrying', 'needs': ['Timestamp', 'Load']}},
              {{'name': 'carrying_report', 'needs': ['Timestamp', 'Carrying']}},
              {{'name': 'carrying_diagnostics', 'needs': ['Timestamp', 'Load', 'Carrying']}},
              {{'name': 'safety', 'needs': ['Timestamp', 'Height', 'Speed']}}]) AS job
          FROM headered_lines WHERE suffix(file_name, '_forklift.csv'))
    LEFT JOIN (SELECT file_name, header FROM ({_HEADERED_LINES}) WHERE is_header) USING (file_name))
SELECT file_name, job_name, missing_columns, count(seq) AS total_rows,
       count(seq) FILTER (len(missing_columns) = 0 AND CASE job_name
           WHEN 'carrying' THEN true
           WHEN 'height_cleaning' THEN t IS NOT NULL AND height IS NOT NULL
           WHEN 'safety' THEN t IS NOT NULL AND height IS NOT NULL AND speed IS NOT NULL
           ELSE t IS NOT NULL END) AS usable_rows
FROM checks LEFT JOIN ({HEADERED_ROWS}) USING (file_name) GROUP BY file_name, job_name, missing_columns"""
