"""DuckDB SQL for the queries in :mod:`mastline.queries.height`."""

from __future__ import annotations

from mastline.queries.common_sql import (
    MACHINE_WINDOW,
    SAMPLE_FIELDS,
    TELEMETRY,
    with_scaled_height,
)

VALID = f"SELECT * FROM ({TELEMETRY}) WHERE t IS NOT NULL AND height IS NOT NULL"
SCALED = with_scaled_height(TELEMETRY)
DROPPED = f"SELECT * FROM ({VALID}) WHERE height BETWEEN 0 AND 6.7e0"
CLIPPED = (
    f"SELECT * REPLACE (least(greatest(height, 0), 6.7e0) AS height) FROM ({VALID})"
)

CLEAN_HEIGHT = f"SELECT machine, seq, {SAMPLE_FIELDS} FROM ({SCALED})"

HEIGHT_DROP = f"SELECT machine, seq, {SAMPLE_FIELDS} FROM ({DROPPED})"

HEIGHT_CLIP = f"SELECT machine, seq, {SAMPLE_FIELDS} FROM ({CLIPPED})"

HEIGHT_CLEAN_STATS = f"""
WITH counts AS (
    SELECT machine, count(height) FILTER (t IS NOT NULL) AS valid, count(*) - valid AS null_rows,
           count(*) FILTER (t IS NOT NULL AND height NOT BETWEEN 0 AND 6.7e0) AS outliers,
           count(DISTINCT height) FILTER (t IS NOT NULL) = 1 AS flat
    FROM ({TELEMETRY}) GROUP BY machine)
SELECT machine, 'drop' AS height_mode, null_rows, valid - outliers AS written, outliers AS removed,
       0::BIGINT AS adjusted, valid = outliers AS failed FROM counts
UNION ALL SELECT machine, 'clip', null_rows, valid, 0, outliers, false FROM counts
UNION ALL SELECT machine, 'scale', null_rows, if(flat, 0, valid), 0, if(flat, 0, valid), flat FROM counts"""

HEIGHT_TIMELINE = f"""
SELECT machine, seq, row_number() OVER {MACHINE_WINDOW} AS sample_no, make_timestamp(t) AS ts, height AS raw_height,
       cleaned_height
FROM ({TELEMETRY}) LEFT JOIN (SELECT machine, seq, height AS cleaned_height FROM ({SCALED})) USING (machine, seq)
WHERE t IS NOT NULL"""

HEIGHT_ENVELOPE = f"""
SELECT machine, slot_no, make_timestamp(min(t)) AS start_ts, make_timestamp(max(t)) AS end_ts,
       count(*) AS sample_count, min(height) AS min_height, max(height) AS max_height
FROM (SELECT *, (t - min(t) OVER own) // ((max(t) OVER own - min(t) OVER own) // 1000 + 1) + 1 AS slot_no
      FROM ({VALID}) WINDOW own AS (PARTITION BY machine))
GROUP BY machine, slot_no"""

CLEAN_HEIGHT_ROBUST_RANGE = f"""
SELECT machine, seq, source_min, source_max,
       least(greatest((height - source_min) / (source_max - source_min), 0), 1) * 6.7e0 AS height,
       height NOT BETWEEN source_min AND source_max AS capped
FROM ({VALID})
JOIN (SELECT machine, list(height ORDER BY height)[(count(*) + 99) // 100] AS source_min,
             list(height ORDER BY height)[(99 * count(*) + 99) // 100] AS source_max
      FROM ({VALID}) GROUP BY machine) USING (machine)
WHERE source_max > source_min"""
