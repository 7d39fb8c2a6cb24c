"""DuckDB SQL for the queries in :mod:`mastline.queries.live` that have no batch counterpart."""

from __future__ import annotations

from mastline.queries.carrying_sql import HEIGHT_SENSOR_TRUST
from mastline.queries.common_sql import OVERSPEED, TALL_MOVING, TELEMETRY

HOURLY_SAFETY_COUNTS = f"""
SELECT machine, date_trunc('hour', make_timestamp(t)) AS hour_start, count(*) AS sample_count,
       count(*) FILTER (height > 0.5) AS raised_samples, count(*) FILTER ({OVERSPEED}) AS overspeed_samples,
       count(*) FILTER ({TALL_MOVING}) AS tall_moving_samples, max(speed) AS max_speed
FROM ({TELEMETRY}) WHERE t IS NOT NULL AND height IS NOT NULL AND speed IS NOT NULL GROUP BY machine, hour_start"""

MACHINE_STATUS = f"""
SELECT machine, sample_count, make_timestamp(t) AS last_ts, height AS last_height, load_value AS last_load_value,
       on_duty AS last_on_duty, speed AS last_speed, min_height, max_height, trusted AS height_trusted
FROM (SELECT machine, count(*) AS sample_count, min(height) FILTER (t IS NOT NULL) AS min_height,
             max(height) FILTER (t IS NOT NULL) AS max_height
      FROM ({TELEMETRY}) GROUP BY machine)
JOIN ({HEIGHT_SENSOR_TRUST}) USING (machine)
LEFT JOIN (SELECT * FROM ({TELEMETRY}) WHERE t IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY machine ORDER BY t DESC, seq DESC) = 1) USING (machine)"""
