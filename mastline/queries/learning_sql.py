"""DuckDB SQL for the queries in :mod:`mastline.queries.learning` that need no sampling or model fitting."""

from __future__ import annotations

from mastline.queries.common_sql import (
    LABELLED,
    with_default_carrying_flag,
    safe_divide,
    trim_whitespace,
)
from mastline.queries.height_sql import SCALED
from mastline.queries.ingestion_sql import HEADERED_ROWS

_FEATURES = ("height", "load_value", "speed", "on_duty")
_FILLED = ", ".join(f"coalesce({name}, 0) AS {name}" for name in _FEATURES)

TRAINING_ROWS = f"SELECT machine, seq, {_FILLED}, carrying::INT AS target FROM ({LABELLED}) WHERE carrying IS NOT NULL"

BUILD_TRAINING_TABLE = f"""
SELECT file_name AS source_file, seq, {_FILLED}, (label IN ('true', '1'))::INT AS target
FROM (SELECT *, lower({trim_whitespace("cells[list_position(header, 'Carrying')]")}) AS label FROM ({HEADERED_ROWS}))
WHERE contains(file_name, '_forklift') AND suffix(file_name, '.csv') AND label IN ('true', '1', 'false', '0')"""

_Z_SCORES = ", ".join(
    f"""({name} - avg({name}) FILTER (is_training) OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (is_training) OVER (), 0), 1) AS z_{name}"""
    for name in _FEATURES
)
STANDARDIZE_FEATURES = f"""
SELECT machine, seq, is_training, {_Z_SCORES}
FROM (SELECT machine, seq, carrying IS NOT NULL AS is_training, {_FILLED} FROM ({LABELLED}))
QUALIFY bool_or(is_training) OVER ()"""

CLASSIFICATION_METRICS = f"WITH judged AS ({with_default_carrying_flag(LABELLED)})" + " UNION ALL ".join(
    f"""SELECT '{name}' AS predictor, count(*) FILTER ({prediction} AND carrying) AS tp,
               count(*) FILTER ({prediction} AND NOT carrying) AS fp, count(*) FILTER (NOT {prediction} AND carrying) AS fn,
               count(*) FILTER (NOT {prediction} AND NOT carrying) AS tn, {safe_divide("tp", "tp + fp")} AS precision_score,
               {safe_divide("tp", "tp + fn")} AS recall_score, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
        FROM judged"""
    for name, prediction in (
        ("raw_load", "coalesce(load_value > 0.5, false)"),
        ("debounced", "flag"),
    )
)

_AS_VALUES = f"UNPIVOT (value FOR feature IN ({', '.join(_FEATURES)}))"
FEATURE_DRIFT_REPORT = f"""
WITH known AS MATERIALIZED (SELECT feature, value, count(*) AS usual FROM ({TRAINING_ROWS}) {_AS_VALUES} GROUP BY ALL),
arrived AS MATERIALIZED (
    SELECT commit_no, feature, value, count(*) AS own
    FROM (SELECT commit_no, {_FILLED} FROM ({SCALED})) {_AS_VALUES} GROUP BY ALL),
pooled AS (
    SELECT *, 0 AS usual FROM arrived
    UNION ALL SELECT commit_no, feature, value, 0, usual
              FROM known JOIN (SELECT DISTINCT commit_no, feature FROM arrived) USING (feature))
SELECT commit_no, feature, sum(own)::BIGINT AS sample_count, fsum(value * usual) / sum(usual) AS training_mean,
       fsum(value * own) / sum(own) AS commit_mean,
       sum(if(value BETWEEN low AND high, 0, own))::BIGINT AS outside_samples, max(abs(gap)) AS ks_distance
FROM (SELECT *, sum(own) OVER so_far / sum(own) OVER whole - sum(usual) OVER so_far / sum(usual) OVER whole AS gap
      FROM pooled WINDOW whole AS (PARTITION BY commit_no, feature), so_far AS (whole ORDER BY value))
JOIN (SELECT feature, min(value) AS low, max(value) AS high FROM known GROUP BY feature) USING (feature)
GROUP BY commit_no, feature"""
