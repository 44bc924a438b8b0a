"""Batch SQL equivalents of the streaming jobs in ``tables``, over the full feed. Network forecasts are not covered."""

from fleetlife.plans.shared_sql import UNIT_WINDOW, ROLLING_WINDOW, format_columns
from fleetlife.schema import CHANNELS

CURRENT_READINGS_CTE = f"""
current_readings AS (
    SELECT dataset, unit_id, cycle, message_id, received_at, flown_at,
           {format_columns("CASE WHEN isfinite({c}) THEN {c} END AS {c}", CHANNELS)}
    FROM service_feed WHERE dataset IS NOT NULL AND unit_id IS NOT NULL AND cycle IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, unit_id, cycle ORDER BY received_at DESC, message_id DESC) = 1)"""

STREAM_UPSERT_READINGS = f"WITH {CURRENT_READINGS_CTE} SELECT * FROM current_readings"

STREAM_ROLLING_FEATURES = f"""
WITH {CURRENT_READINGS_CTE}
SELECT dataset, unit_id, cycle,
       [{format_columns(f"avg({{c}}) OVER ({ROLLING_WINDOW})")}] AS means,
       [{format_columns(f"coalesce(stddev_samp({{c}}) OVER ({ROLLING_WINDOW}), 0)")}] AS stds,
       [{format_columns(f"coalesce({{c}} - lag({{c}}) OVER ({UNIT_WINDOW}), 0)")}] AS deltas
FROM current_readings
"""

STREAM_LABELS_ON_FAILURE = f"""
WITH {CURRENT_READINGS_CTE},
current_notices AS (
    SELECT * FROM failure_notices WHERE dataset IS NOT NULL AND unit_id IS NOT NULL AND failed_cycle IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, unit_id ORDER BY reported_at DESC, notice_id DESC) = 1)
SELECT dataset, unit_id, cycle, message_id, notice_id, least(failed_cycle - cycle, 125) AS rul
FROM current_readings JOIN current_notices USING (dataset, unit_id) WHERE cycle <= failed_cycle
"""
