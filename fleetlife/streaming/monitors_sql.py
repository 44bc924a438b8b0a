"""Reference SQL for the final output of the ``monitors`` jobs over the full feed. Linear scoring is not covered."""

from fleetlife.plans.shared_sql import READINGS_CTE, format_columns, unpivot_sql
from fleetlife.schema import CHANNELS, SELECTED_SENSORS

_MESSAGES_CTE = """
messages AS (
    SELECT DISTINCT *, try_cast(floor(setting_1 + 0.5) AS BIGINT) AS regime FROM service_feed)"""

STREAM_DAILY_ACTIVITY = f"""
WITH {_MESSAGES_CTE}
SELECT dataset, make_timestamp(epoch_us(flown_at))::DATE AS flight_day, count(*) AS n_messages,
       count(DISTINCT (unit_id, cycle)) AS n_flights, count(DISTINCT unit_id) AS n_units,
       count(*) FILTER (epoch_us(received_at) - epoch_us(flown_at) > 86400000000) AS n_late,
       count(*) FILTER (NOT coalesce({format_columns("isfinite({c})", between=" AND ")}, false)) AS n_incomplete
FROM messages WHERE dataset IS NOT NULL AND unit_id IS NOT NULL AND cycle IS NOT NULL AND flown_at IS NOT NULL
GROUP BY ALL
"""

STREAM_RUNNING_RANGES = f"""
WITH {_MESSAGES_CTE},
finite AS (
    SELECT dataset, channel, CASE WHEN isfinite(value) THEN value END AS value
    FROM ({unpivot_sql("messages", "dataset", "channel", CHANNELS)}) WHERE dataset IS NOT NULL)
SELECT dataset, channel, count(value) AS n_values, count(*) - count(value) AS n_faulty,
       min(value) AS min_value, max(value) AS max_value, min(value) = max(value) AS flat
FROM finite GROUP BY ALL
"""

STREAM_OUT_OF_RANGE_READINGS = f"""
WITH {READINGS_CTE}, {_MESSAGES_CTE},
ranges AS (
    SELECT dataset, regime, sensor, min(value) AS min_value, max(value) AS max_value
    FROM ({unpivot_sql("readings", "dataset, regime", "sensor", SELECTED_SENSORS)}) GROUP BY ALL)
SELECT message_id, sensor, dataset, unit_id, cycle, regime, value, min_value, max_value,
       (value - min_value) / (max_value - min_value + 1e-8) AS normalised
FROM ({unpivot_sql("messages", "message_id, dataset, unit_id, cycle, regime", "sensor", SELECTED_SENSORS)})
JOIN ranges USING (dataset, regime, sensor)
WHERE isfinite(value) AND value NOT BETWEEN min_value AND max_value
"""
