"""Reference SQL for the final output of the ``landing`` job, computed over the full table."""

from fleetlife.plans.shared_sql import VALID_LINES_CTE

STREAM_LOG_INGEST = f"""
WITH {VALID_LINES_CTE}
SELECT delivery_id, dataset, unit_id, count(*) AS n_lines, count(DISTINCT cycle) AS n_cycles,
       min(cycle) AS first_cycle, max(cycle) AS last_cycle, avg(sensor_2) AS mean_sensor_2
FROM good_lines GROUP BY ALL
"""
