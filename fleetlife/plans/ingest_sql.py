"""Reference SQL for the jobs in ``ingest``."""

from fleetlife.plans.shared_sql import (
    CHECKED_LINES_CTE,
    DELIVERED_CTE,
    VALID_LINES_CTE,
    LABELLED_CTE,
    LAST_CYCLE,
    ROLLING_MEANS,
    format_columns,
)
from fleetlife.schema import CHANNELS

INGEST_LOG_FILES = f"WITH {DELIVERED_CTE} SELECT * FROM delivered"

QUARANTINE_BAD_LINES = f"""
WITH {CHECKED_LINES_CTE}
SELECT delivery_id, file_name, line_no,
       CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields < 26 THEN 'short'
            WHEN bad_field <= 2 THEN 'bad_key' ELSE 'bad_number' END AS reason,
       n_fields::INTEGER AS n_fields, CASE WHEN n_fields >= 26 THEN bad_field END AS bad_field, line
FROM checked_lines c WHERE c.n_fields < 26 OR c.bad_field IS NOT NULL
"""

AUDIT_LOG_FILES = f"""
WITH {VALID_LINES_CTE},
versions AS (SELECT *, max(delivery_id) OVER (PARTITION BY dataset, unit_id, cycle) AS newest FROM good_lines),
contents AS (
    SELECT delivery_id, file_name, dataset, count(cycle) AS n_well_formed, count(DISTINCT unit_id) AS n_units,
           count(DISTINCT (unit_id, cycle)) FILTER (cycle IS NOT NULL) AS n_readings,
           count(DISTINCT (unit_id, cycle)) FILTER (newest > delivery_id) AS n_superseded
    FROM (SELECT DISTINCT delivery_id, file_name, dataset FROM split_lines)
    LEFT JOIN versions USING (delivery_id, dataset)
    GROUP BY ALL),
listing AS (SELECT delivery_id, file_name, count(*) AS n_lines FROM log_lines GROUP BY ALL)
SELECT delivery_id, file_name, dataset, n_lines, n_well_formed, n_units, n_readings, n_superseded
FROM listing LEFT JOIN contents USING (delivery_id, file_name)
"""

_MERGED_CTE = f"""{LABELLED_CTE}, {DELIVERED_CTE},
merged AS (
    SELECT dataset, unit_id, cycle,
           CASE WHEN d.delivery_id IS NULL THEN 'kept' WHEN l.rul IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
           d.delivery_id, {format_columns("if(d.delivery_id IS NULL, l.{c}, d.{c}) AS {c}", CHANNELS)}, l.rul AS old_rul
    FROM labelled l FULL JOIN delivered d USING (dataset, unit_id, cycle))"""

MERGE_DELIVERIES = f"WITH {_MERGED_CTE} SELECT * EXCLUDE (old_rul) FROM merged"

REFRESH_FEATURES_AFTER_DELIVERY = f"""
WITH {_MERGED_CTE}
SELECT dataset, unit_id, cycle, old_rul, least({LAST_CYCLE} - cycle, 125) AS rul, {ROLLING_MEANS}
FROM merged SEMI JOIN delivered USING (dataset, unit_id)
"""
