"""Reference SQL for the jobs in ``holdout``. The random splits have no reference query."""

from fleetlife.plans.shared_sql import UNIT_WINDOW, SPLIT_CTE, format_columns
from fleetlife.schema import CHANNELS

RESERVED_UNIT_READINGS = f"""
WITH {SPLIT_CTE} SELECT dataset, unit_id, cycle, {format_columns("{c}", CHANNELS)} FROM sided WHERE split = 'test'
"""

SPLIT_BALANCE = f"""
WITH {SPLIT_CTE},
numbered AS (SELECT *, row_number() OVER ({UNIT_WINDOW}) AS place, count(*) OVER (PARTITION BY dataset) AS fleet FROM sided)
SELECT dataset, split, count(DISTINCT unit_id) AS n_units, count(*) AS n_readings, count(*) / max(fleet) AS share,
       count(*) FILTER (place > 30) AS n_samples, avg(rul) AS mean_rul, stddev_pop(rul) AS std_rul
FROM numbered GROUP BY ALL
"""

SPLIT_VALIDATION_TAIL = f"""
WITH {SPLIT_CTE},
samples AS (SELECT dataset, unit_id, cycle FROM sided WHERE split = 'train' QUALIFY row_number() OVER ({UNIT_WINDOW}) > 30),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY unit_id, cycle) AS position,
           count(*) OVER (PARTITION BY dataset) AS n
    FROM samples)
SELECT * EXCLUDE (n), if(position <= 9 * n // 10, 'train', 'validation') AS split FROM numbered
"""
