"""Reference SQL for the jobs in ``explore``."""

from fleetlife.plans.shared_sql import (
    LABELLED_CTE,
    UNIT_WINDOW,
    READINGS_CTE,
    format_columns,
    unpivot_sql,
)
from fleetlife.schema import CHANNELS, SENSORS

FLEET_SUMMARY = f"""
WITH {LABELLED_CTE},
units AS (
    SELECT dataset, unit_id, count(*) AS n, max(cycle) AS life, count(*) FILTER (last_cycle - cycle > 125) AS n_capped
    FROM labelled GROUP BY ALL)
SELECT dataset, count(*) AS n_units, sum(n)::BIGINT AS n_readings, min(life) AS min_life, max(life) AS max_life,
       avg(life) AS mean_life, median(life::DOUBLE) AS median_life, sum(n_capped) / sum(n) AS capped_share
FROM units GROUP BY dataset
"""

AUDIT_TRAJECTORIES = f"""
WITH steps AS (SELECT *, cycle - lag(cycle) OVER ({UNIT_WINDOW}) - 1 AS gap FROM telemetry),
units AS (
    SELECT dataset, unit_id, count(*) AS n_rows, count(DISTINCT cycle) AS n_readings,
           min(cycle) AS first_cycle, max(cycle) AS last_cycle, sum(greatest(gap, 0))::BIGINT AS n_missing,
           greatest(max(gap), 0) AS longest_gap,
           count(DISTINCT cycle) FILTER ({format_columns("{c} IS NULL", between=" OR ")}) AS n_incomplete
    FROM steps GROUP BY ALL)
SELECT *, first_cycle = 1 AND n_rows = n_readings AND n_missing = 0 AND n_incomplete = 0 AS clean FROM units
"""

PREVIEW_LABELLED_ROWS = f"""
WITH {LABELLED_CTE}
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY unit_id, cycle))::INTEGER AS position,
       unit_id, cycle, rul, {format_columns("{c}", CHANNELS)}
FROM labelled QUALIFY position <= 10
"""

UNIT_SENSOR_TRACE = f"""
WITH {READINGS_CTE}
SELECT cycle, row_number() OVER (ORDER BY cycle) AS position, sensor_2 AS value
FROM readings WHERE dataset = 'FD001' AND unit_id = 1
"""

FLEET_SENSOR_TRACES = f"""
WITH {READINGS_CTE}
SELECT dataset, unit_id, floor(cycle / 1000)::BIGINT AS segment, count(*)::INTEGER AS n_points,
       list(cycle ORDER BY cycle) AS cycles, list(sensor_2 ORDER BY cycle) AS readings
FROM readings WHERE sensor_2 IS NOT NULL GROUP BY 1, 2, 3
"""

THIN_SENSOR_TRACES = f"""
WITH {READINGS_CTE},
bucketed AS (
    SELECT dataset, unit_id, cycle,
           (50 * (row_number() OVER ({UNIT_WINDOW}) - 1) // count(*) OVER (PARTITION BY dataset, unit_id))::INTEGER AS bucket,
           sensor_2 AS value
    FROM readings WHERE sensor_2 IS NOT NULL)
SELECT * FROM bucketed
QUALIFY row_number() OVER (PARTITION BY dataset, unit_id, bucket ORDER BY value, cycle) = 1
     OR row_number() OVER (PARTITION BY dataset, unit_id, bucket ORDER BY value DESC, cycle) = 1
"""

_SENSOR_VALUES_CTE = f"""{LABELLED_CTE},
sensor_values AS ({unpivot_sql("labelled", "dataset, unit_id, cycle, regime, rul", "sensor", SENSORS)})"""

SENSORS_BY_RUL = f"""
WITH {_SENSOR_VALUES_CTE}
SELECT dataset, unit_id, cycle, sensor, rul, value FROM sensor_values WHERE value IS NOT NULL
"""

DEGRADATION_CURVES = f"""
WITH {_SENSOR_VALUES_CTE}
SELECT dataset, regime, sensor, rul, count(*) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM sensor_values WHERE value IS NOT NULL AND regime IS NOT NULL GROUP BY ALL
"""

SCREEN_FLAT_CHANNELS = f"""
WITH {READINGS_CTE}
SELECT dataset, channel, count(value) AS n_values, count(*) - count(value) AS n_null,
       min(value) AS min_value, max(value) AS max_value, min(value) = max(value) AS flat
FROM ({unpivot_sql("readings", "dataset", "channel", CHANNELS)}) GROUP BY ALL
"""

SCREEN_FLAT_SENSORS_BY_REGIME = f"""
WITH {_SENSOR_VALUES_CTE},
regimes AS (
    SELECT dataset, sensor, regime, min(value) AS low, max(value) AS high
    FROM sensor_values WHERE regime IS NOT NULL GROUP BY ALL),
sensors AS (
    SELECT dataset, sensor, count(low) AS n_regimes,
           max(high) - min(low) AS overall_range, max(high - low) AS widest_range
    FROM regimes GROUP BY ALL)
SELECT *, CASE WHEN n_regimes = 0 THEN 'empty' WHEN overall_range = 0 THEN 'flat'
               WHEN widest_range = 0 THEN 'regime_only' ELSE 'varies' END AS verdict
FROM sensors
"""

RANK_SENSORS_BY_WEAR_SIGNAL = f"""
WITH {_SENSOR_VALUES_CTE},
residuals AS (
    SELECT dataset, sensor, rul, value - avg(value) OVER same_regime AS residual,
           min(value) OVER same_regime < max(value) OVER same_regime AS varies
    FROM sensor_values WHERE value IS NOT NULL AND regime IS NOT NULL
    WINDOW same_regime AS (PARTITION BY dataset, sensor, regime)),
measured AS (
    SELECT dataset, sensor, count(*) AS n_values,
           CASE WHEN bool_or(varies) AND min(rul) < max(rul) THEN corr(residual, rul) END AS correlation
    FROM residuals GROUP BY ALL)
SELECT dataset, sensor, coalesce(n_values, 0) AS n_values, correlation,
       CASE WHEN correlation IS NOT NULL THEN row_number() OVER (
           PARTITION BY dataset ORDER BY round(abs(correlation), 6) DESC NULLS LAST, sensor[8:]::INTEGER)
       END::INTEGER AS place
FROM (SELECT DISTINCT dataset, sensor FROM sensor_values) LEFT JOIN measured USING (dataset, sensor)
"""
