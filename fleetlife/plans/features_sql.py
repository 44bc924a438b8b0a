"""Reference SQL for the jobs in ``features``."""

from fleetlife.operators.recipes import (
    ENRICHED,
    SMOOTHED_FEATURES,
    FEATURES_WITH_SETTINGS,
)
from fleetlife.plans.shared_sql import (
    LABELLED_CTE,
    UNIT_WINDOW,
    ROLLING_MEANS,
    SPLIT_CTE,
    ROLLING_WINDOW,
    format_columns,
)
from fleetlife.schema import SELECTED_SENSORS, SETTINGS

_STD = f"stddev_samp({{c}}) OVER ({ROLLING_WINDOW})"
_DELTA = f"{{c}} - lag({{c}}) OVER ({UNIT_WINDOW})"
_NOT_NULL = "{c} IS NOT NULL"

# Clamp the mean to the window's min and max so that identical values average to exactly that value.
_MEAN, _LEAST, _MOST = (
    f"{aggregate}({{c}}) OVER ({ROLLING_WINDOW})" for aggregate in ("avg", "min", "max")
)
_CLAMPED_MEAN = f"least(greatest({_MEAN}, {_LEAST}), {_MOST})"

_LOW = "min({c}) OVER (PARTITION BY dataset)"
_HIGH = "max({c}) OVER (PARTITION BY dataset)"
_SCALED = f"({{c}} - {_LOW}) / nullif({_HIGH} - {_LOW}, 0)"

LABEL_REMAINING_LIFE = f"""
WITH {LABELLED_CTE}
SELECT dataset, unit_id, cycle, last_cycle, last_cycle - cycle AS rul_uncapped, rul,
       {format_columns("{c}", SETTINGS + SELECTED_SENSORS)}
FROM labelled
"""

PUBLISH_SMOOTHED_FEATURES = f"WITH {LABELLED_CTE} SELECT dataset, unit_id, cycle, rul, {ROLLING_MEANS} FROM labelled"

ROLLING_SPREAD_AND_CHANGE = f"""
WITH {LABELLED_CTE}
SELECT dataset, unit_id, cycle, {format_columns(_STD + " AS {c}_std")}, {format_columns(_DELTA + " AS {c}_delta")} FROM labelled
"""

_ENRICHED_CTE = f"""{SPLIT_CTE},
windowed AS (
    SELECT dataset, unit_id, cycle, rul, split, {format_columns(_CLAMPED_MEAN + " AS {c}_mean")},
           {format_columns(f"coalesce({_STD}, 0) AS {{c}}_std")}, {format_columns(f"coalesce({_DELTA}, 0) AS {{c}}_delta")}
    FROM sided),
enriched AS (
    SELECT dataset, unit_id, cycle, rul, split, {format_columns(f"coalesce({_SCALED}, 0) AS {{c}}", ENRICHED)}
    FROM windowed WHERE {format_columns(_NOT_NULL, SMOOTHED_FEATURES, " AND ")})"""

ENRICHED_FEATURES = f"WITH {_ENRICHED_CTE} SELECT * EXCLUDE (split) FROM enriched"

SCALED_SENSOR_VECTORS = f"""
WITH {LABELLED_CTE}
SELECT dataset, unit_id, cycle, rul, [{format_columns(f"coalesce({_SCALED}, 0.5)")}] AS features
FROM labelled WHERE {format_columns(_NOT_NULL, between=" AND ")}
"""

_NORM = "({c} - min({c}) OVER same_regime) / (max({c}) OVER same_regime - min({c}) OVER same_regime + 1e-8)"

_NORMALISED_CTE = f"""{LABELLED_CTE},
normalised AS (
    SELECT dataset, unit_id, cycle, rul, regime, {format_columns(f"CASE WHEN regime IS NOT NULL THEN {_NORM} END AS {{c}}_norm")}
    FROM labelled WINDOW same_regime AS (PARTITION BY dataset, regime))"""

NORMALISE_WITHIN_REGIME = (
    f"WITH {_NORMALISED_CTE} SELECT * EXCLUDE (rul) FROM normalised"
)

REGIME_RECIPE_FEATURES = f"""
WITH {_NORMALISED_CTE}
SELECT dataset, unit_id, cycle, rul, regime, {format_columns(f"avg({{c}}_norm) OVER ({ROLLING_WINDOW}) AS {{c}}_norm_mean")}
FROM normalised
"""

SETTINGS_RECIPE_FEATURES = f"""
WITH {LABELLED_CTE},
means AS (
    SELECT dataset, unit_id, cycle, rul, {format_columns(_CLAMPED_MEAN + " AS {c}_mean", SETTINGS + SELECTED_SENSORS)} FROM labelled)
SELECT dataset, unit_id, cycle, rul, [{format_columns(f"coalesce({_SCALED}, 0.5)", FEATURES_WITH_SETTINGS)}] AS features
FROM means WHERE {format_columns(_NOT_NULL, FEATURES_WITH_SETTINGS, " AND ")}
"""

SCALE_ON_TRAINING_UNITS = f"""
WITH {SPLIT_CTE},
ranges AS (
    SELECT dataset, {format_columns("min({c}) AS {c}_low, max({c}) - min({c}) AS {c}_span")}
    FROM sided WHERE split = 'train' GROUP BY dataset)
SELECT dataset, unit_id, cycle, split, {format_columns("({c} - {c}_low) / if({c}_span = 0, 1, {c}_span) AS {c}_scaled")}
FROM sided LEFT JOIN ranges USING (dataset)
"""

_SEQUENCE_WINDOW = f"{UNIT_WINDOW} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING"

TRAINING_SEQUENCES = f"""
WITH {_ENRICHED_CTE}
SELECT dataset, unit_id, cycle, rul, list([{format_columns("{c}", SMOOTHED_FEATURES)}]) OVER ({_SEQUENCE_WINDOW}) AS seq
FROM enriched QUALIFY row_number() OVER ({UNIT_WINDOW}) > 30
"""

EXPORT_ENRICHED_SEQUENCES = f"""
WITH {_ENRICHED_CTE},
samples AS (
    SELECT dataset, split, unit_id, rul, {format_columns(f"avg({{c}}) OVER ({_SEQUENCE_WINDOW}) AS {{c}}", ENRICHED)}
    FROM enriched QUALIFY row_number() OVER ({UNIT_WINDOW}) > 30)
SELECT dataset, split, count(DISTINCT unit_id) AS n_units, count(*) AS n_samples, 30 AS n_steps, 42 AS n_features,
       sum(rul)::BIGINT AS sum_rul, [{format_columns("avg({c})", ENRICHED)}] AS feature_means
FROM samples GROUP BY dataset, split
"""

EVENT_PANEL_FEATURES = """
WITH cleaned AS (
    SELECT DISTINCT user_id AS unit_id, ts, event_id, CASE WHEN isfinite(value) THEN value END AS value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT unit_id, row_number() OVER history AS cycle, event_id,
       least(count(*) OVER (PARTITION BY unit_id) - row_number() OVER history, 40) AS rul,
       avg(value) OVER (history ROWS 9 PRECEDING) AS value_mean,
       stddev_samp(value) OVER (history ROWS 9 PRECEDING) AS value_std,
       value - lag(value) OVER history AS value_delta
FROM cleaned WINDOW history AS (PARTITION BY unit_id ORDER BY ts, event_id, value NULLS LAST)
"""
