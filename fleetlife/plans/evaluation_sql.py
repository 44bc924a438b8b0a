"""Reference SQL for the jobs in ``evaluation``. The approximate quantiles have no reference query."""

_RMSE = "sqrt(avg(error * error))"

SCORED_CTE = """
lives AS (SELECT dataset, unit_id, max(cycle) AS last_cycle FROM telemetry GROUP BY ALL),
logged AS (SELECT DISTINCT * FROM forecasts),
scored AS (
    SELECT run_id, dataset, rul_cap, unit_id, cycle, prediction, least(last_cycle - cycle, rul_cap) AS rul,
           prediction - rul AS error
    FROM logged JOIN model_runs USING (run_id) JOIN lives USING (dataset, unit_id) WHERE isfinite(prediction))"""

_RUN_METRICS_CTE = f"""{SCORED_CTE},
measured AS (
    SELECT run_id, count(*) AS n_scored, avg(error * error) AS mse, {_RMSE} AS rmse, avg(abs(error)) AS mae,
           CASE WHEN min(rul) < max(rul) THEN 1 - avg(error * error) / var_pop(rul) END AS r2
    FROM scored GROUP BY run_id)"""

RUN_METRICS = f"""
WITH {_RUN_METRICS_CTE}
SELECT run_id, dataset, model, coalesce(n_scored, 0) AS n_scored,
       (SELECT count(*) FROM logged WHERE logged.run_id = r.run_id) - coalesce(measured.n_scored, 0) AS n_skipped,
       mse, rmse, mae, r2
FROM model_runs r LEFT JOIN measured USING (run_id)
"""

RUN_LEADERBOARD = f"""
WITH {_RUN_METRICS_CTE},
entries AS (
    SELECT dataset, run_id::VARCHAR AS entry, model, rul_cap, rmse, mae FROM model_runs JOIN measured USING (run_id)
    UNION ALL
    SELECT dataset, 'baseline', NULL, 125, baseline_rmse, NULL FROM baselines WHERE baseline_rmse IS NOT NULL)
SELECT *, (rank() OVER (PARTITION BY dataset, rul_cap ORDER BY round(rmse, 6)))::INTEGER AS place FROM entries
"""

BEST_RUN_PER_STUDY = f"""
WITH {_RUN_METRICS_CTE}
SELECT run_id, dataset, study, model, max_depth, max_iter, rmse, count(*) OVER (PARTITION BY dataset, study) AS n_runs
FROM model_runs JOIN measured USING (run_id)
QUALIFY row_number() OVER (PARTITION BY dataset, study ORDER BY round(rmse, 6), run_id) = 1
"""

GAP_TO_BASELINE = f"""
WITH {_RUN_METRICS_CTE}
SELECT run_id, dataset, rmse, baseline_rmse, rmse - baseline_rmse AS diff, rmse < baseline_rmse AS better
FROM model_runs LEFT JOIN measured USING (run_id) LEFT JOIN baselines USING (dataset) WHERE model = 'lstm'
"""

PREDICTION_TRACES = f"""
WITH {SCORED_CTE}
SELECT run_id, dataset, unit_id, cycle, row_number() OVER (PARTITION BY run_id, unit_id ORDER BY cycle) AS position,
       rul AS actual_rul, prediction AS predicted_rul, error
FROM scored
"""

ERROR_BY_LIFE_STAGE = f"""
WITH {SCORED_CTE}
SELECT run_id, least(25 * floor(rul / 25), 125)::BIGINT AS stage, count(*) AS n_scored, avg(error) AS bias,
       avg(abs(error)) AS mae, {_RMSE} AS rmse, count(*) FILTER (error > 0) / count(*) AS over_share
FROM scored GROUP BY ALL
"""

WORST_PREDICTED_UNITS = f"""
WITH {SCORED_CTE},
units AS (
    SELECT run_id, dataset, unit_id, count(*) AS n_scored, {_RMSE} AS rmse, avg(error) AS bias
    FROM scored GROUP BY ALL)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY round(rmse, 6) DESC, unit_id))::INTEGER AS place,
       dataset, unit_id, n_scored, rmse, bias
FROM units QUALIFY place <= 10
"""

FORECAST_JITTER = f"""
WITH {SCORED_CTE},
smoothed AS (
    SELECT *, avg(prediction) OVER (PARTITION BY run_id, unit_id ORDER BY cycle ROWS 9 PRECEDING) AS smooth
    FROM scored),
steps AS (
    SELECT *, prediction - lag(prediction) OVER series AS jump, smooth - lag(smooth) OVER series AS smooth_jump
    FROM smoothed WINDOW series AS (PARTITION BY run_id, unit_id ORDER BY cycle))
SELECT run_id, count(jump) AS n_steps, avg(abs(jump)) AS jitter, avg(abs(smooth_jump)) AS smoothed_jitter,
       {_RMSE} AS rmse, sqrt(avg((smooth - rul) ^ 2)) AS smoothed_rmse
FROM steps GROUP BY run_id
"""

COMPARE_RUNS_ON_SHARED_ROWS = f"""
WITH {SCORED_CTE}
SELECT a.run_id AS run_a, b.run_id AS run_b, dataset, count(*) AS n_shared,
       sqrt(avg(a.error ^ 2)) AS rmse_a, sqrt(avg(b.error ^ 2)) AS rmse_b,
       count(*) FILTER (abs(b.error) - abs(a.error) > 1e-9) AS wins_a,
       count(*) FILTER (abs(a.error) - abs(b.error) > 1e-9) AS wins_b
FROM scored a JOIN scored b USING (dataset, unit_id, cycle)
WHERE a.run_id < b.run_id AND a.rul_cap IS NOT DISTINCT FROM b.rul_cap
GROUP BY ALL
"""
