"""Evaluation of logged forecasts against the actual remaining useful life (RUL) from the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.life import deltas, mean_deltas, position, rolling_mean
from fleetlife.functions.scalar import capped, finite_or_null
from fleetlife.operators.census import last_cycles
from fleetlife.operators.joins import Lookup
from fleetlife.operators.selection import deduplicate_readings
from fleetlife.operators.trajectories import with_lifecycle_columns
from fleetlife.panel import Panel
from fleetlife.schema import UNIT_KEY

# Forecasts form one time series per run and unit.
FORECASTS = Panel(unit=("dataset", "run_id", "unit_id"))

# Absolute errors within this tolerance of each other count as a tie.
WIN_MARGIN = 1e-9


def label_forecasts(
    forecasts: DataFrame, runs: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return forecasts from registered runs with ``rul`` (capped per run) and ``error``. Duplicates are kept.

    ``error`` is null if a forecast cannot be scored because it is not finite or its unit is unknown.
    """
    run_lookup = Lookup(runs.select("run_id", "dataset", "rul_cap"), ["run_id"])
    registered = run_lookup.join(forecasts, "inner", Panel(unit=("run_id", "unit_id")))
    labelled = Lookup(last_cycles(readings), UNIT_KEY).join(registered)
    return labelled.selectExpr(
        *FORECASTS.key,
        "rul_cap",
        f"{capped('last_cycle - cycle', 'rul_cap')} AS rul",
        f"{finite_or_null('prediction')} AS prediction",
    ).withColumn("error", expr("prediction - rul"))


def get_scored_forecasts(labelled: DataFrame) -> DataFrame:
    """Return the deduplicated forecasts with a non-null ``error``."""
    return deduplicate_readings(labelled.filter("error IS NOT NULL"), FORECASTS)


def forecast_traces(labelled: DataFrame) -> DataFrame:
    """Return actual and predicted RUL, numbered in cycle order within each run and unit."""
    return with_lifecycle_columns(
        labelled.filter("error IS NOT NULL"), position(), panel=FORECASTS
    ).selectExpr(
        "run_id",
        "dataset",
        "unit_id",
        "cycle",
        "position",
        "rul AS actual_rul",
        "prediction AS predicted_rul",
        "error",
    )


def compute_jitter(labelled: DataFrame) -> DataFrame:
    """Compute each run's RMSE and mean absolute change between consecutive predictions, before and after smoothing."""
    columns = ["prediction"]
    with_deltas = with_lifecycle_columns(
        labelled.filter("error IS NOT NULL"),
        deltas(columns),
        rolling_mean(columns),
        mean_deltas(columns),
        panel=FORECASTS,
    )
    return with_deltas.groupBy("run_id").agg(
        expr("count(prediction_delta) AS n_steps"),
        expr("avg(abs(prediction_delta)) AS jitter"),
        expr("avg(abs(prediction_mean_delta)) AS smoothed_jitter"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr("sqrt(avg(pow(prediction_mean - rul, 2))) AS smoothed_rmse"),
    )


def compare_runs_pairwise(labelled: DataFrame) -> DataFrame:
    """Compare each pair of runs with the same fleet and RUL cap on the flights that both predicted.

    Forecasts are collected per flight, at most one per registered run. Run pairs are generated and
    partially aggregated in the same task, so only the per-pair totals are shuffled.
    """
    flights = (
        labelled.filter("error IS NOT NULL")
        .groupBy("dataset", "rul_cap", "unit_id", "cycle")
        .agg(
            expr("sort_array(collect_set(struct(run_id, abs(error) AS miss))) AS runs")
        )
    )
    run_pairs = flights.selectExpr(
        "dataset", "runs", "posexplode(runs) AS (i, a)"
    ).selectExpr("dataset", "a", "explode(slice(runs, i + 2, size(runs))) AS b")
    return run_pairs.groupBy(
        expr("a.run_id AS run_a"), expr("b.run_id AS run_b"), "dataset"
    ).agg(
        expr("count(*) AS n_shared"),
        expr("sqrt(avg(a.miss * a.miss)) AS rmse_a"),
        expr("sqrt(avg(b.miss * b.miss)) AS rmse_b"),
        expr(f"count_if(b.miss - a.miss > {WIN_MARGIN}D) AS wins_a"),
        expr(f"count_if(a.miss - b.miss > {WIN_MARGIN}D) AS wins_b"),
    )
