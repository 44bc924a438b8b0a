"""Jobs that evaluate the forecasts of earlier model runs against historical telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from fleetlife.operators import forecasts
from fleetlife.operators.forecasts import FORECASTS
from fleetlife.operators.metrics import (
    TIE_DECIMALS,
    leaderboard,
    regression_metrics,
    compare_to_baseline,
)
from fleetlife.operators.ranking import top_rows
from fleetlife.operators.screening import QUANTILE_ACCURACY
from fleetlife.operators.selection import deduplicate_readings
from fleetlife.schema import RUL_CAP
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace

STAGE_CYCLES = 25


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered run's error metrics and count its forecasts that could not be scored."""
    deduplicated = deduplicate_readings(
        _load_labelled_forecasts(spark, data_dir), FORECASTS
    )
    metrics = regression_metrics(deduplicated, ["run_id"])
    return (
        read_table(spark, data_dir, "model_runs")
        .join(metrics, "run_id", "left")
        .fillna(0, subset=["n_scored", "n_skipped"])
        .select(
            "run_id",
            "dataset",
            "model",
            "n_scored",
            "n_skipped",
            "mse",
            "rmse",
            "mae",
            "r2",
        )
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs and recorded baselines together within each fleet and label cap."""
    run_entries = _load_runs_with_metrics(spark, data_dir).selectExpr(
        "dataset", "string(run_id) AS entry", "model", "rul_cap", "rmse", "mae"
    )
    baseline_entries = (
        read_table(spark, data_dir, "baselines")
        .filter("baseline_rmse IS NOT NULL")
        .selectExpr(
            "dataset",
            "'baseline' AS entry",
            f"bigint({RUL_CAP}) AS rul_cap",
            "baseline_rmse AS rmse",
        )
    )
    return leaderboard([run_entries, baseline_entries], by=["dataset", "rul_cap"])


def best_run_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-RMSE run and its hyperparameters per fleet and study. Ties go to the earlier run."""
    runs = _load_runs_with_metrics(spark, data_dir).withColumn(
        "n_runs", expr("count(*) OVER (PARTITION BY dataset, study)")
    )
    best_runs = top_rows(
        runs, ["dataset", "study"], [F.round("rmse", TIE_DECIMALS), "run_id"], 1
    )
    return best_runs.select(
        "run_id", "dataset", "study", "model", "max_depth", "max_iter", "rmse", "n_runs"
    )


def gap_to_baseline(
    spark: SparkSession, data_dir: str, model: str = "lstm"
) -> DataFrame:
    """Compare the RMSE of each run of the given model type with its fleet's baseline."""
    runs = read_table(spark, data_dir, "model_runs").filter(col("model") == model)
    metrics = regression_metrics(
        forecasts.get_scored_forecasts(_load_labelled_forecasts(spark, data_dir, runs)),
        ["run_id"],
    )
    results = runs.join(metrics, "run_id", "left").select("run_id", "dataset", "rmse")
    return compare_to_baseline(
        results, read_table(spark, data_dir, "baselines")
    ).withColumn("better", expr("diff < 0"))


def prediction_traces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of actual versus predicted RUL per run and engine, for plotting."""
    traces = forecasts.forecast_traces(_load_labelled_forecasts(spark, data_dir))
    return Workspace(spark, output).write(traces, "prediction_traces", ["dataset"])


def error_by_life_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per run and RUL bucket, including the fraction of forecasts that overestimate RUL."""
    stage = expr(f"least(rul - pmod(rul, {STAGE_CYCLES}), {RUL_CAP})")
    metrics = regression_metrics(
        _load_scored_forecasts(spark, data_dir).withColumn("stage", stage),
        ["run_id", "stage"],
    )
    return metrics.select(
        "run_id", "stage", "n_scored", "bias", "mae", "rmse", "over_share"
    )


def worst_predicted_units(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` engines with the highest RMSE in each run, to identify traces worth inspecting."""
    unit_metrics = regression_metrics(
        _load_scored_forecasts(spark, data_dir), FORECASTS.unit
    )
    worst_units = top_rows(
        unit_metrics, ["run_id"], [F.round("rmse", TIE_DECIMALS).desc(), "unit_id"], n
    )
    return worst_units.select(
        "run_id", "place", "dataset", "unit_id", "n_scored", "rmse", "bias"
    )


def forecast_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each run's predictions vary between flights, and the effect of rolling-mean smoothing."""
    return forecasts.compute_jitter(_load_labelled_forecasts(spark, data_dir))


def compare_runs_on_shared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise on the flights both predicted, since metrics from different test splits are not comparable."""
    return forecasts.compare_runs_pairwise(_load_labelled_forecasts(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each run's absolute errors."""
    quantiles_expr = percentile_approx(
        F.abs("error"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    run_stats = (
        _load_scored_forecasts(spark, data_dir)
        .groupBy("run_id")
        .agg(count("*").alias("n_scored"), quantiles_expr.alias("errors"))
    )
    return run_stats.selectExpr(
        "run_id", "n_scored", "errors[0] AS p50", "errors[1] AS p90", "errors[2] AS p99"
    )


def _load_labelled_forecasts(
    spark: SparkSession, data_dir: str, runs: DataFrame | None = None
) -> DataFrame:
    if runs is None:
        runs = read_table(spark, data_dir, "model_runs")
    raw_forecasts = read_table(spark, data_dir, "forecasts")
    return forecasts.label_forecasts(
        raw_forecasts, runs, read_table(spark, data_dir, "telemetry")
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.get_scored_forecasts(_load_labelled_forecasts(spark, data_dir))


def _load_runs_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = regression_metrics(_load_scored_forecasts(spark, data_dir), ["run_id"])
    return metrics.join(read_table(spark, data_dir, "model_runs"), "run_id")
