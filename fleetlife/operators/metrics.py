"""Prediction error metrics and comparisons between runs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, rank, row_number

# Errors are rounded to this many decimals for ranking, so that summation order does not affect ties.
TIE_DECIMALS = 6


def regression_metrics(
    predictions: DataFrame, by: Sequence[str] = (), label: str = "rul"
) -> DataFrame:
    """Compute ``n_scored``, ``mse``, ``rmse``, ``mae``, ``r2``, ``bias`` and ``over_share`` per group in one pass.

    Errors are prediction minus label. Rows where either is null only count towards ``n_skipped``, and
    ``r2`` is null if the labels are constant.
    """
    errors = predictions.selectExpr(
        *by,
        f"prediction - {label} AS _error",
        f"if(prediction IS NULL, NULL, {label}) AS _label",
    )
    return errors.groupBy(*by).agg(
        expr("count(_error) AS n_scored"),
        expr("count(*) - count(_error) AS n_skipped"),
        expr("avg(_error * _error) AS mse"),
        expr("sqrt(avg(_error * _error)) AS rmse"),
        # MAE equals RMSE when all errors are equal; clamp it so that rounding cannot push it above RMSE.
        expr("least(avg(abs(_error)), sqrt(avg(_error * _error))) AS mae"),
        expr(
            "if(min(_label) < max(_label), 1 - try_divide(avg(_error * _error), var_pop(_label)), NULL) AS r2"
        ),
        expr("avg(_error) AS bias"),
        expr("avg(double(_error > 0)) AS over_share"),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_best_flag(
    results: DataFrame, by: Sequence[str], tie_breaker: str, output_col: str = "is_best"
) -> DataFrame:
    """Flag the run with the lowest ``rmse`` per group. Nulls sort last, and the lowest ``tie_breaker`` wins ties."""
    window = Window.partitionBy(*by).orderBy(asc_nulls_last("rmse"), tie_breaker)
    return results.withColumn(output_col, row_number().over(window) == 1)


def leaderboard(result_dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Union the results and add ``place``, the rank by ``rmse`` within each group. Ties share a rank."""
    window = Window.partitionBy(*by).orderBy(F.round("rmse", TIE_DECIMALS))
    return union_by_name(result_dfs).withColumn("place", rank().over(window))


def compare_to_baseline(results: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each fleet's ``baseline_rmse`` and ``diff``, which is negative when the result beats the baseline."""
    joined = results.join(
        baselines.select("dataset", "baseline_rmse"), "dataset", "left"
    )
    return joined.selectExpr(
        *results.columns, "baseline_rmse", "rmse - baseline_rmse AS diff"
    )
