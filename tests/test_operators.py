"""Test selection, scaling, ranking, metrics and sketches on inputs small enough to verify by hand."""

import random
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import MinMaxScaler
from pyspark.sql.functions import expr

from fleetlife.models.fleets import assemble_features
from fleetlife.operators.metrics import leaderboard, regression_metrics, with_best_flag
from fleetlife.operators.ranking import with_running_total
from fleetlife.operators.scaling import Ranges, scale_by_regime, scale_vector
from fleetlife.operators.selection import (
    rename_columns_by_position,
    sort_by_unit_and_time,
)
from fleetlife.plans import evaluation, explore
from fleetlife.plans.evaluation_sql import SCORED_CTE
from fleetlife.schema import SELECTED_SENSORS, SENSORS
from tests.helpers import rows, run_sql


def test_renames_columns_by_position(spark):
    df = spark.createDataFrame([(1, 2, 3)])
    assert rename_columns_by_position(df, ["unit_id", "cycle"]).first().asDict() == {
        "unit_id": 1,
        "cycle": 2,
    }
    with pytest.raises(ValueError, match="at least 4 columns"):
        rename_columns_by_position(df, ["a", "b", "c", "d"])


def test_sorts_by_fleet_unit_and_cycle(spark):
    keys = [("b", 1, 1), ("a", 10, 1), ("a", 9, 2), ("a", 9, 1)]
    assert sort_by_unit_and_time(
        spark.createDataFrame(keys, ["dataset", "unit_id", "cycle"])
    ).collect() == sorted(keys)


def test_constant_feature_scales_to_zero_in_columns_and_matches_mllib_in_vectors(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 5.0), ("a", 3.0, 5.0)], ["dataset", "x", "y"]
    )
    assert rows(Ranges(df, ["x", "y"]).scale(df), "x", "y") == [(0.0, 0.0), (1.0, 0.0)]

    vectors_df = assemble_features(df, ["x", "y"])
    mllib_df = (
        MinMaxScaler(inputCol="features", outputCol="scaled")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    expected = sorted((list(row.scaled),) for row in mllib_df.collect())
    assert (
        rows(scale_vector(df, ["x", "y"]), "features")
        == expected
        == [([0.0, 0.5],), ([1.0, 0.5],)]
    )


def test_values_beyond_the_fitted_range_are_not_clipped(spark):
    train_df = spark.createDataFrame(
        [("a", 1.0, 5.0), ("a", 3.0, 5.0)], ["dataset", "x", "y"]
    )
    test_df = spark.createDataFrame(
        [("a", 7.0, 3.0), ("a", None, 5.0), ("b", 1.0, 1.0)], ["dataset", "x", "y"]
    )
    assert rows(Ranges(train_df, ["x", "y"]).scale(test_df)) == [
        ("a", None, 0.0),
        ("a", 3.0, -2.0),
        ("b", None, None),
    ]


def test_regimes_are_scaled_independently(spark):
    records = [
        ("a", 0, 1.0),
        ("a", 0, 3.0),
        ("a", 1, 5.0),
        ("a", 1, 5.0),
        ("a", None, 9.0),
    ]
    df = spark.createDataFrame(records, ["dataset", "regime", "x"])
    expected = [(None, None), (0, 0.0), (0, 2 / (2 + 1e-8)), (1, 0.0), (1, 0.0)]
    assert rows(scale_by_regime(df, ["x"]), "regime", "x_norm") == expected


@pytest.mark.parametrize("sliced", [False, True])
def test_running_totals_accumulate_across_buckets(spark, uncoalesced, sliced):
    weights = {
        group: [random.Random(i).randrange(5) for i in range(n)]
        for group, n in [("big", 900), ("small", 2)]
    }
    records = [
        (group, i, weight)
        for group, series in weights.items()
        for i, weight in enumerate(series)
    ]
    df = spark.createDataFrame(records[::-1], "g string, i int, w int")
    result_df = with_running_total(
        df, ["g"], ["i"], "w", expr("i div 50") if sliced else None
    )
    assert rows(result_df, "g", "i", "before", "total") == [
        (group, i, prefix_sum, sum(series))
        for group, series in weights.items()
        for i, prefix_sum in enumerate(accumulate(series[:-1], initial=0))
    ]


def test_metrics_match_mllib(spark):
    predictions_df = spark.createDataFrame(
        [(3, 2.0), (2, 2.0), (1, 3.0), (0, 1.0), (50, None)], ["rul", "prediction"]
    )
    metrics = regression_metrics(predictions_df).first()
    assert (metrics.n_scored, metrics.n_skipped, metrics.bias, metrics.over_share) == (
        4,
        1,
        0.5,
        0.5,
    )
    for name, expected in {
        "rmse": 1.224745,
        "mae": 1.0,
        "r2": -0.2,
        "mse": 1.5,
    }.items():
        mllib_value = RegressionEvaluator(labelCol="rul", metricName=name).evaluate(
            predictions_df.dropna()
        )
        assert metrics[name] == pytest.approx(mllib_value) and metrics[
            name
        ] == pytest.approx(expected)


def test_r2_is_null_for_constant_labels(spark):
    assert (
        regression_metrics(
            spark.createDataFrame([(3, 2.0), (3, 5.0)], ["rul", "prediction"])
        )
        .first()
        .r2
        is None
    )


def test_best_flag_breaks_ties_by_earliest_run_and_ranks_nulls_last(spark):
    runs = [("a", 1, None), ("a", 3, 2.0), ("a", 2, 2.0), ("b", 4, None)]
    runs_df = spark.createDataFrame(runs, ["g", "run", "rmse"])
    assert rows(with_best_flag(runs_df, ["g"], "run").where("is_best"), "run") == [
        (2,),
        (4,),
    ]


def test_leaderboard_unions_different_schemas_and_ranks_ties_equally(spark):
    full_metrics_df = spark.createDataFrame(
        [("a", 2.0, 1.0), ("a", 3.0, 1.0)], ["g", "rmse", "mae"]
    )
    rmse_only_df = spark.createDataFrame([("a", 2.0000001)], ["g", "rmse"])
    assert rows(
        leaderboard([full_metrics_df, rmse_only_df], ["g"]), "place", "mae"
    ) == [(1, None), (1, 1.0), (3, 1.0)]


def test_top_ranked_sensors_match_selected_sensors(spark, data_dir):
    ranking_df = explore.rank_sensors_by_wear_signal(spark, data_dir).where(
        "dataset = 'FD002' AND place <= 14"
    )
    assert {row.sensor for row in ranking_df.collect()} == set(SELECTED_SENSORS)


def assert_near_quantile(value, sorted_values, quantile, tolerance):
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value)
        <= (quantile + tolerance) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (quantile - tolerance) * len(sorted_values) - 1
    )


def test_bin_edges_approximate_exact_quantiles(spark, any_dir):
    readings = run_sql(any_dir, "SELECT DISTINCT * FROM telemetry").to_pandas()
    values = {
        (d, s): sorted(fleet[s].dropna())
        for d, fleet in readings.groupby("dataset")
        for s in SELECTED_SENSORS
    }
    edges = rows(explore.approx_sensor_bin_edges(spark, any_dir))
    assert [edge[:3] for edge in edges] == sorted(
        (*key, i) for key in values if values[key] for i in range(1, 32)
    )
    for dataset, sensor, edge, n_values, value in edges:
        assert n_values == len(values[dataset, sensor])
        assert_near_quantile(value, values[dataset, sensor], edge / 32, 0.001)


def test_cardinality_estimates_approximate_exact_counts(spark, any_dir):
    exact = (
        run_sql(any_dir, "FROM telemetry")
        .to_pandas()
        .groupby("dataset")[list(SENSORS)]
        .nunique()
    )
    estimates = explore.approx_sensor_cardinality(spark, any_dir).collect()
    assert len(estimates) == exact.size
    for dataset, sensor, n_distinct, varies in estimates:
        assert n_distinct == pytest.approx(exact.loc[dataset, sensor], rel=0.05)
        assert varies == (exact.loc[dataset, sensor] > 1)


def test_error_quantiles_approximate_exact_quantiles(spark, any_dir):
    exact = run_sql(
        any_dir,
        f"WITH {SCORED_CTE} SELECT run_id, list_sort(list(abs(error))) FROM scored GROUP BY run_id",
    )
    errors_by_run = dict(zip(*exact.to_pydict().values()))
    runs = evaluation.approx_error_quantiles(spark, any_dir).collect()
    assert {run.run_id: run.n_scored for run in runs} == {
        run_id: len(errors) for run_id, errors in errors_by_run.items()
    }
    for run in runs:
        for value, quantile in [(run.p50, 0.5), (run.p90, 0.9), (run.p99, 0.99)]:
            assert_near_quantile(value, errors_by_run[run.run_id], quantile, 0.002)
