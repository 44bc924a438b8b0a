"""Tests for tree ensemble accuracy on held-out rows. Small ensembles keep these tests fast."""

import math
import re
import time

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import col
from fleetlife.models.fleets import FleetModels
from fleetlife.models.learners import GBTLearner, fit
from fleetlife.operators.recipes import SMOOTHED_FEATURES
from fleetlife.plans import regressors
from fleetlife.plans.features_sql import SCALED_SENSOR_VECTORS
from fleetlife.plans.shared_sql import LABELLED_CTE, ROLLING_MEANS
from fleetlife.schema import READING_KEY
from fleetlife.sources.tables import read_table
from fleetlife.streaming.tables_sql import STREAM_ROLLING_FEATURES
from tests.helpers import assert_metrics_match_predictions, rows, run_sql

SMALL_GBT = GBTLearner(depth=5, trees=4)

MEANS_OF_ROWS_WITH_SETTINGS = f"""
WITH {LABELLED_CTE}
SELECT dataset, unit_id, cycle, rul, {ROLLING_MEANS} FROM labelled WHERE setting_1 + setting_2 + setting_3 IS NOT NULL
"""


@pytest.mark.parametrize(
    ("job", "tags", "n_runs"),
    [
        (regressors.compare_regressors, ["model"], 3),
        (regressors.compare_label_caps, ["label", "model"], 4),
        (regressors.compare_smoothing, ["features"], 2),
    ],
)
def test_comparison_runs_share_split_and_meet_r2_threshold(
    spark, data_dir, tmp_path, job, tags, n_runs
):
    metrics = job(spark, data_dir, str(tmp_path), boosted=SMALL_GBT).toPandas()
    expected_counts = (
        run_sql(data_dir, SCALED_SENSOR_VECTORS).to_pandas().groupby("dataset").size()
    )
    for dataset, runs in metrics.groupby("dataset"):
        [n_rows], [n_test] = set(runs.n_rows), set(runs.n_test)
        assert (
            len(runs) == n_runs
            and n_rows == expected_counts[dataset]
            and abs(n_test - n_rows / 5) <= 2 * math.sqrt(n_rows)
        )
    assert_metrics_match_predictions(
        metrics, f"{tmp_path}/test_predictions", ["dataset", *tags]
    )
    if "label" in tags:
        assert list(metrics.max_label == 125) == list(metrics.label == "capped")
        metrics = metrics[metrics.label == "capped"]
    assert (metrics.r2 > 0.5).all()


def test_only_row_split_leaks_units_between_train_and_test(spark, data_dir, tmp_path):
    metrics = regressors.measure_split_leakage(
        spark, data_dir, str(tmp_path), SMALL_GBT
    ).toPandas()
    row_split = metrics[metrics.protocol == "rows"]
    unit_split = metrics[metrics.protocol == "units"]
    assert (row_split.n_shared_units > 0.9 * row_split.n_units).all() and (
        unit_split.n_shared_units == 0
    ).all()
    assert list(unit_split.n_test_units) == [
        math.ceil(n / 5) for n in unit_split.n_units
    ]
    assert len(metrics) == 8 and (metrics.rmse < 30).all()
    assert_metrics_match_predictions(
        metrics, f"{tmp_path}/test_predictions", ["dataset", "protocol"]
    )


def test_regime_normalisation_lowers_rmse_for_multi_regime_fleets(spark, data_dir):
    metrics = regressors.compare_recipes_on_unseen_units(
        spark, data_dir, boosted=SMALL_GBT
    ).toPandas()
    rmse = metrics.pivot(index="dataset", columns="recipe", values="rmse")
    assert rmse.shape == (4, 3) and (rmse.regime < 25).all()
    assert list(rmse.loc[["FD002", "FD004"]].idxmin(axis=1)) == ["regime", "regime"]


def test_last_reading_with_missing_settings_still_determines_rul(spark, awkward_dir):
    predictions = regressors.predict_from_regime_features(
        spark, awkward_dir, boosted=SMALL_GBT
    )
    assert rows(
        predictions.where("dataset = 'FD001' AND unit_id = 1 AND cycle >= 149"),
        "cycle",
        "rul",
    ) == [(149, 1)]


def test_in_service_forecasts_use_latest_rolling_means(spark, any_dir, tmp_path):
    forecasts = regressors.forecast_units_in_service(
        spark, any_dir, str(tmp_path), SMALL_GBT
    )
    models = FleetModels.load(spark, f"{tmp_path}/models", GBTRegressionModel)
    latest_means_sql = f"FROM ({STREAM_ROLLING_FEATURES}) QUALIFY cycle = max(cycle) OVER (PARTITION BY dataset, unit_id)"
    means = spark.createDataFrame(run_sql(any_dir, latest_means_sql)).where(
        col("dataset").isin(*models.models)
    )
    expected = models.score(
        means.selectExpr(
            *READING_KEY,
            *(f"means[{i}] AS {name}" for i, name in enumerate(SMOOTHED_FEATURES)),
        )
    )
    assert rows(forecasts.drop("failed")) == rows(expected, *READING_KEY, "prediction")
    failed_units = set(
        rows(read_table(spark, any_dir, "failure_notices"), "dataset", "unit_id")
    )
    assert all(
        row.failed == ((row.dataset, row.unit_id) in failed_units)
        for row in forecasts.collect()
    )
