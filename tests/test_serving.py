"""Tests for scoring deliveries with stored models, retraining and permutation feature importance."""

import math

import numpy as np
import pytest

from fleetlife.models.learners import GBTLearner
from fleetlife.operators import recipes
from fleetlife.operators.reliance import build_permutation_variants
from fleetlife.plans import serving
from fleetlife.plans.features_sql import PUBLISH_SMOOTHED_FEATURES
from fleetlife.plans.ingest_sql import INGEST_LOG_FILES
from fleetlife.schema import SELECTED_SENSORS, READING_KEY
from fleetlife.sources.tables import read_table
from tests.helpers import (
    Stopped,
    assert_metrics_match_predictions,
    rows,
    run_sql,
    raise_on_nth_call,
)

SMALL_GBT = GBTLearner(depth=5, trees=4)
SENSORS = list(SELECTED_SENSORS)


def load_non_null_means(data_dir):
    reserved_expr = "EXISTS (FROM reserved_units r WHERE r.dataset = m.dataset AND r.unit_id = m.unit_id) AS reserved"
    return (
        run_sql(
            data_dir, f"SELECT *, {reserved_expr} FROM ({PUBLISH_SMOOTHED_FEATURES}) m"
        )
        .to_pandas()
        .dropna()
    )


def test_deliveries_are_scored_with_stored_model_and_scaling_ranges(
    spark, data_dir, tmp_path
):
    job = serving.score_deliveries_with_tuned_trees
    tuned_dir = str(tmp_path / "tuned")
    result = job(spark, data_dir, tuned_dir, [GBTLearner(1, 2), SMALL_GBT])
    scores = result.orderBy(*READING_KEY).toPandas()
    ingested = run_sql(data_dir, f"FROM ({INGEST_LOG_FILES}) ORDER BY ALL").to_pandas()
    sensors_by_fleet = (
        run_sql(data_dir, "FROM telemetry")
        .to_pandas()
        .dropna(subset=SENSORS)
        .groupby("dataset")[SENSORS]
    )
    mins, maxs = (
        bounds.loc[ingested.dataset].to_numpy()
        for bounds in (sensors_by_fleet.min(), sensors_by_fleet.max())
    )
    np.testing.assert_allclose(
        np.stack(scores.features), (ingested[SENSORS] - mins) / (maxs - mins), atol=1e-9
    )
    assert set(zip(scores.max_depth, scores.max_iter)) == {(5, 4)}
    assert math.sqrt(((scores.prediction - scores.rul) ** 2).mean()) < 30

    stored_predictions = spark.read.parquet(f"{tuned_dir}/test_predictions").where(
        "max_depth = 5"
    )
    rescored = serving.score_with_tuned_trees(
        recipes.unsmoothed(read_table(spark, data_dir, "telemetry")), tuned_dir
    )
    assert set(rows(stored_predictions, *READING_KEY, "prediction")) < set(
        rows(rescored, *READING_KEY, "prediction")
    )
    (tmp_path / "log_lines.parquet").symlink_to(f"{data_dir}/log_lines.parquet")
    assert rows(job(spark, str(tmp_path), tuned=tuned_dir)) == rows(result)


def test_current_model_serves_until_better_model_finishes_training(
    spark, data_dir, tmp_path, monkeypatch
):
    raise_on_nth_call(monkeypatch, serving, "fit", 2)
    with pytest.raises(Stopped):
        serving.retrain_after_delivery(spark, data_dir, str(tmp_path), SMALL_GBT)
    assert len(serving.load_serving_models(spark, str(tmp_path)).models) == 4

    metrics = serving.retrain_after_delivery(
        spark, data_dir, str(tmp_path), SMALL_GBT
    ).toPandas()
    by_version = metrics.pivot(index="dataset", columns="version")
    assert list(by_version.n_train.current) == list(
        load_non_null_means(data_dir).query("not reserved").groupby("dataset").size()
    )
    assert (
        by_version.n_train.retrained > by_version.n_train.current
    ).all() and by_version.n_test.nunique(axis=1).eq(1).all()
    best_versions = list(by_version.rmse.idxmin(axis=1).items())
    assert (
        sorted(zip(metrics.dataset[metrics.serving], metrics.version[metrics.serving]))
        == best_versions
    )
    assert (
        rows(spark.read.parquet(f"{tmp_path}/serving")) == best_versions
        and (metrics.rmse < 30).all()
    )
    assert_metrics_match_predictions(
        metrics, f"{tmp_path}/test_predictions", ["dataset", "version"]
    )


def test_each_variant_permutes_one_feature_within_fleet(spark):
    key_exprs = ["string(id % 2) AS dataset", "1 AS unit_id", "id AS cycle"]
    df = spark.range(200).selectExpr(*key_exprs, "id AS a", "-id AS b")
    variants = (
        build_permutation_variants(df, ["a", "b"])
        .toPandas()
        .fillna({"scrambled": "none"})
    )
    assert variants.groupby("scrambled").size().to_dict() == {
        "a": 200,
        "b": 200,
        "none": 200,
    }
    for (_, permuted_feature), variant in variants.groupby(["dataset", "scrambled"]):
        assert sorted(variant.a) == sorted(-variant.b) == sorted(variant.cycle)
        change_rates = {
            name: (variant[name].abs() != variant.cycle).mean() for name in "ab"
        }
        assert all(
            rate > 0.9 if name == permuted_feature else rate == 0
            for name, rate in change_rates.items()
        )
