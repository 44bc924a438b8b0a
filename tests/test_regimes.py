"""Tests for clustering operating regimes and failure modes."""

import numpy as np
import pytest
from fleetlife.plans import clustering
from fleetlife.plans.features_sql import NORMALISE_WITHIN_REGIME
from fleetlife.plans.shared_sql import READINGS_CTE
from fleetlife.schema import (
    SELECTED_SENSORS,
    READING_KEY,
    SETTINGS,
    UNIT_KEY,
    add_suffixes,
)
from tests.helpers import rows, run_sql


def load_readings_with_settings(data_dir):
    readings = run_sql(
        data_dir, f"WITH {READINGS_CTE} FROM readings ORDER BY dataset, unit_id, cycle"
    ).to_pandas()
    return readings.dropna(subset=list(SETTINGS)).reset_index()


def make_settings_df(spark, n_rows, setting_1_expr):
    return spark.range(n_rows).selectExpr(
        "'a' AS dataset",
        "1L AS unit_id",
        "id AS cycle",
        f"{setting_1_expr} AS setting_1",
        "0D AS setting_2",
        "1D AS setting_3",
    )


def test_clustering_assigns_nearest_centroid_and_recovers_true_regimes(
    spark, any_dir, tmp_path
):
    assignments = (
        clustering.cluster_operating_regimes(spark, any_dir, str(tmp_path))
        .orderBy(*READING_KEY)
        .toPandas()
    )
    readings = load_readings_with_settings(any_dir)
    assert len(assignments) == len(readings)
    for dataset, fleet in readings.groupby("dataset"):
        actual, points = assignments.loc[fleet.index], fleet[list(SETTINGS)]
        centroids = [
            list(centroid) for centroid in actual.groupby("regime").centre.first()
        ]
        assert centroids == sorted(centroids) and sorted(set(actual.regime)) == list(
            range(len(centroids))
        )
        distances = np.linalg.norm(
            points.to_numpy()[:, None] - np.array(centroids), axis=2
        )
        np.testing.assert_allclose(
            distances[np.arange(len(fleet)), actual.regime],
            distances.min(axis=1),
            atol=1e-12,
        )
        if dataset in ("FD002", "FD004"):
            np.testing.assert_allclose(
                centroids, points.groupby(fleet.regime).mean(), atol=1e-9
            )
    stored_regimes = spark.read.parquet(f"{tmp_path}/regimes")
    assert rows(stored_regimes, "dataset", "regime", "n_readings") == [
        (*key, n)
        for key, n in assignments.groupby(["dataset", "regime"]).size().items()
    ]


def test_clustering_cost_decreases_up_to_true_regime_count(spark, awkward_dir):
    results = (
        clustering.compare_regime_counts(spark, awkward_dir)
        .toPandas()
        .set_index(["dataset", "k"])
        .sort_index()
    )
    for dataset, fleet in load_readings_with_settings(awkward_dir).groupby("dataset"):
        metrics, points = results.loc[dataset], fleet[list(SETTINGS)]
        assert list(metrics.index) == list(range(1, 9))
        assert all(
            sum(sizes) == len(fleet) and len(sizes) <= k
            for k, sizes in metrics.sizes.items()
        )
        np.testing.assert_allclose(
            metrics.total_cost, ((points - points.mean()) ** 2).sum().sum(), atol=1e-12
        )
        assert (
            metrics.cost[1] == metrics.total_cost[1]
            and (metrics.cost <= metrics.total_cost).all()
        )
        if dataset == "FD002":
            assert list(metrics.sizes[6]) == list(fleet.regime.value_counts())
            residuals = points - points.groupby(fleet.regime).transform("mean")
            assert metrics.cost[6] == pytest.approx((residuals**2).sum().sum())


def test_failure_modes_are_clustered_on_last_ten_cycles(spark, any_dir):
    modes = (
        clustering.cluster_failure_modes(spark, any_dir).orderBy(*UNIT_KEY).toPandas()
    )
    last_cycle_sql = (
        "SELECT dataset, unit_id, max(cycle) AS last_cycle FROM telemetry GROUP BY ALL"
    )
    query = f"FROM ({NORMALISE_WITHIN_REGIME}) JOIN ({last_cycle_sql}) USING (dataset, unit_id) WHERE cycle >= last_cycle - 9"
    expected = (
        run_sql(any_dir, query)
        .to_pandas()
        .groupby(list(UNIT_KEY))[list(add_suffixes(SELECTED_SENSORS, "norm"))]
        .mean()
    )
    np.testing.assert_allclose(np.stack(modes.signature), expected.dropna(), atol=1e-9)
    for _, fleet in modes.groupby("dataset"):
        points, labels = np.stack(fleet.signature), fleet["mode"].to_numpy()
        assert labels[0] == 0 and len(set(labels)) == min(
            2, len(np.unique(points, axis=0))
        )
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert list(distances.argmin(axis=1)) == list(labels)
        np.testing.assert_allclose(fleet.distance, distances.min(axis=1), atol=1e-9)
