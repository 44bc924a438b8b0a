"""Check gradient boosting on packed rows against MLlib models trained on the same data."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import udf

from fleetlife.models import boosting
from fleetlife.models.fleets import FleetModels, prepare_training_rows
from fleetlife.models.learners import GBTLearner, fit
from fleetlife.models.trees import Node, Tree

FEATURES = ("smooth", "coarse", "flat", "skewed", "noise")
KEY = ["unit_id", "cycle"]


def readings(
    spark,
    n_rows,
    label="bigint(90 * smooth * smooth + 7 * coarse * sin(skewed) + 9 * hidden)",
):
    def uniform(seed):
        return f"pmod(xxhash64(id, {seed}), 1000003) / 1000003D"

    exprs = [
        uniform(1),
        f"double(floor(4 * {uniform(2)}) - 1)",
        "0.5D",
        f"exp(3 * {uniform(3)})",
        uniform(4),
    ]
    columns = [
        f"{expr} AS {name}"
        for expr, name in zip([*exprs, uniform(5)], [*FEATURES, "hidden"])
    ]
    key_exprs = ["'a' AS dataset", "id div 200 AS unit_id", "id % 200 AS cycle"]
    return (
        spark.range(n_rows)
        .selectExpr(*key_exprs, *columns)
        .selectExpr("*", f"{label} AS rul")
    )


def assert_same_predictions(expected_model, actual_model, df):
    predictions_df = actual_model.transform(
        expected_model.transform(df).withColumnRenamed("prediction", "expected")
    )
    assert (
        predictions_df.selectExpr("max(abs(prediction - expected))").first()[0] < 1e-9
    )


def test_large_fleet_uses_packed_fit_and_matches_mllib(spark, tmp_path, monkeypatch):
    n_rows = 200_000
    learner = GBTLearner(depth=4, trees=boosting.RENEW_AFTER + 2)
    readings_df = readings(spark, n_rows)
    train_df = prepare_training_rows(readings_df, n_rows, KEY, FEATURES, "rul")
    expected = learner.estimator("rul").fit(train_df)

    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("the rows were not packed")
    )
    fit(learner, readings_df, FEATURES).save(spark, str(tmp_path))
    model = FleetModels.load(spark, str(tmp_path), GBTRegressionModel).models["a"]
    assert_same_predictions(expected, model, train_df)
    assert (
        model.treeWeights == expected.treeWeights
        and model.totalNumNodes == expected.totalNumNodes
    )
    assert (model.getMaxDepth(), model.getMaxIter(), model.getSeed()) == (
        learner.depth,
        learner.trees,
        learner.seed,
    )
    np.testing.assert_allclose(
        model.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("n_rows", "label"),
    [(3_000, "bigint(50 * smooth + 9 * coarse * hidden)"), (3, "125L")],
)
def test_packed_fit_matches_mllib_across_many_partitions_including_empty(
    spark, configure, monkeypatch, n_rows, label
):
    configure("spark.fleetlife.fitPartitionRows", "500")
    monkeypatch.setattr(boosting, "TASK_ROWS", 500)
    monkeypatch.setattr(boosting, "FAN_IN", 3)
    train_df = prepare_training_rows(
        readings(spark, n_rows, label), 3_000, KEY, FEATURES[:4], "rul"
    )
    estimator = GBTLearner(depth=2, trees=2).estimator("rul")
    assert_same_predictions(
        estimator.fit(train_df),
        boosting.fit_packed(estimator, train_df, 3_000),
        train_df,
    )


def test_speculative_root_split_saves_passes_without_changing_model(spark, monkeypatch):
    train_df = prepare_training_rows(
        readings(spark, 3_000), 3_000, KEY, FEATURES, "rul"
    )
    passes = []
    original_total = boosting._total
    estimator = GBTLearner(depth=3, trees=4).estimator("rul")
    expected = estimator.fit(train_df)

    def total_spy(blocks, func):
        passes.append(func)
        return original_total(blocks, func)

    monkeypatch.setattr(boosting, "_total", total_spy)
    assert_same_predictions(
        expected, boosting.fit_packed(estimator, train_df, 3_000), train_df
    )
    # Three passes for the first tree, two for each subsequent tree, and one to refresh the residuals.
    assert len(passes) == 10
    passes.clear()
    monkeypatch.setattr(boosting, "GUESS_ROWS", 1)
    assert_same_predictions(
        expected, boosting.fit_packed(estimator, train_df, 3_000), train_df
    )
    assert len(passes) > 10


def test_packed_fit_scans_input_once_for_binning_and_once_for_packing(spark):
    train_df = prepare_training_rows(
        readings(spark, 3_000), 3_000, KEY, FEATURES, "rul"
    )
    n_read = spark.sparkContext.accumulator(0)

    @udf("bigint", useArrow=False)
    def count_reads(label):
        n_read.add(1)
        return label

    estimator = GBTLearner(depth=2, trees=1).estimator("rul")
    model = boosting.fit_packed(
        estimator, train_df.withColumn("rul", count_reads("rul")), 3_000
    )
    assert 2 * 3_000 <= n_read.value < 3 * 3_000
    assert_same_predictions(estimator.fit(train_df), model, train_df)


@pytest.mark.parametrize("n_splits", [1, 2, 20, 127])
def test_leaf_assignment_uses_at_most_three_array_operations_per_split(n_splits):
    operations = []

    class CountingArray(np.ndarray):
        def __array_wrap__(self, result, context=None, return_scalar=False):
            operations.append(context)
            return result.view(CountingArray)

    def find_leaf(row, node_idx=0):
        node = nodes[node_idx]
        return (
            find_leaf(row, node.left + int(row[node.feature] > node.bin))
            if node.left
            else node_idx
        )

    nodes = [
        Node(1, 0, feature=i % 5, bin=7 * i % 31, left=2 * i + 1)
        for i in range(n_splits)
    ]
    nodes += [Node(1, 0)] * (n_splits + 1)
    bins = np.random.default_rng(0).integers(32, size=(5, 500), dtype=np.uint8)
    assert Tree(1.0, 1.0, nodes).leaves(bins.view(CountingArray)).tolist() == [
        find_leaf(row) for row in bins.T
    ]
    assert 0 < len(operations) <= 3 * n_splits - n_splits % 2
