"""Learners that predict from a single row of features, and functions to fit them per fleet."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.scalar import all_not_null
from fleetlife.models.boosting import MAX_DEPTH, fit_packed
from fleetlife.models.fleets import (
    FleetModels,
    map_concurrently,
    prepare_training_rows,
    fleet_sizes,
    room_for,
)
from fleetlife.models.linear import LinearModels, fit_linear
from fleetlife.operators.selection import filter_by_fleet
from fleetlife.schema import SEED

# Minimum row count for boosting on packed blocks. Packing affects training time, not the resulting model.
PACKED_FIT_MIN_ROWS = 200_000

# Approximate number of packed rows that use as much memory as one row in MLlib's cache.
PACKING_FACTOR = 6


@dataclass(frozen=True)
class LinearLearner:
    """Ordinary least squares with an intercept and no regularisation."""


@dataclass(frozen=True)
class GBTLearner:
    """Gradient-boosted regression trees with squared loss."""

    depth: int = 3
    trees: int = 100
    seed: int = SEED

    def estimator(self, label: str) -> Estimator:
        return GBTRegressor(
            labelCol=label, maxDepth=self.depth, maxIter=self.trees, seed=self.seed
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest of regression trees."""

    depth: int = 5
    trees: int = 100
    seed: int = SEED

    def estimator(self, label: str) -> Estimator:
        return RandomForestRegressor(
            labelCol=label, maxDepth=self.depth, numTrees=self.trees, seed=self.seed
        )


@dataclass(frozen=True)
class LogisticLearner:
    """Logistic regression on scaled features and a 0/1 label; predicts the probability of the positive class.

    Iteratively reweighted least squares handles nearly collinear sensors, on which gradient methods stall.
    A small penalty keeps coefficients finite when the classes are perfectly separable.
    """

    penalty: float = 1e-9

    def estimator(self, label: str) -> Estimator:
        return GeneralizedLinearRegression(
            labelCol=label, family="binomial", regParam=self.penalty, tol=1e-2
        )


type Learner = LinearLearner | GBTLearner | RandomForestLearner | LogisticLearner
type Fitted = LinearModels | FleetModels


def fit(
    learner: Learner, train: DataFrame, features: Sequence[str], label: str = "rul"
) -> Fitted:
    """Fit one model per fleet on the rows with no null features."""
    return fit_all([learner], train, features, label)[learner]


def fit_all(
    learners: Sequence[Learner],
    train: DataFrame,
    features: Sequence[str],
    label: str = "rul",
) -> dict[Learner, Fitted]:
    """Fit several learners on the rows with no null features.

    ``train`` is scanned once per fleet, so it should be materialised first.
    """
    return fit_complete(learners, train.filter(all_not_null(features)), features, label)


def fit_complete(
    learners: Sequence[Learner],
    train: DataFrame,
    features: Sequence[str],
    label: str = "rul",
) -> dict[Learner, Fitted]:
    """Like ``fit_all``, but assumes no features are null, so rows can be counted without reading the feature columns.

    Boosting adds one tree at a time, so when GBT learners differ only in tree count, only the largest is
    fitted and the others are derived by truncating it.
    """
    spark = train.sparkSession
    source_learners = {
        learner: _find_largest_compatible_learner(learner, learners)
        for learner in learners
        if learner != LinearLearner()
    }
    row_counts = fleet_sizes(train) if source_learners else {}

    def fit_fleet(dataset: str) -> dict[Learner, Model]:
        fleet_df = prepare_training_rows(
            filter_by_fleet(train, dataset),
            row_counts[dataset],
            ["unit_id", "cycle"],
            features,
            label,
        )

        def fit_learner(source: Learner) -> Model:
            estimator = source.estimator(label)
            n_rows = row_counts[dataset]
            use_packed = (
                isinstance(source, GBTLearner)
                and source.depth <= MAX_DEPTH
                and n_rows >= PACKED_FIT_MIN_ROWS
            )
            with room_for(spark, n_rows // PACKING_FACTOR if use_packed else n_rows):
                return (
                    fit_packed(estimator, fleet_df, n_rows)
                    if use_packed
                    else estimator.fit(fleet_df)
                )

        unique_sources = list(dict.fromkeys(source_learners.values()))
        models = dict(
            zip(unique_sources, map_concurrently(spark, fit_learner, unique_sources))
        )
        return {
            learner: (
                models[source]
                if learner == source
                else _truncate_ensemble(spark, models[source], learner.trees)
            )
            for learner, source in source_learners.items()
        }

    models_by_fleet = dict(
        zip(row_counts, map_concurrently(spark, fit_fleet, row_counts))
    )
    return {
        learner: (
            FleetModels(
                tuple(features),
                {
                    dataset: models[learner]
                    for dataset, models in models_by_fleet.items()
                },
            )
            if learner in source_learners
            else fit_linear(train, features, label)
        )
        for learner in learners
    }


def _find_largest_compatible_learner(
    learner: Learner, learners: Sequence[Learner]
) -> Learner:
    if not isinstance(learner, GBTLearner):
        return learner
    gbt_learners = [other for other in learners if isinstance(other, GBTLearner)]
    compatible = [
        other
        for other in gbt_learners
        if replace(other, trees=learner.trees) == learner
    ]
    return max(compatible, key=lambda other: other.trees)


def _truncate_ensemble(
    spark: SparkSession, model: GBTRegressionModel, n: int
) -> GBTRegressionModel:
    """Return an ensemble of the model's first ``n`` trees. Only MLlib's Java API exposes this constructor."""
    java_model = model._java_obj
    gateway = spark.sparkContext._gateway
    weights = gateway.new_array(gateway.jvm.double, n)
    weights[:] = model.treeWeights[:n]
    constructor = gateway.jvm.org.apache.spark.ml.regression.GBTRegressionModel
    return GBTRegressionModel(
        constructor(
            f"{model.uid}_{n}", java_model.trees()[:n], weights, model.numFeatures
        )
    )
