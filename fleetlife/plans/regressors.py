"""Jobs that train, tune and compare tree ensembles for every fleet.

By default they test on a random 20% of the rows; ``Protocol.UNITS`` tests on unseen engines.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetlife.functions.life import remaining_life
from fleetlife.functions.scalar import all_not_null
from fleetlife.models.experiments import Experiment, Run
from fleetlife.models.fleets import FleetModels
from fleetlife.models.learners import (
    GBTLearner,
    RandomForestLearner,
    LinearLearner,
    fit,
)
from fleetlife.models.protocols import Protocol
from fleetlife.models.regimes import with_regime
from fleetlife.operators import feed, recipes
from fleetlife.operators.metrics import union_by_name, with_best_flag
from fleetlife.operators.recipes import (
    REGIME_NORMALISED_FEATURES,
    SMOOTHED_FEATURES,
    FEATURES_WITH_SETTINGS,
)
from fleetlife.operators.scaling import MIDPOINT, scale_by_regime
from fleetlife.operators.selection import distinct_units
from fleetlife.operators.splits import count_unit_overlap
from fleetlife.operators.trajectories import with_lifecycle_columns
from fleetlife.schema import (
    SELECTED_SENSORS,
    READING_KEY,
    SEED,
    SETTINGS,
    UNIT_KEY,
    Constants,
    add_suffixes,
)
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace, materialise

# Hyperparameter grid: tree depth and number of trees.
GRID = tuple(GBTLearner(depth, trees) for depth, trees in product((3, 5), (50, 100)))

# Gradient-boosted tree (GBT) hyperparameters before and after tuning.
UNTUNED = GBTLearner(depth=5, trees=100)
TUNED = GBTLearner(depth=3, trees=100)

RECIPES = {
    "smoothed": SMOOTHED_FEATURES,
    "settings": FEATURES_WITH_SETTINGS,
    "regime": REGIME_NORMALISED_FEATURES,
}


def compare_regressors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protocol: Protocol = Protocol.ROWS,
    boosted: GBTLearner = UNTUNED,
) -> DataFrame:
    """Compare test metrics of linear, GBT and random forest models on the unsmoothed sensors."""
    features_df = recipes.unsmoothed(read_table(spark, data_dir, "telemetry"))
    learners = {
        "linear": LinearLearner(),
        "boosted": boosted,
        "forest": RandomForestLearner(),
    }
    runs = [
        Run(learner, SELECTED_SENSORS, {"model": name})
        for name, learner in learners.items()
    ]
    return Experiment.fit(
        Workspace(spark, output), features_df, runs, protocol
    ).evaluate()


def compare_label_caps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protocol: Protocol = Protocol.ROWS,
    boosted: GBTLearner = UNTUNED,
) -> DataFrame:
    """Compare test metrics with and without the label cap, which avoids fitting exact RUL before degradation shows."""
    readings = read_table(spark, data_dir, "telemetry").select(
        *READING_KEY, *SELECTED_SENSORS
    )
    labelled = with_lifecycle_columns(
        readings, remaining_life(None, "uncapped"), remaining_life(name="capped")
    )
    labels = ["uncapped", "capped"]
    learners = {"linear": LinearLearner(), "boosted": boosted}
    runs = [
        Run(learners[name], SELECTED_SENSORS, {"label": label, "model": name}, label)
        for label, name in product(labels, learners)
    ]
    experiment = Experiment.fit(Workspace(spark, output), labelled, runs, protocol)
    max_labels = experiment.table.groupBy("dataset").agg(
        *(F.max(label).alias(label) for label in labels)
    )
    metrics = experiment.evaluate().join(
        max_labels.unpivot("dataset", labels, "label", "max_label"),
        ["dataset", "label"],
    )
    return metrics.select(
        "dataset",
        "label",
        "model",
        "max_label",
        "n_rows",
        "n_test",
        "rmse",
        "mae",
        "r2",
    )


def compare_smoothing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protocol: Protocol = Protocol.ROWS,
    boosted: GBTLearner = TUNED,
) -> DataFrame:
    """Compare GBT test metrics on raw sensors and on their 10-cycle rolling means, using the same rows."""
    features_df = recipes.smoothed(
        read_table(spark, data_dir, "telemetry"), keep=SELECTED_SENSORS
    )
    runs = [
        Run(boosted, SELECTED_SENSORS, {"features": "raw"}),
        Run(boosted, SMOOTHED_FEATURES, {"features": "smoothed"}),
    ]
    return Experiment.fit(
        Workspace(spark, output), features_df, runs, protocol
    ).evaluate()


def compare_recipes_on_unseen_units(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosted: GBTLearner = TUNED,
) -> DataFrame:
    """Evaluate the three feature recipes on engines held out from clustering, scaler fitting and training."""
    return evaluate_recipes(
        Workspace(spark, output),
        read_table(spark, data_dir, "telemetry"),
        Protocol.UNITS,
        boosted,
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protocol: Protocol = Protocol.ROWS,
    grid: Sequence[GBTLearner] = GRID,
) -> DataFrame:
    """Grid-search tree depth and ensemble size, and return the metrics with each fleet's best run flagged.

    The best models are saved to ``best_models``, and the scaling ranges they require to ``sensor_ranges``.
    Under ``Protocol.UNITS`` the test engines are excluded entirely, and 20% of the rest form the validation set.
    """
    workspace = Workspace(spark, output)
    labelled = materialise(recipes.unsmoothed(read_table(spark, data_dir, "telemetry")))
    tuning_df = protocol.visible(protocol.split(labelled)).drop("split")
    split_df = protocol.split(tuning_df)
    ranges = protocol.ranges(split_df, SELECTED_SENSORS)
    workspace.write(ranges.as_rows(), "sensor_ranges")
    runs = [
        Run(
            learner,
            SELECTED_SENSORS,
            {"run_index": index, "max_depth": learner.depth, "max_iter": learner.trees},
        )
        for index, learner in enumerate(grid, start=1)
    ]
    experiment = Experiment.fit(workspace, ranges.scale(split_df, MIDPOINT), runs)
    metrics = workspace.write(
        with_best_flag(experiment.evaluate(), ["dataset"], "run_index"), "metrics"
    )
    best_runs = (
        metrics.filter("is_best AND n_test < n_rows")
        .select("dataset", "run_index")
        .collect()
    )
    best_models = {
        dataset: experiment.models[runs[index - 1]].models[dataset]
        for dataset, index in best_runs
    }
    FleetModels(SELECTED_SENSORS, best_models).save(
        spark, workspace.claim("best_models")
    )
    return metrics


def measure_split_leakage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosted: GBTLearner = TUNED,
) -> DataFrame:
    """Evaluate the same GBT learner under both protocols, and count the engines present in both train and test."""
    features_df = recipes.filter_complete_rows(
        recipes.smoothed(read_table(spark, data_dir, "telemetry")), SMOOTHED_FEATURES
    )
    runs = []
    for protocol in Protocol:
        split_col = f"{protocol}_split"
        features_df = protocol.scale(
            protocol.split(features_df, split_col),
            SMOOTHED_FEATURES,
            split_col,
            f"_{protocol}",
        )
        runs.append(
            Run(
                boosted,
                add_suffixes(SMOOTHED_FEATURES, protocol),
                {"protocol": protocol.value},
                split=split_col,
            )
        )
    experiment = Experiment.fit(Workspace(spark, output), features_df, runs)
    overlap = union_by_name(
        run.tagged(count_unit_overlap(experiment.table, run.split)) for run in runs
    )
    count_cols = ["n_rows", "n_units", "n_test", "n_test_units", "n_shared_units"]
    metrics = experiment.evaluate().join(overlap, ["dataset", "protocol"])
    return metrics.select("dataset", "protocol", *count_cols, "rmse", "mae", "r2")


def predict_from_smoothed_sensors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protocol: Protocol = Protocol.ROWS,
    boosted: GBTLearner = TUNED,
) -> DataFrame:
    """Predict RUL for every reading using GBT on the selected sensors' 10-cycle rolling means."""
    features_df = recipes.smoothed(read_table(spark, data_dir, "telemetry"))
    return _fit_and_predict(
        Workspace(spark, output), features_df, Run(boosted, SMOOTHED_FEATURES), protocol
    )


def predict_from_settings_and_sensors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protocol: Protocol = Protocol.ROWS,
    boosted: GBTLearner = TUNED,
) -> DataFrame:
    """Predict RUL for every reading using GBT on the smoothed operating settings and sensors."""
    features_df = recipes.smoothed(
        read_table(spark, data_dir, "telemetry"), SETTINGS + SELECTED_SENSORS
    )
    return _fit_and_predict(
        Workspace(spark, output),
        features_df,
        Run(boosted, FEATURES_WITH_SETTINGS),
        protocol,
    )


def predict_from_regime_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protocol: Protocol = Protocol.ROWS,
    boosted: GBTLearner = TUNED,
) -> DataFrame:
    """Predict RUL for every reading with non-null settings, using GBT on sensors normalised per regime.

    Readings with null settings have no regime and are excluded from the windows, but are still used to compute labels.
    """
    readings = read_table(spark, data_dir, "telemetry")
    normalised = _with_normalised_sensors(
        protocol.split(readings.filter(all_not_null(SETTINGS))), protocol
    )
    smoothed_df = recipes.smoothed(
        normalised, add_suffixes(SELECTED_SENSORS, "norm"), keep=["split"]
    )
    features_df = recipes.relabel_features(smoothed_df, readings).filter(
        all_not_null(REGIME_NORMALISED_FEATURES)
    )
    return _fit_and_predict(
        Workspace(spark, output), features_df, Run(boosted, REGIME_NORMALISED_FEATURES)
    )


def predict_with_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protocol: Protocol = Protocol.ROWS,
    forest: RandomForestLearner = RandomForestLearner(),
) -> DataFrame:
    """Predict RUL for every reading using a random forest on the unsmoothed sensors."""
    features_df = recipes.unsmoothed(read_table(spark, data_dir, "telemetry"))
    return _fit_and_predict(
        Workspace(spark, output), features_df, Run(forest, SELECTED_SENSORS), protocol
    )


def forecast_units_in_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosted: GBTLearner = TUNED,
) -> DataFrame:
    """Forecast RUL for each in-service engine as of its latest reading, using saved models trained on the archive.

    ``failed`` indicates whether the engine has a failure notice, as a check on the forecast.
    """
    workspace = Workspace(spark, output)
    train_df = workspace.write(
        recipes.smoothed(read_table(spark, data_dir, "telemetry")),
        "model_input",
        ["dataset"],
    )
    fit(boosted, train_df, SMOOTHED_FEATURES).save(spark, workspace.claim("models"))
    models = FleetModels.load(spark, workspace.path("models"), GBTRegressionModel)

    messages = read_table(spark, data_dir, "service_feed").filter(
        col("dataset").isin(list(models.models))
    )
    failures = distinct_units(
        read_table(spark, data_dir, "failure_notices")
    ).withColumn("failed", lit(True))
    units = recipes.latest_means(feed.current_readings(messages)).join(
        failures, list(UNIT_KEY), "left"
    )
    scored = models.score(workspace.write(units, "units_in_service", ["dataset"]))
    forecast = scored.selectExpr(
        *UNIT_KEY, "last_cycle", "coalesce(failed, false) AS failed", "prediction"
    )
    return workspace.write(forecast, "forecasts")


def evaluate_recipes(
    workspace: Workspace,
    readings: DataFrame,
    protocol: Protocol,
    boosted: GBTLearner,
    constants: Constants = Constants(),
) -> DataFrame:
    """Compare GBT test metrics when operating conditions are ignored, used as features or normalised out.

    Features for all three recipes are computed in a single shuffle, and all use the same rows and split.
    """
    normalised = _with_normalised_sensors(
        protocol.split(readings, seed=constants.seed), protocol, constants.seed
    )
    channels = SETTINGS + SELECTED_SENSORS + add_suffixes(SELECTED_SENSORS, "norm")
    features_df = recipes.smoothed(
        normalised, channels, constants.window, constants.cap, keep=["split"]
    )
    runs = [
        Run(boosted, features, {"recipe": recipe})
        for recipe, features in RECIPES.items()
    ]
    return Experiment.fit(
        workspace,
        features_df,
        runs,
        protocol,
        keep_split=True,
        unscaled=REGIME_NORMALISED_FEATURES,
    ).evaluate()


def _with_normalised_sensors(
    split_df: DataFrame, protocol: Protocol, seed: int = SEED
) -> DataFrame:
    """Cluster the operating settings into regimes and add the selected sensors normalised per regime."""
    clustered_df = with_regime(split_df, seed=seed, fit_on=protocol.visible(split_df))
    return scale_by_regime(
        clustered_df, SELECTED_SENSORS, fit_on=protocol.visible(clustered_df)
    )


def _fit_and_predict(
    workspace: Workspace,
    features_df: DataFrame,
    run: Run,
    protocol: Protocol | None = None,
) -> DataFrame:
    """Fit one run, write its ``predictions`` for all rows and its test ``metrics``, and return the predictions."""
    experiment = Experiment.fit(workspace, features_df, [run], protocol)
    predictions = workspace.write(experiment.predictions(), "predictions", ["dataset"])
    workspace.write(experiment.metrics(predictions), "metrics")
    return predictions
