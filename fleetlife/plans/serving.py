"""Jobs that score newly delivered readings with saved tree models, and retrain those models."""

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fleetlife.functions.scalar import all_not_null, array_of
from fleetlife.models.fleets import FleetModels
from fleetlife.models.learners import GBTLearner, fit
from fleetlife.operators import recipes
from fleetlife.operators.joins import Lookup
from fleetlife.operators.metrics import (
    regression_metrics,
    union_by_name,
    with_best_flag,
)
from fleetlife.operators.recipes import SMOOTHED_FEATURES
from fleetlife.operators.scaling import MIDPOINT, RELATIVE_TOLERANCE, Ranges
from fleetlife.operators.splits import count_by_split, with_predefined_split
from fleetlife.plans.ingest import load_deliveries, merge_into_archive
from fleetlife.plans.regressors import GRID, TUNED, tune_boosted_trees
from fleetlife.schema import SELECTED_SENSORS, READING_KEY
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace

_SERVING_FIELDS = "dataset string, version string"


def score_deliveries_with_tuned_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[GBTLearner] = GRID,
    tuned: str | None = None,
) -> DataFrame:
    """Predict RUL for every delivered reading using each fleet's best saved GBT model.

    ``tuned`` is the output directory of a previous tuning run; if given, the archive is not read.
    """
    workspace = Workspace(spark, output)
    if tuned is None:
        tune_boosted_trees(spark, data_dir, workspace.folder, grid=grid)
    delivered = recipes.unsmoothed(load_deliveries(workspace, data_dir))
    return workspace.write(
        score_with_tuned_trees(delivered, tuned or workspace.folder),
        "predictions",
        ["dataset"],
    )


def score_with_tuned_trees(labelled: DataFrame, tuned: str) -> DataFrame:
    """Scale and score readings with the artifacts saved by ``tune_boosted_trees``.

    Predictions are null for fleets with no scaling ranges or no model.
    """
    spark = labelled.sparkSession
    ranges = Ranges.from_rows(
        spark.read.parquet(f"{tuned}/sensor_ranges"),
        SELECTED_SENSORS,
        noise=RELATIVE_TOLERANCE,
    )
    models = FleetModels.load(spark, f"{tuned}/best_models", GBTRegressionModel)
    best_runs = spark.read.parquet(f"{tuned}/metrics").filter(
        col("is_best") & col("dataset").isin(*models.models)
    )
    best_params = Lookup(
        best_runs.select("dataset", "max_depth", "max_iter"), ["dataset"]
    )
    features_expr = f"if({all_not_null(SELECTED_SENSORS)}, {array_of(SELECTED_SENSORS)}, NULL) AS features"
    scaled = Workspace(spark).write(
        best_params.join(ranges.scale(labelled, MIDPOINT)), "model_input", ["dataset"]
    )
    return models.score(scaled).selectExpr(
        *READING_KEY, "rul", features_expr, "max_depth", "max_iter", "prediction"
    )


def retrain_after_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosted: GBTLearner = TUNED,
) -> DataFrame:
    """Retrain on the merged archive, and promote each fleet's new model if it performs better on the holdout engines.

    The ``current`` models are fitted once, on the archive without deliveries, and keep serving during
    retraining. The ``serving`` table records each fleet's active version; see ``load_serving_models``.
    """
    workspace = Workspace(spark, output)
    holdout_units = read_table(spark, data_dir, "reserved_units")

    def write_model_input(readings: DataFrame, version: str) -> DataFrame:
        split_df = with_predefined_split(
            recipes.smoothed(readings).filter(all_not_null(SMOOTHED_FEATURES)),
            holdout_units,
        )
        return workspace.write(split_df, f"model_input/{version}", ["dataset", "split"])

    def train_and_save(df: DataFrame, version: str) -> None:
        fit(boosted, df.filter("split = 'train'"), SMOOTHED_FEATURES).save(
            spark, workspace.claim(f"models/{version}")
        )

    inputs = {
        "current": write_model_input(
            read_table(spark, data_dir, "telemetry"), "current"
        )
    }
    if not FleetModels.is_saved(spark, workspace.path("models/current")):
        train_and_save(inputs["current"], "current")
    models = {"current": _load_model_version(spark, workspace.folder, "current")}
    serving_versions = spark.createDataFrame(
        [(dataset, "current") for dataset in models["current"].models], _SERVING_FIELDS
    )
    workspace.write(serving_versions, "serving")

    merged = merge_into_archive(workspace, data_dir)[0].read()
    inputs["retrained"] = write_model_input(merged, "retrained")
    train_and_save(inputs["retrained"], "retrained")
    models["retrained"] = _load_model_version(spark, workspace.folder, "retrained")

    def union_versions(dfs_by_version: dict[str, DataFrame]) -> DataFrame:
        return union_by_name(
            df.withColumn("version", lit(version))
            for version, df in dfs_by_version.items()
        )

    key_cols = ["dataset", "version"]
    fleets = merged.select("dataset").distinct()
    scored = {
        version: fleet_models.score(inputs["retrained"].filter("split = 'test'"))
        for version, fleet_models in models.items()
    }
    predictions = workspace.write(
        union_versions(scored).drop("split", *SMOOTHED_FEATURES),
        "test_predictions",
        ["dataset"],
    )
    split_counts = union_versions(
        {
            version: fleets.join(count_by_split(df), "dataset", "left")
            for version, df in inputs.items()
        }
    )
    results = split_counts.join(
        regression_metrics(predictions, key_cols), key_cols, "left"
    ).selectExpr(
        *key_cols,
        "coalesce(n_train, 0) AS n_train",
        "coalesce(n_scored + n_skipped, 0) AS n_test",
        "rmse",
        "mae",
    )
    ranked = with_best_flag(
        results.withColumn("trained", expr("n_train > 0")),
        ["dataset", "trained"],
        "version",
    )
    metrics = workspace.write(
        ranked.selectExpr(*results.columns, "trained AND is_best AS serving"), "metrics"
    )
    workspace.write(metrics.filter("serving").select(*key_cols), "serving")
    return metrics


def load_serving_models(spark: SparkSession, folder: str) -> FleetModels:
    """Load each fleet's serving model from the output directory of ``retrain_after_delivery``."""
    serving_versions = dict(
        spark.read.schema(_SERVING_FIELDS).parquet(f"{folder}/serving").collect()
    )
    models_by_version = {
        version: _load_model_version(spark, folder, version)
        for version in set(serving_versions.values())
    }
    return FleetModels(
        SMOOTHED_FEATURES,
        {
            dataset: models_by_version[version].models[dataset]
            for dataset, version in serving_versions.items()
        },
    )


def _load_model_version(spark: SparkSession, folder: str, version: str) -> FleetModels:
    return FleetModels.load(spark, f"{folder}/models/{version}", GBTRegressionModel)
