"""Jobs that fit and evaluate linear RUL models, the baseline for all other models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetlife.models.learners import LogisticLearner, fit
from fleetlife.models.linear import fit_linear, fit_linear_without_fold
from fleetlife.models.protocols import Protocol
from fleetlife.operators import recipes
from fleetlife.operators.joins import Lookup, filter_to_units, exclude_units
from fleetlife.operators.metrics import regression_metrics
from fleetlife.operators.recipes import SMOOTHED_FEATURES
from fleetlife.operators.splits import with_predefined_split
from fleetlife.schema import SELECTED_SENSORS, READING_KEY
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace, materialise


def fit_linear_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a linear model per fleet on the scaled selected sensors, and write its coefficients and scaling ranges."""
    models = fit_linear(
        recipes.unsmoothed(read_table(spark, data_dir, "telemetry")), SELECTED_SENSORS
    )
    return (
        Workspace(spark, output)
        .write(models.terms(), "linear_terms")
        .drop("min_value", "max_value")
    )


def score_reserved_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted RUL for the holdout engines, using models trained on the other engines."""
    readings = read_table(spark, data_dir, "telemetry")
    holdout_units = read_table(spark, data_dir, "reserved_units")
    models = fit_linear(
        recipes.unsmoothed(exclude_units(readings, holdout_units)), SELECTED_SENSORS
    )
    return models.score(
        recipes.unsmoothed(filter_to_units(readings, holdout_units))
    ).select(*READING_KEY, "rul", "prediction")


def cross_validate_by_unit(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate the linear model and return per-fold metrics. Each engine belongs to exactly one fold."""
    labelled = recipes.unsmoothed(read_table(spark, data_dir, "telemetry"))
    folds_df = materialise(
        labelled.withColumn("fold", expr(f"int(pmod(unit_id, {folds}))"))
    )
    metrics = regression_metrics(
        fit_linear_without_fold(folds_df, SELECTED_SENSORS, folds).score(folds_df),
        ["dataset", "fold"],
    )
    return metrics.withColumn("n_test", expr("n_scored + n_skipped")).selectExpr(
        "dataset",
        "fold",
        "sum(n_test) OVER (PARTITION BY dataset) - n_test AS n_train",
        "n_test",
        "rmse",
        "mae",
        "r2",
    )


def classify_near_failure(
    spark: SparkSession, data_dir: str, output: str | None = None, horizon: int = 30
) -> DataFrame:
    """Predict the probability of failure within ``horizon`` cycles for each reading of a holdout engine.

    No model is fitted for a fleet whose training rows contain only one class.
    """
    smoothed_df = recipes.smoothed(read_table(spark, data_dir, "telemetry"), cap=None)
    split_df = with_predefined_split(
        smoothed_df, read_table(spark, data_dir, "reserved_units")
    )
    complete_df = recipes.filter_complete_rows(
        split_df.withColumn("outcome", expr(f"double(rul <= {horizon})")),
        SMOOTHED_FEATURES,
    )
    model_input = Workspace(spark, output).write(
        Protocol.UNITS.scale(complete_df, SMOOTHED_FEATURES),
        "model_input",
        ["dataset", "split"],
    )
    train_df = model_input.filter("split = 'train'")
    class_coverage = train_df.groupBy("dataset").agg(
        expr("min(outcome) < max(outcome) AS has_both")
    )
    models = fit(
        LogisticLearner(),
        Lookup(class_coverage.filter("has_both"), ["dataset"]).join(train_df, "semi"),
        SMOOTHED_FEATURES,
        "outcome",
    )
    scored = models.score(model_input.filter("split = 'test'"))
    return scored.selectExpr(
        *READING_KEY, "outcome = 1 AS near_failure", "prediction AS probability"
    )
