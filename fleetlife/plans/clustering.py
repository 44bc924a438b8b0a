"""Clustering jobs that identify operating regimes from the settings and failure modes from the sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from fleetlife.functions.scalar import all_not_null, array_of
from fleetlife.models.fleets import map_concurrently
from fleetlife.models.regimes import (
    assign_regimes,
    fit_regimes,
    setting_points,
    weighted_points,
)
from fleetlife.operators import recipes
from fleetlife.operators.joins import Lookup
from fleetlife.operators.metrics import union_by_name
from fleetlife.operators.screening import with_nominal_regime
from fleetlife.schema import SELECTED_SENSORS, READING_KEY, SEED, SETTINGS, UNIT_KEY
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace, materialise


def cluster_operating_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each flight's regime and centroid, and write the centroids with their cluster sizes."""
    readings = (
        read_table(spark, data_dir, "telemetry")
        .select(*READING_KEY, *SETTINGS)
        .filter(all_not_null(SETTINGS))
    )
    deduplicated = Workspace(spark).write(readings.distinct(), "settings")
    regimes = Workspace(spark, output).write(
        fit_regimes(weighted_points(deduplicated, SETTINGS)), "regimes"
    )
    return assign_regimes(deduplicated, regimes).drop(*SETTINGS)


def compare_regime_counts(
    spark: SparkSession, data_dir: str, max_k: int = 8
) -> DataFrame:
    """Compute the clustering cost for k = 1 to ``max_k``. It levels off at a fleet's true regime count (elbow method)."""
    regimes = fit_regimes(
        setting_points(read_table(spark, data_dir, "telemetry")), range(1, max_k + 1)
    )
    fit_stats = regimes.groupBy("dataset", "k").agg(
        expr("sum(n_readings) AS n_points"),
        expr("sum(cost) AS cost"),
        expr("sort_array(collect_list(n_readings), false) AS sizes"),
    )
    total_cost_expr = (
        "max(if(k = 1, cost, NULL)) OVER (PARTITION BY dataset) AS total_cost"
    )
    return fit_stats.selectExpr(
        "dataset", "k", "n_points", total_cost_expr, "cost", "sizes"
    )


def cluster_failure_modes(
    spark: SparkSession, data_dir: str, seed: int = SEED, starts: int = 3
) -> DataFrame:
    """Cluster each fleet's engines into two failure modes using sensor values from their last ten cycles.

    A single outlier engine can capture a centroid, so k-means runs with ``starts`` initialisations and
    the lowest-cost fit is kept. Mode 0 contains the fleet's first engine, and ``distance`` is the
    Euclidean distance to the mode's mean signature.
    """
    readings = with_nominal_regime(read_table(spark, data_dir, "telemetry"))
    # Add a dummy cycle so that each engine is treated as a single-row panel.
    signatures = materialise(
        recipes.end_of_life_signatures(readings).withColumn("cycle", lit(0))
    )
    points = weighted_points(signatures, SELECTED_SENSORS)

    def fit_kmeans(start: int) -> DataFrame:
        return fit_regimes(points, [2], SELECTED_SENSORS, seed + start).withColumn(
            "start", lit(start)
        )

    fits = union_by_name(map_concurrently(spark, fit_kmeans, range(starts)))
    fits_with_cost = fits.withColumn(
        "total", expr("sum(cost) OVER (PARTITION BY dataset, start)")
    )
    ranked_fits = fits_with_cost.withColumn(
        "place", expr("rank() OVER (PARTITION BY dataset ORDER BY total, start)")
    )
    assigned = assign_regimes(
        signatures, ranked_fits.filter("place = 1"), 2, SELECTED_SENSORS
    )

    centroid = expr(
        f"{array_of(f'avg({sensor})' for sensor in SELECTED_SENSORS)} AS mean"
    )
    clusters = assigned.groupBy("dataset", "regime").agg(
        F.min("unit_id").alias("first_unit"), centroid
    )
    modes = clusters.withColumn(
        "mode", expr("row_number() OVER (PARTITION BY dataset ORDER BY first_unit) - 1")
    )
    squared_distance = " + ".join(
        f"pow({sensor} - mean[{i}], 2)" for i, sensor in enumerate(SELECTED_SENSORS)
    )
    output_exprs = [
        f"{array_of(SELECTED_SENSORS)} AS signature",
        "mode",
        f"sqrt({squared_distance}) AS distance",
    ]
    return (
        Lookup(modes, ["dataset", "regime"])
        .join(assigned)
        .selectExpr(*UNIT_KEY, *output_exprs)
    )
