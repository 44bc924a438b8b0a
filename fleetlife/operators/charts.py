"""Data preparation for sensor charts. Rendering is left to downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.life import position, reading_count
from fleetlife.operators.metrics import union_by_name
from fleetlife.operators.screening import column_stats
from fleetlife.operators.selection import filter_by_unit, sort_by_unit_and_time
from fleetlife.operators.trajectories import with_lifecycle_columns
from fleetlife.schema import READING_KEY, UNIT_KEY
from fleetlife.sources.workspace import Workspace


def sensor_trace(
    readings: DataFrame, sensor: str, dataset: str, unit_id: int
) -> DataFrame:
    """Return a unit's values for one sensor, ordered by cycle. Nulls are kept so that charts show the gaps."""
    values = filter_by_unit(readings, dataset, unit_id).selectExpr(
        *READING_KEY, f"{sensor} AS value"
    )
    return sort_by_unit_and_time(with_lifecycle_columns(values, position())).select(
        "cycle", "position", "value"
    )


def fleet_traces(
    readings: DataFrame, sensor: str, segment_size: int = 1000
) -> DataFrame:
    """Collect a sensor into arrays ordered by cycle, one row per unit and ``segment_size`` cycles to bound length."""
    segment = expr(
        f"(cycle - pmod(cycle, {segment_size})) div {segment_size} AS segment"
    )
    points = expr("sort_array(collect_set(struct(cycle, value))) AS points")
    series = (
        _select_sensor_values(readings, sensor).groupBy(*UNIT_KEY, segment).agg(points)
    )
    return series.selectExpr(
        *UNIT_KEY,
        "segment",
        "size(points) AS n_points",
        "points.cycle AS cycles",
        "points.value AS readings",
    )


def downsample_traces(
    readings: DataFrame, sensor: str, n_buckets: int = 50
) -> DataFrame:
    """Split each unit's series into equal-sized buckets and keep the minimum and maximum point of each."""
    numbered = with_lifecycle_columns(
        _select_sensor_values(readings, sensor), position(), reading_count()
    )
    extremes = numbered.groupBy(
        *UNIT_KEY, expr(f"int({n_buckets} * (position - 1) div n_readings) AS bucket")
    ).agg(
        expr("min_by(struct(cycle, value), struct(value, cycle)) AS trough"),
        expr("min_by(struct(cycle, value), struct(-value, cycle)) AS peak"),
    )
    downsampled = extremes.selectExpr(
        *UNIT_KEY, "bucket", "inline(array_distinct(array(trough, peak)))"
    )
    return downsampled.select(*READING_KEY, "bucket", "value")


def unpivot_sensors(labelled: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Unpivot to one row per reading and sensor, keeping ``rul`` and dropping null values."""
    unpivoted = labelled.unpivot(
        [*READING_KEY, "rul"], list(sensors), "sensor", "value"
    )
    return unpivoted.filter("value IS NOT NULL").select(
        *READING_KEY, "sensor", "rul", "value"
    )


def write_unpivoted_sensors(
    workspace: Workspace, labelled: DataFrame, sensors: Sequence[str], name: str
) -> DataFrame:
    """Write the output of ``unpivot_sensors`` partitioned by sensor.

    Separate tasks read each sensor's column from a materialised copy of the input, which avoids a sort.
    """
    staged = Workspace(workspace.spark).write(
        labelled.select(*READING_KEY, "rul", *sensors), "labelled"
    )
    return workspace.write_grouped(
        union_by_name(unpivot_sensors(staged, [sensor]) for sensor in sensors),
        name,
        ["sensor"],
    )


def wear_curves(labelled: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Compute each sensor's mean, standard deviation, min and max per fleet, ``regime`` and ``rul``."""
    curves = column_stats(
        labelled.filter("regime IS NOT NULL"),
        sensors,
        ["dataset", "regime", "rul"],
        "sensor",
        n_values="count(value)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    return curves.filter("n_values > 0").selectExpr(
        "dataset",
        "regime",
        "sensor",
        "rul",
        "n_values",
        "if(min_value = max_value, min_value, mean_value) AS mean_value",
        "if(min_value = max_value AND n_values > 1, 0D, std_value) AS std_value",
        "min_value",
        "max_value",
    )


def _select_sensor_values(readings: DataFrame, sensor: str) -> DataFrame:
    return readings.selectExpr(*READING_KEY, f"{sensor} AS value").filter(
        "value IS NOT NULL"
    )
