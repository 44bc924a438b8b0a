"""Column selection, filtering, deduplication and sorting for tables of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlife.panel import FLEET, Panel
from fleetlife.schema import SELECTED_SENSORS, SENSORS


def rename_columns_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns by position and drop the rest, e.g. for headerless input."""
    if len(df.columns) < len(names):
        raise ValueError(
            f"expected at least {len(names)} columns, found {len(df.columns)}"
        )
    return df.select(*df.columns[: len(names)]).toDF(*names)


def select_sensors(
    readings: DataFrame, sensors: Sequence[str] = SELECTED_SENSORS
) -> DataFrame:
    """Drop the sensor columns that are not in ``sensors``."""
    return readings.drop(*(sensor for sensor in SENSORS if sensor not in sensors))


def filter_by_fleet(df: DataFrame, dataset: str) -> DataFrame:
    """Return the rows for the given fleet."""
    return df.filter(col("dataset") == dataset)


def filter_by_unit(df: DataFrame, dataset: str, unit_id: int) -> DataFrame:
    """Return the rows for the given unit."""
    return filter_by_fleet(df, dataset).filter(col("unit_id") == unit_id)


def distinct_units(df: DataFrame, panel: Panel = FLEET) -> DataFrame:
    """Return the distinct unit keys in ``df``."""
    return df.select(*panel.unit).distinct()


def deduplicate_readings(df: DataFrame, panel: Panel = FLEET) -> DataFrame:
    """Deduplicate readings by unit and time."""
    return df.dropDuplicates(list(panel.key))


def sort_by_unit_and_time(df: DataFrame, panel: Panel = FLEET) -> DataFrame:
    """Sort by unit and time. Intended for output only; no operator requires sorted input."""
    return df.orderBy(*panel.key)
