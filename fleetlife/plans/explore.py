"""Jobs that profile the telemetry archive and support sensor selection."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import census, charts, screening
from fleetlife.operators.screening import with_nominal_regime
from fleetlife.operators.selection import deduplicate_readings
from fleetlife.operators.trajectories import with_rul
from fleetlife.schema import CHANNELS, SELECTED_SENSORS, READING_KEY, SENSORS
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each fleet's size and engine lifetime distribution."""
    return census.summarise_fleets(read_table(spark, data_dir, "telemetry"))


def audit_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each engine's readings for duplicates, gaps and nulls, which would distort its labels and windows."""
    return census.audit_units(
        read_table(spark, data_dir, "telemetry"), SELECTED_SENSORS
    )


def preview_labelled_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` readings of each fleet with their labels."""
    return census.preview_readings(read_table(spark, data_dir, "telemetry"), n)


def unit_sensor_trace(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "FD001",
    unit_id: int = 1,
    sensor: str = "sensor_2",
) -> DataFrame:
    """Return one sensor's time series for a single engine, for plotting."""
    return charts.sensor_trace(
        read_table(spark, data_dir, "telemetry"), sensor, dataset, unit_id
    )


def fleet_sensor_traces(
    spark: SparkSession, data_dir: str, sensor: str = "sensor_2"
) -> DataFrame:
    """Return one sensor's time series for every engine, in 1,000-cycle segments for plotting."""
    return charts.fleet_traces(read_table(spark, data_dir, "telemetry"), sensor)


def thin_sensor_traces(
    spark: SparkSession, data_dir: str, sensor: str = "sensor_2"
) -> DataFrame:
    """Downsample one sensor's time series to at most 100 points per engine, preserving peaks and troughs."""
    return charts.downsample_traces(read_table(spark, data_dir, "telemetry"), sensor)


def sensors_by_rul(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every sensor value with its RUL, partitioned by sensor so that each chart reads one partition."""
    readings = read_table(spark, data_dir, "telemetry").select(*READING_KEY, *SENSORS)
    return charts.write_unpivoted_sensors(
        Workspace(spark, output), with_rul(readings), SENSORS, "sensors_by_rul"
    )


def degradation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor by fleet, operating regime and RUL to show its drift towards failure."""
    return charts.wear_curves(
        with_nominal_regime(with_rul(read_table(spark, data_dir, "telemetry"))), SENSORS
    )


def screen_flat_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's range per fleet and flag constant channels, which have no predictive value."""
    return screening.screen_channels(read_table(spark, data_dir, "telemetry"), CHANNELS)


def screen_flat_sensors_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sensors by whether they vary within an operating regime or only between regimes."""
    return screening.screen_by_regime(
        with_nominal_regime(read_table(spark, data_dir, "telemetry")), SENSORS
    )


def rank_sensors_by_wear_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by absolute correlation with RUL, controlling for operating regime."""
    return screening.rank_sensors_by_rul_correlation(
        with_nominal_regime(with_rul(read_table(spark, data_dir, "telemetry"))), SENSORS
    )


def approx_sensor_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 quantile bins per selected sensor, the candidate split points for tree models."""
    return screening.approx_bin_edges(
        deduplicate_readings(read_table(spark, data_dir, "telemetry")), SELECTED_SENSORS
    )


def approx_sensor_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per sensor to identify near-constant sensors."""
    return screening.approx_cardinalities(
        read_table(spark, data_dir, "telemetry"), SENSORS
    )
