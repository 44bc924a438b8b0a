"""Jobs that split the archive into training, validation and test sets."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import splits
from fleetlife.operators.joins import filter_to_units, exclude_units
from fleetlife.operators.selection import deduplicate_readings
from fleetlife.operators.trajectories import summarise_units, with_rul
from fleetlife.schema import READING_KEY, UNIT_KEY
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace


def split_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample 20% of the readings for testing, and write both splits and their sizes."""
    workspace = Workspace(spark, output)
    readings = deduplicate_readings(read_table(spark, data_dir, "telemetry"))
    split_df = workspace.write(
        splits.with_row_split(readings), "readings", ["dataset", "split"]
    )
    workspace.write(splits.split_sizes(split_df), "split_sizes")
    return split_df.select(*READING_KEY, "split")


def split_units(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample 20% of each fleet's engines for testing, and write the readings partitioned by fleet and split."""
    workspace = Workspace(spark, output)
    readings = read_table(spark, data_dir, "telemetry")
    units = workspace.write(
        splits.assign_unit_splits(
            summarise_units(readings).select(*UNIT_KEY, "n_readings")
        ),
        "units",
    )
    split_df = splits.with_predefined_split(
        deduplicate_readings(readings), units.filter("split = 'test'")
    )
    workspace.write(split_df, "readings", ["dataset", "split"])
    return units


def reserved_unit_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write holdout engine readings and all other readings to separate tables, and return the holdout readings."""
    workspace = Workspace(spark, output)
    readings = read_table(spark, data_dir, "telemetry")
    holdout_units = read_table(spark, data_dir, "reserved_units")
    workspace.write(
        deduplicate_readings(exclude_units(readings, holdout_units)), "other_readings"
    )
    return workspace.write(
        deduplicate_readings(filter_to_units(readings, holdout_units)),
        "reserved_readings",
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size and label distribution of the holdout and training sets."""
    labelled = with_rul(read_table(spark, data_dir, "telemetry").select(*READING_KEY))
    return splits.describe_split(
        splits.with_predefined_split(
            labelled, read_table(spark, data_dir, "reserved_units")
        )
    )


def split_validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each fleet's training sequences and assign the last 10% to validation."""
    readings = read_table(spark, data_dir, "telemetry").select(*READING_KEY)
    return splits.assign_validation_split(
        exclude_units(readings, read_table(spark, data_dir, "reserved_units"))
    )
