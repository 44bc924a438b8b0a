"""Storage for job output tables and checkpoints."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from fleetlife.session import get_shared_folder
from fleetlife.sources import files

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_in_place(df: DataFrame) -> DataFrame:
    """Like ``materialise``, but disable AQE, under which Spark would lose track of the output partitioning."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_ADAPTIVE_SETTING)
    conf.set(_ADAPTIVE_SETTING, "false")
    try:
        return materialise(df)
    finally:
        if previous_value != "false":
            conf.set(_ADAPTIVE_SETTING, previous_value)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table with its original column order and types.

    Spark writes empty strings to the null partition. Partition columns are never null here,
    so null values in string partition columns are read back as empty strings.
    """
    string_partition_cols = {
        name for name in partition_by if schema[name].dataType == StringType()
    }
    columns = [
        (
            f"coalesce({name}, '') AS {name}"
            if name in string_partition_cols
            else f"`{name}`"
        )
        for name in schema.names
    ]
    return spark.read.schema(schema).parquet(path).selectExpr(*columns)


class Workspace:
    """A job's output folder, with one subfolder per table. Other contents are left untouched.

    If no folder is given, a new one under the shared folder is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/")
            if folder
            else f"{get_shared_folder(spark)}/fleetlife-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the table or folder called ``name``."""
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Mark ``name`` as job output that may be written or overwritten, and return its path.

        The first claim writes an ownership marker, so data that no job created is never overwritten.
        """
        top_level = name.partition("/")[0]
        marker_path = self.path(f"_written/{top_level}")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(top_level)):
                raise FileExistsError(
                    f"{self.path(top_level)} was not written by a job; choose another output folder"
                )
            files.write_bytes(self.spark, marker_path, b"")
        return self.path(name)

    def write(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Overwrite a Parquet table with ``df`` using the given writer options, and return the written table."""
        return self._write(df, name, partition_by, "static", **options)

    def write_grouped(
        self, df: DataFrame, name: str, partition_by: Sequence[str]
    ) -> DataFrame:
        """Like ``write``, but skip Spark's pre-write sort. Each task should hold rows of a single table partition."""
        previous_value = self.spark.conf.get(_OPEN_FILES_SETTING)
        self.spark.conf.set(_OPEN_FILES_SETTING, "2")
        try:
            return self.write(df, name, partition_by)
        finally:
            self.spark.conf.set(_OPEN_FILES_SETTING, previous_value)

    def write_partitions(
        self, df: DataFrame, name: str, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and return the full table."""
        return self._write(df, name, partition_by, "dynamic")

    def _write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str],
        scope: str,
        **options: str,
    ) -> DataFrame:
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", scope)
            .option(files.MARK_SUCCESS_SETTING, "true")
        )
        writer.options(**options).partitionBy(*partition_by).parquet(self.claim(name))
        return read_parquet(self.spark, self.path(name), df.schema, partition_by)
