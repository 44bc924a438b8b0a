"""Incremental ingestion of delivered log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetlife.operators import deliveries
from fleetlife.schema import CHANNEL_FIELDS, READING_FIELDS, UNIT_KEY
from fleetlife.sources import files
from fleetlife.sources.logs import stream_log_lines, write_log_files
from fleetlife.sources.workspace import Workspace, read_parquet
from fleetlife.streaming.replay import (
    REPLAY_BATCHES,
    build_append_writer,
    catch_up,
    stage_new_files,
)

_LINE = ["delivery_id", "file_name", "line_no"]


def build_landing_writers(
    lines: DataFrame, workspace: Workspace
) -> list[DataStreamWriter]:
    """Build stream writers that append parsed lines to ``landed`` and malformed lines to ``quarantine``."""
    return [
        build_append_writer(
            deliveries.parse_lines(lines), workspace, "landed"
        ).partitionBy("dataset"),
        build_append_writer(deliveries.malformed_lines(lines), workspace, "quarantine"),
    ]


def land_new_files(workspace: Workspace, folder: str) -> DataFrame:
    """Ingest the unprocessed log files under ``folder`` and return the full ``landed`` table."""
    spark = workspace.spark
    lines = stream_log_lines(spark, folder, REPLAY_BATCHES)
    catch_up(spark, *build_landing_writers(lines, workspace))
    schema = StructType.fromDDL(
        f"{READING_FIELDS}, delivery_id bigint, {CHANNEL_FIELDS}"
    )
    return read_parquet(spark, workspace.path("landed"), schema)


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the delivered files from ``log_lines``, ingest them, and aggregate by delivery and unit."""
    workspace = Workspace(spark, output)
    deliveries_dir = workspace.claim("deliveries")

    def restore_log_files(lines: DataFrame, batch_name: str) -> None:
        restored_dir = workspace.path("restored_lines")
        previous_paths = [
            f"{restored_dir}/{name}"
            for name in files.list_folder(spark, restored_dir)
            if name != batch_name
        ]
        new_lines = (
            lines.join(spark.read.parquet(*previous_paths), _LINE, "anti")
            if previous_paths
            else lines
        )
        write_log_files(new_lines, workspace, f"deliveries/{batch_name}")
        workspace.write(new_lines.select(*_LINE), f"restored_lines/{batch_name}")

    files.make_folder(spark, deliveries_dir)
    stage_new_files(workspace, data_dir, "log_lines", restore_log_files)
    return (
        land_new_files(workspace, deliveries_dir)
        .groupBy("delivery_id", *UNIT_KEY)
        .agg(
            expr("count(*) AS n_lines"),
            expr("count(DISTINCT cycle) AS n_cycles"),
            expr("min(cycle) AS first_cycle"),
            expr("max(cycle) AS last_cycle"),
            expr("avg(sensor_2) AS mean_sensor_2"),
        )
    )
