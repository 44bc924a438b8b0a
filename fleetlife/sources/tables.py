"""Schemas and readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.schema import CHANNEL_FIELDS, READING_FIELDS

SCHEMAS = {
    "telemetry": f"{READING_FIELDS}, {CHANNEL_FIELDS}",
    "log_lines": "delivery_id bigint, file_name string, line_no bigint, line string",
    "service_feed": f"message_id bigint, received_at timestamp, flown_at timestamp, {READING_FIELDS}, {CHANNEL_FIELDS}",
    "failure_notices": "notice_id bigint, reported_at timestamp, dataset string, unit_id bigint, failed_cycle bigint",
    "reserved_units": "dataset string, unit_id bigint",
    "forecasts": "run_id bigint, unit_id bigint, cycle bigint, prediction double",
    "model_runs": (
        "run_id bigint, dataset string, study string, model string, max_depth int, max_iter int, rul_cap bigint"
    ),
    "baselines": "dataset string, baseline_rmse double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))
