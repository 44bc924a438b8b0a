"""Helpers for replaying stored data through streaming queries, as in a backfill."""

import json
import math
import threading
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlife.session import get_state_store_conf
from fleetlife.sources import files
from fleetlife.sources.tables import SCHEMAS, read_table
from fleetlife.sources.workspace import Workspace

REPLAY_BATCHES = 3

# A query copies the session config on start, so temporary overrides are applied for one query at a time.
_STREAM_START_LOCK = threading.Lock()


def stage_new_files(
    workspace: Workspace,
    data_dir: str,
    table_name: str,
    stage_fn: Callable[[DataFrame, str], object],
) -> None:
    """Call ``stage_fn`` with the rows of the table's new or modified files and a batch name.

    Files are recorded as staged only afterwards. After a failure they are retried under the same batch name,
    so ``stage_fn`` must overwrite that batch's output.
    """
    spark = workspace.spark
    manifest_dir = workspace.claim(f"staged/{table_name}")
    staged_file_ids = set()
    for batch_id in count():
        try:
            staged_file_ids.update(
                json.loads(
                    files.read_bytes(spark, f"{manifest_dir}/lot_{batch_id}.json")
                )
            )
        except json.JSONDecodeError:
            break
    table = read_table(spark, data_dir, table_name)
    file_id_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    if new_file_ids := sorted(
        {file_id for (file_id,) in table.selectExpr(file_id_expr).distinct().collect()}
        - staged_file_ids
    ):
        stage_fn(
            table.filter(f"{file_id_expr} IN ({', '.join(map(str, new_file_ids))})"),
            f"lot_{batch_id}",
        )
        files.write_bytes(
            spark,
            f"{manifest_dir}/lot_{batch_id}.json",
            json.dumps(new_file_ids).encode(),
        )


def replay_table(
    workspace: Workspace,
    data_dir: str,
    table_name: str,
    min_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream a stored table in roughly ``min_batches`` or more micro-batches, even if it is a single file.

    Each run splits the table's new files into chunks under ``incoming/<table_name>``, without a shuffle.
    A rewritten file is replayed in full; its old rows become duplicates, which all jobs here ignore.
    """
    spark = workspace.spark
    incoming_dir = workspace.claim(f"incoming/{table_name}")

    def write_chunks(df: DataFrame, batch_name: str) -> None:
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        )
        writer.parquet(f"{incoming_dir}/{batch_name}", "overwrite")

    files.make_folder(spark, incoming_dir)
    stage_new_files(workspace, data_dir, table_name, write_chunks)
    reader = files.file_stream_reader(spark, incoming_dir, min_batches).schema(
        SCHEMAS[table_name]
    )
    return reader.parquet(incoming_dir, recursiveFileLookup=True)


def replay_feed(workspace: Workspace, data_dir: str) -> DataFrame:
    """Replay the ``service_feed`` table as a stream."""
    return replay_table(workspace, data_dir, "service_feed")


def build_checkpointed_writer(
    stream: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Build a writer that checkpoints offsets and state in the workspace, so the query resumes after a restart."""
    return stream.writeStream.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    )


def build_append_writer(
    stream: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table in the workspace with exactly-once semantics."""
    return (
        build_checkpointed_writer(stream, workspace, name)
        .format("parquet")
        .option("path", workspace.path(name))
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using ``get_state_store_conf`` defaults for any keys the session has not set."""
    state_store_conf = get_state_store_conf(spark)
    with _STREAM_START_LOCK:
        defaults = {
            key: value
            for key, value in state_store_conf.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in defaults.items():
            spark.conf.set(key, value)
        try:
            return writer.start()
        finally:
            for key in defaults:
                spark.conf.unset(key)


def catch_up(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the writers until they have processed all currently available data."""
    queries = []
    try:
        for writer in writers:
            queries.append(start(spark, writer.trigger(availableNow=True)))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
