"""Folder listing, small-file I/O and file stream readers for any file system configured in Spark."""

import math

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# A session may disable the _SUCCESS marker, so writers whose output is checked by ``is_complete`` must enable it.
MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Session config key for the maximum input bytes per micro-batch.
BATCH_BYTES_SETTING = "spark.fleetlife.batchBytes"
BATCH_BYTES = 4 << 30


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker. The write must have enabled ``MARK_SUCCESS_SETTING``."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def file_stream_reader(
    spark: SparkSession, folder: str, min_batches: int
) -> DataStreamReader:
    """Build a reader that streams the files under ``folder`` in roughly ``min_batches`` or more size-limited batches.

    ``maxFileAge`` is raised because by default Spark skips files that arrive with a timestamp over a week old.
    """
    fs, hadoop_path = get_fs_and_path(spark, folder)
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    target_bytes = (
        math.ceil(fs.getContentSummary(hadoop_path).getLength() / min_batches)
        if min_batches > 1
        else max_bytes
    )
    return spark.readStream.options(
        maxBytesPerTrigger=min(target_bytes or max_bytes, max_bytes),
        maxFileAge="36500d",
    )


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
