"""Write pages to WARC archives and read them back, one file per task.

Tasks stream the files through PyArrow, so the folder must be on a file system accessible to both PyArrow and Spark,
such as a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlife.llm.arrays import BLOCK_BYTES
from fleetlife.llm.corpus import Scratch
from fleetlife.llm.warc_records import (
    WarcRecord,
    build_compressed_record,
    compute_digest,
    read_records,
)
from fleetlife.sources import files
from fleetlife.sources.workspace import materialise

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BATCH_ROWS = 256
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one record per ``page_id``, ``url``, ``html`` row to an empty folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response, and pages with smaller ids as revisits of it. All other rows are responses, including duplicates of
    that page's row and rows with a null id. Null html becomes an empty payload, and a null URL becomes ``NO_URL``.
    Other columns are ignored. Files become visible only once complete, and a retried task overwrites its own file.
    """
    spark = pages.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    hadoop_fs, hadoop_path = files.get_fs_and_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri().toString()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _BATCH_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BATCH_ROWS)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        (fs, path), task_context = _resolve_filesystem(uri), TaskContext.get()
        temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
        with fs.open_output_stream(temp_path, buffer_size=BLOCK_BYTES) as stream:
            n_records = sum(
                stream.write(_build_page_record(row, timestamp)) > 0
                for row in chain([first_row], rows)
            )
        fs.move(temp_path, f"{path}/part-{task_context.partitionId():05d}.warc.gz")
        yield pa.record_batch({"n_records": [n_records]})

    with Scratch(spark) as scratch:
        records = _with_originals(pages, min_revisit_bytes, scratch)
        return (
            records.mapInArrow(write_partition, "n_records long")
            .selectExpr("coalesce(sum(n_records), 0)")
            .first()[0]
        )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``folder`` into one row per record, validating framing and digests.

    Columns: ``file``, ``offset``, ``headers`` (a map with lowercase keys), ``payload`` (null unless ``payloads``),
    ``payload_bytes``, ``payload_digest`` (hex SHA-1) and ``error``. A corrupt record has an ``error`` and no
    payload; subsequent records are still read.
    """

    def to_row(file: str, record: WarcRecord) -> dict:
        row = {
            "file": file,
            "offset": record.offset,
            "headers": record.headers,
            "error": record.error,
        }
        if record.payload is not None:
            row |= {
                "payload_digest": hashlib.sha1(record.payload).hexdigest(),
                "payload_bytes": len(record.payload),
            }
        return row | {"payload": record.payload if payloads else None}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            file for batch in batches for file in batch["file_path"].to_pylist()
        ):
            (fs, path), rows, buffered_bytes = _resolve_filesystem(file), [], 0
            with fs.open_input_file(path) as stream:
                for record in read_records(io.BufferedReader(stream, BLOCK_BYTES)):
                    rows.append(to_row(file, record))
                    if (
                        buffered_bytes := buffered_bytes
                        + len(record.payload or b"")
                        + 1024
                    ) >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return listing.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from ``read_archives``, resolving each revisit to its response.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to`` (the response's page id) and ``url``. A corrupt record fails the job.
    """
    error_expr = "raise_error(concat('damaged record at byte ', offset, ' of ', file, ': ', error))"
    index = materialise(
        records.selectExpr(
            "bigint(headers['warc-page-id']) AS page_id",
            "payload_bytes",
            "payload_digest",
            f"if(error IS NULL, headers['warc-type'], {error_expr}) AS record_type",
            "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
            "headers['warc-target-uri'] AS url",
        )
    )
    responses = index.where("record_type = 'response'")
    targets = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = index.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = responses.unionByName(
        revisits.join(targets, "response_id", "left"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _with_originals(pages: DataFrame, min_bytes: int, scratch: Scratch) -> DataFrame:
    """Add the ``original`` page that each duplicate refers to. Groups by digest to avoid aggregating payloads."""
    payloads = pages.selectExpr(
        "page_id", "string(url) AS url", "binary(coalesce(string(html), '')) AS payload"
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    candidates = scratch.store(
        payloads.where(f"length(payload) >= {min_bytes}").drop("payload")
    )
    groups = candidates.groupBy("content").agg(
        expr("max(struct(page_id, url)) AS original"), count("*").alias("size")
    )
    duplicates = candidates.join(
        scratch.store(groups.where("size > 1")), "content"
    ).where("page_id < original.page_id")
    revisits = scratch.store(
        duplicates.select("page_id", "content", "original").distinct()
    )
    return payloads.join(revisits, ["page_id", "content"], "left").drop("content")


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = compute_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = page["page_id"]
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return build_compressed_record(
        headers, http_headers.encode() + (b"" if original else payload)
    )


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic record id, so a task writing a revisit can derive the id of the original."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_escape_target_uri(page)} {page["page_id"]} {digest}').urn}>"


def _escape_target_uri(page: dict) -> str:
    """Percent-encode spaces and control characters in the URL so that it cannot terminate its header."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or NO_URL
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
