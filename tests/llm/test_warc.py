import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from fleetlife.llm import jobs, jobs_sql
from fleetlife.llm.warc import build_page_index, read_archives, write_archives
from fleetlife.llm.warc_records import (
    build_compressed_record,
    compute_digest,
    read_records,
)
from tests.helpers import assert_matches_sql, rows

PAGES_SCHEMA = "page_id long, url string, html string, payload string"


def test_archived_pages_match_sql(spark, data_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, data_dir), data_dir, jobs_sql.ARCHIVED_PAGES
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    huge_html = random.Random(0).randbytes(1_500_000).hex()
    pages = [
        (1, large_html),
        (5, large_html),
        (5, large_html),
        (3, large_html),
        (None, large_html),
        (6, small_html),
        (7, small_html),
    ]
    pages += [(8, None), (9, ""), (10, warc_like_html), (11, huge_html)]
    urls = {8: None, 9: "http://a.test/ b\r\nWARC-Type: forged"}
    pages_df = spark.createDataFrame(
        [(i, urls.get(i, f"http://a.test/{i}"), html, "clash") for i, html in pages],
        PAGES_SCHEMA,
    )
    output_dir = tmp_path / "with space"
    assert write_archives(pages_df, str(output_dir)) == len(pages)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        record_fields = ("revisit", 5) if page_id in (1, 3) else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    records_df = read_archives(spark, str(output_dir))
    assert Counter(rows(build_page_index(records_df).drop("url"))) == Counter(
        build_expected_row(*page) for page in pages
    )
    stored_payloads = sorted(
        bytes(payload) for (payload,) in rows(records_df, "payload")
    )
    assert stored_payloads == sorted(
        b"" if i in (1, 3) else (html or "").encode() for i, html in pages
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)) == 0
    assert build_page_index(read_archives(spark, str(tmp_path))).count() == 0


VALID_RECORD = build_compressed_record(
    {"WARC-Type": "resource"}, random.Random(1).randbytes(30_000)
)


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new, 1))


# Deliberately corrupted records, keyed by a substring of the expected reader error.
CORRUPT_RECORDS = {
    "incorrect data check": VALID_RECORD[:20_000] + b"flip" + VALID_RECORD[20_004:],
    "warc-block-digest does not match": make_modified_record(
        gzip.decompress(VALID_RECORD)[-20:-10], b"0123456789"
    ),
    "warc-payload-digest does not match": build_compressed_record(
        {"WARC-Payload-Digest": compute_digest(b"other")}, b"this"
    ),
    "does not end where": make_modified_record(b"Length: 30000", b"Length: 29999"),
    "where Content-Length says": make_modified_record(
        b"Length: 30000", b"Length: " + b"9" * 30
    ),
    "no valid Content-Length": make_modified_record(b"Length: 30000", b"Length: -1"),
    "not a WARC record": gzip.compress(b"something else"),
    "incorrect header check": b"stray \x1f\x8b\x08 bytes",
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_reader_reports_corrupt_record_and_continues(complaint):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[complaint] + VALID_RECORD)
    )
    assert (
        complaint in corrupt.error
        and corrupt.payload is None
        and corrupt.offset == len(VALID_RECORD)
    )
    assert first.payload == last.payload and len(last.payload) == 30_000
    assert last.offset == len(VALID_RECORD) + len(CORRUPT_RECORDS[complaint])


def test_truncated_file_is_reported_and_fails_indexing(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-3])
    records_df = read_archives(spark, str(tmp_path))
    assert rows(records_df, "error") == [(None,), ("the file ends within a record",)]
    with pytest.raises(Exception, match="damaged record"):
        build_page_index(records_df)
