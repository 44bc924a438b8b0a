"""Serialise and parse WARC 1.1 records (ISO 28500), one per gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WINDOW = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 8192
_MAX_HEADER_BYTES = 16 << 20


@dataclass
class WarcRecord:
    """A record starting at byte ``offset`` of its file. Header names are lowercase.

    ``payload`` is the content block without its HTTP headers. A record that fails validation has an ``error`` instead.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header into its algorithm name and digest bytes."""
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def build_compressed_record(
    headers: dict[str, str], block: bytes, level: int = 4
) -> bytes:
    """Serialise a record as one gzip member, adding the block digest and content length to its headers."""
    fields = headers | {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        level,
        _GZIP_WINDOW,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a file in order, keeping only one in memory at a time.

    After a decompression or framing error, reading resumes at the next gzip member that contains a record.
    """
    reader = _GzipMemberReader(stream)
    is_resyncing = False
    while (offset := reader.begin()) is not None:
        record = WarcRecord(offset)
        try:
            record.headers, block = _read_headers_and_block(reader)
        except (ValueError, zlib.error) as exc:
            if not is_resyncing:
                yield WarcRecord(offset, error=str(exc))
            reader.search_from(offset + 1)
            is_resyncing = True
            continue
        is_resyncing = False
        try:
            record.payload = _extract_verified_payload(record.headers, block)
        except ValueError as exc:
            record.error = str(exc)
        yield record


class _GzipMemberReader:
    """Decompresses the gzip members of a file sequentially and on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._pending = stream, b""

    def begin(self) -> int | None:
        """Start the next member and return its offset, or ``None`` at end of file."""
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._pending = self._pending or self._stream.read(_CHUNK_BYTES)
        return self._stream.tell() - len(self._pending) if self._pending else None

    def read(self, size: int) -> bytes:
        """Read up to ``size`` decompressed bytes. A short read means the member ended and zlib verified its CRC."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            compressed = self._pending or self._stream.read(_CHUNK_BYTES)
            if not compressed:
                raise ValueError("the file ends within a record")
            chunks.append(self._inflater.decompress(compressed, min(size, 1 << 30)))
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def search_from(self, offset: int) -> None:
        """Advance to the next gzip magic number at or after ``offset``."""
        self._stream.seek(offset)
        window = b""
        while _GZIP_MAGIC not in window and (chunk := self._stream.read(_CHUNK_BYTES)):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        self._pending = b"".join(window.partition(_GZIP_MAGIC)[1:])


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read a record's headers and block. The block is delimited by Content-Length, so it may contain any bytes."""
    data = reader.read(_CHUNK_BYTES)
    if not data.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    while _HEADER_TERMINATOR not in data:
        if len(data) > _MAX_HEADER_BYTES or not (chunk := reader.read(len(data))):
            raise ValueError("the headers do not end")
        data += chunk
    raw_headers, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no valid Content-Length")
    length = int(headers["content-length"])
    body += reader.read(length + len(_HEADER_TERMINATOR) + 1 - len(body))
    if body[length:] != _HEADER_TERMINATOR:
        raise ValueError("the gzip member does not end where Content-Length says")
    return headers, body[:length]


def _extract_verified_payload(headers: dict[str, str], block: bytes) -> bytes:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    digest_inputs = {"warc-block-digest": block}
    # The payload digest of a revisit describes the record that it refers to.
    if headers.get("warc-type") != "revisit":
        digest_inputs["warc-payload-digest"] = payload
    for name, data in digest_inputs.items():
        if name in headers:
            algorithm, expected = parse_digest(headers[name])
            if hashlib.new(algorithm, data).digest() != expected:
                raise ValueError(f"{name} does not match")
    return payload
