"""Detect and redact credentials in text.

Three plain kinds are detected by pattern matching. Encoded keys and signed tokens must also decode and parse
successfully, which avoids false positives on base64 images, checksums, certificates and public keys.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce

from fleetlife.llm.key_formats import (
    PEM_PATTERN,
    is_base64_key,
    is_basic_credentials,
    is_encrypted_pem,
    is_hex_key,
    is_signed_token,
    is_wrapped_key,
)

REDACTED = "[REDACTED]"


class Detector(NamedTuple):
    """A regex whose only capture group is the secret, and a validator for the captured value."""

    kind: str
    pattern: str
    confirms: Callable[[str], bool] = bool


PLAIN_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
)

# In base64, a PEM file begins with LS0tLS1CRUdJTi, a DER key with M, and an OpenSSH key with b3BlbnNzaC1.
# The token pattern also matches runs with too few parts, so a long run is not rescanned from every possible start.
STRUCTURAL_DETECTORS = (
    Detector("pem_key", PEM_PATTERN, is_base64_key),
    Detector(
        "encrypted_key",
        r"-----BEGIN [A-Z]+ PRIVATE KEY-----[\s\\rn]+(Proc-Type:(?:-?[^-])+)-----END [A-Z]+ PRIVATE KEY-----",
        is_encrypted_pem,
    ),
    Detector("wrapped_key", r"\b(LS0tLS1CRUdJTi[A-Za-z0-9+/]+=*)", is_wrapped_key),
    Detector(
        "base64_key", r"\b((?:M|b3BlbnNzaC1)[A-Za-z0-9+/_-]{50,}=*)", is_base64_key
    ),
    Detector("hex_key", r"\b(?:0x)?(30[0-9A-Fa-f]{76,})", is_hex_key),
    Detector(
        "signed_token",
        r"\b(e[wy][A-Za-z0-9_-]{10,}(?:\.[A-Za-z0-9_-]+){0,2})",
        is_signed_token,
    ),
    Detector(
        "basic_auth",
        r"(?i:authorization)[\"':= ]+Basic +([A-Za-z0-9+/]+=*)",
        is_basic_credentials,
    ),
)

DETECTORS = PLAIN_DETECTORS + STRUCTURAL_DETECTORS

_CANDIDATE_PATTERN = "|".join(detector.pattern for detector in DETECTORS)


def secret_spans(text: Column | str) -> Column:
    """Return each secret's ``kind``, ``start`` and ``end``, using zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by ``DETECTORS`` order. Only spans of different kinds can overlap.
    Null or empty text yields no spans. The result does not depend on any other row or column.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row_idx, candidate in _find_candidate_rows(texts):
            spans[row_idx] = [
                (kind, *match.span()) for kind, match in _find_secrets(candidate)
            ]
        return pa.array(spans, pa.list_(span_type))

    return scan(text)


def redact_secrets(text: Column | str, replacement: str = REDACTED) -> Column:
    """Replace each secret with ``replacement``, preserving nulls and prefixes such as ``password=``."""

    def redact_text(candidate: str) -> str:
        fragments, last_end = [], 0
        for start, end in sorted(
            match.span(1) for _, match in _find_secrets(candidate)
        ):
            if start >= last_end:
                fragments.append(candidate[last_end:start])
            last_end = max(last_end, end)
        return replacement.join([*fragments, candidate[last_end:]])

    @arrow_udf("string")
    def redact_candidates(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row_idx: redact_text(candidate)
            for row_idx, candidate in _find_candidate_rows(texts)
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    return coalesce(redact_candidates(text), text)


def _find_candidate_rows(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Prefilter the batch in one linear pass, yielding the index and text of the few rows that match any pattern."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _CANDIDATE_PATTERN)
    ).to_pylist():
        yield row_idx, texts[row_idx].as_py()


def _find_secrets(text: str) -> list[tuple[str, re.Match]]:
    findings = [
        (detector.kind, match)
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.confirms(match[1])
    ]
    return sorted(findings, key=lambda finding: finding[1].start())
