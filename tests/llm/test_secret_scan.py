"""All keys, tokens and passwords in this module are fake test data."""

import base64
import hashlib
import re

from fleetlife.llm import jobs
from fleetlife.llm.key_formats import is_private_key
from fleetlife.llm.secret_scan import redact_secrets, secret_spans
from tests.helpers import rows
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_key, documents


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def numbers(*values):
    return encode_der(
        0x30,
        *(
            encode_der(2, value.to_bytes(value.bit_length() // 8 + 1))
            for value in values
        ),
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def token(header, signature_size):
    parts = (header, b'{"sub":"nobody"}', b"s" * signature_size)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_pem(label, data):
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def make_encrypted_pem(cipher, iv_size, data_size):
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{'A1' * iv_size}\n\n"
    return encode_pem("RSA PRIVATE KEY", b"e" * data_size).replace(
        "\n", f"\n{headers}", 1
    )


def encode_base64(*contents):
    return base64.b64encode("\n".join(contents).encode()).decode()


P, Q = 2**521 - 1, 2**607 - 1
RSA = numbers(0, P * Q, 65537, 5, P, Q, 1, 2, 3)
ED25519_KEY_DER = encode_der(
    0x30,
    encode_der(2, b"\0"),
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(4, encode_der(4, b"k" * 32)),
)
EC_KEY_DER = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, b"k" * 32),
    encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
)
ENCRYPTED_KEY_DER = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, b"e" * 64),
)
OPENSSH = b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"")
OPENSSH += (1).to_bytes(4) + encode_ssh_strings(b"p" * 51, b"s" * 136)
PUBLIC = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(3, b"\0" + b"p" * 32),
)


def test_private_key_validation_requires_consistent_lengths():
    for key in (
        RSA,
        ED25519_KEY_DER,
        EC_KEY_DER,
        ENCRYPTED_KEY_DER,
        OPENSSH,
        numbers(0, 23, 11, 4, 8, 7),
    ):
        assert is_private_key(key) and not is_private_key(key + b"\0")
        assert not any(is_private_key(key[:size]) for size in range(len(key)))
    nested = b""
    for _ in range(2000):
        nested = encode_der(0x30, nested)
    assert not any(
        map(
            is_private_key,
            [PUBLIC, numbers(0, P * Q + 2, 65537, 5, P, Q, 1, 2, 3), nested],
        )
    )


def test_detects_structured_secrets_and_ignores_lookalikes(spark):
    secrets = [
        ("pem_key", encode_pem("RSA PRIVATE KEY", RSA)),
        ("pem_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH).replace("\n", "\\n")),
        ("encrypted_key", make_encrypted_pem("AES-128-CBC", 16, 640)),
        (
            "encrypted_key",
            make_encrypted_pem("DES-EDE3-CBC", 8, 616).replace("\n", "\\n"),
        ),
        (
            "wrapped_key",
            encode_base64(
                encode_pem("PUBLIC KEY", PUBLIC),
                encode_pem("PRIVATE KEY", ED25519_KEY_DER),
            ),
        ),
        ("base64_key", base64.b64encode(ED25519_KEY_DER).decode()),
        ("hex_key", EC_KEY_DER.hex().upper()),
        ("signed_token", token(b'{"alg":"HS256"}', 32)),
        (
            "basic_auth",
            "Authorization: Basic " + base64.b64encode(b"nobody:made-up").decode(),
        ),
    ]
    lookalikes = [
        encode_pem("PUBLIC KEY", PUBLIC),
        encode_pem("RSA PRIVATE KEY", RSA[:-3]),
        "M" + "x" * 80,
        "30" + "AB" * 50,
    ]
    lookalikes += [
        token(b'{"alg":"HS256"}', 31),
        token(b'{"alg":["x"]}', 32),
        "Authorization: Basic bm9jb2xvbg==",
    ]
    lookalikes += [
        make_encrypted_pem("AES-128-CBC", 8, 640),
        make_encrypted_pem("AES-128-CBC", 16, 616),
    ]
    lookalikes += [
        encode_base64(encode_pem("PUBLIC KEY", PUBLIC)),
        "eyewitnesses",
        "eyewitnesses.agree",
    ]
    texts = [
        f"\U0001f600é {text} end" for text in [text for _, text in secrets] + lookalikes
    ]
    actual = rows(documents(spark, texts).select("doc_id", secret_spans("text")))
    expected = [[(kind, 3, 3 + len(text))] for kind, text in secrets] + [[]] * len(
        lookalikes
    )
    assert [spans for _, spans in actual] == expected


def test_detects_jwt_after_many_partial_matches(spark):
    prefix = "ey-" * 1_000_000 + " "
    jwt = token(b'{"alg":"HS256"}', 32)
    [(spans,)] = rows(documents(spark, [prefix + jwt]).select(secret_spans("text")))
    assert spans == [("signed_token", len(prefix), len(prefix + jwt))]


def test_pattern_based_detection_matches_regex_reference(spark, sample_texts, tmp_path):
    tricky_texts = [
        'é\U0001f600 PassWord\' : "abc.def-1" token=short api_key=token=abcdefgh apikey:'
        + "a" * 24,
        "secret=token: abcdefgh ſecret=abcdefgh toKen=abcdefgh passwd\t=abcdefgh",
        "AKIA" + "A" * 15 + " AKIAAKIA" + "1" * 24 + " " + "f" * 23 + "F" + "0" * 24,
    ]
    texts = [*EDGE_CASE_TEXTS, *tricky_texts, *sample_texts]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_by_key(jobs.scan_secrets(spark, str(tmp_path)))
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for i, text in enumerate(texts):
        spans = [
            (k, *m.span())
            for k, p, group, n in detectors
            for m in re.finditer(p, text or "")
            if len(m[group]) >= n
        ]
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in detectors]
        assert tuple(result[i]) == (
            i,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_redaction_replaces_only_secrets(spark):
    texts = [
        None,
        "",
        "plain",
        f'token = "{"ab12" * 10}" and {"c" * 30}.',
        f"a {encode_pem('PRIVATE KEY', ED25519_KEY_DER)} b",
    ]
    redacted_df = documents(spark, texts).select("doc_id", redact_secrets("text", "*"))
    expected = [
        None,
        "",
        "plain",
        'token = "*" and *.',
        "a -----BEGIN PRIVATE KEY-----*-----END PRIVATE KEY----- b",
    ]
    assert rows(redacted_df) == list(enumerate(expected))
    assert documents(spark, []).select(secret_spans("text")).collect() == []
