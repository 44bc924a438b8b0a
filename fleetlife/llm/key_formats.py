"""Validate candidate private keys and signed tokens by parsing their contents, to rule out false positives."""

import base64
import json
import re

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 16

# OID prefixes of the password-based encryption schemes (PKCS #5 and PKCS #12).
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# PEM encapsulation boundaries (RFC 7468), and the headers of legacy encrypted PEM (RFC 1421).
PEM_PATTERN = r"-----BEGIN [A-Z0-9 ]+-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z0-9 ]+-----"
_ENCRYPTED_BODY_PATTERN = (
    r"Proc-Type: *4,ENCRYPTED\s+DEK-Info: *(AES|DES)[A-Z0-9-]*-CBC,([0-9A-Fa-f]+)\s(.+)"
)
_BLOCK_BYTES = {"AES": 16, "DES": 8}

# Signature sizes in bytes, keyed by the JWT "alg" header (RFC 7518, RFC 8037).
_RSA_SIZES = range(128, 1025)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{scheme}{bits}": _RSA_SIZES for scheme in ("RS", "PS") for bits in (256, 384, 512)
}


def is_base64_key(text: str) -> bool:
    """Return whether ``text`` is a base64-encoded private key, ignoring whitespace and escaped newlines."""
    return is_private_key(_decode_base64(re.sub(r"\s|\\[rn]", "", text)))


def is_wrapped_key(text: str) -> bool:
    """Return whether ``text`` is a base64-encoded PEM file with a private key, as in cluster and deployment configs."""
    return any(
        map(
            is_base64_key,
            re.findall(PEM_PATTERN, _decode_base64(text).decode("latin-1"), re.ASCII),
        )
    )


def is_encrypted_pem(text: str) -> bool:
    """Return whether a PEM body declares a block cipher and has a one-block IV and block-aligned ciphertext."""
    match = re.fullmatch(
        _ENCRYPTED_BODY_PATTERN, re.sub(r"\\[rn]", "\n", text), re.DOTALL
    )
    if match is None:
        return False
    block_size = _BLOCK_BYTES[match[1]]
    ciphertext = _decode_base64("".join(match[3].split()))
    return (
        len(match[2]) == 2 * block_size
        and len(ciphertext) > 0
        and len(ciphertext) % block_size == 0
    )


def is_hex_key(text: str) -> bool:
    """Return whether a string of hex digits encodes a private key."""
    return len(text) % 2 == 0 and is_private_key(bytes.fromhex(text))


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one private key: PKCS #1, PKCS #8 (encrypted or not), SEC 1, DSA or OpenSSH."""
    try:
        return (
            _is_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _is_der_key(data)
        )
    except ValueError:
        return False


def is_signed_token(text: str) -> bool:
    """Return whether ``header.payload.signature`` is a JWT whose signature length matches its algorithm."""
    try:
        header, payload, signature = map(_decode_base64, text.split("."))
        return (
            bool(payload)
            and len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def is_basic_credentials(text: str) -> bool:
    """Return whether ``text`` is a base64-encoded, printable ``user:password`` pair."""
    return re.fullmatch(rb"[!-9;-~]+:[ -~]+", _decode_base64(text)) is not None


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def _parse_der_values(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse all of ``data`` into DER ``(tag, value)`` pairs. Nested lengths must sum to their parent's length."""
    values, offset = [], 0
    while offset < len(data):
        tag, size = data[offset : offset + 2]
        offset += 2
        if size > 0x80:
            size, offset = (
                int.from_bytes(data[offset : offset + size - 0x80]),
                offset + size - 0x80,
            )
        if offset + size > len(data) or depth > _MAX_DEPTH:
            raise ValueError("not DER")
        content = data[offset : offset + size]
        offset = offset + size
        values.append(
            (
                tag,
                (
                    _parse_der_values(content, depth + 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return values


def _is_der_key(data: bytes) -> bool:
    [(outer_tag, fields)] = _parse_der_values(data)
    if outer_tag != _SEQUENCE:
        return False
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_INTEGER] * 9:
        version, modulus, _, _, p, q, *_ = map(int.from_bytes, values)
        return version == 0 and modulus == p * q
    if tags == [_INTEGER] * 6:
        version, p, q, *_ = map(int.from_bytes, values)
        return version == 0 and q > 1 and p % q == 1
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return (
            values[0] in (b"\0", b"\1")
            and bool(_get_algorithm_oid(values[1]))
            and len(_parse_der_values(values[2])) == 1
        )
    if tags[:2] == [_INTEGER, _OCTETS]:
        return values[0] == b"\1" and 20 <= len(values[1]) <= 66
    return tags == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    )


def _get_algorithm_oid(fields: list) -> bytes:
    return fields[0][1] if fields and fields[0][0] == _OID else b""


def _is_openssh_key(data: bytes) -> bool:
    """Check the layout: cipher, KDF, KDF options, a key count of 1, public key, private key and no trailing bytes."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return int.from_bytes(data[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(data)
