"""Validate the structure of candidate private keys and signed tokens to rule out false positives."""

from __future__ import annotations

import base64
import json
import re
from typing import NamedTuple

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID 1.2.840.113549.1.5, the prefix for password-based encryption schemes.
_PBE_OID_PREFIX = bytes.fromhex("2a864886f70d0105")
_MAX_DER_DEPTH = 12
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_ARMOURED_BLOCK_PATTERN = re.compile(
    rb"-----BEGIN ([A-Z ]+)-----([A-Za-z0-9+/=\s]+)-----END \1-----\s*"
)
# OpenPGP (RFC 9580): the first byte of a secret key packet, the packet types that make up a key (signature,
# secret key, secret subkey, user id, public subkey, user attribute), key versions and public key algorithms.
_OPENPGP_KEY_PREFIXES = (b"\x94", b"\x95", b"\xc5")
_OPENPGP_SIGNATURE = 2
_OPENPGP_KEY_PACKET_TAGS = {_OPENPGP_SIGNATURE, 5, 7, 13, 14, 17}
_OPENPGP_VERSIONS = {4, 5, 6}
_OPENPGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}
# Signature sizes in bytes of the JSON Web Signature algorithms (RFC 7518, 8037 and 8812).
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **{
        name: range(128, 1025)
        for name in ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512")
    },
}


class _DerElement(NamedTuple):
    tag: int
    content: bytes
    size: int
    children: list


class _OpenPgpPacket(NamedTuple):
    tag: int
    body: bytes
    end: int


def decode_base64(text: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, discarding any incomplete trailing byte."""
    return base64.urlsafe_b64decode((text[:-1] if len(text) % 4 == 1 else text) + "==")


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte size of the private key or armoured key file at the start of ``data``, or None."""
    try:
        if data.startswith(b"-----"):
            return _detect_armoured_key(data)
        if data.startswith(_OPENPGP_KEY_PREFIXES):
            return "openpgp_key", _openpgp_size(data)
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _openssh_size(data)
        root = _parse_der_element(data)
    except ValueError:
        return None
    key_type = _der_key_kind(root.children) if root.tag == _SEQUENCE else None
    return (key_type, root.size) if key_type else None


def is_signed_jwt(token: str) -> bool:
    """Return whether ``header.payload.signature`` declares a known algorithm and has a matching signature length."""
    header, _, signature = token.split(".")
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return len(decode_base64(signature)) in _SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _parse_der_element(data: bytes, depth: int = 0) -> _DerElement:
    """Parse the DER element at the start of ``data``. Child sizes must sum exactly to the parent's content length."""
    if len(data) < 2 or data[1] == 0x80 or depth > _MAX_DER_DEPTH:
        raise ValueError("not a DER element")
    header_size = 2 + (data[1] & 0x7F if data[1] > 0x80 else 0)
    size = header_size + (
        int.from_bytes(data[2:header_size], "big") if header_size > 2 else data[1]
    )
    if size > len(data):
        raise ValueError("a DER element is longer than what holds it")
    children, position = [], header_size
    while data[0] & _CONSTRUCTED and position < size:
        children.append(_parse_der_element(data[position:size], depth + 1))
        position += children[-1].size
    return _DerElement(data[0], data[header_size:size], size, children)


def _der_key_kind(fields: list[_DerElement]) -> str | None:
    tags = [field.tag for field in fields]
    values = [int.from_bytes(field.content, "big") for field in fields]
    if tags == [_INTEGER] * 9:
        version, modulus, _, _, first_prime, second_prime, *_ = values
        return (
            "rsa_key"
            if version == 0 and modulus == first_prime * second_prime
            else None
        )
    if tags == [_INTEGER] * 6:
        version, prime, subgroup_order, *_ = values
        return (
            "dsa_key"
            if version == 0 and subgroup_order > 1 and prime % subgroup_order == 1
            else None
        )
    if tags[:2] == [_INTEGER, _OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}:
        return (
            "ec_key" if values[0] == 1 and 20 <= len(fields[1].content) <= 66 else None
        )
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return (
            "pkcs8_key"
            if values[0] <= 1 and _algorithm_oid(fields[1]) and fields[2].content
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _algorithm_oid(fields[0]).startswith(
        _PBE_OID_PREFIX
    ):
        return "encrypted_key"
    return None


def _algorithm_oid(identifier: _DerElement) -> bytes:
    first = identifier.children[:1]
    return first[0].content if first and first[0].tag == _OID else b""


def _detect_armoured_key(data: bytes) -> tuple[str, int] | None:
    """Decode armoured blocks until a private key is found, since parameters or certificates may precede it."""
    position = 0
    while block := _ARMOURED_BLOCK_PATTERN.match(data, position):
        position = block.end()
        if key := detect_private_key(
            decode_base64(re.sub(rb"[=\s]", b"", block[2]).decode())
        ):
            return key[0], position
    return None


def _openpgp_size(data: bytes) -> int:
    """Validate an OpenPGP secret key and return its byte size, including user ids, signatures and subkeys."""
    packets, position = [], 0
    while (
        packet := _parse_openpgp_packet(data, position)
    ) and packet.tag in _OPENPGP_KEY_PACKET_TAGS:
        packets.append(packet)
        position = packet.end
    if all(packet.tag != _OPENPGP_SIGNATURE for packet in packets):
        raise ValueError("an OpenPGP key without a signature")
    key = packets[0].body
    if (
        len(key) < 6
        or key[0] not in _OPENPGP_VERSIONS
        or key[5] not in _OPENPGP_ALGORITHMS
    ):
        raise ValueError("an OpenPGP key of an unknown version or algorithm")
    return position


def _parse_openpgp_packet(data: bytes, position: int) -> _OpenPgpPacket | None:
    """Parse the legacy- or current-format OpenPGP packet at ``position``. Return None if invalid or truncated."""
    header = data[position : position + 6].ljust(6, b"\0")
    if header[0] < 0xC0:
        tag = header[0] >> 2 & 0x0F
        length_octets = 1 << (header[0] & 3)
        length = int.from_bytes(header[1 : 1 + length_octets], "big")
    elif header[1] < 192:
        tag = header[0] & 0x3F
        length_octets = 1
        length = header[1]
    elif header[1] < 224:
        tag = header[0] & 0x3F
        length_octets = 2
        length = (header[1] - 192) * 256 + header[2] + 192
    else:
        tag = header[0] & 0x3F
        length_octets = 5
        length = int.from_bytes(header[2:], "big")
    start = position + 1 + length_octets
    end = start + length
    return (
        _OpenPgpPacket(tag, data[start:end], end)
        if header[0] & 0x80 and end <= len(data)
        else None
    )


def _openssh_size(data: bytes) -> int:
    """Return the byte size of an OpenSSH key: its cipher, KDF name and options, public keys and private section."""

    def read_uint32(position: int) -> int:
        return int.from_bytes(data[position : position + 4], "big")

    def skip_strings(position: int, count: int) -> int:
        for _ in range(count):
            position += 4 + read_uint32(position)
            if position > len(data):
                raise ValueError("an OpenSSH field is longer than what holds it")
        return position

    position = skip_strings(len(_OPENSSH_MAGIC), 3)
    if not (n_keys := read_uint32(position)):
        raise ValueError("an OpenSSH file without a key")
    return skip_strings(position + 4, n_keys + 1)
