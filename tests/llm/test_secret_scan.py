"""Secret scanning tests. All credentials are fake; the keys are structurally valid but use dummy values."""

import base64
import json
import random
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from larder.llm.key_formats import detect_private_key
from larder.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    text,
)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    )


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


def armoured(key, label="PRIVATE KEY"):
    lines = textwrap.wrap(base64.b64encode(key).decode(), 64)
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


def make_jwt(header, signature_length):
    parts = (json.dumps(header).encode(), b'{"sub":"test"}', b"\xfb" * signature_length)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 3**200, 5**140
SSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
PGP_SECRET = b"\x04\0\0\0\0\x16" + b"k" * 294
PGP_IDENTITY = b"\xb4\x04test" + b"\x88\x28" + b"s" * 40
SAMPLE_KEYS = {
    "rsa_key": encode_der(0x30, integers(0, P * Q, 65537, 7, P, Q, 1, 1, 1)),
    "dsa_key": encode_der(0x30, integers(0, 2 * Q + 1, Q, 2, 3, 4)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, bytes(range(32))),
        encode_der(0xA0, encode_der(6, b"\x2a\x01")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
        encode_der(4, encode_der(4, bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, bytes(64)),
    ),
    "openssh_key": SSH_HEADER + encode_ssh_strings(b"p" * 51, b"s" * 99),
    "openpgp_key": b"\x95\x01\x2c" + PGP_SECRET + PGP_IDENTITY,
}


def get_detected_secrets(content):
    return [
        (span.kind, content[span.start : span.end]) for span in find_secrets(content)
    ]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('my_API_key" : "abc.12" x', [("assign", 'API_key" : "abc.12')]),
        ("token=short password:\tlongenough ſecret=longenough", []),
        ("secret=token: longenough", []),
        ("AKIA" + "A" * 15 + " xAKIA" + "B" * 16, [("access", "AKIA" + "B" * 16)]),
        ("a" * 23 + " " + "F" * 30 + " g" + "0" * 24, [("hex", "0" * 24)]),
        ("passwd=" + "e" * 24, [("assign", "passwd=" + "e" * 24), ("hex", "e" * 24)]),
    ],
)
def test_secret_pattern_boundary_cases(content, expected):
    assert get_detected_secrets(content) == expected


@pytest.mark.parametrize("kind", SAMPLE_KEYS)
def test_detects_private_keys_in_all_encodings(kind):
    key = SAMPLE_KEYS[kind]
    pem_variants = [
        armoured(key),
        armoured(key).replace("\n", "\\n"),
        armoured(key).replace("\n", "\r\n    "),
    ]
    for variant in [*pem_variants, base64.b64encode(key).decode(), key.hex().upper()]:
        assert [
            span
            for span in get_detected_secrets(f"é key {variant} and some more")
            if span[0] != "hex"
        ] == [(kind, variant)]


@pytest.mark.parametrize("kind", SAMPLE_KEYS)
def test_detects_base64_and_hex_encoded_pem_files(kind):
    certificate = armoured(
        encode_der(0x30, encode_der(0x30, integers(2)), encode_der(3, bytes(65))),
        "CERTIFICATE",
    )
    for pem in (
        armoured(SAMPLE_KEYS[kind]),
        f"{certificate}\n{armoured(SAMPLE_KEYS[kind])}\n",
    ):
        encoded = base64.b64encode(pem.encode()).decode()
        for variant in (
            encoded,
            textwrap.fill(encoded, 76),
            pem.encode().hex().upper(),
        ):
            assert [
                span
                for span in get_detected_secrets(f"key-data: {variant}\nuser: me")
                if span[0] != "hex"
            ] == [(kind, variant)]
    assert (
        get_detected_secrets(
            f"ca-data: {base64.b64encode(certificate.encode()).decode()}"
        )
        == []
    )


@pytest.mark.parametrize(
    "header", [b"\x95\x01\x2c", b"\xc5\xc0\x6c", b"\xc5\xff\0\0\x01\x2c"]
)
def test_openpgp_span_includes_headers_and_checksum(header):
    begin, *lines, end = armoured(
        header + PGP_SECRET + PGP_IDENTITY, "PGP PRIVATE KEY BLOCK"
    ).split("\n")
    block = "\n".join([begin, "Version: Test 1.0", "", *lines, "=AbC1", end])
    assert get_detected_secrets(f"before\n{block}\nafter") == [("openpgp_key", block)]


def test_ignores_public_and_malformed_openpgp_keys():
    public_key = b"\x99" + SAMPLE_KEYS["openpgp_key"][1:]
    unsigned_key = SAMPLE_KEYS["openpgp_key"][:-42]
    for data in (
        public_key,
        unsigned_key,
        SAMPLE_KEYS["openpgp_key"].replace(b"\x16", b"\x63"),
    ):
        assert get_detected_secrets(armoured(data)) == []


def test_ignores_public_and_malformed_keys():
    public_key = encode_der(
        0x30, encode_der(0x30, encode_der(6, b"\x2b\x65\x70")), encode_der(3, bytes(33))
    )
    wrong_modulus = encode_der(0x30, integers(0, P * Q + 2, 65537, 7, P, Q, 1, 1, 1))
    wrong_nesting = SAMPLE_KEYS["ec_key"][:-3] + b"\x09" + SAMPLE_KEYS["ec_key"][-2:]
    truncated_keys = [key[:-30] for key in SAMPLE_KEYS.values()]
    for data in [
        public_key,
        wrong_modulus,
        wrong_nesting,
        random.Random(1).randbytes(9000),
        *truncated_keys,
    ]:
        assert get_detected_secrets(armoured(data)) == []


def test_jwt_requires_valid_header_and_matching_signature_length():
    valid_tokens = [
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ]
    invalid_tokens = [
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"alg": "none"}, 1),
        make_jwt({"alg": []}, 32),
        "eyJhb.c.d",
    ]
    assert get_detected_secrets(" ".join(valid_tokens + invalid_tokens)) == [
        ("signed_token", token) for token in valid_tokens
    ]


@given(
    st.sampled_from(
        [b"\x30", b"\x30\x82", b"\x94", b"\xc5", b"-----", b"openssh-key-v1\0"]
    ),
    st.binary(max_size=60),
)
def test_key_parser_handles_arbitrary_bytes(prefix, payload):
    key = detect_private_key(prefix + payload)
    assert key is None or key[1] <= len(prefix + payload)


def test_scan_returns_code_point_offsets_for_every_row(spark):
    secrets = [
        make_jwt({"alg": "HS256"}, 32),
        *map(armoured, SAMPLE_KEYS.values()),
        f"{text(1, 50_000)} PASSWD=abcdef",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *secrets]),
        (None, "😀 token=abcdef"),
        (None, "😀 token=abcdef"),
    ]
    scanned = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in scan_secrets(make_documents_df(spark, rows)).collect()
    ]
    assert sort_rows(scanned) == sort_rows(
        (i, list(map(tuple, find_secrets(content or "")))) for i, content in rows
    )
    assert scanned.count((None, [("assign", 2, 14)])) == 2
    assert scan_secrets(make_documents_df(spark, [])).count() == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f"token={'e' * 30} b {armoured(SAMPLE_KEYS['ec_key'])}."),
        (2, "a token of thanks"),
        (3, None),
        (4, ""),
    ]
    corpus_df = make_documents_df(spark, rows)
    assert redact_secrets(corpus_df).columns == corpus_df.columns
    assert collect_sorted_rows(redact_secrets(corpus_df), "doc_id", "text") == [
        (1, "[SECRET] b [SECRET]."),
        *rows[1:],
    ]
