"""Find and redact credentials.

Three kinds are detected by regex alone: password and token assignments, cloud access key ids and long hex
strings. Private keys and signed tokens are reported only after the base64 or hex candidate has been decoded
and its structure validated, which avoids false positives on certificates, images and other encoded data.
Double-encoded key files, as found in cluster configurations, are decoded layer by layer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from larder.llm.expressions import sanitised_text
from larder.llm.key_formats import decode_base64, is_signed_jwt, detect_private_key

REDACTED = "[SECRET]"
# Maps each kind detected by regex alone to its pattern and the minimum length of the ``value`` group.
PATTERN_KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}

# Every secret contains one of these. Arrow prefilters whole batches, so Python scans only the matching texts.
_PREFILTER_PATTERN = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA|eyJ|[A-Za-z0-9+/]{24}"
)
_JWT_PATTERN = re.compile(r"(?<![\w-])eyJ[\w-]+\.[\w-]*\.[\w-]+", re.ASCII)
# Line breaks and indentation, including escaped line breaks in JSON strings.
_SEPARATOR_PATTERN = r"(?:\s|\\[rn])"
_ARMOUR_HEADER_PATTERN = re.compile(
    rf"-----BEGIN [A-Z ]+-----(?:{_SEPARATOR_PATTERN}+(?:Version|Comment): [^\r\n\\]*)*{_SEPARATOR_PATTERN}*\Z",
    re.ASCII,
)
_ARMOUR_FOOTER_PATTERN = re.compile(
    rf"=*(?:{_SEPARATOR_PATTERN}*(?:=[A-Za-z0-9+/]{{4}}|=*){_SEPARATOR_PATTERN}*-----END [A-Z ]+-----)?",
    re.ASCII,
)
_MAX_ARMOUR_CHARS = 128
# Large enough for a 16,384-bit RSA key in line-wrapped hex.
_MAX_KEY_CHARS = 1 << 15


class Span(NamedTuple):
    """A secret's kind and code point offsets in a text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _KeyEncoding(NamedTuple):
    """The prefix pattern, line pattern and decoder for one private key encoding."""

    opening: re.Pattern
    line: re.Pattern
    bits_per_char: int
    decode: Callable[[str], bytes]


# A key starts with a DER sequence tag, an OpenPGP secret key tag, "openssh-" or "-----BEGIN".
# These patterns match those prefixes in base64 and in hex.
_KEY_ENCODINGS = (
    _KeyEncoding(
        re.compile(
            r"(?:M[A-I]|l[A-Q]|x[Q-Za-f]|b3BlbnNzaC1rZXk|LS0tLS1CRUdJTi)(?=[A-Za-z0-9+/]{24})"
        ),
        re.compile(rf"{_SEPARATOR_PATTERN}*([A-Za-z0-9+/]+)", re.ASCII),
        6,
        decode_base64,
    ),
    _KeyEncoding(
        re.compile(
            r"(?:30|9[45]|[Cc]5|6[Ff]70656[Ee]7373682[Dd]|(?:2[Dd]){5}424547494[Ee])(?=[0-9A-Fa-f]{24})"
        ),
        re.compile(rf"{_SEPARATOR_PATTERN}*((?:[0-9A-Fa-f]{{2}})+)", re.ASCII),
        4,
        bytes.fromhex,
    ),
)


def scan_secrets(documents_df: DataFrame) -> DataFrame:
    """Scan each row for secrets and return ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Spans are ordered by start, then by kind: ``PATTERN_KINDS``, ``signed_token``, then private keys. Spans of
    different kinds may overlap. Null text has no spans. Duplicate rows and null ids are preserved, other columns
    are ignored, and no shuffle is required.
    """

    @arrow_udf("array<struct<kind string, start long, end long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [
            [] if text is None else find_secrets(text)
            for text in _prefilter_texts(texts)
        ]
        return pa.array(
            spans,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    return documents_df.select("doc_id", find_spans(sanitised_text()).alias("spans"))


def redact_secrets(documents_df: DataFrame) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``REDACTED``, preserving all rows, columns and nulls."""

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else _redact(text)
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    return documents_df.withColumn(
        "text", coalesce(redact_texts(sanitised_text()), "text")
    )


def find_secrets(text: str) -> list[Span]:
    """Return the secret spans in one text, in the same order as ``scan_secrets``."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in PATTERN_KINDS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match["value"]) >= min_length
    ]
    spans += [
        Span("signed_token", *match.span())
        for match in _JWT_PATTERN.finditer(text)
        if is_signed_jwt(match[0])
    ]
    spans += [
        span
        for encoding in _KEY_ENCODINGS
        for span in _find_private_keys(text, encoding)
    ]
    return sorted(spans, key=lambda span: span.start)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts that may contain a secret, with None in place of the others."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
    ).to_pylist()


def _find_private_keys(text: str, encoding: _KeyEncoding) -> Iterator[Span]:
    end = 0
    for prefix_match in encoding.opening.finditer(text):
        start = prefix_match.start()
        preceding = text[max(start - 2, 0) : start]
        at_boundary = preceding in ("\\n", "0x") or not (
            preceding[-1:].isascii() and preceding[-1:].isalnum()
        )
        if (
            start >= end
            and at_boundary
            and (key_span := _parse_key_at(text, start, encoding))
        ):
            header = _ARMOUR_HEADER_PATTERN.search(
                text, max(start - _MAX_ARMOUR_CHARS, 0), start
            )
            end = _ARMOUR_FOOTER_PATTERN.match(
                text, key_span.end, key_span.end + _MAX_ARMOUR_CHARS
            ).end()
            yield Span(key_span.kind, header.start() if header else start, end)


def _parse_key_at(text: str, start: int, encoding: _KeyEncoding) -> Span | None:
    """Return the span of the key at ``start``, or None. The decoded key length sets the end, ignoring trailing text."""
    lines, position = [], start
    while line := encoding.line.match(text, position, start + _MAX_KEY_CHARS):
        lines.append(line)
        position = line.end()
    if key := detect_private_key(encoding.decode("".join(line[1] for line in lines))):
        kind, n_bytes = key
        remaining_chars = -(-8 * n_bytes // encoding.bits_per_char)
        for line in lines:
            if remaining_chars <= len(line[1]):
                return Span(kind, start, line.start(1) + remaining_chars)
            remaining_chars -= len(line[1])
    return None


def _redact(text: str) -> str:
    clean_segments, position = [], 0
    for span in find_secrets(text):
        if not clean_segments or span.start > position:
            clean_segments.append(text[position : span.start])
        position = max(position, span.end)
    return REDACTED.join([*clean_segments, text[position:]])
