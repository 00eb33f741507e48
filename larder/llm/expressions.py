"""Column expressions for text and word arrays."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)


def _hex_escape(characters: Iterable[str]) -> str:
    return "".join(f"\\x{ord(character):02X}" for character in characters)


# Java regexes match an enumerated character class with a single lookup, but check ranges one at a time.
NON_SPACE = f"[^{_hex_escape(string.whitespace)}]"
PUNCTUATION = f"[{_hex_escape(string.punctuation)}]"
# An ASCII letter or digit, or any non-ASCII character.
WORD_CHARACTER = f"[^{_hex_escape(c for c in map(chr, range(128)) if not c.isalnum())}]"

_POSITION_BITS = 31


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_hash() -> Column:
    """Return a 32-bit hash of ``text``, used to distinguish rows with a duplicate or null ``doc_id``."""
    return F.hash("text").alias("text_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline ``value`` into every lambda in ``body`` and re-evaluate it for each array
    element, which is quadratic in the text length.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty words."""
    return find_all_matches(text, f"{NON_SPACE}+")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def elements_at_offsets(
    values: Column, position: Column, offsets: range
) -> list[Column]:
    """Return the elements at ``offsets`` from ``position``, null if out of bounds. Avoids ``slice``'s array copy."""
    return [
        get(values, position + offset if offset else position) for offset in offsets
    ]


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values by repeatedly combining two possibly overlapping subwindows."""

    def widen_windows(partials: Column, step: int) -> Column:
        count = greatest(size(partials) - step, lit(0))
        return zip_with(
            F.slice(partials, 1, count),
            F.slice(partials, step + 1, count),
            lambda a, b: combine(a, b),
        )

    current_width = 1
    while step := min(current_width, width - current_width):
        values = let(values, partial(widen_windows, step=step))
        current_width = current_width + step
    return values


def window_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` words."""
    return sliding_reduce(
        transform(words, lambda word: xxhash64(word)), width, xxhash64
    )


def positional_hashes(hashes: Column) -> Column:
    """Pack each hash (high bits) and position (low bits) into a "mark", a long that sorts by hash, then position."""
    return transform(
        hashes,
        lambda value, position: shiftleft(value, _POSITION_BITS).bitwiseOR(position),
    )


def mark_hash(mark: Column) -> Column:
    """Extract the 33-bit truncated hash from a value packed by ``positional_hashes``."""
    return shiftright(mark, _POSITION_BITS)


def mark_position(mark: Column) -> Column:
    """Extract the position from a value packed by ``positional_hashes``."""
    return mark.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def constant_array(values: Iterable[int]) -> Column:
    """Build an array of longs from one constant-folded string. A list literal would cost a JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
