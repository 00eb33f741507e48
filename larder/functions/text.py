"""String expressions for IDs, names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    expr,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def byte_between_sql(text_sql: str, position: int, low: str, high: str) -> str:
    """Build a SQL predicate that checks whether the byte at ``position`` is in an ASCII range.

    Positions are 1-based, or negative to count from the end. Unlike a character lookup, a byte lookup
    does not scan the string.
    """
    byte_sql = f"substring(binary({text_sql}), {position}, 1)"
    if low == high:
        return f"{byte_sql} = binary('{low}')"
    return f"{byte_sql} >= binary('{low}') AND {byte_sql} <= binary('{high}')"


def trim_whitespace(text_sql: str) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    is_trimmed_sql = f"{byte_between_sql(text_sql, 1, '!', '~')} AND {byte_between_sql(text_sql, -1, '!', '~')}"
    return expr(f"if({is_trimmed_sql}, {text_sql}, btrim({text_sql}, '{WHITE_SPACE}'))")


def id_from_name(name: Column) -> Column:
    """Derive a fallback SKU ID: lowercase the name and replace each character outside a-z0-9 with an underscore."""
    return regexp_replace(lower(name), "[^a-z0-9]", "_")


def title_from_id(sku: Column) -> Column:
    """Derive a display title: replace underscores with spaces and capitalize each run of letters.

    ``initcap`` alone treats only spaces as word boundaries, so ``5pack`` would stay lowercase.
    """
    tokens = regexp_extract_all(translate(sku, "_", " "), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")
