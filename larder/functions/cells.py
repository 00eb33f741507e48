"""Parse spreadsheet cells from strings into dates, numbers and times.

Spark's casts are too permissive (``2024-06`` as a date, ``1d`` and ``NaN`` as numbers), so each parser
validates the format first. Invalid values become null and never raise, even in ANSI mode.

The regexes define the accepted formats. Matching them would account for half the cost of scanning the sales,
so a fast path checks a few bytes and skips the regex for common formats that the cast parses correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring, when

from larder.functions.text import byte_between_sql

# Matches years 1678 to 2261; anything else is treated as a typo.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[789]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_HMS_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME_PATTERN = rf"\A{_HMS_PATTERN}\z"
_YEAR_FIRST_DATE_PATTERN = rf"\A\s*+{_YEAR_PATTERN}-\d\d-\d\d(?: {_HMS_PATTERN})?\s*+\z"
_MONTH_FIRST_DATE_PATTERN = rf"\A\s*+(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def read_date(col_name: str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` format, ignoring padding."""
    text_sql = f"string({col_name})"
    fast_path_sql = f"""
        octet_length({text_sql}) = 10 AND startswith({text_sql}, '20') AND {byte_between_sql(text_sql, 10, "0", "9")}
        AND {byte_between_sql(text_sql, 5, "-", "-")} AND {byte_between_sql(text_sql, 8, "-", "-")}"""
    return expr(f"""
        try_cast(CASE
            WHEN {fast_path_sql} OR {text_sql} RLIKE r'{_YEAR_FIRST_DATE_PATTERN}' THEN {text_sql}
            WHEN {text_sql} RLIKE r'{_MONTH_FIRST_DATE_PATTERN}' THEN regexp_replace({text_sql}, r'{_MONTH_FIRST_DATE_PATTERN}', '$3-$1-$2')
        END AS date)""")


def read_number(col_name: str) -> Column:
    """Parse a finite decimal number in ASCII digits, with optional sign, exponent and padding."""
    text_sql = f"string({col_name})"
    fast_path_sql = f"{byte_between_sql(text_sql, 1, '1', '9')} AND {byte_between_sql(text_sql, -1, '0', '9')}"
    number_sql = f"try_cast(CASE WHEN {fast_path_sql} OR {text_sql} RLIKE r'{_NUMBER_PATTERN}' THEN {text_sql} END AS double)"
    return expr(f"nullif(nullif({number_sql}, double('inf')), double('-inf'))")


def read_hour(col_name: str) -> Column:
    """Parse the hour from a time in strict ``HH:mm:ss`` format."""
    return when(
        col(col_name).rlike(_TIME_PATTERN), substring(col_name, 1, 2).try_cast("int")
    )


def parse_second_of_day(col_name: str) -> Column:
    """Parse a time in strict ``HH:mm:ss`` format into seconds since midnight."""
    minutes, seconds = (
        substring(col_name, start, 2).try_cast("int") for start in (4, 7)
    )
    return read_hour(col_name) * 3600 + minutes * 60 + seconds
