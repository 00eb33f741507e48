"""Rounding and summation that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    greatest,
    lit,
    raise_error,
    rint,
    when,
)

_FLOAT_TOLERANCE = 1e-15
_MAX_EXACT_INTEGER = 2.0**53


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even to ``decimals`` places using double arithmetic.

    ``bround`` uses the decimal representation instead: it is slower and rounds values like 0.575 differently.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def clip_at_zero(value: Column) -> Column:
    """Replace negative values and nulls with zero."""
    return greatest(value, lit(0.0))


def zero_if_null(col_name: str) -> Column:
    """Replace nulls with zero, preserving the column name."""
    return coalesce(col_name, lit(0)).alias(col_name)


def round_units(units: Column, id_col: Column | str) -> Column:
    """Round units half to even to a bigint. Overflow raises an error that includes the value of ``id_col``."""
    message = format_string(
        "The forecast of '%s' has too many units to count; correct its quantities",
        id_col,
    )
    return coalesce(rint(units).try_cast("bigint"), raise_error(message))


def apply_safety_buffer(grams: Column, factor: Column | float) -> Column:
    """Multiply the required ``grams`` by the safety factor and round to whole grams."""
    return rint(grams * factor)


def decimal_sum(value: str, window: WindowSpec | None = None) -> Column:
    """Sum doubles independently of row order for values with up to six decimal places.

    A plain sum of values like 0.1 varies in its last bits from run to run, enough to flip a rank or a
    rounding tie. Integer parts and millionths are therefore summed separately, both exactly. Other values
    are added unchanged, avoiding the truncation and overflow of a decimal type.
    """
    fraction_sql = f"(({value}) - rint({value})) * 1e6"
    is_decimal_sql = f"abs({fraction_sql} - rint({fraction_sql})) <= abs({value}) * {_FLOAT_TOLERANCE * 1e6:e}"
    integer_sum = expr(f"sum(if({is_decimal_sql}, rint({value}), {value}))")
    millionths_sum = expr(f"sum(if({is_decimal_sql}, rint({fraction_sql}), 0))")
    if window is not None:
        integer_sum = integer_sum.over(window)
        millionths_sum = millionths_sum.over(window)
    # If the total in millionths is exactly representable, one division gives the double nearest to the true sum.
    is_representable = (millionths_sum != 0) & (
        F.abs(integer_sum) < _MAX_EXACT_INTEGER / 1e6
    )
    return when(is_representable, (integer_sum * 1e6 + millionths_sum) / 1e6).otherwise(
        integer_sum + millionths_sum / 1e6
    )


def sum_or_zero(value: str) -> Column:
    """Return ``decimal_sum``, or zero if there are no non-null values."""
    return coalesce(decimal_sum(value), lit(0.0))
