"""Tests for parsing, text, rounding and calendar functions. The malformed values are synthetic."""

import math
import random
import re
from datetime import date
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from larder.functions.calendar import date_range, last_complete_week_end, week_end
from larder.functions.cells import (
    read_date,
    read_hour,
    read_number,
    parse_second_of_day,
)
from larder.functions.numeric import (
    decimal_sum,
    round_half_even,
    round_units,
    apply_safety_buffer,
)
from larder.functions.text import (
    WHITE_SPACE,
    id_from_name,
    title_from_id,
    trim_whitespace,
)
from larder.settings import Settings
from tests.builders import make_date, evaluate_expression


def assert_expression_results(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, list(expected))))
        == expected
    )


def generate_typos(samples, alphabet, count):
    """Yield randomly chosen samples with up to three character substitutions, insertions or deletions."""
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.choice([0, 1, 1]) :]
            )
        yield text


def test_parses_supported_date_formats(spark):
    date_strings = [
        "2024-03-09",
        "2024-03-09 23:59:59",
        "3/9/2024",
        "03/09/2024",
        "\t2024-03-09\n",
        " 3/9/2024 ",
    ]
    edge_cases = {
        "1678-01-01": date(1678, 1, 1),
        "12/31/2261": date(2261, 12, 31),
        "2024-02-29": date(2024, 2, 29),
    }
    assert_expression_results(
        spark,
        read_date("value"),
        {**dict.fromkeys(date_strings, date(2024, 3, 9)), **edge_cases},
    )


def test_invalid_dates_parse_to_null(spark):
    out_of_range = [
        "2023-02-29",
        "13/13/2024",
        "1677-12-31",
        "2262-01-01",
        "2024-03-09 24:00:00",
        "0000-00-00",
    ]
    malformed = [
        "2024-06",
        "45310",
        "2024-3-9",
        "2024-03-9 ",
        "2024-3-19T",
        "2024-03-09\xa0",
        "",
        None,
    ]
    assert_expression_results(
        spark, read_date("value"), dict.fromkeys(out_of_range + malformed)
    )


def test_date_parsing_matches_python_reference_on_fuzzed_input(spark):
    def parse_date_reference(text):
        stripped = text.strip(" \t\n")
        match = re.fullmatch(
            r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
            stripped,
        )
        match = match or re.fullmatch(
            r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})", stripped
        )
        if not match or not 1678 <= int(match["y"]) <= 2261:
            return None
        try:
            return date(*(int(match[part]) for part in "ymd"))
        except ValueError:
            return None

    samples = [
        "2024-02-28",
        "2024-11-05 10:20:30",
        "2/28/2024",
        "1678-01-01",
        "12/31/2261",
    ]
    fuzzed_values = generate_typos(samples, "01236789-/: T+\t\n\x01", 30_000)
    assert_expression_results(
        spark,
        read_date("value"),
        {value: parse_date_reference(value) for value in fuzzed_values},
    )


def test_number_parsing_accepts_only_finite_ascii_decimals(spark):
    valid = {"2": 2, "+2": 2, "2.": 2, ".5": 0.5, "-1e-1": -0.1, "\t12\n": 12, "007": 7}
    invalid = [
        "NaN",
        "inf",
        "1e400",
        "-1e400",
        "1d",
        "2f",
        "0x1p3",
        "1,000",
        "２",
        "\xa02",
        ".",
        "",
        None,
    ]
    assert_expression_results(
        spark, read_number("value"), {**valid, **dict.fromkeys(invalid)}
    )


def test_number_parsing_matches_python_reference_on_fuzzed_input(spark):
    def parse_number_reference(text):
        is_decimal = re.fullmatch(
            r"[ \t\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n]*", text
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    fuzzed_values = generate_typos(
        ["1", "12.50", "1e30", "-.5", "0x1p3"], "0159.+-eEdfx_, \t\n\x01", 30_000
    )
    assert_expression_results(
        spark,
        read_number("value"),
        {value: parse_number_reference(value) for value in fuzzed_values},
    )


def test_time_parsing_requires_exact_format(spark):
    invalid = dict.fromkeys(
        ["24:00:00", "18:45", "9:00:00", " 09:00:00", "09:00:00\n", "noon", None]
    )
    assert_expression_results(
        spark, read_hour("value"), {"00:00:00": 0, "23:59:59": 23, **invalid}
    )
    assert_expression_results(
        spark, parse_second_of_day("value"), {"01:02:03": 3723, **invalid}
    )


def test_trims_all_unicode_whitespace_and_preserves_other_characters(spark):
    padded = {f"{space}a b{space}": "a b" for space in WHITE_SPACE}
    assert_expression_results(
        spark,
        trim_whitespace("value"),
        {**padded, WHITE_SPACE: "", "": "", "à\u200b": "à\u200b", None: None},
    )


def test_derived_id_has_one_underscore_per_replaced_code_point(spark):
    assert_expression_results(
        spark,
        id_from_name(col("value")),
        {"Four-Cheese é P!": "four_cheese___p_", "A🔥7": "a_7", None: None},
    )


def test_title_from_id_matches_python_title_case(spark):
    ids = ["cook's_5pack_XL", "crème_m", " _x", ""]
    assert_expression_results(
        spark,
        title_from_id(col("value")),
        {sku: sku.replace("_", " ").title() for sku in ids},
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(-(10**7), 10**7), min_size=100, max_size=200))
def test_rounding_matches_numpy(spark, thousandths):
    values = [0.575, 0.125, *(number / 1000 for number in thousandths)]
    assert (
        evaluate_expression(spark, round_half_even(col("value"), 2), values)
        == np.round(values, 2).tolist()
    )


def test_safety_buffer_rounds_float_product_half_to_even(spark):
    assert_expression_results(
        spark,
        apply_safety_buffer(col("value"), Settings().buffer_factor),
        {15.0: 16, 55.0: 61, -15.0: -16},
    )


def test_round_units_rounds_half_to_even_and_raises_on_overflow(spark):
    units_expr = round_units(col("value"), lit("plain_m"))
    assert evaluate_expression(spark, units_expr, [2.5, 3.5, 2.0**62]) == [2, 4, 2**62]
    for overflow_value in (1e30, math.inf):
        with pytest.raises(Exception, match="'plain_m' has too many units"):
            evaluate_expression(spark, units_expr, [overflow_value])


def test_decimal_sum_preserves_extreme_magnitudes(spark):
    values = [1e-12, 0.93, 1 / 3, 1e15 + 0.5, 1e300, None]
    df = spark.createDataFrame(pa.table({"value": values}))
    assert dict(df.groupBy("value").agg(decimal_sum("value")).collect()) == dict(
        zip(values, values)
    )


def test_weeks_end_on_sunday(spark):
    assert_expression_results(
        spark,
        week_end(col("value")),
        {
            make_date(0): make_date(6),
            make_date(6): make_date(6),
            make_date(7): make_date(13),
        },
    )
    assert_expression_results(
        spark,
        last_complete_week_end(col("value")),
        {
            make_date(5): make_date(-1),
            make_date(6): make_date(6),
            make_date(7): make_date(6),
        },
    )


def test_date_range_is_empty_when_start_is_after_end(spark):
    assert_expression_results(
        spark,
        date_range(col("value"), lit(make_date(8)), 7),
        {
            make_date(0): [make_date(0), make_date(7)],
            make_date(8): [make_date(8)],
            make_date(9): [],
        },
    )


@pytest.mark.parametrize(
    "wrong", [{"horizon_days": 0}, {"safety_buffer": -0.1}, {"interval_width": 1}]
)
def test_rejects_out_of_range_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
