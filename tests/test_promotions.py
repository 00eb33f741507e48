"""Tests for price-based promotion detection and forecasting with promotion and holiday effects."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from larder.functions.calendar import is_holiday
from larder.operators.promotions import (
    HOLIDAYS,
    forecast_with_events,
    flag_offer_days,
    detect_promotions,
)
from larder.sources.schemas import SKU_COL
from tests.builders import make_date, evaluate_expression, line, rows, sales


def make_priced_line(sku, day, quantity, price):
    return line(sku, day, quantity, unit_price=None if price is None else str(price))


def test_promotion_skips_unpriced_days_and_ends_at_regular_price(spark):
    regular_lines = [
        make_priced_line("a", day, 2, 10) for day in (3, 4, 5, 6, 34, 35, 36)
    ]
    regular_lines += [
        make_priced_line("a", 1, 99, 10),
        make_priced_line("a", 2, 10, 10),
    ]
    offer_lines = [
        make_priced_line("a", 30, 4, 8.5),
        make_priced_line("a", 31, 50, 0),
        make_priced_line("a", 33, 5, 5),
        make_priced_line("a", 33, 3, None),
    ]
    tied_lines = [
        make_priced_line("b", day, 1, price)
        for day, price in ((0, 10), (1, 10), (2, 5), (2, 10), (3, 8.51))
    ]
    (promotion,) = rows(
        detect_promotions(
            flag_offer_days(sales(spark, regular_lines + offer_lines + tied_lines))
        )
    )
    assert promotion == (
        "a",
        make_date(30),
        make_date(33),
        2,
        pytest.approx(0.325),
        6,
        3,
        2,
    )


def test_regular_price_uses_higher_of_two_daily_prices(spark):
    flagged_df = flag_offer_days(
        sales(
            spark,
            [
                make_priced_line("a", 0, 1, 5),
                make_priced_line("a", 28, 1, 10),
                make_priced_line("a", 57, 1, 5),
            ],
        )
    )
    assert rows(flagged_df.drop(SKU_COL, "y", "price")) == [
        (make_date(0), 10, True),
        (make_date(28), 10, False),
        (make_date(57), 5, False),
    ]


def test_is_holiday_flags_expected_dates(spark):
    dates = [make_date(day) for day in range(420)]
    holiday_dates = [
        ds
        for ds, flag in zip(
            dates, evaluate_expression(spark, is_holiday(col("value"), HOLIDAYS), dates)
        )
        if flag
    ]
    assert holiday_dates == [
        date(2024, 2, 11),
        date(2024, 6, 15),
        date(2024, 10, 31),
        date(2025, 2, 9),
    ]


def test_forecast_recovers_holiday_and_offer_effects(spark):
    noise = np.random.default_rng(3).normal(0, 0.5, 500)
    holidays = (41, 166, 304, 405)
    lines = [
        make_priced_line(
            "busy",
            day,
            40 * (1 + 0.5 * (day % 50 < 5) + (day in holidays)) + noise[day],
            7 if day % 50 < 5 else 10,
        )
        for day in range(500)
    ]
    lines[52]["unit_price"] = None
    lines += [
        make_priced_line(sku, day, 3, 10)
        for sku, num_days in (("flat", 20), ("short", 19))
        for day in range(num_days)
    ]
    forecasts = dict(
        list(
            forecast_with_events(flag_offer_days(sales(spark, lines)))
            .toPandas()
            .sort_values("ds")
            .groupby(SKU_COL)
        )
    )
    busy = forecasts.pop("busy")
    flat = forecasts.pop("flat")
    assert not forecasts
    assert busy["on_offer"].tolist() == [
        day % 50 < 5 and day < 500 for day in range(507)
    ]
    assert busy.iloc[0][["holiday_effect", "offer_effect"]].tolist() == pytest.approx(
        [1, 0.5], abs=0.02
    )
    np.testing.assert_allclose(
        busy.tail(7)[["yhat", "offer_yhat"]], [[40, 60]] * 7, rtol=0.02
    )
    assert len(flat) == 27 and set(flat["yhat"]) == set(flat["offer_yhat"]) == {3}
