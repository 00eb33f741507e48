"""Tests for seasonal ARIMA on synthetic series and its comparison with the trend model."""

import numpy as np
import pytest
from larder.operators.evaluation import cross_validate_models
from larder.operators.models import collect_histories
from larder.operators.series import get_latest_day
from larder.settings import Settings
from larder.sources.schemas import SKU_COL
from tests.builders import make_date, physical_plan, rows, series


def simulate_series(shocks, ar_coef, seasonal_ma_coef):
    y = np.full(len(shocks), 100.0)
    for t in range(8, len(y)):
        y[t] = (
            y[t - 7]
            + ar_coef * (y[t - 1] - y[t - 8])
            + shocks[t]
            - seasonal_ma_coef * shocks[t - 7]
        )
    return y


def test_history_gaps_are_filled_without_exploding_rows(spark):
    daily_df = series(spark, sparse={0: 2, 3: 1}, last={5: 4})
    histories_df = collect_histories(daily_df, Settings(fill_gaps=True))
    assert rows(
        histories_df,
        SKU_COL,
        "history.ds",
        "history.y",
        "history_days",
        "sale_days",
        "units",
        "last_day",
    ) == [
        ("last", [make_date(5)], [4], 1, 1, 4, make_date(5)),
        (
            "sparse",
            [make_date(day) for day in range(6)],
            [2, 0, 0, 1, 0, 0],
            6,
            2,
            3,
            make_date(5),
        ),
    ]
    assert "Generate" not in physical_plan(histories_df)


def test_rows_buffered_for_fit_udf_exclude_full_history(spark):
    daily_df = series(spark, flat=[2] * 30)
    comparison_df = cross_validate_models(
        collect_histories(daily_df, Settings(fill_gaps=True)), get_latest_day(daily_df)
    )
    node = comparison_df._jdf.queryExecution().sparkPlan()
    while "Python" not in node.nodeName():
        node = node.children().head()
    assert "array<struct" not in node.children().head().schema().catalogString()
