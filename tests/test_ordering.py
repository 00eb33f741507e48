"""Tests for converting forecasts to ingredient orders and sales history to ingredient usage."""

import numpy as np
import pyarrow as pa
import pytest

from larder.operators import ordering, usage
from larder.operators.forecasting import build_daily_forecast
from larder.operators.series import get_latest_day
from larder.operators.service_level import (
    estimate_demand_distribution,
    service_level_order,
)
from larder.plans.forecast_run import evaluate_holdout_order, train_models
from larder.sources.schemas import SKU_COL
from tests.builders import make_date, read_csv, recipes, rows, series


def weekly(spark, **units):
    return spark.createDataFrame(
        pa.table({SKU_COL: list(units), "predicted_qty_week": list(units.values())})
    )


def test_purchase_order_sums_duplicate_rows_and_keeps_zero_and_negative_grams(spark):
    recipe_rows = [
        ("a", "salt", 5),
        ("a", "Salt", 2),
        ("a", "Salt", 3),
        ("a", "Air", 0),
        ("b", "Scraps", -5),
    ]
    forecast_df = weekly(spark, a=3, b=1, unknown=9)
    recipes_df = recipes(spark, [*recipe_rows, ("unsold", "Ham", 9)])
    assert rows(ordering.purchase_order(forecast_df, recipes_df)) == [
        (1, "Salt", 15, 16, 0.016),
        (2, "salt", 15, 16, 0.016),
        (3, "Air", 0, 0, 0),
        (4, "Scraps", -5, -6, -0.006),
    ]
    assert rows(ordering.find_skus_without_recipe(forecast_df, recipes_df)) == [
        ("unknown", 9)
    ]


def test_top_sku_per_ingredient_includes_duplicate_recipe_rows(spark):
    recipes_df = recipes(
        spark, [("c", "Salt", 10), ("b", "Salt", 5), ("b", "Salt", 5), ("a", "Salt", 9)]
    )
    assert rows(ordering.top_ingredients(weekly(spark, a=1, b=1, c=1), recipes_df)) == [
        (1, "Salt", 0.032, 3, "b", 10)
    ]


def test_daily_plan_sums_bounds_and_reports_fallback_share(spark):
    forecast_df = build_daily_forecast(
        train_models(series(spark, modelled=[2] * 25, sparse={27: 1}))
    )
    recipes_df = recipes(
        spark,
        [("modelled", "Salt", 5), ("modelled", "Salt", 5), ("sparse", "Salt", 10)],
    )
    plan = rows(ordering.build_daily_plan(forecast_df, recipes_df).drop("ingredient"))
    assert plan[:4] == [(make_date(day), 2, 10, 30, 27, 33) for day in range(28, 32)]
    assert plan[4:] == [(make_date(day), 1, 10, 10, 7, 13) for day in range(32, 35)]


def test_service_level_order_covers_most_weeks_and_pools_risk(spark):
    demand = np.random.default_rng(2).normal(50, 8, (100, 1107))
    daily_df = series(
        spark, **{f"sku{i}": quantities[:-7] for i, quantities in enumerate(demand)}
    )
    recipes_df = recipes(
        spark,
        [
            (f"sku{i}", name, 10)
            for i in range(100)
            for name in ("Dough", f"Own {i:02d}")
        ],
    )
    order = (
        service_level_order(daily_df, recipes_df)
        .toPandas()
        .set_index("ingredient")
        .sort_index()
    )
    single_sku = order.drop("Dough")
    dough = order.loc["Dough"]
    # Variance combines seven days of noise with the estimation error of a curve with ~30 free coefficients on each day.
    assert single_sku["deviation_grams"].mean() == pytest.approx(
        10 * 8 * np.sqrt(7 + 7**2 * 30 / 1100), rel=0.05
    )
    assert (
        0.88
        <= (single_sku["order_grams"] >= 10 * demand[:, -7:].sum(axis=1)).mean()
        < 1
    )
    assert dough["rank"] == 1
    assert dough["implied_buffer_pct"] == pytest.approx(
        single_sku["implied_buffer_pct"].mean() / 10, rel=0.05
    )


def test_sparse_sku_demand_uses_calendar_day_mean_and_variance(spark):
    quantities = np.zeros(70)
    quantities[[0, 30, 69]] = 4, 1, 5
    ((_, units, stddev),) = rows(
        estimate_demand_distribution(series(spark, rare={0: 4, 30: 1, 69: 5}))
    )
    assert (units, stddev) == pytest.approx(
        (1, np.sqrt(quantities.var(ddof=1) * 7 * 1.1))
    )


def test_holdout_order_excludes_holdout_week_from_training(spark, folder):
    daily_df = series(spark, idle={**dict.fromkeys(range(28), 2), 36: 500}, new={33: 1})
    comparison_df = evaluate_holdout_order(
        daily_df, recipes(spark, [("idle", "Dough", 10), ("new", "Figs", 5)]), folder
    )
    assert rows(comparison_df) == [
        ("Dough", True, 5000, 110, -4890, False),
        ("Figs", False, 5, 0, -5, False),
    ]
    assert read_csv(f"{folder}/weekly_forecast") == [
        {SKU_COL: "idle", "predicted_qty_week": "10"}
    ]


def test_weekly_usage_includes_every_complete_week_since_first_use(spark):
    daily_df = series(spark, a={2: 1, 15: 2}, b={29: 1})
    usage_df = usage.build_weekly_usage_history(
        daily_df,
        recipes(spark, [("a", "Salt", 10), ("b", "Figs", 1)]),
        get_latest_day(daily_df),
    )
    assert rows(usage_df.drop("year_ago_grams")) == [
        ("Salt", make_date(6), 10, None),
        ("Salt", make_date(13), 0, 10),
        ("Salt", make_date(20), 20, 0),
        ("Salt", make_date(27), 0, 20),
    ]


def test_stock_carryover_matches_iterative_calculation(spark):
    weekly_grams = (
        np.random.default_rng(4).choice([-40, 0, 0, 12.3, 55, 400], 60).tolist()
    )
    columns = {
        "week_end": [make_date(6 + 7 * week) for week in range(60)],
        "used_grams": weekly_grams,
    }
    usage_df = spark.createDataFrame(
        pa.table(
            {
                "ingredient": ["x"] * 60,
                **columns,
                "prev_grams": [None, *weekly_grams[:-1]],
            }
        )
    )
    expected, stock = [], 0
    for prev_grams, used_grams in zip(weekly_grams, weekly_grams[1:]):
        purchased = max(round(prev_grams * 1.1) - stock, 0)
        expected.append(
            (
                stock,
                purchased,
                max(used_grams - stock - purchased, 0),
                max(stock + purchased - used_grams, 0),
            )
        )
        stock = expected[-1][-1]
    np.testing.assert_allclose(
        [row[4:] for row in rows(usage.simulate_stock_carryover(usage_df))],
        expected,
        atol=1e-9,
    )
