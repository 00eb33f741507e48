"""Tests for model holdout accuracy and sketch approximation error on two years of chain-wide sales."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, trunc

from larder.operators import (
    evaluation,
    forecasting,
    hierarchy,
    pooled,
    promotions,
    sketches,
)
from larder.operators.models import decompose, collect_histories
from larder.operators.series import get_latest_day, compute_sku_totals
from larder.operators.service_level import service_level_order
from larder.operators.usage import daily_usage
from larder.plans.forecast_run import train_models
from larder.queries.inputs import InputTables
from larder.settings import Settings
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize


@pytest.fixture(scope="module")
def inputs(spark, large_data):
    return InputTables(spark, large_data)


@pytest.fixture(scope="module")
def days(inputs):
    return inputs.shared_series()


@pytest.fixture(scope="module")
def regulars(days):
    """Return the daily series for SKUs with sales on at least 365 days."""
    return materialize(
        days.join(
            compute_sku_totals(days).filter("sale_days >= 365"), SKU_COL, "left_semi"
        )
    )


@pytest.fixture(scope="module")
def lines(inputs):
    sales_df = inputs.sales().withColumn("month_start", trunc("order_date", "month"))
    return (
        sales_df.drop("pizza_name", "order_time", "received_at").toArrow().to_pandas()
    )


def compute_recent_weekly_mean(df, value_col):
    return (
        df.filter(col("ds") > date_sub(get_latest_day(df), 28))
        .agg(F.sum(value_col))
        .first()[0]
        / 4
    )


def assert_close_counts(estimates, exact):
    assert (np.abs(estimates - exact) <= np.maximum(0.05 * exact, 2)).all()


def test_models_beat_mean_baseline_and_meet_interval_coverage(regulars):
    histories_df = collect_histories(regulars)
    holdout_pdf = evaluation.holdout_predictions(histories_df).toPandas()
    train_rows = (
        evaluation.split_histories(histories_df).select(SKU_COL, "train.y").collect()
    )
    train_means = holdout_pdf[SKU_COL].map({sku: np.mean(y) for sku, y in train_rows})
    assert len(holdout_pdf) >= 300
    assert (holdout_pdf["y"] - holdout_pdf["yhat"]).abs().sum() < 0.8 * (
        holdout_pdf["y"] - train_means
    ).abs().sum()
    assert (
        0.85
        <= holdout_pdf["y"]
        .between(holdout_pdf["yhat_lower"], holdout_pdf["yhat_upper"])
        .mean()
        <= 0.95
    )


def test_prediction_interval_coverage_on_short_series(days):
    split_df = evaluation.split_histories(collect_histories(days))
    holdout_pdf = evaluation.holdout_predictions(
        split_df.filter(F.size("train").between(20, 120))
    ).toPandas()
    assert len(holdout_pdf) >= 300
    assert (
        0.8
        <= holdout_pdf["y"]
        .between(holdout_pdf["yhat_lower"], holdout_pdf["yhat_upper"])
        .mean()
        <= 0.97
    )


def test_order_meets_service_level_on_holdout_week(inputs, days):
    is_train = col("ds") <= date_sub(get_latest_day(days), 7)
    usage_df = (
        daily_usage(days.filter(~is_train), inputs.recipes())
        .groupBy("ingredient")
        .sum("used_grams")
    )
    order_df = service_level_order(materialize(days.filter(is_train)), inputs.recipes())
    holdout_pdf = (
        order_df.join(usage_df.toDF("ingredient", "used"), "ingredient", "left")
        .fillna({"used": 0})
        .toPandas()
    )
    assert (
        0.8
        <= holdout_pdf["used"]
        .between(holdout_pdf["low_grams"], holdout_pdf["order_grams"])
        .mean()
        <= 0.97
    )
    assert (
        holdout_pdf["used"].sum()
        < holdout_pdf["order_grams"].sum()
        < 1.4 * holdout_pdf["used"].sum()
    )


def test_event_model_reduces_error_on_promotion_days_and_holidays(inputs, regulars):
    flagged_df = materialize(
        promotions.flag_offer_days(inputs.sales().join(regulars, SKU_COL, "left_semi"))
    )
    event_days_df = (
        promotions.forecast_with_events(flagged_df)
        .filter("is_holiday OR on_offer")
        .drop("y")
    )
    joined_pdf = (
        event_days_df.join(decompose(collect_histories(regulars)), [SKU_COL, "ds"])
        .select("y", "yhat", "fitted")
        .toPandas()
    )
    assert len(joined_pdf) >= 300
    assert ((joined_pdf["y"] - joined_pdf["yhat"]) ** 2).sum() < 0.9 * (
        (joined_pdf["y"] - joined_pdf["fitted"]) ** 2
    ).sum()


def test_sarima_beats_seasonal_naive_baseline(regulars):
    histories_df = collect_histories(regulars, Settings(fill_gaps=True))
    cv_pdf = evaluation.cross_validate_models(
        histories_df, get_latest_day(regulars)
    ).toPandas()
    assert ((cv_pdf["y"] - cv_pdf["sarima_yhat"]) ** 2).sum() < 0.9 * (
        (cv_pdf["y"] - cv_pdf["naive_yhat"]) ** 2
    ).sum()


def test_rolling_origin_weekly_wape_is_at_most_twenty_percent(regulars):
    backtest_pdf = evaluation.rolling_origin_backtest(
        collect_histories(regulars), get_latest_day(regulars)
    ).toPandas()
    full_weeks_pdf = backtest_pdf[backtest_pdf["test_days"] == 7]
    assert len(full_weeks_pdf) >= 100
    assert (
        full_weeks_pdf["actual_units"] - full_weeks_pdf["predicted_units"]
    ).abs().sum() <= 0.2 * full_weeks_pdf["actual_units"].sum()


def compute_forecast_total(series_df, settings):
    return (
        forecasting.build_daily_forecast(train_models(series_df, settings), settings)
        .agg(F.sum("yhat"))
        .first()[0]
    )


def test_gap_filled_forecast_matches_recent_demand_for_established_skus(days):
    established_skus_df = compute_sku_totals(days).filter(
        datediff(get_latest_day(days), "first_sale") >= 364
    )
    series_df = materialize(days.join(established_skus_df, SKU_COL, "left_semi"))
    total = compute_forecast_total(series_df, Settings(fill_gaps=True))
    assert total == pytest.approx(compute_recent_weekly_mean(series_df, "y"), rel=0.1)


def test_gap_filled_forecast_matches_total_demand_when_new_skus_skip_yearly_seasonality(
    days,
):
    total = compute_forecast_total(days, Settings(fill_gaps=True, yearly_min_span=365))
    assert total == pytest.approx(compute_recent_weekly_mean(days, "y"), rel=0.2)


def test_direct_ingredient_forecast_matches_recent_usage(inputs, days):
    usage_df = materialize(daily_usage(days, inputs.recipes()))
    total = (
        hierarchy.forecast_ingredient_usage(usage_df, get_latest_day(days))
        .agg(F.sum("forecast_grams"))
        .first()[0]
    )
    assert total == pytest.approx(
        compute_recent_weekly_mean(usage_df, "used_grams"), rel=0.15
    )


def test_pooled_model_beats_per_sku_mean_baseline(days):
    holdout_pdf = pooled.predict_pooled_holdout(days).toPandas()
    assert ((holdout_pdf["y"] - holdout_pdf["yhat"]) ** 2).sum() < 0.7 * (
        (holdout_pdf["y"] - holdout_pdf["baseline"]) ** 2
    ).sum()


def test_price_quantile_rank_error_is_within_one_percentage_point(inputs, lines):
    prices = lines.dropna(subset="unit_price").groupby(
        ["pizza_category", "pizza_size"]
    )["unit_price"]
    quantiles = sketches.estimate_price_quantiles(inputs.sales()).collect()
    assert len(quantiles) == 5 * prices.ngroups
    for category, size, pct, n_lines, price in quantiles:
        group = prices.get_group((category, size))
        assert n_lines == len(group) and (group == price).any()
        assert (
            100 * (group < price).mean() <= pct + 1
            and 100 * (group <= price).mean() >= pct - 1
        )


def test_active_counts_are_within_five_percent(inputs, lines):
    counts_pdf = (
        sketches.estimate_active_counts(inputs.sales())
        .toPandas()
        .set_index("ds")
        .sort_index()
    )
    by_date_pdf = (
        lines.assign(sku=lines[SKU_COL].astype("category"))
        .set_index("order_date")[["order_id", "sku"]]
        .sort_index()
    )
    windows = [
        by_date_pdf.loc[end - timedelta(27) : end] for end in by_date_pdf.index.unique()
    ]
    assert counts_pdf["n_lines"].tolist() == [len(window) for window in windows]
    assert_close_counts(
        counts_pdf["approx_orders"],
        np.array([window["order_id"].nunique() for window in windows]),
    )
    assert_close_counts(
        counts_pdf["approx_skus"],
        np.array([window["sku"].nunique() for window in windows]),
    )


def test_heavy_hitters_include_all_high_share_and_no_low_share_skus(inputs, lines):
    heavy_hitters_pdf = (
        sketches.find_heavy_hitter_skus(inputs.sales())
        .toPandas()
        .set_index(["month_start", SKU_COL])
    )
    units = lines.groupby(["month_start", SKU_COL])["quantity"].sum()
    shares = units / units.groupby("month_start").sum()
    assert (
        set(shares[shares >= 0.01].index)
        <= set(heavy_hitters_pdf.index)
        <= set(shares[shares >= 0.005].index)
    )
    np.testing.assert_allclose(
        heavy_hitters_pdf["approx_units"] / heavy_hitters_pdf["month_units"],
        shares[heavy_hitters_pdf.index],
    )


def test_orders_per_ingredient_counts_distinct_orders(inputs, lines):
    sku_ingredients_pdf = (
        inputs.recipes()
        .select(SKU_COL, col("pizza_ingredients").alias("ingredient"))
        .distinct()
        .toPandas()
    )
    groups = (
        lines[[SKU_COL, "month_start", "order_id"]]
        .merge(sku_ingredients_pdf)
        .groupby(["ingredient", "month_start"])
    )
    estimates_pdf = sketches.estimate_orders_per_ingredient(
        inputs.sales(), inputs.recipes()
    ).toPandas()
    estimates_pdf = estimates_pdf.set_index(["ingredient", "month_start"]).sort_index()
    pd.testing.assert_series_equal(
        estimates_pdf["n_lines"], groups.size(), check_names=False
    )
    assert_close_counts(estimates_pdf["approx_orders"], groups["order_id"].nunique())
