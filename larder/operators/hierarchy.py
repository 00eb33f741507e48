"""Aggregate-level forecasts, which are more stable than any single SKU's series."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_divide

from larder.functions.numeric import decimal_sum
from larder.operators.forecasting import build_daily_forecast, add_forecast_horizon
from larder.operators.models import collect_histories, train
from larder.operators.ranking import argmax
from larder.operators.series import select_sku_sales
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize, materialize_as_table

CATEGORY_COL = "pizza_category"


def forecast_ingredient_usage(
    usage: DataFrame, latest: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast grams per ingredient directly from ``daily_usage`` output, zero-filling days without usage."""
    settings = replace(settings, fill_gaps=True)
    histories = collect_histories(
        usage.withColumnRenamed("used_grams", "y"), settings, "ingredient", latest
    )
    horizons = add_forecast_horizon(train(histories, settings), settings, latest)
    forecast = build_daily_forecast(
        horizons, settings, keep=("ingredient", "history_days")
    )
    return forecast.select(
        "ingredient",
        "ds",
        "history_days",
        "method",
        col("yhat").alias("forecast_grams"),
    )


def build_reconciled_forecast(
    sales: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile daily SKU forecasts top-down so that they sum to the category-level forecast.

    Each SKU is assigned the most frequent category among its sales lines.
    """
    daily_sales = materialize(
        select_sku_sales(sales)
        .groupBy(SKU_COL, "ds", CATEGORY_COL)
        .agg(count("*").alias("lines"), decimal_sum("quantity").alias("y"))
    )
    sku_categories = materialize(
        daily_sales.groupBy(SKU_COL, CATEGORY_COL)
        .agg(F.sum("lines").alias("lines"))
        .groupBy(SKU_COL)
        .agg(argmax(CATEGORY_COL, "lines").alias(CATEGORY_COL))
    )

    def forecast_by_key(
        df: DataFrame, key: str, output_col: str, settings: Settings
    ) -> DataFrame:
        series = df.groupBy(key, "ds").agg(decimal_sum("y").alias("y"))
        models = materialize(train(collect_histories(series, settings, key), settings))
        daily_forecast = build_daily_forecast(
            add_forecast_horizon(models, settings), settings, keep=[key]
        )
        return daily_forecast.select(key, "ds", col("yhat").alias(output_col))

    sku_forecast = forecast_by_key(daily_sales, SKU_COL, "base_yhat", settings).join(
        sku_categories, SKU_COL
    )
    categorized_sales = daily_sales.drop(CATEGORY_COL).join(sku_categories, SKU_COL)
    category_forecast = forecast_by_key(
        categorized_sales,
        CATEGORY_COL,
        "category_yhat",
        replace(settings, extend_stale=True),
    )
    return _scale_to_category(sku_forecast, category_forecast)


def _scale_to_category(
    sku_forecast: DataFrame, category_forecast: DataFrame
) -> DataFrame:
    # Use a materialized aggregate instead of a window so that Spark can split a skewed category.
    base_totals = sku_forecast.groupBy(CATEGORY_COL, "ds").agg(
        F.sum("base_yhat").alias("base_sum"), count("*").alias("skus")
    )
    targets = materialize_as_table(
        base_totals.join(category_forecast, [CATEGORY_COL, "ds"])
    )
    share = coalesce(try_divide("base_yhat", "base_sum"), 1 / col("skus"))
    reconciled = (col("category_yhat") * share).alias("reconciled_yhat")
    return sku_forecast.join(targets, [CATEGORY_COL, "ds"]).select(
        SKU_COL, "ds", CATEGORY_COL, "base_yhat", "category_yhat", reconciled
    )
