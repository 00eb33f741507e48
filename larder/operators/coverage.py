"""Determine before fitting which SKUs will get a model, fall back to the mean or be excluded.

Applies only to runs that train on sale days alone. With ``fill_gaps``, every SKU is forecast for the whole horizon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    when,
)

from larder.functions.numeric import sum_or_zero
from larder.operators.forecasting import count_forecast_days
from larder.operators.models import MEAN_FALLBACK, SEASONAL_TREND
from larder.operators.series import holdout_split, get_latest_day
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize


def filter_forecastable_skus(
    totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the ``compute_sku_totals`` output to SKUs with at least one forecast day."""
    return totals.filter(
        _planned_days(get_latest_day(totals, "last_sale"), settings) > 0
    )


def _planned_days(latest: Column, settings: Settings) -> Column:
    truncate_horizon = (col("sale_days") >= settings.min_history) & lit(
        not settings.extend_stale
    )
    return count_forecast_days(
        truncate_horizon, datediff(latest, "last_sale"), settings.horizon_days
    )


def forecast_coverage(
    series: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each SKU's method, forecast day count and whether it can be scored, without fitting a model."""
    can_score = (col("ds") == col("cutoff")) & (
        col("train_days") >= settings.min_history
    )
    sku_stats = materialize(
        holdout_split(series, settings)
        .groupBy(SKU_COL, "sale_days")
        .agg(F.max("ds").alias("last_sale"), bool_or(can_score).alias("mape_defined"))
    )
    as_of_date = col("_latest")
    is_modelled = col("sale_days") >= settings.min_history
    return sku_stats.withColumn(
        "_latest", get_latest_day(sku_stats, "last_sale")
    ).select(
        SKU_COL,
        date_add(as_of_date, 1).alias("horizon_start"),
        date_add(as_of_date, settings.horizon_days).alias("horizon_end"),
        "sale_days",
        "last_sale",
        when(is_modelled, SEASONAL_TREND).otherwise(MEAN_FALLBACK).alias("method"),
        _planned_days(as_of_date, settings).alias("forecast_days"),
        "mape_defined",
    )


def sweep_settings(
    totals: DataFrame,
    horizons: Sequence[int] = (7, 14, 28),
    min_histories: Sequence[int] = (10, 20, 60, 365),
) -> DataFrame:
    """Count modelled, fallback and dropped SKUs from ``compute_sku_totals`` per horizon and minimum history."""
    horizon = col("horizon_days")
    forecast_days = col("days")
    is_modelled = col("sale_days") >= col("min_history")
    sku_recency = totals.withColumn(
        "idle_days", datediff(get_latest_day(totals, "last_sale"), "last_sale")
    )
    # An all-null placeholder row affects no counts, but keeps every combination in the output for empty input.
    placeholder_row = totals.sparkSession.range(0, 1, 1, 1).select()
    return (
        sku_recency.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .withColumn("min_history", explode(lit(list(min_histories))))
        .withColumn("days", count_forecast_days(is_modelled, col("idle_days"), horizon))
        .groupBy("horizon_days", "min_history")
        .agg(
            count_if(~is_modelled).alias("fallback_skus"),
            count_if(is_modelled).alias("modelled_skus"),
            count_if(forecast_days == 0).alias("dropped_skus"),
            count_if((forecast_days > 0) & (forecast_days < horizon)).alias(
                "shortened_skus"
            ),
            F.sum(when(col(SKU_COL).isNotNull(), forecast_days).otherwise(0)).alias(
                "forecast_rows"
            ),
            sum_or_zero("if(sale_days >= min_history, units, 0)").alias(
                "modelled_units"
            ),
        )
    )
