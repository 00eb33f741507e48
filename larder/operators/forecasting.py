"""Generate forecasts from trained models, without reading sales or starting a Python worker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    size,
    try_divide,
    when,
)

from larder.functions import curve as curves
from larder.functions.calendar import DAYS_PER_WEEK, date_range, week_end
from larder.functions.numeric import (
    clip_at_zero,
    decimal_sum,
    round_half_even,
    round_units,
)
from larder.functions.text import title_from_id
from larder.operators.models import MEAN_FALLBACK
from larder.operators.series import fill_gaps, get_latest_day
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL

# Prediction interval bounds for the mean fallback, as multiples of the mean.
FALLBACK_LOWER, FALLBACK_UPPER = 0.7, 1.3

_ROUNDING_DECIMALS = 9


def count_forecast_days(
    is_modelled: Column, idle_days: Column, horizon: Column | int
) -> Column:
    """Return the number of horizon days to forecast for a SKU.

    A model forecasts ``horizon`` days past its SKU's last sale, so each idle day shortens the forecast by one
    and discontinued products drop out of the purchase order. The mean fallback always covers the whole horizon.
    """
    return when(is_modelled, greatest(horizon - idle_days, lit(0))).otherwise(horizon)


def add_forecast_horizon(
    models: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    latest: Column | None = None,
) -> DataFrame:
    """Add ``horizon``, each model's array of dates to forecast after ``latest``.

    ``latest`` defaults to the last training date across all models.
    """
    as_of_date = col("_latest")
    truncate_horizon = col("curve").isNotNull() & lit(not settings.extend_stale)
    forecast_days = count_forecast_days(
        truncate_horizon, datediff(as_of_date, "last_day"), settings.horizon_days
    )
    return (
        models.withColumn(
            "_latest", get_latest_day(models, "last_day") if latest is None else latest
        )
        .withColumn(
            "horizon",
            date_range(date_add(as_of_date, 1), date_add(as_of_date, forecast_days)),
        )
        .drop("_latest")
    )


def build_curve_prediction_columns(settings: Settings) -> dict[str, Column]:
    """Build ``yhat`` and its bounds from the ``curve`` and ``ds`` columns. Only the upper bound may be negative."""
    curve, day = col("curve"), col("ds")
    point_forecast = curves.evaluate_curve(curve, day)
    margin = settings.interval_deviations * curves.prediction_stddev(curve, day)
    return {
        "yhat": clip_at_zero(point_forecast),
        "yhat_lower": clip_at_zero(point_forecast - margin),
        "yhat_upper": point_forecast + margin,
    }


def _build_mean_prediction_columns(mean: Column) -> dict[str, Column]:
    return {
        "yhat": clip_at_zero(mean),
        "yhat_lower": clip_at_zero(mean * FALLBACK_LOWER),
        "yhat_upper": mean * FALLBACK_UPPER,
    }


def build_daily_forecast(
    horizons: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (SKU_COL,),
) -> DataFrame:
    """Return predicted units and their interval for each model and day in the ``add_forecast_horizon`` output."""
    mean_predictions = _build_mean_prediction_columns(
        col("units") / col("history_days")
    )
    prediction_columns = [
        when(col("curve").isNull(), mean_predictions[name])
        .otherwise(curve_prediction)
        .alias(name)
        for name, curve_prediction in build_curve_prediction_columns(settings).items()
    ]
    return horizons.withColumn("ds", explode("horizon")).select(
        *keep, "ds", *prediction_columns, "method"
    )


def sum_horizon_units() -> Column:
    """Sum predicted units over the horizon of an ``add_forecast_horizon`` row, without rounding to whole units."""
    curve, horizon = col("curve"), col("horizon")
    fallback_total = clip_at_zero(size(horizon) * col("units") / col("history_days"))
    curve_total = curves.array_sum(
        horizon, lambda day: curves.predict_demand(curve, day)
    )
    # Remove floating-point error from the sum so that an exact half rounds to even.
    return when(curve.isNull(), fallback_total).otherwise(
        round_half_even(curve_total, _ROUNDING_DECIMALS)
    )


def weekly_forecast(horizons: DataFrame) -> DataFrame:
    """Sum each SKU's forecast over the horizon, then round to whole units. Omits SKUs with an empty horizon."""
    return horizons.filter(size("horizon") > 0).select(
        SKU_COL,
        round_units(sum_horizon_units(), SKU_COL).alias("predicted_qty_week"),
        size("horizon").alias("forecast_days"),
        "method",
    )


def find_outlier_forecasts(horizons: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return SKUs whose ratio of model forecast to historical mean is above ``factor`` or below ``1 / factor``.

    Yearly seasonality fitted to a few weeks of sales can extrapolate badly, which distorts the purchase order.
    """
    ratio = col("ratio")
    forecast_totals = horizons.filter(col("curve").isNotNull()).select(
        SKU_COL,
        "sale_days",
        size("horizon").alias("forecast_days"),
        sum_horizon_units().alias("forecast_units"),
        (size("horizon") * col("units") / col("history_days")).alias("mean_units"),
    )
    forecast_ratios = forecast_totals.withColumn(
        "ratio", try_divide("forecast_units", "mean_units")
    )
    return forecast_ratios.filter((ratio > factor) | (ratio < 1 / factor))


def estimate_units_from_mean(horizon_days: int) -> Column:
    """Estimate whole units over the horizon from the daily mean, ``units / sale_days``."""
    return round_units(horizon_days * col("units") / col("sale_days"), SKU_COL)


def build_mean_weekly_forecast(
    totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast whole units for each SKU from ``compute_sku_totals``, using its mean units per sale day."""
    return totals.select(
        SKU_COL,
        estimate_units_from_mean(settings.horizon_days).alias("predicted_qty_week"),
    )


def build_mean_fallback_forecast(
    totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the daily forecast for SKUs from ``compute_sku_totals`` that have too little history for a model."""
    as_of_date = col("_latest")
    horizon = date_range(
        date_add(as_of_date, 1), date_add(as_of_date, settings.horizon_days)
    )
    prediction_columns = _build_mean_prediction_columns(col("units") / col("sale_days"))
    return (
        totals.filter(col("sale_days") < settings.min_history)
        .withColumns(
            {"_latest": get_latest_day(totals, "last_sale"), **prediction_columns}
        )
        .select(
            SKU_COL,
            explode(horizon).alias("ds"),
            *prediction_columns,
            lit(MEAN_FALLBACK).alias("method"),
        )
    )


def build_weekly_outlook(
    top_skus: DataFrame, series: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Aggregate actual units and the daily ``forecast`` by week for the small set of SKUs from ``top_skus``."""
    sku_ranks = broadcast(top_skus.select(col("rank").alias("sku_rank"), SKU_COL))
    key_cols = ["sku_rank", SKU_COL]

    def aggregate_by_week(
        daily_df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        weekly_groups = daily_df.join(sku_ranks, SKU_COL).groupBy(
            *key_cols, week_end("ds").alias("week_end")
        )
        return weekly_groups.agg(decimal_sum(value_col).alias(output_col))

    actuals = fill_gaps(
        aggregate_by_week(series, "y", "actual_units"),
        key_cols,
        "week_end",
        "actual_units",
        None,
        DAYS_PER_WEEK,
    )
    joined_df = actuals.join(
        aggregate_by_week(forecast, "yhat", "forecast_units"),
        [*key_cols, "week_end"],
        "full",
    )
    title = title_from_id(col(SKU_COL)).alias("title")
    return joined_df.select(
        *key_cols, title, "week_end", "actual_units", "forecast_units"
    )
