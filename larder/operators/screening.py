"""Detect outlier forecasts caused by fitting yearly seasonality to less than a year of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from larder.functions.numeric import decimal_sum, zero_if_null, round_units
from larder.operators.forecasting import sum_horizon_units
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import GRAMS_COL, SKU_COL

OK = "ok"
TOO_HIGH = "too_high"
TOO_LOW = "too_low"


def screen_forecasts(
    horizons: DataFrame,
    recipes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    max_ratio: float = 3.0,
    min_trusted_days: int = 365,
) -> DataFrame:
    """Return each weekly forecast's ``verdict``, the units to release and the resulting order change in grams.

    Models with fewer than ``min_trusted_days`` sale days are screened. A forecast above ``max_ratio`` times the SKU's
    daily mean, or below ``1 / max_ratio`` of it, counts as a failed fit: the mean replaces it for the whole horizon.
    """
    daily_mean = col("mean_y")
    daily_forecast = col("forecast_y")
    is_screened = col("screened")
    verdict = (
        when(is_screened & (daily_forecast > max_ratio * daily_mean), TOO_HIGH)
        .when(is_screened & (daily_mean > max_ratio * daily_forecast), TOO_LOW)
        .otherwise(OK)
    )
    fallback_units = round_units(
        settings.horizon_days * col("units") / col("history_days"), SKU_COL
    )
    released_units = when(col("verdict") == OK, col("model_units")).otherwise(
        fallback_units
    )
    return (
        horizons.filter(size("horizon") > 0)
        .withColumn("forecast_units", sum_horizon_units())
        .withColumns(
            {
                "mean_y": col("units") / col("history_days"),
                "screened": col("sale_days").between(
                    settings.min_history, min_trusted_days - 1
                ),
                "forecast_y": col("forecast_units") / size("horizon"),
                "model_units": round_units(col("forecast_units"), SKU_COL),
            }
        )
        .withColumn("verdict", verdict)
        .select(
            SKU_COL,
            "sale_days",
            daily_mean,
            is_screened,
            daily_forecast,
            "verdict",
            "model_units",
            released_units.alias("released_units"),
        )
        .join(
            recipes.groupBy(SKU_COL).agg(decimal_sum(GRAMS_COL).alias("grams")),
            SKU_COL,
            "left",
        )
        .withColumn(
            "change_grams",
            (col("released_units") - col("model_units")) * zero_if_null("grams"),
        )
        .drop("grams")
    )
