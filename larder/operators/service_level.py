"""Size purchase orders for a target service level instead of applying a flat safety buffer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hypot,
    rint,
    size,
    sqrt,
    try_divide,
    when,
)

from larder.functions import curve as curves
from larder.functions.numeric import (
    clip_at_zero,
    decimal_sum,
    round_half_even,
    apply_safety_buffer,
)
from larder.operators.forecasting import sum_horizon_units, add_forecast_horizon
from larder.operators.models import collect_histories, train
from larder.operators.ordering import GRAMS_PER_KG, aggregate_recipe_grams
from larder.operators.ranking import add_rank
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize

_DAYS_PER_YEAR = 365


def estimate_demand_distribution(
    series: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each SKU's expected ``units`` over the horizon and their standard ``deviation``.

    The prediction interval must cover actual usage, so days without sales are zero-filled and yearly seasonality
    requires at least a year of history. Noise is treated as independent across days, while error in the fitted
    curve or mean is fully correlated. SKUs without a model fall back to the sample variance of their daily units.
    """
    settings = replace(
        settings,
        fill_gaps=True,
        yearly_min_span=max(settings.yearly_min_span, _DAYS_PER_YEAR),
    )
    curve = col("curve")
    horizon_days = size("horizon")
    history_days = col("history_days")
    mean = col("units") / history_days
    sum_of_squares = curves.array_sum(
        col("history"), lambda point: F.pow(point["y"] - mean, 2)
    )
    # Sample variance is undefined for a single day, so assume Poisson counts (variance equals the mean).
    daily_variance = coalesce(try_divide(sum_of_squares, history_days - 1), mean)
    models = materialize(
        train(
            collect_histories(series, settings).withColumn("variance", daily_variance),
            settings,
        )
    )

    def curve_stddev(day: Column) -> Column:
        return hypot(curves.fit_stddev(curve, day), curves.drift_stddev(curve, day))

    model_stddev = hypot(
        curves.noise_stddev(curve) * sqrt(horizon_days),
        curves.array_sum(col("horizon"), curve_stddev),
    )
    fallback_stddev = sqrt(
        col("variance") * horizon_days * (1 + horizon_days / history_days)
    )
    stddev = coalesce(model_stddev, fallback_stddev).alias("deviation")
    return add_forecast_horizon(models, settings).select(
        SKU_COL, sum_horizon_units().alias("units"), stddev
    )


def service_level_order(
    series: DataFrame, recipes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Order each ingredient at the upper bound of its prediction interval; ``low_grams`` is the lower bound.

    SKUs are assumed independent, so an ingredient shared by many needs a smaller margin than one used by a
    single product. ``flat_buffer_grams`` is the flat-buffer order quantity for the same expected requirement.
    """
    grams = col("grams")
    required = col("required_grams")
    ordered = col("order_grams")
    margin = settings.interval_deviations * col("deviation_grams")
    order = (
        estimate_demand_distribution(series, settings)
        .join(aggregate_recipe_grams(recipes), SKU_COL)
        .groupBy("ingredient")
        .agg(
            count("*").alias("skus"),
            round_half_even(decimal_sum("grams * units"), 3).alias("required_grams"),
            round_half_even(sqrt(F.sum(F.pow(grams * col("deviation"), 2))), 3).alias(
                "deviation_grams"
            ),
        )
        .withColumn("low_grams", rint(clip_at_zero(required - margin)))
        .withColumn("order_grams", rint(clip_at_zero(required + margin)))
        .withColumns(
            {
                "order_kg": ordered / GRAMS_PER_KG,
                "implied_buffer_pct": when(
                    required > 0, 100 * (ordered / required - 1)
                ),
                "flat_buffer_grams": apply_safety_buffer(
                    required, settings.buffer_factor
                ),
            }
        )
    )
    return add_rank(order, "order_grams", "ingredient")
