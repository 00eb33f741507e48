"""Baseline forecasts that need no fitted curve, and their backtest error for benchmarking models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    datediff,
    get,
    lead,
    size,
    try_divide,
    zip_with,
)

from larder.functions.calendar import DAYS_PER_WEEK, last_complete_week_end, week_end
from larder.functions.numeric import decimal_sum, round_units
from larder.operators.forecasting import estimate_units_from_mean
from larder.sources.schemas import SKU_COL


def forecast_intermittent_demand(
    histories: DataFrame, latest: Column, smoothing: float = 0.1
) -> DataFrame:
    """Forecast next week's units with Croston's method: smoothed demand size over smoothed demand interval.

    A SKU with a single sale has no interval yet, so the days from that sale through ``latest`` are used instead.
    """

    def smooth_exponentially(values: Column) -> Column:
        initial_level = get(values, 0).cast("double")
        return aggregate(
            values,
            initial_level,
            lambda level, value: level + smoothing * (value - level),
        )

    sale_dates = col("history.ds")
    interval_count = size("history") - 1
    intervals = zip_with(
        F.slice(sale_dates, 2, interval_count),
        F.slice(sale_dates, 1, interval_count),
        datediff,
    )
    return histories.select(
        SKU_COL,
        "sale_days",
        smooth_exponentially(col("history.y")).alias("smoothed_units"),
        coalesce(
            smooth_exponentially(intervals), datediff(latest, "last_day") + 1.0
        ).alias("smoothed_gap"),
    ).withColumn(
        "next_week_units", DAYS_PER_WEEK * col("smoothed_units") / col("smoothed_gap")
    )


def backtest_mean_forecast(series: DataFrame, latest: Column) -> DataFrame:
    """Compute the per-SKU error of forecasting each complete week from the mean of all earlier sale days.

    The forecast only changes after a week with sales, so each such week is weighted by the number of
    forecast origins until the next one. This avoids generating rows for weeks without sales.
    """
    cumulative_window = Window.partitionBy(SKU_COL).orderBy("week_end")
    predicted = col("predicted")
    origin_count = col("origins")
    weekly_sales = (
        series.groupBy(SKU_COL, week_end("ds").alias("week_end"))
        .agg(decimal_sum("y").alias("sold"), count("*").alias("days"))
        .withColumn("last_week", last_complete_week_end(latest))
        .filter(col("week_end") <= col("last_week"))
    )
    next_update_week = coalesce(lead("week_end").over(cumulative_window), "last_week")
    forecast_periods = weekly_sales.select(
        SKU_COL,
        decimal_sum("sold", cumulative_window).alias("units"),
        F.sum("days").over(cumulative_window).alias("sale_days"),
        lead("sold", default=0.0).over(cumulative_window).alias("actual"),
        (datediff(next_update_week, "week_end") / DAYS_PER_WEEK).alias("origins"),
    )
    return (
        forecast_periods.filter(origin_count > 0)
        .withColumn("predicted", estimate_units_from_mean(DAYS_PER_WEEK))
        .groupBy(SKU_COL)
        .agg(
            F.sum(origin_count).cast("int").alias("weeks"),
            round_units(F.sum(predicted * origin_count), SKU_COL).alias(
                "predicted_units"
            ),
            decimal_sum("actual").alias("actual_units"),
            decimal_sum("predicted * (origins - 1) + abs(predicted - actual)").alias(
                "abs_error"
            ),
        )
        .withColumn("wape", try_divide("abs_error", "actual_units"))
    )
