"""Detect promotions from point-of-sale prices and estimate promotion and holiday effects on demand.

Sales lines are first aggregated per SKU and day, so every window here is bounded in size by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    desc,
    expr,
    get,
    inline,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from larder.functions import curve as curves
from larder.functions.calendar import Holiday, date_range, is_holiday
from larder.functions.curve_fit import fit_curve
from larder.functions.numeric import clip_at_zero, decimal_sum
from larder.operators.models import get_fit_partition_count
from larder.operators.series import get_latest_day, select_sku_sales
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL

# A price is an offer if it is at most OFFER_SHARE of the median price within NEARBY_DAYS on either side.
OFFER_SHARE, NEARBY_DAYS = 0.85, 28
# The chain's busiest days: 15 June, 31 October and the second Sunday of February.
HOLIDAYS = (Holiday(6, 15), Holiday(10, 31), Holiday(2, 8, weekday=6))

_EVENT_COLUMNS = ("is_holiday", "on_offer")


def flag_offer_days(sales: DataFrame) -> DataFrame:
    """Return the daily series with ``price``, ``regular_price`` and an ``is_offer`` flag.

    The daily price is the most frequent positive price, with ties going to the highest. The regular price is the
    rolling median of daily prices (the upper median for an even count). All three are null on days without a price.
    """
    price = col("price")
    nearby_prices = col("nearby_prices")
    regular_price = when(
        price.isNotNull(), get(nearby_prices, (size(nearby_prices) / 2).cast("int"))
    )
    return (
        select_sku_sales(sales)
        .groupBy(
            SKU_COL, "ds", when(col("unit_price") > 0, col("unit_price")).alias("price")
        )
        .agg(count("*").alias("n_lines"), decimal_sum("quantity").alias("y"))
        .groupBy(SKU_COL, "ds")
        .agg(
            decimal_sum("y").alias("y"),
            F.max(when(price > 0, struct("n_lines", price)))["price"].alias("price"),
        )
        .withColumn(
            "nearby_prices",
            sort_array(
                collect_list(price).over(
                    _build_day_range_window(-NEARBY_DAYS, NEARBY_DAYS)
                )
            ),
        )
        .select(SKU_COL, "ds", "y", price, regular_price.alias("regular_price"))
        .withColumn("is_offer", price <= col("regular_price") * OFFER_SHARE)
    )


def detect_promotions(flagged_days: DataFrame) -> DataFrame:
    """Return one row per SKU and run of consecutive offers in ``flag_offer_days`` output, ignoring unpriced days.

    ``uplift`` is the ratio of the run's mean daily units to those of the surrounding regular-price days.
    """
    is_offer = col("is_offer")

    def sum_regular_sales(start: int, end: int) -> Column:
        units = coalesce(
            F.sum(when(~is_offer, col("y"))).over(_build_day_range_window(start, end)),
            lit(0.0),
        )
        return struct(
            units.alias("units"),
            count_if(~is_offer).over(_build_day_range_window(start, end)).alias("days"),
        )

    return (
        flagged_days.filter(is_offer.isNotNull())
        .withColumns(
            {
                "run": count_if(~is_offer).over(
                    _build_day_range_window(Window.unboundedPreceding, 0)
                ),
                "before": sum_regular_sales(-NEARBY_DAYS, 0),
                "after": sum_regular_sales(0, NEARBY_DAYS),
            }
        )
        .filter(is_offer)
        .groupBy(SKU_COL, "run")
        .agg(
            F.min("ds").alias("start_date"),
            F.max("ds").alias("end_date"),
            count("*").cast("int").alias("offer_days"),
            avg(1 - col("price") / col("regular_price")).alias("discount"),
            avg("y").alias("offer_y"),
            min_by("before", "ds").alias("before"),
            max_by("after", "ds").alias("after"),
        )
        .withColumn(
            "usual_y",
            expr("try_divide(before.units + after.units, before.days + after.days)"),
        )
        .withColumn("uplift", try_divide("offer_y", "usual_y"))
        .drop("run", "before", "after")
    )


def forecast_with_events(
    flagged_days: DataFrame,
    holidays: Sequence[Holiday] = HOLIDAYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each modelled SKU's sale days and horizon from ``flag_offer_days`` output, with holiday and offer effects.

    ``yhat`` includes the effects flagged for the day, and ``offer_yhat`` is the prediction if an offer ran that
    day. The horizon is assumed to have no offers. A SKU whose fit fails falls back to its mean, with no effects.
    """
    curve = col("curve")
    day = col("ds")
    holiday_flag = col("is_holiday").cast("double")

    def build_point(ds: Column, y: Column, on_offer: Column) -> Column:
        event_flags = (
            flag.alias(name)
            for flag, name in zip((is_holiday(ds, holidays), on_offer), _EVENT_COLUMNS)
        )
        return struct(ds.alias("ds"), y.alias("y"), *event_flags)

    def predict_units(offer_flag: Column | float) -> Column:
        effects = (
            col("seasonal")
            + holiday_flag * col("holiday_effect")
            + offer_flag * col("offer_effect")
        )
        return clip_at_zero(col("trend") * (1 + effects))

    horizon = date_range(
        date_add("latest", 1), date_add("latest", settings.horizon_days)
    )
    future_points = transform(
        horizon, lambda ds: build_point(ds, lit(None).cast("double"), lit(False))
    )
    fit = fit_curve(
        col("history"),
        settings.changepoint_prior,
        settings.yearly_min_span,
        _EVENT_COLUMNS,
    )
    return (
        flagged_days.repartition(
            get_fit_partition_count(flagged_days.sparkSession), SKU_COL
        )
        .withColumn("point", build_point(day, col("y"), _is_within_promotion()))
        .groupBy(SKU_COL)
        .agg(sort_array(collect_list("point")).alias("history"), avg("y").alias("mean"))
        .filter(size("history") >= settings.min_history)
        .withColumns({"curve": fit["curve"], "latest": get_latest_day(flagged_days)})
        .select(SKU_COL, curve, "mean", inline(concat("history", future_points)))
        .select(
            SKU_COL,
            "ds",
            "y",
            *_EVENT_COLUMNS,
            coalesce(curves.trend(curve, day), "mean").alias("trend"),
            (curves.weekly_effect(curve, day) + curves.yearly_effect(curve, day)).alias(
                "seasonal"
            ),
            curve["event_effects"][0].alias("holiday_effect"),
            curve["event_effects"][1].alias("offer_effect"),
        )
        .fillna(0.0, ["seasonal", "holiday_effect", "offer_effect"])
        .withColumns(
            {
                "yhat": predict_units(col("on_offer").cast("double")),
                "offer_yhat": predict_units(1.0),
            }
        )
    )


def _build_day_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy(SKU_COL).orderBy(unix_date("ds")).rangeBetween(start, end)


def _is_within_promotion() -> Column:
    """Flag offer days, including unpriced days whose nearest priced days on both sides are offers."""
    forward_window, backward_window = (
        Window.partitionBy(SKU_COL).orderBy(order) for order in (asc("ds"), desc("ds"))
    )
    last_known_flag = last("is_offer", ignorenulls=True)
    return (
        last_known_flag.over(forward_window) & last_known_flag.over(backward_window)
    ).eqNullSafe(True)
