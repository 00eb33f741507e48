"""Historical ingredient usage, and backtests of safety buffers and stock carryover against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    unix_date,
)

from larder.functions.calendar import (
    DAYS_PER_WEEK,
    date_range,
    last_complete_week_end,
    week_end,
)
from larder.functions.numeric import (
    clip_at_zero,
    decimal_sum,
    zero_if_null,
    apply_safety_buffer,
)
from larder.operators.ordering import aggregate_recipe_grams
from larder.operators.series import fill_gaps
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL

WEEKS_PER_YEAR = 52


def daily_usage(series: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the grams used and the number of contributing SKUs per ingredient and sale date."""
    return (
        series.join(aggregate_recipe_grams(recipes), SKU_COL)
        .groupBy("ingredient", "ds")
        .agg(decimal_sum("y * grams").alias("used_grams"), count("*").alias("skus"))
    )


def aggregate_usage_by_week(series: DataFrame, recipes: DataFrame) -> DataFrame:
    """Sum grams per ingredient for each week with usage. Sales are rolled up to weeks before the recipe join fans out."""
    weekly_series = series.groupBy(SKU_COL, week_end("ds").alias("ds")).agg(
        decimal_sum("y").alias("y")
    )
    return daily_usage(weekly_series, recipes).select(
        "ingredient", col("ds").alias("week_end"), "used_grams"
    )


def build_weekly_usage_history(
    series: DataFrame, recipes: DataFrame, latest: Column
) -> DataFrame:
    """Return usage for every complete week since an ingredient's first use, with prior-week and prior-year lags."""
    last_week_end = last_complete_week_end(latest)
    weekly_usage = aggregate_usage_by_week(
        series.filter(col("ds") <= last_week_end), recipes
    )
    ingredient_window = Window.partitionBy("ingredient").orderBy("week_end")
    return fill_gaps(
        weekly_usage,
        ["ingredient"],
        "week_end",
        "used_grams",
        last_week_end,
        DAYS_PER_WEEK,
    ).select(
        *weekly_usage.columns,
        lag("used_grams").over(ingredient_window).alias("prev_grams"),
        lag("used_grams", WEEKS_PER_YEAR)
        .over(ingredient_window)
        .alias("year_ago_grams"),
    )


def compute_sliding_usage(
    daily_usage: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Sum the output of ``daily_usage`` over every non-empty sliding window of ``window_days``."""
    period_ends = date_range(col("ds"), date_add("ds", window_days - 1))
    by_period = daily_usage.withColumn("period_end", explode(period_ends)).groupBy(
        "ingredient", "period_end"
    )
    return by_period.agg(decimal_sum("used_grams").alias("used_grams"))


def detect_overuse(
    daily_usage: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first day in each week on which week-to-date usage exceeds the previous week's plus the buffer."""
    ingredient_window = Window.partitionBy("ingredient")
    prev_week_window = ingredient_window.orderBy(unix_date("week_end")).rangeBetween(
        -DAYS_PER_WEEK, -DAYS_PER_WEEK
    )
    week_to_date_window = Window.partitionBy("ingredient", "week_end").orderBy("ds")
    prev_week_usage = col("previous")
    week_to_date_usage = col("so_far")
    return (
        daily_usage.repartition("ingredient")
        .withColumn("week_end", week_end("ds"))
        .withColumn("previous", decimal_sum("used_grams", prev_week_window))
        .withColumn("so_far", decimal_sum("used_grams", week_to_date_window))
        .withColumn(
            "limit_grams", apply_safety_buffer(prev_week_usage, settings.buffer_factor)
        )
        .filter((prev_week_usage > 0) & (week_to_date_usage > col("limit_grams")))
        .groupBy("ingredient", "week_end", "limit_grams")
        .agg(
            F.min("ds").alias("alert_date"),
            min_by(week_to_date_usage, "ds").alias("used_grams"),
        )
    )


def evaluate_safety_buffers(
    weekly_usage: DataFrame, buffer_pcts: Sequence[int] = (0, 5, 10, 20, 30, 50)
) -> DataFrame:
    """Backtest ordering the previous week's usage plus each buffer, reporting coverage, surplus and shortfall.

    Expects the output of ``build_weekly_usage_history``.
    """
    ordered = apply_safety_buffer(col("prev_grams"), (100 + col("buffer_pct")) / 100)
    return (
        weekly_usage.filter(col("prev_grams").isNotNull())
        .withColumn("buffer_pct", explode(lit(list(buffer_pcts))))
        .withColumn("spare", ordered - col("used_grams"))
        .groupBy("ingredient", "buffer_pct")
        .agg(
            count("*").cast("int").alias("weeks"),
            count_if(col("spare") >= 0).cast("int").alias("covered_weeks"),
            decimal_sum("greatest(spare, 0)").alias("surplus_grams"),
            decimal_sum("greatest(-spare, 0)").alias("short_grams"),
        )
    )


def simulate_stock_carryover(
    weekly_usage: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate weekly replenishment up to the previous week's usage plus the buffer, carrying over unused stock.

    Expects the output of ``build_weekly_usage_history``. Closing stock is
    ``max(opening - used, target - used, 0)``. Adding cumulative usage to both sides turns that recurrence
    into a running maximum, which a window function computes without a loop.
    """
    ingredient_window = Window.partitionBy("ingredient").orderBy("week_end")
    used = col("used_grams")
    target = col("target_grams")
    opening = col("opening_grams")
    cumulative_usage = col("used_so_far")
    cumulative_supply = clip_at_zero(
        F.max(cumulative_usage + clip_at_zero(target - used)).over(ingredient_window)
    )
    return (
        weekly_usage.filter(col("prev_grams").isNotNull())
        .withColumn(
            "target_grams",
            apply_safety_buffer(col("prev_grams"), settings.buffer_factor),
        )
        .withColumn("used_so_far", decimal_sum("used_grams", ingredient_window))
        .withColumn("closing_grams", cumulative_supply - cumulative_usage)
        .withColumn(
            "opening_grams", lag("closing_grams", default=0.0).over(ingredient_window)
        )
        .select(
            "ingredient",
            "week_end",
            used,
            target,
            opening,
            clip_at_zero(target - opening).alias("purchase_grams"),
            clip_at_zero(used - greatest(opening, target)).alias("short_grams"),
            "closing_grams",
        )
    )


def compare_order_to_usage(
    order: DataFrame, usage: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compare ordered and used grams per ingredient with a full outer join, treating missing values as zero."""
    join_keys = [*per, "ingredient"]
    usage_totals = usage.groupBy(join_keys).agg(
        decimal_sum("used_grams").alias("used_grams")
    )
    joined = order.withColumnRenamed("with_buffer_grams", "ordered_grams").join(
        usage_totals, join_keys, "full"
    )
    is_ordered = col("ordered_grams").isNotNull()
    error = col("ordered_grams") - col("used_grams")
    amounts = joined.select(
        *join_keys,
        is_ordered.alias("in_order"),
        zero_if_null("ordered_grams"),
        zero_if_null("used_grams"),
    )
    return amounts.withColumns(
        {
            "error_grams": error,
            "covered": error >= 0,
            "surplus_grams": clip_at_zero(error),
            "short_grams": clip_at_zero(col("used_grams") - col("ordered_grams")),
        }
    )
