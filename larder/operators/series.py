"""Daily demand series per SKU, and descriptive statistics that need no model.

A series has a row ``(pizza_name_id, ds, y)`` for each day on which the SKU sold. Order lines are partially
aggregated before the shuffle, so even a heavily skewed SKU is reduced to one row per day, and per-SKU
window partitions are bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    get,
    lead,
    month,
    posexplode,
    size,
    sort_array,
    weekday,
    weekofyear,
    when,
)

from larder.functions.calendar import date_range
from larder.functions.numeric import decimal_sum
from larder.operators.ranking import add_rank, get_top_n
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL


def select_sku_sales(sales: DataFrame) -> DataFrame:
    """Return the cleaned order lines with a non-null SKU, renaming ``order_date`` to ``ds``."""
    return sales.filter(col(SKU_COL).isNotNull()).withColumnRenamed("order_date", "ds")


def build_daily_series(sales: DataFrame) -> DataFrame:
    """Sum units per SKU and sale date. Days without sales are omitted rather than zero-filled."""
    return (
        select_sku_sales(sales)
        .groupBy(SKU_COL, "ds")
        .agg(decimal_sum("quantity").alias("y"))
    )


def add_calendar_features(series: DataFrame) -> DataFrame:
    """Add weekday (0 for Monday), month and ISO week columns to the series."""
    return series.select(
        "ds",
        SKU_COL,
        "y",
        weekday("ds").alias("weekday"),
        month("ds").alias("month"),
        weekofyear("ds").alias("week"),
    )


def get_latest_day(df: DataFrame, date_col: str = "ds") -> Column:
    """Return the maximum ``date_col`` of the table as a scalar subquery. Forecasts start on the following day."""
    return df.agg(F.max(date_col)).scalar()


def compute_sku_totals(series: DataFrame) -> DataFrame:
    """Return one row per SKU with its ``units``, ``sale_days``, ``first_sale`` and ``last_sale``."""
    return series.groupBy(SKU_COL).agg(
        decimal_sum("y").alias("units"),
        count("*").cast("int").alias("sale_days"),
        F.min("ds").alias("first_sale"),
        F.max("ds").alias("last_sale"),
    )


def fill_gaps(
    df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    value_col: str,
    end_date: Column | None,
    step: int = 1,
) -> DataFrame:
    """Zero-fill ``value_col`` for each key's missing dates at ``step``-day intervals, flagging them ``is_filled``.

    Filling runs from a key's first row through ``end_date``, or through its last row if that is ``None``.
    Each row is exploded to cover the gap after it, which avoids a join with a calendar table.
    """
    gap_end = date_sub(
        lead(date_col).over(Window.partitionBy(*key_cols).orderBy(date_col)), step
    )
    gaps = df.withColumn(
        "_through", col(date_col) if end_date is None else end_date
    ).withColumn("_through", coalesce(gap_end, "_through"))
    dates = posexplode(date_range(col(date_col), col("_through"), step)).alias(
        "_position", date_col
    )
    is_filled = col("_position") > 0
    return gaps.select(*key_cols, value_col, dates).select(
        *key_cols,
        date_col,
        when(is_filled, 0.0).otherwise(col(value_col)).alias(value_col),
        is_filled.alias("is_filled"),
    )


def fill_series_gaps(
    series: DataFrame, latest: Column, key_col: str = SKU_COL
) -> DataFrame:
    """Zero-fill days without sales, from the first date of each series through ``latest``."""
    return fill_gaps(series, [key_col], "ds", "y", latest)


def holdout_split(
    series: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each SKU's own last ``holdout_days`` as ``validate`` and its earlier days as ``train``."""
    sku_window = Window.partitionBy(SKU_COL)
    is_train = col("ds") <= col("cutoff")
    return series.withColumn(
        "cutoff", date_sub(F.max("ds").over(sku_window), settings.holdout_days)
    ).select(
        SKU_COL,
        "ds",
        "y",
        "cutoff",
        when(is_train, "train").otherwise("validate").alias("split"),
        count("*").over(sku_window).cast("int").alias("sale_days"),
        count_if(is_train).over(sku_window).cast("int").alias("train_days"),
    )


def top_skus(sku_totals: DataFrame, limit: int = 6) -> DataFrame:
    """Return the top SKUs by ``units``. Expects one row per SKU."""
    return get_top_n(sku_totals.select(SKU_COL, "units"), "units", SKU_COL, limit)


def rank_skus_by_volume(series: DataFrame) -> DataFrame:
    """Rank all SKUs by units. A large gap between the sale-day and calendar-day means indicates intermittent demand."""
    ranked = add_rank(compute_sku_totals(series), "units", SKU_COL, running_total=True)
    calendar_days = datediff(get_latest_day(ranked, "last_sale"), "first_sale") + 1
    return ranked.withColumn("calendar_days", calendar_days).select(
        "rank",
        SKU_COL,
        "units",
        (col("running_total") / ranked.agg(decimal_sum("units")).scalar()).alias(
            "cumulative_share"
        ),
        "sale_days",
        "calendar_days",
        (col("units") / col("sale_days")).alias("mean_per_sale_day"),
        (col("units") / col("calendar_days")).alias("mean_per_calendar_day"),
    )


def detect_demand_spikes(
    series: DataFrame, lookback: int = 28, min_days: int = 20, factor: float = 3.0
) -> DataFrame:
    """Return the days on which a SKU sold over ``factor`` times the median of its previous ``lookback`` sale days."""
    recent = col("recent")
    history_days = col("history_days")
    lookback_window = (
        Window.partitionBy(SKU_COL).orderBy("ds").rowsBetween(-lookback, -1)
    )
    median = (
        get(recent, ((history_days - 1) / 2).cast("int"))
        + get(recent, (history_days / 2).cast("int"))
    ) / 2
    return (
        series.withColumn("recent", collect_list("y").over(lookback_window))
        # Pre-filter on the minimum, a lower bound for the median, to skip the array sort where no spike is possible.
        .filter((size(recent) >= min_days) & (col("y") > factor * array_min(recent)))
        .withColumns({"recent": sort_array(recent), "history_days": size(recent)})
        .select(SKU_COL, "ds", "y", history_days, median.alias("typical_y"))
        .filter(col("y") > factor * col("typical_y"))
        .withColumn("ratio", col("y") / col("typical_y"))
    )
