"""Approximate aggregations that trade a bounded error for a shuffle size independent of the number of order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from larder.functions.calendar import date_range, month_start
from larder.functions.numeric import decimal_sum
from larder.operators.ordering import aggregate_recipe_grams
from larder.operators.series import select_sku_sales
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%; quantile rank error is at most 1/1000.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 1000


def _build_hll_sketch(col_name: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_BITS
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_price_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate unit price percentiles per category and size. Results are observed prices, never interpolated."""
    prices = percentile_approx(
        "unit_price", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sales.groupBy("pizza_category", "pizza_size")
        .agg(
            lit(list(percentiles)).alias("pct"),
            prices.alias("price"),
            count("unit_price").alias("n_lines"),
        )
        .select(
            "pizza_category",
            "pizza_size",
            "n_lines",
            inline(arrays_zip("pct", "price")),
        )
        .select("pizza_category", "pizza_size", "pct", "n_lines", "price")
    )


def estimate_active_counts(sales: DataFrame, window_days: int = 28) -> DataFrame:
    """Count lines and estimate distinct orders and SKUs over the ``window_days`` ending on each sale date.

    Lines are pre-aggregated into daily sketches, so only the sketches are exploded across the sliding windows.
    """
    order_date = col("order_date")
    daily_sketches = sales.groupBy(order_date).agg(
        count("*").alias("n_lines"),
        _build_hll_sketch("order_id").alias("orders"),
        _build_hll_sketch(SKU_COL).alias("skus"),
    )
    return (
        daily_sketches.withColumn(
            "ds", explode(date_range(order_date, date_add(order_date, window_days - 1)))
        )
        .groupBy("ds")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            _estimate_distinct_count("orders").alias("approx_orders"),
            _estimate_distinct_count("skus").alias("approx_skus"),
            F.max(order_date).alias("last_sale"),
        )
        .filter(col("ds") == col("last_sale"))
        .drop("last_sale")
    )


def find_heavy_hitter_skus(
    sales: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Return the SKUs whose share of a month's units is at least ``min_share - tolerance``.

    Partial aggregation already limits the shuffle to one row per SKU and month from each partition, so the
    totals are exact and no frequency sketch is needed.
    """
    sku_monthly_units = materialize(
        select_sku_sales(sales)
        .groupBy(month_start("ds").alias("month_start"), SKU_COL)
        .agg(decimal_sum("quantity").alias("approx_units"))
    )
    # One row per calendar month, so it is safe to broadcast.
    monthly_totals = sku_monthly_units.groupBy("month_start").agg(
        decimal_sum("approx_units").alias("month_units")
    )
    return (
        sku_monthly_units.join(broadcast(monthly_totals), "month_start")
        .filter(col("approx_units") >= (min_share - tolerance) * col("month_units"))
        .select("month_start", SKU_COL, "month_units", "approx_units")
    )


def estimate_orders_per_ingredient(sales: DataFrame, recipes: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders per ingredient and month.

    Orders are sketched per SKU first, so the recipe join fans out sketches rather than order lines.
    """
    sku_sketches = (
        select_sku_sales(sales)
        .groupBy(SKU_COL, month_start("ds").alias("month_start"))
        .agg(count("*").alias("n_lines"), _build_hll_sketch("order_id").alias("orders"))
    )
    return (
        sku_sketches.join(aggregate_recipe_grams(recipes), SKU_COL)
        .groupBy("ingredient", "month_start")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            _estimate_distinct_count("orders").alias("approx_orders"),
        )
    )
