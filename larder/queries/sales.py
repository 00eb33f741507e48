"""Queries for exploratory sales analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import clustering, exploration, promotions, series, sketches
from larder.plans.exploration_run import run_exploration, write_heatmap
from larder.queries.inputs import InputTables
from larder.sources.workspace import get_job_folder


def sales_exploration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all seven exploration tables from one scan of the sales, and return their control totals."""
    return run_exploration(
        InputTables(spark, folder).raw_sales(),
        get_job_folder(spark, "sales_exploration_run"),
    )


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue and its moving average over seven days with sales."""
    return exploration.daily_revenue_trend(InputTables(spark, folder).sales())


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each menu category's revenue and share of the total."""
    return exploration.category_revenue_share(InputTables(spark, folder).sales())


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty products by units sold."""
    return exploration.top_products(InputTables(spark, folder).sales())


def top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top six SKUs by units sold."""
    return series.top_skus(
        series.compute_sku_totals(InputTables(spark, folder).series())
    )


def monthly_category_units(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units by calendar month and category to show seasonality."""
    return exploration.monthly_category_units(InputTables(spark, folder).sales())


def weekday_units(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units by day of week and flag the weekend peak."""
    return exploration.weekday_units(InputTables(spark, folder).sales())


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units by weekday and hour to show peak hours, and also write the result as a matrix."""
    return write_heatmap(
        InputTables(spark, folder).sales(),
        get_job_folder(spark, "weekday_hour_heatmap"),
    )


def weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot units into seven weekday rows and 24 hour columns for charting."""
    sales_with_hour_df = exploration.add_sale_hour(InputTables(spark, folder).sales())
    return exploration.pivot_heatmap(
        exploration.weekday_hour_heatmap(sales_with_hour_df)
    )


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a thirty-bin histogram of unit prices for each size."""
    return exploration.price_histogram(
        exploration.count_lines_by_price(InputTables(spark, folder).sales())
    )


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up units, revenue and orders by month, category and size for drill-down."""
    return exploration.sales_rollup(InputTables(spark, folder).sales())


def sku_volume_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all SKUs by volume and report their demand intermittency."""
    return series.rank_skus_by_volume(InputTables(spark, folder).series())


def sku_demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a SKU's demand spiked above its recent baseline, e.g. due to catering orders."""
    return series.detect_demand_spikes(InputTables(spark, folder).series())


def sku_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group SKUs into four clusters by weekday sales profile, for planning promotions and staffing."""
    return clustering.cluster_profiles(InputTables(spark, folder).series())


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price percentiles per category and size, as a summary that is robust to outliers."""
    return sketches.estimate_price_quantiles(InputTables(spark, folder).sales())


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders and active SKUs over a trailing 28-day window."""
    return sketches.estimate_active_counts(InputTables(spark, folder).sales())


def approx_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter SKUs that account for about 1% or more of each month's units."""
    return sketches.find_heavy_hitter_skus(InputTables(spark, folder).sales())


def price_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each SKU's past promotions from POS prices and measure the sales uplift."""
    return promotions.detect_promotions(
        promotions.flag_offer_days(InputTables(spark, folder).sales())
    )
