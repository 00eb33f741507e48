"""Exploratory sales aggregates that help planners sanity-check a forecast.

Apart from the rollup, they only sum ``quantity`` and ``total_price``, so they give the same result for
cleaned order lines and for pre-aggregated sales. This lets them share a single scan of the sales.
Broadcast tables have one row per weekday or per standard size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    grouping_id,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    struct,
    substring,
    try_divide,
    weekday,
    when,
)

from larder.functions.calendar import DAYS_PER_WEEK, WEEKDAY_NAMES, month_start
from larder.functions.cells import read_hour
from larder.functions.numeric import decimal_sum, round_half_even, sum_or_zero
from larder.operators.ranking import add_rank, get_top_n
from larder.sources.workspace import materialize

# Weekend peak days, and the sizes included in the price histogram.
PEAK_DAYS = ("Friday", "Saturday", "Sunday")
STANDARD_SIZES = ("S", "M", "L", "XL", "XXL")

HOURS = 24


def daily_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue and its rolling mean over the current and six preceding sale days.

    The window has no partition key, but it holds only one row per day regardless of input size.
    """
    rolling_window = Window.orderBy("order_date").rowsBetween(1 - DAYS_PER_WEEK, 0)
    rolling_mean = when(
        count("*").over(rolling_window) == DAYS_PER_WEEK,
        avg("revenue").over(rolling_window),
    )
    daily_revenue = sales.groupBy("order_date").agg(
        sum_or_zero("total_price").alias("revenue")
    )
    return daily_revenue.withColumn("rolling_7", rolling_mean)


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Rank categories by revenue and compute their percentage of total revenue."""
    revenues = sales.groupBy("pizza_category").agg(
        sum_or_zero("total_price").alias("revenue")
    )
    ranked_categories = add_rank(revenues, "revenue", "pizza_category")
    total_revenue = ranked_categories.agg(decimal_sum("revenue")).scalar()
    shares = ranked_categories.withColumn(
        "share_pct", try_divide(100 * col("revenue"), total_revenue)
    )
    return shares.withColumn("share_pct", round_half_even(col("share_pct"), 1))


def top_products(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by units sold across all sizes."""
    named_sales = sales.filter(col("pizza_name").isNotNull())
    product_units = named_sales.groupBy("pizza_name").agg(
        decimal_sum("quantity").alias("units")
    )
    return get_top_n(product_units, "units", "pizza_name", limit)


def monthly_category_units(sales: DataFrame) -> DataFrame:
    """Sum units by calendar month and category, combining the same month across years."""
    month = F.month("order_date").alias("month")
    return sales.groupBy(month, "pizza_category").agg(
        decimal_sum("quantity").alias("units")
    )


def weekday_units(sales: DataFrame) -> DataFrame:
    """Sum units for each of the seven weekdays. Weekdays without sales are null."""
    units = sales.groupBy(weekday("order_date").alias("weekday")).agg(
        decimal_sum("quantity").alias("units")
    )
    all_weekdays = _build_weekday_lookup(sales.sparkSession).join(
        broadcast(units), "weekday", "left"
    )
    return all_weekdays.withColumn("is_peak", col("dow").isin(*PEAK_DAYS))


def add_sale_hour(sales: DataFrame) -> DataFrame:
    """Add the ``hour`` of each sale, or null if its time cannot be parsed."""
    return sales.withColumn("hour", read_hour("order_time"))


def weekday_hour_heatmap(hourly_sales: DataFrame) -> DataFrame:
    """Sum units for all 168 hours of the week. Empty hours are zero, or null if the entire weekday is empty."""
    hourly_units = (
        hourly_sales.groupBy(weekday("order_date").alias("weekday"), "hour")
        .agg(decimal_sum("quantity").alias("units"))
        .groupBy("weekday")
        .agg(
            collect_list(when(col("hour").isNotNull(), struct("hour", "units"))).alias(
                "hours"
            )
        )
    )
    units = coalesce(map_from_entries("hours")[col("hour")], lit(0.0))
    return (
        _build_weekday_lookup(hourly_sales.sparkSession)
        .join(broadcast(hourly_units), "weekday", "left")
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS - 1))))
        .select(
            "weekday",
            "dow",
            "hour",
            when(array_size("hours") > 0, units).alias("units"),
        )
    )


def pivot_heatmap(heatmap: DataFrame) -> DataFrame:
    """Pivot the heatmap into seven weekday rows with the columns ``h00`` to ``h23``."""
    pivoted_df = (
        heatmap.groupBy("weekday", "dow").pivot("hour", list(range(HOURS))).max("units")
    )
    return pivoted_df.withColumnsRenamed(
        {str(hour): f"h{hour:02d}" for hour in range(HOURS)}
    ).orderBy("weekday")


def _build_weekday_lookup(spark: SparkSession) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        posexplode(lit(list(WEEKDAY_NAMES))).alias("weekday", "dow")
    )


def count_lines_by_price(sales: DataFrame) -> DataFrame:
    """Count order lines by size and unit price."""
    return sales.groupBy("pizza_size", "unit_price").agg(count("*").alias("n_lines"))


def price_histogram(price_counts: DataFrame, bins: int = 30) -> DataFrame:
    """Bucket the ``count_lines_by_price`` output into equal-width bins over each standard size's price range.

    The last bin includes its upper edge. A size with a single price gets a range of that price plus or minus 0.5.
    """
    price = col("unit_price")
    low = col("low")
    high = col("high")
    bin_index = col("bin")
    prices = materialize(
        price_counts.filter(col("pizza_size").isin(*STANDARD_SIZES) & price.isNotNull())
    )
    margin = when(F.min(price) == F.max(price), 0.5).otherwise(0.0)
    price_ranges = prices.groupBy("pizza_size").agg(
        (F.min(price) - margin).alias("low"), (F.max(price) + margin).alias("high")
    )
    price_bin = least(
        floor(try_divide((price - low) * bins, high - low)), lit(bins - 1)
    )
    bin_counts = (
        prices.join(broadcast(price_ranges), "pizza_size")
        .groupBy("pizza_size", low, high, price_bin.cast("int").alias("bin"))
        .agg(F.sum("n_lines").alias("n_lines"))
        .groupBy("pizza_size", low, high)
        .agg(map_from_entries(collect_list(struct("bin", "n_lines"))).alias("lines"))
    )
    return bin_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        "pizza_size",
        "bin",
        (low + bin_index * (high - low) / bins).alias("bin_low"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_high"),
        coalesce(col("lines")[bin_index], lit(0)).alias("n_lines"),
    )


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate order lines, units, revenue and distinct orders by month, category and size, with subtotals.

    ``depth`` is the number of grouped dimensions; the others hold ``ALL``. Distinct orders are counted exactly
    using bitmaps of 64 consecutive IDs, which shuffles far fewer rows than one per order and depth.
    """
    dimensions = ["sale_month", "pizza_category", "pizza_size"]
    grouping_sets = [
        [*dimensions[:depth], "word"] for depth in range(len(dimensions) + 1)
    ]
    sum_aggs = [
        F.sum("n_lines").alias("n_lines"),
        decimal_sum("units").alias("units"),
        sum_or_zero("revenue").alias("revenue"),
    ]
    order_bitmap = bit_or("orders").alias("orders")
    order_lines = sales.withColumnsRenamed(
        {"quantity": "units", "total_price": "revenue"}
    ).withColumns(
        {
            "sale_month": month_start("order_date"),
            "n_lines": lit(1),
            "word": shiftright("order_id", 6),
            "orders": expr("shiftleft(1L, int(order_id & 63))"),
        }
    )
    totals = (
        order_lines.groupBy(*dimensions, "word")
        .agg(*sum_aggs, order_bitmap)
        .groupingSets(grouping_sets, *dimensions, "word")
        .agg(
            *sum_aggs,
            order_bitmap,
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        )
        .groupBy("depth", *dimensions)
        .agg(*sum_aggs, coalesce(F.sum(bit_count("orders")), lit(0)).alias("n_orders"))
    )
    month = substring(col("sale_month").cast("string"), 1, len("yyyy-MM"))
    return totals.withColumn("sale_month", month).fillna("ALL", dimensions)
