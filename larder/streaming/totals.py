"""Running totals over the sales feed. Each micro-batch rewrites only the partitions whose totals changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    lit,
    make_dt_interval,
    size,
    when,
)

from larder.functions.cells import parse_second_of_day
from larder.functions.numeric import decimal_sum, sum_or_zero
from larder.operators.cleaning import assess_sales, clean_sales, is_valid_sale
from larder.operators.forecasting import build_mean_weekly_forecast
from larder.operators.ordering import purchase_order
from larder.operators.quality import build_sales_quality_aggregates
from larder.operators.series import select_sku_sales
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.stored_tables import (
    KeyedTable,
    partition_by_hash,
    partition_by_period,
)
from larder.streaming.feed import StreamingJob

_SECONDS_PER_HOUR = 3600


class RunningTotalsJob(StreamingJob):
    """Base class for jobs that aggregate by ``key``, whose cardinality must be low enough for the state store."""

    name: str
    key: tuple[str, ...]
    layout: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/{self.name}", self.key, self.layout)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class DailySeries(StreamingJob):
    """Aggregates units and line counts by SKU and sale date. Late lines update their original sale date.

    There are too many (SKU, date) keys to also hold in the state store, so each batch is aggregated into the table.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/daily_series", [SKU_COL, "ds"], partition_by_period("ds")
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        sales_df = select_sku_sales(clean_sales(feed))
        return sales_df.selectExpr(
            SKU_COL,
            "ds",
            "quantity AS y",
            "1L AS n_lines",
            "received_at AS last_received",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_funcs = {"y": decimal_sum, "n_lines": F.sum, "last_received": F.max}
        self.table.add(
            batch_df,
            batch_id,
            [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
        )

    def result(self) -> DataFrame:
        return self.table.read()


class HourlySales(RunningTotalsJob):
    """Aggregates units and revenue by hour and category. Lines over two days late count only toward ``late_lines``.

    Lateness is based on each line's event and arrival times rather than a watermark, so replays are deterministic.
    """

    name = "hourly_sales"
    key = ("ds", "hour", "pizza_category")
    layout = partition_by_period("ds")
    grace_hours = 48

    def transform(self, feed: DataFrame) -> DataFrame:
        second_of_day = col("second")
        is_on_time = col("on_time")
        cutoff_offset = make_dt_interval(
            hours=lit(self.grace_hours), secs=second_of_day
        )
        return (
            clean_sales(feed)
            .withColumn("second", parse_second_of_day("order_time"))
            .withColumns(
                {
                    "ds": col("order_date"),
                    "hour": (second_of_day / _SECONDS_PER_HOUR).cast("int"),
                    "on_time": col("received_at")
                    <= col("order_date").cast("timestamp_ntz") + cutoff_offset,
                }
            )
            .filter(second_of_day.isNotNull())
            .groupBy(*self.key)
            .agg(
                count_if(is_on_time).alias("n_lines"),
                sum_or_zero("if(on_time, quantity, 0)").alias("units"),
                sum_or_zero("if(on_time, total_price, 0)").alias("revenue"),
                count_if(~is_on_time).alias("late_lines"),
            )
        )


class QualityMonitor(RunningTotalsJob):
    """Counts dropped, imputed, repaired and late order lines by arrival date."""

    name = "quality"
    key = ("received_date",)
    layout = partition_by_period("received_date", "year")
    grace_days = 1

    def transform(self, feed: DataFrame) -> DataFrame:
        delay_days = when(
            is_valid_sale(), datediff("received_date", "clean_order_date")
        )
        return (
            assess_sales(feed)
            .withColumn("received_date", col("received_at").cast("date"))
            .groupBy(*self.key)
            .agg(
                *build_sales_quality_aggregates(),
                count_if(delay_days > self.grace_days).alias("late_rows"),
                F.max(delay_days).alias("max_delay_days"),
            )
        )


class DraftOrder(RunningTotalsJob):
    """Rebuilds a draft purchase order from each SKU's running mean after every micro-batch.

    The state per SKU is its total units and distinct sale dates, so it is bounded by the number of calendar days.
    """

    name = "weekly_forecast"
    key = (SKU_COL,)
    layout = partition_by_hash(SKU_COL)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recipes: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.recipes = recipes
        self.settings = settings
        self.order = KeyedTable(spark, f"{folder}/draft_order", ["ingredient"])

    def transform(self, feed: DataFrame) -> DataFrame:
        totals_df = (
            select_sku_sales(clean_sales(feed))
            .groupBy(*self.key)
            .agg(
                decimal_sum("quantity").alias("units"),
                size(collect_set("ds")).alias("sale_days"),
            )
        )
        return build_mean_weekly_forecast(totals_df, self.settings)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        self.order.replace(
            purchase_order(self.table.read(), self.recipes, self.settings)
        )

    def result(self) -> DataFrame:
        return self.order.read()
