"""Streaming jobs that compute ingredient usage from the sales feed.

Joining the stream directly to the recipes would fan out every order line and skew the join on the
best-selling SKU. Instead, each micro-batch is pre-aggregated by SKU and date, and its usage in grams is
added to the affected monthly partitions.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, date_sub, explode

from larder.functions.calendar import DAYS_PER_WEEK, date_range, week_end
from larder.operators.cleaning import clean_sales
from larder.operators.ordering import find_skus_without_recipe
from larder.operators.series import build_daily_series
from larder.operators.usage import daily_usage, detect_overuse, compute_sliding_usage
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.stored_tables import KeyedTable, partition_by_period
from larder.sources.workspace import materialize
from larder.streaming.feed import StreamingJob

log = logging.getLogger(__name__)


class _UsageJob(StreamingJob):
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, recipes: DataFrame, settings: Settings
    ):
        super().__init__(spark, folder)
        self.recipes = recipes
        self.settings = settings

    def transform(self, feed: DataFrame) -> DataFrame:
        return clean_sales(feed).select(SKU_COL, "order_date", "quantity")


class SlidingUsage(_UsageJob):
    """Sums grams per ingredient over horizon-length sliding windows and tracks sold SKUs that have no recipe."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recipes: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, recipes, settings)
        self.usage = KeyedTable(
            spark,
            f"{folder}/sliding_usage",
            ["ingredient", "period_end"],
            partition_by_period("period_end"),
        )
        self.unmatched = KeyedTable(spark, f"{folder}/unmatched_skus", [SKU_COL])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        series_df = materialize(build_daily_series(batch_df))
        sliding_usage_df = compute_sliding_usage(
            daily_usage(series_df, self.recipes), self.settings.horizon_days
        )
        self.usage.add(sliding_usage_df, batch_id)
        unmatched_df = find_skus_without_recipe(series_df, self.recipes).select(
            SKU_COL, col("y").alias("units")
        )
        self.unmatched.add(unmatched_df, batch_id)
        if unmatched_count := self.unmatched.read().count():
            log.warning(
                "%d sold SKU(s) have no recipe; see %s",
                unmatched_count,
                self.unmatched.path,
            )

    def result(self) -> DataFrame:
        return self.usage.read()


class OveruseAlerts(_UsageJob):
    """Flags weeks in which an ingredient's usage exceeds the previous week's usage plus the buffer.

    A late line changes its own week's usage and the next week's threshold, so it can insert, update or delete
    alerts in both weeks. Only those weeks are recomputed, for all ingredients.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recipes: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, recipes, settings)
        self.usage = KeyedTable(
            spark,
            f"{folder}/daily_usage",
            ["ingredient", "ds"],
            partition_by_period("ds"),
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            ["ingredient", "week_end"],
            partition_by_period("week_end"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_usage_df = materialize(
            daily_usage(build_daily_series(batch_df), self.recipes).drop("skus")
        )
        self.usage.add(batch_usage_df, batch_id, is_summed=True)
        batch_weeks_df = materialize(
            batch_usage_df.select(week_end("ds").alias("week_end")).distinct()
        )

        def expand_batch_weeks(weeks_before: int, weeks_after: int) -> DataFrame:
            weeks = date_range(
                date_sub("week_end", weeks_before * DAYS_PER_WEEK),
                date_add("week_end", weeks_after * DAYS_PER_WEEK),
                DAYS_PER_WEEK,
            )
            return batch_weeks_df.select(explode(weeks).alias("week_end"))

        affected_weeks_df = expand_batch_weeks(0, 1)
        input_weeks_df = expand_batch_weeks(1, 1)
        week_boundaries = explode(
            array(date_sub("week_end", DAYS_PER_WEEK - 1), "week_end")
        ).alias("ds")
        usage_df = self.usage.read_around(input_weeks_df.select(week_boundaries))
        usage_df = usage_df.withColumn("week_end", week_end("ds")).filter(
            _is_in_weeks(input_weeks_df)
        )
        is_affected = _is_in_weeks(affected_weeks_df)
        stale_alerts_df = (
            self.alerts.read_around(affected_weeks_df).filter(is_affected)
            if self.alerts.exists()
            else None
        )
        self.alerts.merge(
            detect_overuse(usage_df, self.settings).filter(is_affected),
            clear=stale_alerts_df,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _is_in_weeks(weeks_df: DataFrame) -> Column:
    """Check whether ``week_end`` is in ``weeks_df``. Calendar weeks are few enough to collect, which avoids a join."""
    return col("week_end").isin({week for (week,) in weeks_df.collect()})
