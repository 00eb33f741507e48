"""Streaming queries that run until all available sales in the folder are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.queries.inputs import InputTables
from larder.sources.workspace import get_job_folder
from larder.streaming.ingest import SalesIngest
from larder.streaming.totals import DailySeries, DraftOrder, HourlySales, QualityMonitor
from larder.streaming.usage import OveruseAlerts, SlidingUsage


def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the point-of-sale (POS) feed into a clean, deduplicated sales table."""
    job = SalesIngest(spark, get_job_folder(spark, "stream_sales_ingest"))
    return job.catch_up(InputTables(spark, folder).feed())


def stream_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily series per SKU, updating past days with late-arriving lines."""
    job = DailySeries(spark, get_job_folder(spark, "stream_daily_series"))
    return job.catch_up(InputTables(spark, folder).feed())


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units and revenue by hour and category, with a two-day watermark for late lines."""
    job = HourlySales(spark, get_job_folder(spark, "stream_hourly_sales"))
    return job.catch_up(InputTables(spark, folder).feed())


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed's dropped, filled, repaired and late rows by arrival date."""
    job = QualityMonitor(spark, get_job_folder(spark, "stream_quality_monitor"))
    return job.catch_up(InputTables(spark, folder).feed())


def stream_purchase_order(spark: SparkSession, folder: str) -> DataFrame:
    """Build a draft purchase order from each SKU's running mean."""
    inputs = InputTables(spark, folder)
    output_dir = get_job_folder(spark, "stream_purchase_order")
    return DraftOrder(spark, output_dir, inputs.recipes()).catch_up(inputs.feed())


def stream_ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ingredient's usage in grams over a seven-day sliding window."""
    inputs = InputTables(spark, folder)
    output_dir = get_job_folder(spark, "stream_ingredient_usage")
    return SlidingUsage(spark, output_dir, inputs.recipes()).catch_up(inputs.feed())


def stream_overuse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit stockout alerts when an ingredient's weekly usage exceeds the previous week's plus the safety buffer."""
    inputs = InputTables(spark, folder)
    output_dir = get_job_folder(spark, "stream_overuse_alerts")
    return OveruseAlerts(spark, output_dir, inputs.recipes()).catch_up(inputs.feed())
