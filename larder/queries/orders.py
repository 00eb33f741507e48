"""Queries for purchase orders, order reports and ingredient usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import hierarchy, ordering, replay, service_level, sketches, usage
from larder.operators.coverage import filter_forecastable_skus
from larder.operators.forecasting import (
    build_daily_forecast,
    build_mean_weekly_forecast,
)
from larder.operators.series import get_latest_day
from larder.plans.all_sources_run import run_all_sources
from larder.plans.backfill import OrderArchive
from larder.plans.forecast_run import evaluate_holdout_order, train_models
from larder.plans.order_report import Report, publish_report
from larder.plans.publication import publish_run
from larder.plans.purchase_plan import plan_purchase
from larder.plans.purchase_run import run_purchase
from larder.plans.release_run import release_forecast
from larder.queries.inputs import InputTables
from larder.settings import MEAN_ONLY_SETTINGS
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import get_job_folder, materialize


def weekly_purchase_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full weekly job, including reports, and return the ranked and buffered purchase order."""
    inputs = InputTables(spark, folder)
    output_dir = get_job_folder(spark, "weekly_purchase_run")
    return run_purchase(spark, inputs.sales_path, inputs.recipes_path, output_dir).order


def mean_purchase_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly job with a mean forecast for every SKU, giving a quick order and a baseline for the models."""
    inputs = InputTables(spark, folder)
    output_dir = get_job_folder(spark, "mean_purchase_run")
    return run_purchase(
        spark, inputs.sales_path, inputs.recipes_path, output_dir, MEAN_ONLY_SETTINGS
    ).order


def all_sources_purchase_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly order from amended POS sales, the shops' uploaded sales files and the latest recipes."""
    inputs = InputTables(spark, folder)
    output_dir = get_job_folder(spark, "all_sources_purchase_run")
    uploads = inputs.sales_sheets(), inputs.recipe_sheets()
    return run_all_sources(
        inputs.raw_sales(),
        inputs.raw_recipes(),
        inputs.amendments(),
        *uploads,
        output_dir,
    )


def forecast_release_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fall back to the mean for forecasts distorted by short history, write the order and return the check results."""
    inputs = InputTables(spark, folder)
    return release_forecast(
        inputs.series(), inputs.recipes(), get_job_folder(spark, "forecast_release_run")
    )


def publish_run_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a run's reports, digest, holdout forecast, quarantine and log to one folder and list its contents."""
    inputs = InputTables(spark, folder)
    return publish_run(spark, inputs.sales_path, inputs.recipes_path)


def order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order as four sheets and a digest, dated by the latest ``received_at``, and return the summary."""
    return _publish_report(
        InputTables(spark, folder), get_job_folder(spark, "order_report")
    ).summary


def order_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order report and return its digest: horizon, overall error and the top ten ingredients."""
    return _publish_report(
        InputTables(spark, folder), get_job_folder(spark, "order_digest")
    ).digest


def _publish_report(inputs: InputTables, output: str) -> Report:
    (latest_received_at,) = inputs.raw_sales().agg(F.max("received_at")).first()
    return publish_report(
        plan_purchase(inputs.series(), inputs.recipes()), output, latest_received_at
    )


def recipe_explosion(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each SKU's mean weekly units into ingredients, so order quantities can be traced back to SKUs."""
    inputs = InputTables(spark, folder)
    return ordering.explode_recipes(
        build_mean_weekly_forecast(inputs.shared_totals()), inputs.recipes()
    )


def top_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty ingredients in the mean-based order, each with its largest contributing SKU."""
    inputs = InputTables(spark, folder)
    return ordering.top_ingredients(
        build_mean_weekly_forecast(inputs.shared_totals()), inputs.recipes()
    )


def unmatched_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecastable SKUs whose demand is missing from the order because they have no recipe."""
    inputs = InputTables(spark, folder)
    unmatched_df = ordering.find_skus_without_recipe(
        filter_forecastable_skus(inputs.shared_totals()), inputs.recipes()
    )
    return unmatched_df.select(SKU_COL, "sale_days", "units", "last_sale")


def ingredient_daily_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week's daily ingredient demand, with lower and upper bounds, for scheduling deliveries."""
    inputs = InputTables(spark, folder)
    return ordering.build_daily_plan(
        build_daily_forecast(train_models(inputs.series())), inputs.recipes()
    )


def service_level_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compare an order at the upper bound of each ingredient's 90% demand interval with the flat-buffer order."""
    inputs = InputTables(spark, folder)
    return service_level.service_level_order(inputs.shared_series(), inputs.recipes())


def ingredient_direct_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each ingredient from its usage history, to cross-check the order built from SKU forecasts."""
    inputs = InputTables(spark, folder)
    series_df = inputs.shared_series()
    return hierarchy.forecast_ingredient_usage(
        usage.daily_usage(series_df, inputs.recipes()), get_latest_day(series_df)
    )


def daily_ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ingredient's daily usage in grams over the sales history."""
    inputs = InputTables(spark, folder)
    return usage.daily_usage(inputs.series(), inputs.recipes())


def weekly_ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ingredient's usage in grams per completed week, with prior-week and prior-year values."""
    inputs = InputTables(spark, folder)
    series_df = inputs.shared_series()
    return usage.build_weekly_usage_history(
        series_df, inputs.recipes(), get_latest_day(series_df)
    )


def approx_ingredient_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly order counts per ingredient, to identify the highest-impact stockouts."""
    inputs = InputTables(spark, folder)
    return sketches.estimate_orders_per_ingredient(inputs.sales(), inputs.recipes())


def buffer_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each safety buffer would have covered the next week's usage, and the resulting waste."""
    return usage.evaluate_safety_buffers(weekly_ingredient_usage(spark, folder))


def stock_carryover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate historical weekly purchases and shortages with leftover stock carried over to the next week."""
    return usage.simulate_stock_carryover(weekly_ingredient_usage(spark, folder))


def weekly_order_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the order for every past Monday, using only the rows received by then."""
    inputs = InputTables(spark, folder)
    archive = OrderArchive(spark, get_job_folder(spark, "weekly_order_backfill"))
    archive.backfill(inputs.raw_sales(), inputs.recipes())
    return archive.read()


def order_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each week's mean-based order against actual usage to measure waste and shortage."""
    inputs = InputTables(spark, folder)
    return replay.order_backtest(
        materialize(replay.aggregate_weekly_arrivals(inputs.raw_sales())),
        inputs.recipes(),
    )


def model_order_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the model-based order for the last observed week with actual usage in grams."""
    inputs = InputTables(spark, folder)
    return evaluate_holdout_order(
        inputs.shared_series(),
        inputs.recipes(),
        get_job_folder(spark, "model_order_holdout"),
    )
