"""Queries that incrementally update stored tables with amendments and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.operators.amendments import build_series_before_and_after
from larder.operators.forecasting import build_mean_weekly_forecast
from larder.operators.ordering import compute_order_delta, purchase_order
from larder.operators.recipe_versions import (
    to_clean_recipes,
    get_current_recipes,
    extract_recipe_revisions,
    compute_usage_by_version,
)
from larder.operators.series import compute_sku_totals
from larder.plans.corrections import StoredSales, StoredSeries
from larder.plans.model_store import ModelStore
from larder.plans.uploads import SeriesWithSheets, StoredRecipes
from larder.queries.inputs import InputTables
from larder.sources.readers import split_into_batches
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import get_job_folder, materialize_as_table


def merge_sales_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all corrections and voids into a stored copy of the raw sales and return it."""
    inputs = InputTables(spark, folder)
    stored_sales = StoredSales(spark, get_job_folder(spark, "merge_sales_amendments"))
    stored_sales.start_from(inputs.raw_sales())
    for batch_df in split_into_batches(inputs.amendments(), "amended_at"):
        stored_sales.merge(batch_df)
    return stored_sales.table.read()


def amend_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Apply amendments to a stored daily series and return the SKU-day rows that changed."""
    inputs = InputTables(spark, folder)
    stored_series = StoredSeries(spark, get_job_folder(spark, "amend_daily_series"))
    stored_series.start_from(inputs.raw_sales())
    return stored_series.amend(inputs.amendments())


def refit_changed_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Refit only the SKUs whose history was amended and return the stored weekly forecast."""
    inputs = InputTables(spark, folder)
    store = ModelStore(spark, get_job_folder(spark, "refit_changed_skus"))
    before_df, after_df = build_series_before_and_after(
        inputs.raw_sales(), inputs.amendments()
    )
    store.train(before_df)
    store.update_weekly_forecast()

    refitted_df = store.refit(after_df).withColumn("refitted", lit(True))
    store.update_weekly_forecast()
    forecast_df = (
        store.weekly.read()
        .join(refitted_df, SKU_COL, "left")
        .fillna({"refitted": False})
    )
    return forecast_df.select(SKU_COL, "refitted", "method", "predicted_qty_week")


def merge_sheets_into_series(spark: SparkSession, folder: str) -> DataFrame:
    """Merge uploaded sales files into a stored daily series, skipping duplicate files, and return the series."""
    inputs = InputTables(spark, folder)
    stored_series = SeriesWithSheets(
        spark, get_job_folder(spark, "merge_sheets_into_series")
    )
    stored_series.start_from(inputs.series())
    for batch_df in split_into_batches(inputs.sales_sheets(), "received_at"):
        stored_series.merge(batch_df)
    return stored_series.table.read()


def merge_recipe_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each SKU's latest uploaded recipe and return the stored bill of materials."""
    inputs = InputTables(spark, folder)
    stored_recipes = StoredRecipes(
        spark, get_job_folder(spark, "merge_recipe_revisions")
    )
    stored_recipes.start_from(inputs.recipes())
    for batch_df in split_into_batches(inputs.recipe_sheets(), "received_at"):
        stored_recipes.merge(batch_df)
    return stored_recipes.table.read().drop("received_at")


def usage_by_recipe_version(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly ingredient usage from the recipe version in effect on each sale date."""
    inputs = InputTables(spark, folder)
    return compute_usage_by_version(
        inputs.series(),
        inputs.recipes(),
        extract_recipe_revisions(inputs.recipe_sheets()),
    )


def order_revision_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how sales amendments and recipe revisions change the mean-based order already placed."""
    inputs = InputTables(spark, folder)
    before_df, after_df = build_series_before_and_after(
        inputs.raw_sales(), inputs.amendments()
    )
    recipes_df = inputs.recipes()
    revised_recipes_df = to_clean_recipes(
        get_current_recipes(
            recipes_df, extract_recipe_revisions(inputs.recipe_sheets())
        )
    )
    old_forecast_df, new_forecast_df = (
        materialize_as_table(build_mean_weekly_forecast(compute_sku_totals(df)))
        for df in (before_df, after_df)
    )
    return compute_order_delta(
        purchase_order(old_forecast_df, recipes_df),
        purchase_order(new_forecast_df, revised_recipes_df),
    )
