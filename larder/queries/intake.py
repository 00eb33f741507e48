"""Queries that load, clean and validate the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import catalog, quality
from larder.plans import preparation
from larder.queries.inputs import InputTables
from larder.sources import sheets
from larder.sources.readers import read_table
from larder.sources.sheets import RECIPE_SHEET_LAYOUT, SALES_SHEET_LAYOUT
from larder.sources.workspace import get_job_folder


def validate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the shape and missing required columns of each uploaded file before loading."""
    inputs = InputTables(spark, folder)
    sales_validation_df = sheets.validate_sheets(
        inputs.sales_sheets(), SALES_SHEET_LAYOUT
    )
    return sales_validation_df.union(
        sheets.validate_sheets(inputs.recipe_sheets(), RECIPE_SHEET_LAYOUT)
    )


def load_sales_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Load sales files with different layouts into one raw table, quarantining invalid records."""
    output_dir = get_job_folder(spark, "load_sales_sheets")
    return preparation.load_sheets(
        InputTables(spark, folder).sales_sheets(), SALES_SHEET_LAYOUT, output_dir
    ).drop("received_at")


def load_recipe_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Load recipe files with different layouts into one raw table, quarantining invalid records."""
    output_dir = get_job_folder(spark, "load_recipe_sheets")
    return preparation.load_sheets(
        InputTables(spark, folder).recipe_sheets(), RECIPE_SHEET_LAYOUT, output_dir
    )


def sheet_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined upload records and their rejection reasons, to send back to the shops."""
    inputs = InputTables(spark, folder)
    quarantined_sales_df = sheets.extract_quarantined_records(
        inputs.sales_sheets(), SALES_SHEET_LAYOUT
    )
    return quarantined_sales_df.union(
        sheets.extract_quarantined_records(inputs.recipe_sheets(), RECIPE_SHEET_LAYOUT)
    )


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the typed, repaired sales table."""
    output_dir = get_job_folder(spark, "clean_sales")
    return preparation.write_clean_sales(
        InputTables(spark, folder).raw_sales(), output_dir
    ).rows


def clean_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the typed recipe rows, with trimmed keys."""
    output_dir = get_job_folder(spark, "clean_recipes")
    return preparation.write_clean_recipes(
        InputTables(spark, folder).raw_recipes(), output_dir
    ).rows


def input_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of both raw inputs as a quick completeness check."""
    inputs = InputTables(spark, folder)
    sales_shape_df = quality.get_table_shape(
        read_table(spark, inputs.sales_path), "pizza_sales"
    )
    return sales_shape_df.union(
        quality.get_table_shape(read_table(spark, inputs.recipes_path), "pizza_recipes")
    )


def input_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, blank, distinct and unparseable values in every column of both raw inputs."""
    inputs = InputTables(spark, folder)
    sales_profile_df = quality.profile_columns(inputs.raw_sales(), "pizza_sales")
    return sales_profile_df.union(
        quality.profile_columns(inputs.raw_recipes(), "pizza_recipes")
    )


def sales_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order lines dropped, filled or repaired by each cleaning rule."""
    return quality.compute_sales_quality_counts(InputTables(spark, folder).raw_sales())


def recipe_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the recipe rows that have missing grams, are dropped or duplicate an ingredient."""
    return quality.compute_recipe_quality_counts(
        InputTables(spark, folder).raw_recipes()
    )


def sales_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every dropped, filled or repaired line, with the value to correct at the source."""
    output_dir = get_job_folder(spark, "sales_cleaning_audit")
    return preparation.write_cleaning_audit(
        InputTables(spark, folder).raw_sales(), output_dir
    )


def repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate order lines and the excess units they add, since cleaning does not deduplicate."""
    return quality.find_duplicate_lines(InputTables(spark, folder).raw_sales())


def sku_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List all sales and recipe SKUs with their most common attributes, flagging those without sales or a recipe."""
    inputs = InputTables(spark, folder)
    return catalog.sku_catalog(inputs.sales(), inputs.recipes())


def unmatched_sku_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely SKU for lines with a name-derived or mistyped ID."""
    inputs = InputTables(spark, folder)
    return catalog.suggest_skus(inputs.sales(), inputs.recipes())


def recipe_gap_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing recipes and grams from the product's other sizes, and estimate the usage the order omits."""
    return catalog.impute_recipe_gaps(
        sku_catalog(spark, folder), InputTables(spark, folder).recipes()
    )
