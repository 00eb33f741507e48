"""Input table readers and the preprocessing steps shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.cleaning import clean_recipes, clean_sales
from larder.operators.series import build_daily_series, compute_sku_totals
from larder.sources import schemas
from larder.sources.readers import read_input
from larder.sources.workspace import materialize
from larder.streaming.feed import read_sales_stream


class InputTables:
    """Provides access to the Parquet input tables in a data folder. Each table is read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.sales_path = f"{folder}/pizza_sales.parquet"
        self.recipes_path = f"{folder}/pizza_recipes.parquet"

    def raw_sales(self) -> DataFrame:
        """Read the raw order lines."""
        return read_input(self.spark, self.sales_path, schemas.SALES_SCHEMA)

    def feed(self) -> DataFrame:
        """Read the raw order lines as a stream."""
        return read_sales_stream(self.spark, self.sales_path)

    def raw_recipes(self) -> DataFrame:
        """Read the raw, manually maintained bill of materials."""
        return read_input(self.spark, self.recipes_path, schemas.RECIPES_SCHEMA)

    def amendments(self) -> DataFrame:
        """Read the order line corrections."""
        return read_input(
            self.spark,
            f"{self.folder}/sales_amendments.parquet",
            schemas.AMENDMENTS_SCHEMA,
        )

    def sales_sheets(self) -> DataFrame:
        """Read the sales CSV files uploaded by shops without a live point-of-sale feed."""
        return read_input(
            self.spark,
            f"{self.folder}/sales_sheets.parquet",
            schemas.SHEET_UPLOAD_SCHEMA,
        )

    def recipe_sheets(self) -> DataFrame:
        """Read the uploaded CSV files containing recipe revisions."""
        return read_input(
            self.spark,
            f"{self.folder}/recipe_sheets.parquet",
            schemas.SHEET_UPLOAD_SCHEMA,
        )

    def sales(self) -> DataFrame:
        """Return the cleaned order lines."""
        return clean_sales(self.raw_sales())

    def recipes(self) -> DataFrame:
        """Return the cleaned recipe rows."""
        return clean_recipes(
            read_input(self.spark, self.recipes_path, schemas.RECIPE_SHEET_SCHEMA)
        )

    def series(self) -> DataFrame:
        """Return the lazily evaluated daily series, for queries that read it only once."""
        return build_daily_series(self.sales())

    def shared_series(self) -> DataFrame:
        """Materialize the daily series so that multiple consumers share one scan of the sales."""
        return materialize(self.series())

    def shared_totals(self) -> DataFrame:
        """Materialize the per-SKU totals so that multiple consumers share one scan of the sales."""
        return materialize(compute_sku_totals(self.series()))
