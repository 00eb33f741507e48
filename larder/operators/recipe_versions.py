"""Recipe version history. A revision is a full replacement of one SKU's recipe, taken from one uploaded sheet.

Versioned recipes have one row per SKU, ingredient and version, with ``grams`` and the ``sheet_id`` and
``received_at`` of the revision. The last two are null for an original recipe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, last, lit, rank, struct

from larder.functions.calendar import month_start
from larder.functions.numeric import decimal_sum
from larder.operators.cleaning import clean_recipes
from larder.operators.ordering import aggregate_recipe_grams
from larder.sources.schemas import GRAMS_COL, SKU_COL
from larder.sources.sheets import RECIPE_SHEET_LAYOUT, extract_valid_records
from larder.sources.workspace import materialize


def build_version_sort_key() -> Column:
    """Build a key that sorts recipe versions by arrival time, then sheet id, with the original first."""
    return struct("received_at", "sheet_id")


def to_versioned_recipes(recipes: DataFrame) -> DataFrame:
    """Convert clean recipes to the versioned recipe schema."""
    null_version_cols = {
        "sheet_id": lit(None).cast("bigint"),
        "received_at": lit(None).cast("timestamp_ntz"),
    }
    return aggregate_recipe_grams(recipes).withColumns(null_version_cols)


def to_clean_recipes(versioned_recipes: DataFrame) -> DataFrame:
    """Convert versioned recipes to the clean recipe schema. Expects one version per SKU."""
    return versioned_recipes.select(
        SKU_COL,
        col("ingredient").alias("pizza_ingredients"),
        col("grams").alias(GRAMS_COL),
    )


def extract_recipe_revisions(sheets: DataFrame) -> DataFrame:
    """Extract all revisions from the uploaded recipe sheets and clean them like the original recipes."""
    return aggregate_recipe_grams(
        clean_recipes(extract_valid_records(sheets, RECIPE_SHEET_LAYOUT)),
        per=("sheet_id", "received_at"),
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each SKU's latest revision. Spark discards older ones in each partition before the shuffle."""
    recency_window = Window.partitionBy(SKU_COL).orderBy(
        desc("received_at"), desc("sheet_id")
    )
    return (
        revisions.withColumn("_age", rank().over(recency_window))
        .filter("_age = 1")
        .drop("_age")
    )


def get_current_recipes(recipes: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each SKU's latest revision, or its original recipe if it has none."""
    latest_revisions = materialize(get_latest_revisions(revisions))
    return (
        to_versioned_recipes(recipes)
        .join(latest_revisions, SKU_COL, "left_anti")
        .unionByName(latest_revisions)
    )


def compute_usage_by_version(
    series: DataFrame, recipes: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compute monthly grams per ingredient using the recipe version in effect on each sale day.

    A revision takes effect the day after it arrives. To avoid pairing every day with every revision, the as-of
    join unions each day's latest revision into the SKU's series and forward-fills it.
    """
    revisions = materialize(revisions)
    effective_date = date_add(col("received_at").cast("date"), 1).alias("ds")
    version_changes = revisions.groupBy(SKU_COL, effective_date).agg(
        F.max(build_version_sort_key())["sheet_id"].alias("sheet_id")
    )
    effective_sheet_id = last("sheet_id", ignorenulls=True).over(
        Window.partitionBy(SKU_COL).orderBy("ds")
    )
    monthly_units = (
        series.unionByName(version_changes, allowMissingColumns=True)
        .withColumn("in_force", effective_sheet_id)
        .filter(col("y").isNotNull())
        .groupBy(
            col(SKU_COL).alias("sold_sku"),
            "in_force",
            month_start("ds").alias("month_start"),
        )
        .agg(decimal_sum("y").alias("y"))
    )
    join_condition = (col("sold_sku") == col(SKU_COL)) & col("in_force").eqNullSafe(
        col("sheet_id")
    )
    return (
        monthly_units.join(
            to_versioned_recipes(recipes).unionByName(revisions), join_condition
        )
        .groupBy("ingredient", "month_start")
        .agg(
            decimal_sum("y * grams").alias("used_grams"),
            decimal_sum("if(sheet_id IS NULL, 0, y * grams)").alias("revised_grams"),
        )
    )
