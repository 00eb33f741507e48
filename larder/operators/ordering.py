"""Convert forecast units into ingredient requirements and the purchase order.

Recipes grow with the menu, so they never get a broadcast hint: Spark broadcasts them while they are small and
shuffles them otherwise. It can split a skewed recipe only if it also shuffles the forecast, so pass a
materialized forecast rather than one that is still partitioned by SKU.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from larder.functions.numeric import decimal_sum, zero_if_null, apply_safety_buffer
from larder.operators.models import MEAN_FALLBACK
from larder.operators.ranking import argmax, add_rank, get_top_n
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import GRAMS_COL, SKU_COL

GRAMS_PER_KG = 1000


def aggregate_recipe_grams(recipes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate clean recipes to one row per SKU and ``ingredient``, summing ``grams`` across duplicates."""
    grouped = recipes.groupBy(
        SKU_COL, col("pizza_ingredients").alias("ingredient"), *per
    )
    return grouped.agg(decimal_sum(GRAMS_COL).alias("grams"))


def explode_recipes(weekly_forecast: DataFrame, recipes: DataFrame) -> DataFrame:
    """Join each forecast SKU to its recipe rows and compute the ``total_grams`` required for each row."""
    return weekly_forecast.join(recipes, SKU_COL).select(
        SKU_COL,
        "predicted_qty_week",
        col("pizza_ingredients").alias("ingredient"),
        GRAMS_COL,
        (col("predicted_qty_week") * col(GRAMS_COL)).alias("total_grams"),
    )


def find_skus_without_recipe(skus: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the rows of ``skus`` with no matching recipe, whose demand is therefore left out of the order."""
    return skus.join(recipes.select(SKU_COL).distinct(), SKU_COL, "left_anti")


def _add_safety_buffer(requirements: DataFrame, settings: Settings) -> DataFrame:
    buffered_grams = apply_safety_buffer(col("required_grams"), settings.buffer_factor)
    return requirements.withColumns(
        {
            "with_buffer_grams": buffered_grams,
            "with_buffer_kg": buffered_grams / GRAMS_PER_KG,
        }
    )


def compute_requirements(
    exploded: DataFrame, settings: Settings = DEFAULT_SETTINGS, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the required grams per ingredient and the order quantity including the safety buffer."""
    requirements = exploded.groupBy(*per, "ingredient").agg(
        decimal_sum("total_grams").alias("required_grams")
    )
    return _add_safety_buffer(requirements, settings)


def rank_requirements(requirements: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Rank ``compute_requirements`` output by descending quantity, breaking ties by ingredient name."""
    return add_rank(requirements, "with_buffer_grams", "ingredient", within=per)


def purchase_order(
    weekly_forecast: DataFrame,
    recipes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the ranked ingredient order for a weekly forecast, including the safety buffer."""
    return rank_requirements(
        compute_requirements(explode_recipes(weekly_forecast, recipes), settings)
    )


def top_ingredients(
    weekly_forecast: DataFrame,
    recipes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = 20,
) -> DataFrame:
    """Return the top ingredients by order quantity, each with its largest contributing SKU."""
    requirements = (
        weekly_forecast.join(aggregate_recipe_grams(recipes), SKU_COL)
        .withColumn("total_grams", col("predicted_qty_week") * col("grams"))
        .groupBy("ingredient")
        .agg(
            decimal_sum("total_grams").alias("required_grams"),
            count("*").alias("skus"),
            argmax(SKU_COL, "total_grams").alias("top_sku"),
            F.max("total_grams").alias("top_sku_grams"),
        )
    )
    top_ingredients = get_top_n(
        _add_safety_buffer(requirements, settings),
        "with_buffer_grams",
        "ingredient",
        limit,
    )
    return top_ingredients.select(
        "rank", "ingredient", "with_buffer_kg", "skus", "top_sku", "top_sku_grams"
    )


def build_daily_plan(forecast: DataFrame, recipes: DataFrame) -> DataFrame:
    """Compute required grams per ingredient and forecast day. The low and high estimates sum the SKU bounds."""
    return (
        forecast.join(aggregate_recipe_grams(recipes), SKU_COL)
        .groupBy("ingredient", "ds")
        .agg(
            count("*").alias("skus"),
            decimal_sum(f"if(method = '{MEAN_FALLBACK}', grams * yhat, 0)").alias(
                "fallback_grams"
            ),
            decimal_sum("grams * yhat").alias("expected_grams"),
            decimal_sum("grams * yhat_lower").alias("low_grams"),
            decimal_sum("grams * yhat_upper").alias("high_grams"),
        )
    )


def compute_order_delta(old_order: DataFrame, new_order: DataFrame) -> DataFrame:
    """Compare each ingredient's quantity and rank in two orders. A missing quantity counts as zero in the delta."""

    def prefix_columns(order: DataFrame, prefix: str) -> DataFrame:
        return order.select("ingredient", "with_buffer_grams", "rank").toDF(
            "ingredient", f"{prefix}_grams", f"{prefix}_rank"
        )

    joined = prefix_columns(old_order, "old").join(
        prefix_columns(new_order, "new"), "ingredient", "full"
    )
    delta = (zero_if_null("new_grams") - zero_if_null("old_grams")).alias(
        "change_grams"
    )
    return joined.select(
        "ingredient", "old_grams", "new_grams", "old_rank", "new_rank", delta
    )
