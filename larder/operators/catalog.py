"""Build the SKU catalog from sales and recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from larder.functions.numeric import decimal_sum, zero_if_null
from larder.operators.ordering import aggregate_recipe_grams
from larder.operators.ranking import argmax
from larder.operators.series import select_sku_sales
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize, materialize_as_table

_ATTRIBUTE_COLUMNS = ("pizza_name", "pizza_category", "pizza_size")


def sku_catalog(sales: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return every SKU that has sales or a recipe, with its most frequent name, category and size.

    Values are counted by grouping rather than by ``mode``, which would hold all the free-text names of a
    SKU in one task's memory.
    """
    variants = (
        select_sku_sales(sales)
        .groupBy(SKU_COL, *_ATTRIBUTE_COLUMNS)
        .agg(
            count("*").alias("lines"),
            decimal_sum("quantity").alias("units"),
            F.min("ds").alias("first_sale"),
            F.max("ds").alias("last_sale"),
        )
    )
    sale_date_aggs = [
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    ]
    value_counts = variants.groupingSets(
        [[SKU_COL, name] for name in _ATTRIBUTE_COLUMNS], SKU_COL, *_ATTRIBUTE_COLUMNS
    ).agg(
        F.sum("lines").alias("lines"),
        decimal_sum("units").alias("units"),
        *sale_date_aggs,
    )
    sales_summary = value_counts.groupBy(SKU_COL).agg(
        *(argmax(name, "lines").alias(name) for name in _ATTRIBUTE_COLUMNS),
        *sale_date_aggs,
        # Size is never null after cleaning, so its grouping set counts each unit exactly once.
        decimal_sum("if(pizza_size IS NULL, 0, units)").alias("units"),
    )
    recipe_summary = (
        aggregate_recipe_grams(recipes)
        .groupBy(SKU_COL)
        .agg(
            count("*").cast("int").alias("ingredients"),
            decimal_sum("grams").alias("recipe_grams"),
        )
    )
    return sales_summary.join(recipe_summary, SKU_COL, "full").select(
        SKU_COL,
        *_ATTRIBUTE_COLUMNS,
        "first_sale",
        "last_sale",
        zero_if_null("units"),
        zero_if_null("ingredients"),
        "recipe_grams",
    )


def suggest_skus(sales: DataFrame, recipes: DataFrame) -> DataFrame:
    """For order lines whose SKU has no recipe, suggest the most frequent SKU of the same name and size that does."""
    product_key = ["pizza_name", "pizza_size"]
    recipe_skus = materialize_as_table(
        recipes.select(SKU_COL).distinct().withColumn("has_recipe", lit(True))
    )
    variants = materialize(
        sales.filter(col("pizza_name").isNotNull())
        .groupBy(SKU_COL, *product_key)
        .agg(count("*").alias("n_lines"), decimal_sum("quantity").alias("units"))
        .join(recipe_skus, SKU_COL, "left")
    )
    suggestions = materialize_as_table(
        variants.filter("has_recipe")
        .groupBy(product_key)
        .agg(
            argmax(SKU_COL, "n_lines").alias("suggested_id"),
            F.max("n_lines").alias("support"),
        )
    )
    unmatched = variants.filter(col("has_recipe").isNull())
    return unmatched.join(suggestions, product_key, "left").select(
        SKU_COL,
        *product_key,
        "n_lines",
        "units",
        "suggested_id",
        zero_if_null("support"),
    )


def impute_recipe_gaps(catalog: DataFrame, recipes: DataFrame) -> DataFrame:
    """Impute missing grams and recipes from other SKUs of the same product in the ``sku_catalog`` output.

    Each size's weight is the mean of its SKUs' total known grams, and a donor SKU's grams are scaled by the ratio
    of the two size weights. Donors are averaged per product and ingredient first to avoid a SKU-to-SKU self-join.
    """
    ingredient_key = ["pizza_name", "ingredient"]
    grams = col("grams")
    skus = materialize_as_table(
        catalog.dropna(subset="pizza_name").select(
            SKU_COL, "pizza_name", "pizza_size", "units", "ingredients"
        )
    )
    sku_ingredients = materialize_as_table(
        skus.join(aggregate_recipe_grams(recipes), SKU_COL)
    )
    known_grams = sku_ingredients.filter(grams > 0)
    size_weights = materialize_as_table(
        known_grams.groupBy(SKU_COL, "pizza_size")
        .agg(decimal_sum("grams").alias("grams"))
        .groupBy("pizza_size")
        .agg((decimal_sum("grams") / count("*")).alias("weight"))
    )
    donor_shares = materialize_as_table(
        known_grams.join(size_weights, "pizza_size")
        .groupBy(ingredient_key)
        .agg(count("*").alias("donors"), avg(grams / col("weight")).alias("share"))
    )
    missing_grams = (
        sku_ingredients.filter(grams <= 0)
        .join(donor_shares, ingredient_key, "left")
        .drop("grams")
    )
    missing_recipes = skus.filter(col("ingredients") == 0).join(
        donor_shares, "pizza_name"
    )
    estimated_grams = col("share") * col("weight")
    return (
        missing_grams.unionByName(missing_recipes)
        .join(size_weights, "pizza_size", "left")
        .select(
            SKU_COL,
            "ingredient",
            when(col("ingredients") == 0, "no_recipe")
            .otherwise("no_grams")
            .alias("gap_kind"),
            zero_if_null("donors"),
            estimated_grams.alias("estimated_grams"),
            (estimated_grams * col("units")).alias("unrecorded_grams"),
        )
    )
