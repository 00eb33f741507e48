"""Parse and validate raw order lines and recipes. All transformations are row-level and need no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct

from larder.functions.cells import read_date, read_number
from larder.functions.numeric import round_half_even
from larder.functions.text import id_from_name, trim_whitespace
from larder.sources.schemas import (
    GRAMS_COL,
    RECIPE_SHEET_SCHEMA,
    SALES_SHEET_COLUMNS,
    SKU_COL,
    plain_name,
    require_columns,
)

# Defaults for missing values, and the allowed difference between a line total and quantity times unit price.
DEFAULT_CATEGORY = "Unknown"
DEFAULT_SIZE = "M"
PRICE_TOLERANCE = 0.05

BAD_DATE = "bad_date"
BAD_QUANTITY = "bad_quantity"


def assess_sales(raw_df: DataFrame) -> DataFrame:
    """Add cleaned columns and data quality flags to each order line, preserving the raw columns.

    Cleaned columns are named ``clean_<column>``. ``drop_reason`` is null for valid rows, and ``missing_id``
    and ``price_mismatch`` can only be true for those rows. Also supports streaming DataFrames.
    """
    require_columns(raw_df.columns, SALES_SHEET_COLUMNS, "sales")
    parsed_df = raw_df.select(
        "*",
        _evaluate_once(
            clean_order_date=read_date("order_date"),
            clean_quantity=read_number("quantity"),
        ),
    ).select(
        "*",
        read_number("unit_price").alias("clean_unit_price"),
        read_number("total_price").alias("stated_total"),
        coalesce(SKU_COL, id_from_name(col("pizza_name"))).alias(f"clean_{SKU_COL}"),
        coalesce(trim_whitespace("pizza_category"), lit(DEFAULT_CATEGORY)).alias(
            "clean_pizza_category"
        ),
    )
    expected_total = round_half_even(expr("clean_quantity * clean_unit_price"), 2)
    price_diff = F.abs(round_half_even(col("stated_total"), 2) - expected_total)
    mismatch_sql = f"coalesce(nanvl(price_gap, 0) > {PRICE_TOLERANCE}D, false)"
    return parsed_df.withColumns(
        {"expected_total": expected_total, "price_gap": price_diff}
    ).selectExpr(
        "*",
        f"if({mismatch_sql}, expected_total, stated_total) AS clean_total_price",
        f"coalesce(upper(pizza_size), '{DEFAULT_SIZE}') AS clean_pizza_size",
        f"""CASE
            WHEN clean_order_date IS NULL THEN '{BAD_DATE}'
            WHEN clean_quantity IS NULL OR clean_quantity <= 0 THEN '{BAD_QUANTITY}'
        END AS drop_reason""",
        f"drop_reason IS NULL AND {SKU_COL} IS NULL AS missing_id",
        f"drop_reason IS NULL AND {mismatch_sql} AS price_mismatch",
    )


def _evaluate_once(**columns: Column) -> Column:
    """Wrap columns in a single-row generator so that each expression is evaluated only once.

    Spark inlines a regular column's expression into every filter on it, which would parse each value
    several times. A predicate that reads a generator's output cannot be pushed down below the generator.
    """
    return inline(
        array(struct([column.alias(name) for name, column in columns.items()]))
    )


def is_valid_sale() -> Column:
    """Return a predicate matching the ``assess_sales`` rows that pass validation."""
    return col("drop_reason").isNull()


def select_cleaned_columns(assessed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the ``assess_sales`` output, using the cleaned version where one exists."""
    available_columns = set(assessed_df.columns)
    return assessed_df.selectExpr(
        *(
            (
                f"clean_{name} AS {name}"
                if f"clean_{name}" in available_columns
                else f"`{name}`"
            )
            for name in columns
        )
    )


def select_valid_sales(assessed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to valid order lines and apply ``select_cleaned_columns``."""
    return select_cleaned_columns(assessed_df.filter(is_valid_sale()), columns)


def get_flagged_sales(raw_df: DataFrame) -> DataFrame:
    """Return the raw order lines that are invalid, lack a SKU or have a price mismatch."""
    has_issue = ~is_valid_sale() | col("missing_id") | col("price_mismatch")
    return (
        assess_sales(raw_df)
        .select(*raw_df.columns, _evaluate_once(flagged=has_issue))
        .filter("flagged")
        .drop("flagged")
    )


def get_rejected_sales(raw_df: DataFrame) -> DataFrame:
    """Return the rejected order lines unmodified, with the rejection reason in ``finding``."""
    return (
        assess_sales(raw_df)
        .filter(~is_valid_sale())
        .select(*raw_df.columns, col("drop_reason").alias("finding"))
    )


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Return typed, cleaned order lines that have a parseable date and a positive quantity.

    A missing SKU is derived from the product name, a missing category or size gets its default, and a total
    that does not match quantity times unit price is recalculated. Duplicates and extra columns are preserved.
    """
    return select_valid_sales(assess_sales(raw_df), raw_df.columns)


def assess_recipes(raw_df: DataFrame) -> DataFrame:
    """Trim keys, parse grams and add the ``missing_grams`` and ``is_complete`` flags to each recipe row."""
    renamed_df = raw_df.toDF(*map(plain_name, raw_df.columns))
    require_columns(renamed_df.columns, RECIPE_SHEET_SCHEMA.names, "recipes")
    grams = read_number(GRAMS_COL)
    return renamed_df.withColumns(
        {
            SKU_COL: trim_whitespace(SKU_COL),
            "pizza_ingredients": trim_whitespace("pizza_ingredients"),
            GRAMS_COL: coalesce(grams, lit(0.0)),
            "missing_grams": grams.isNull(),
            "is_complete": col(SKU_COL).isNotNull()
            & col("pizza_ingredients").isNotNull(),
        }
    )


def select_valid_recipes(assessed_df: DataFrame) -> DataFrame:
    """Filter the ``assess_recipes`` output to complete rows and drop the flag columns."""
    return assessed_df.filter("is_complete").drop("missing_grams", "is_complete")


def clean_recipes(raw_df: DataFrame) -> DataFrame:
    """Return recipe rows that have a SKU and an ingredient, both trimmed. Unparseable grams default to zero."""
    return select_valid_recipes(assess_recipes(raw_df))
