"""Build the weekly order from all sources: amended point-of-sale data, uploaded sales and the latest recipes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from larder.functions.numeric import decimal_sum, sum_or_zero
from larder.operators.amendments import amended_sales, is_valid_amendment
from larder.operators.cleaning import clean_recipes, clean_sales
from larder.operators.ordering import aggregate_recipe_grams
from larder.operators.recipe_versions import (
    to_clean_recipes,
    get_current_recipes,
    extract_recipe_revisions,
)
from larder.plans.purchase_plan import PurchasePlan
from larder.plans.purchase_run import write_order
from larder.plans.tallies import SalesAggregates
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources import sheets
from larder.sources.schemas import SALES_SHEET_COLUMNS, SKU_COL
from larder.sources.sheets import RECIPE_SHEET_LAYOUT, SALES_SHEET_LAYOUT
from larder.sources.sinks import run_concurrently, write_all
from larder.sources.workspace import materialize, materialize_as_table


def run_all_sources(
    raw_sales: DataFrame,
    raw_recipes: DataFrame,
    amendments: DataFrame,
    sales_sheets: DataFrame,
    recipe_sheets: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the order as the weekly job does, and return it with lineage columns for each ingredient.

    ``skus`` counts the forecast SKUs that use the ingredient, ``sheet_units`` is their sales from uploaded files,
    and ``fallback_grams`` is the requirement from SKUs too sparse to model. Invalid sheets, records and amendments
    are written under ``quarantine``. A rerun overwrites every table.
    """
    steps = [
        lambda: materialize(
            sheets.extract_valid_records(
                _deduplicate_uploads(sales_sheets), SALES_SHEET_LAYOUT
            ).select(*SALES_SHEET_COLUMNS)
        ),
        lambda: materialize_as_table(
            to_clean_recipes(
                get_current_recipes(
                    clean_recipes(raw_recipes), extract_recipe_revisions(recipe_sheets)
                )
            )
        ),
        partial(amended_sales, raw_sales, amendments),
        partial(
            _quarantine,
            amendments,
            sales_sheets,
            recipe_sheets,
            f"{output_dir}/quarantine",
        ),
    ]
    uploaded_sales, recipes, pos_sales, _ = run_concurrently(
        raw_sales.sparkSession, steps
    )
    aggregates = SalesAggregates(
        pos_sales.select(*SALES_SHEET_COLUMNS).union(uploaded_sales), ["sku_days"]
    )
    return _add_order_lineage(
        write_order(aggregates, raw_recipes, recipes, settings, output_dir),
        recipes,
        clean_sales(uploaded_sales),
    )


def _deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate sheets by content, shuffling digests rather than the full text to find duplicates."""
    unique_sheets = sheets.deduplicate_sheets(
        uploads.select("sheet_id", "received_at", sheets.compute_text_digest())
    )
    return uploads.join(
        materialize_as_table(unique_sheets.select("sheet_id")), "sheet_id", "left_semi"
    )


def _quarantine(
    amendments: DataFrame,
    sales_sheets: DataFrame,
    recipe_sheets: DataFrame,
    output_dir: str,
) -> None:
    tables = {
        "amendments": amendments.filter(~is_valid_amendment())
        .distinct()
        .withColumn("reason", lit("unknown_kind"))
    }
    for uploads, layout in (
        (sales_sheets, SALES_SHEET_LAYOUT),
        (recipe_sheets, RECIPE_SHEET_LAYOUT),
    ):
        tables[f"{layout.kind}_sheets"] = sheets.find_rejected_sheets(uploads, layout)
        tables[f"{layout.kind}_records"] = sheets.extract_quarantined_records(
            uploads, layout
        )
    write_all(tables, output_dir)


def _add_order_lineage(
    plan: PurchasePlan, recipes: DataFrame, uploaded_sales: DataFrame
) -> DataFrame:
    sheet_units = uploaded_sales.groupBy(SKU_COL).agg(
        decimal_sum("quantity").alias("sheet_units")
    )
    sku_forecasts = materialize_as_table(
        plan.weekly.join(plan.models.select(SKU_COL, "sale_days"), SKU_COL).join(
            sheet_units, SKU_COL, "left"
        )
    )
    fallback_grams_expr = (
        f"if(sale_days < {plan.settings.min_history}, predicted_qty_week * grams, 0)"
    )
    lineage = (
        sku_forecasts.join(aggregate_recipe_grams(recipes), SKU_COL)
        .groupBy("ingredient")
        .agg(
            count("*").alias("skus"),
            sum_or_zero("sheet_units").alias("sheet_units"),
            sum_or_zero(fallback_grams_expr).alias("fallback_grams"),
        )
    )
    amount_cols = plan.order.drop("rank", "ingredient").columns
    return plan.order.join(lineage, "ingredient").select(
        "rank", *lineage.columns, *amount_cols
    )
