"""Weekly job that builds a purchase order and its reports from raw sales and recipes."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from larder.operators.cleaning import clean_recipes
from larder.operators.forecasting import (
    build_daily_forecast,
    find_outlier_forecasts,
    build_weekly_outlook,
)
from larder.operators.ordering import top_ingredients, find_skus_without_recipe
from larder.operators.quality import (
    compute_recipe_quality_counts,
    build_sales_quality_aggregates,
)
from larder.operators.series import build_daily_series, select_sku_sales, top_skus
from larder.plans.exploration_run import EXPLORATION_AGGREGATES, write_exploration
from larder.plans.order_report import publish_report
from larder.plans.preparation import log_sales_quality_counts
from larder.plans.purchase_plan import PurchasePlan, plan_purchase
from larder.plans.tallies import SalesAggregates
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.readers import read_input
from larder.sources.schemas import RECIPE_SHEET_SCHEMA, SALES_SHEET_SCHEMA, SKU_COL
from larder.sources.sinks import run_concurrently, write_all, write_csv
from larder.sources.workspace import path_exists

log = logging.getLogger(__name__)

_MAX_LOGGED_SKUS = 10


def run_purchase(
    spark: SparkSession,
    sales_path: str,
    recipes_path: str,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    with_reports: bool = True,
    generated_at: datetime | None = None,
) -> PurchasePlan:
    """Read the sales and recipes, forecast every SKU and write the purchase order to ``folder``.

    The sales are scanned once, and every output comes from the same forecast. A missing input column
    fails the run before it writes anything, and a rerun fully overwrites each table.

    Always writes ``purchase_order``, ``weekly_forecast`` and ``model_evaluation`` as CSV, and the data
    quality tables under ``quality``. If ``with_reports`` is set, also writes the ``analysis`` tables, plus the
    digest and four sheets under ``report``, timestamped with ``generated_at`` (default: now).
    """
    raw_sales = read_input(spark, sales_path, SALES_SHEET_SCHEMA)
    raw_recipes = read_input(spark, recipes_path, RECIPE_SHEET_SCHEMA)
    if not with_reports and path_exists(spark, f"{folder}/analysis"):
        raise FileExistsError(
            f"{folder} holds reports that a run without reports would leave out of date"
        )

    aggregates = SalesAggregates(
        raw_sales, ["sku_days", *(EXPLORATION_AGGREGATES if with_reports else ())]
    )
    recipes = clean_recipes(raw_recipes)
    order_step = partial(
        write_order, aggregates, raw_recipes, recipes, settings, folder
    )
    if not with_reports:
        return order_step()

    plan, _ = run_concurrently(
        spark,
        [order_step, partial(write_exploration, aggregates, f"{folder}/analysis")],
    )
    report_steps = [
        partial(
            _write_forecast_analysis, plan, aggregates, recipes, f"{folder}/analysis"
        ),
        partial(
            publish_report, plan, f"{folder}/report", generated_at or datetime.now()
        ),
    ]
    run_concurrently(spark, report_steps)
    return plan


def write_order(
    tallies: SalesAggregates,
    raw_recipes: DataFrame,
    recipes: DataFrame,
    settings: Settings,
    folder: str,
) -> PurchasePlan:
    """Build the order from the cleaned ``recipes``, then write the three result tables and the data quality tables."""
    plan = plan_purchase(
        build_daily_series(tallies.clean("sku_days")), recipes, settings
    )
    results = {
        "purchase_order": plan.order,
        "weekly_forecast": plan.weekly,
        "model_evaluation": plan.evaluation,
    }
    steps = [
        partial(write_all, results, folder, write_csv),
        partial(
            _report_quality,
            plan,
            tallies.assessed("sku_days"),
            raw_recipes,
            recipes,
            f"{folder}/quality",
        ),
    ]
    run_concurrently(raw_recipes.sparkSession, steps)
    return plan


def _report_quality(
    plan: PurchasePlan,
    assessed_sales: DataFrame,
    raw_recipes: DataFrame,
    recipes: DataFrame,
    folder: str,
) -> None:
    tables = {
        "sales_counts": assessed_sales.agg(
            *build_sales_quality_aggregates(col("n_lines"))
        ),
        "recipe_counts": compute_recipe_quality_counts(raw_recipes),
        "unmatched_skus": find_skus_without_recipe(plan.weekly, recipes),
    }
    outputs = write_all(tables, folder)
    log_sales_quality_counts(outputs["sales_counts"].first().asDict())
    if unmatched_count := outputs["unmatched_skus"].count():
        top_unmatched = (
            outputs["unmatched_skus"]
            .orderBy(desc("predicted_qty_week"), SKU_COL)
            .take(_MAX_LOGGED_SKUS)
        )
        sku_names = ", ".join(repr(row[SKU_COL]) for row in top_unmatched)
        log.warning(
            "%d forecast SKU(s) have no recipe, led by %s; see %s/unmatched_skus",
            unmatched_count,
            sku_names,
            folder,
        )


def _write_forecast_analysis(
    plan: PurchasePlan, tallies: SalesAggregates, recipes: DataFrame, folder: str
) -> None:
    actuals = select_sku_sales(tallies.clean("sku_days")).withColumnRenamed(
        "quantity", "y"
    )
    forecast = build_daily_forecast(plan.models, plan.settings)
    tables = {
        "top_sku_weekly_outlook": build_weekly_outlook(
            top_skus(plan.models), actuals, forecast
        ),
        "top_ingredients": top_ingredients(plan.weekly, recipes, plan.settings),
        "implausible_forecasts": find_outlier_forecasts(plan.models),
    }
    write_all(tables, folder)
