"""Rebuild past purchase orders using only the rows received as of each run date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    next_day,
    when,
)

from larder.functions.calendar import DAYS_PER_WEEK
from larder.functions.numeric import decimal_sum
from larder.operators.cleaning import assess_sales, is_valid_sale
from larder.operators.forecasting import estimate_units_from_mean
from larder.operators.ordering import aggregate_recipe_grams, compute_requirements
from larder.operators.series import get_latest_day
from larder.operators.usage import compare_order_to_usage, aggregate_usage_by_week
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize_as_table


def aggregate_weekly_arrivals(raw_sales: DataFrame) -> DataFrame:
    """Sum units ``y`` per SKU, sale day and ``first_run``, the Monday after they were received.

    Dropped lines get a null SKU. They add no units, but the week in which they arrived still has a run.
    """
    return (
        assess_sales(raw_sales)
        .groupBy(
            next_day(col("received_at").cast("date"), "Monday").alias("first_run"),
            when(is_valid_sale(), col(f"clean_{SKU_COL}")).alias(SKU_COL),
            col("clean_order_date").alias("ds"),
        )
        .agg(decimal_sum("clean_quantity").alias("y"))
    )


def get_run_dates(arrivals: DataFrame) -> list[date]:
    """Return the Mondays that follow a week with arrivals. Collects at most one date per calendar week."""
    return sorted(
        row["first_run"] for row in arrivals.select("first_run").distinct().collect()
    )


def compute_requirements_as_of(
    arrivals: DataFrame,
    recipes: DataFrame,
    run_dates: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute mean-based ingredient requirements as of each date in ``run_dates``, in a single pass.

    A SKU's forecast changes only in weeks with arrivals. Running totals give the forecast at each
    change, which then applies to all runs until the next change.
    """
    first_run = col("first_run")
    cumulative_window = Window.partitionBy(SKU_COL).orderBy("first_run")
    is_new_day = first_run == F.min(first_run).over(Window.partitionBy(SKU_COL, "ds"))
    applicable_runs = F.filter(
        lit(list(run_dates)).cast("array<date>"),
        lambda run_date: (run_date >= first_run)
        & (col("next_change").isNull() | (run_date < col("next_change"))),
    )
    weekly_forecast = (
        arrivals.filter(col(SKU_COL).isNotNull())
        .repartition(SKU_COL)
        .withColumn("is_new_day", is_new_day)
        .groupBy(SKU_COL, "first_run")
        .agg(
            decimal_sum("y").alias("new_units"),
            count_if("is_new_day").alias("new_days"),
        )
        .withColumns(
            {
                "units": decimal_sum("new_units", cumulative_window),
                "sale_days": F.sum("new_days").over(cumulative_window),
                "next_change": lead("first_run").over(cumulative_window),
            }
        )
        .select(
            SKU_COL,
            estimate_units_from_mean(settings.horizon_days).alias("predicted"),
            explode(applicable_runs).alias("run_date"),
        )
    )
    # Materialize so that the join reshuffles both sides and Spark can split a skewed recipe.
    exploded = (
        materialize_as_table(weekly_forecast)
        .join(aggregate_recipe_grams(recipes), SKU_COL)
        .withColumn("total_grams", expr("predicted * grams"))
    )
    return compute_requirements(exploded, settings, per=["run_date"])


def order_backtest(
    arrivals: DataFrame, recipes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each completed week's order with its actual usage, including late-arriving sales lines."""
    valid_sales = arrivals.filter(col(SKU_COL).isNotNull())
    run_dates = get_run_dates(
        arrivals.filter(
            date_add("first_run", DAYS_PER_WEEK - 1) <= get_latest_day(valid_sales)
        )
    )
    usage = aggregate_usage_by_week(valid_sales, recipes).withColumn(
        "run_date", date_sub("week_end", DAYS_PER_WEEK - 1)
    )
    orders = compute_requirements_as_of(arrivals, recipes, run_dates, settings)
    return compare_order_to_usage(
        orders, usage.filter(col("run_date").isin(run_dates)), per=["run_date"]
    ).select(
        "run_date",
        "ingredient",
        "ordered_grams",
        "used_grams",
        "surplus_grams",
        "short_grams",
    )
