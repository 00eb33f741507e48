"""Batch job that writes the exploratory analysis tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from larder.functions.numeric import sum_or_zero
from larder.operators import exploration
from larder.plans.tallies import SalesAggregates
from larder.sources.sinks import write_all, write_csv, write_table

EXPLORATION_AGGREGATES = ("hours", "products", "prices")
# Maps each table name to the operator that builds it and its input aggregate.
EXPLORATION_TABLES = {
    "daily_revenue_trend": (exploration.daily_revenue_trend, "hours"),
    "category_revenue_share": (exploration.category_revenue_share, "hours"),
    "top_products": (exploration.top_products, "products"),
    "monthly_category_units": (exploration.monthly_category_units, "hours"),
    "weekday_units": (exploration.weekday_units, "hours"),
    "weekday_hour_heatmap": (exploration.weekday_hour_heatmap, "hours"),
    "price_histogram": (exploration.price_histogram, "prices"),
}

_CONTROL_MEASURES = ("revenue", "n_lines", "units")


def write_exploration(
    tallies: SalesAggregates, output_dir: str
) -> dict[str, DataFrame]:
    """Write the seven exploration tables from the ``EXPLORATION_AGGREGATES``, and return them keyed by name."""
    return write_all(
        {
            name: build(tallies.clean(aggregate))
            for name, (build, aggregate) in EXPLORATION_TABLES.items()
        },
        output_dir,
    )


def run_exploration(raw_sales: DataFrame, output_dir: str) -> DataFrame:
    """Write the seven tables, and return their row counts and control totals as read back from ``output_dir``."""
    written_tables = write_exploration(
        SalesAggregates(raw_sales, EXPLORATION_AGGREGATES), output_dir
    )
    return reduce(
        DataFrame.union,
        (
            _compute_control_totals(name, table)
            for name, table in written_tables.items()
        ),
    )


def _compute_control_totals(name: str, table: DataFrame) -> DataFrame:
    measure = next(measure for measure in _CONTROL_MEASURES if measure in table.columns)
    return table.agg(
        lit(name).alias("report"),
        count("*").alias("n_rows"),
        sum_or_zero(measure).alias("total"),
    )


def write_heatmap(sales: DataFrame, output_dir: str) -> DataFrame:
    """Write the weekday-by-hour heatmap as a long-format table and a pivoted CSV, and return the long-format table."""
    cells = exploration.weekday_hour_heatmap(exploration.add_sale_hour(sales))
    heatmap = write_table(cells, f"{output_dir}/weekday_hour_heatmap")
    write_csv(exploration.pivot_heatmap(heatmap), f"{output_dir}/weekday_hour_matrix")
    return heatmap
