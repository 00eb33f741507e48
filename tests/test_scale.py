"""Tests for physical plan properties that affect scalability, and for hot key handling."""

import re

import pytest
from pyspark.sql.functions import explode, lit, sequence

from larder.cli import QUERIES
from larder.operators.amendments import get_latest_amendments
from larder.operators.cleaning import clean_sales
from larder.operators.models import collect_histories
from larder.operators.quality import profile_columns, find_duplicate_lines
from larder.operators.series import build_daily_series
from larder.queries.inputs import InputTables
from larder.session import settings_unless_set
from larder.sources.schemas import GRAMS_COL, SALES_SCHEMA, SKU_COL
from tests.builders import line, raw_sales, rows, write_parquet


@pytest.fixture
def plan_of(spark, capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("weekday_units", ["order_date", "quantity"]),
        ("holdout_split", ["order_date", SKU_COL, "pizza_name", "quantity"]),
        (
            "daily_revenue_trend",
            ["order_date", "quantity", "unit_price", "total_price"],
        ),
    ],
)
def test_columns_are_pruned_and_parsed_once(spark, small_data, plan_of, name, columns):
    plan = plan_of(QUERIES[name](spark, small_data))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns
    assert plan.count("RLIKE(quantity") == 1


@pytest.mark.parametrize(
    "name", ["sku_model_fit", "holdout_predictions", "changepoint_prior_tuning"]
)
def test_model_fit_uses_single_arrow_operator(spark, small_data, plan_of, name):
    python_operators = [
        op
        for op in extract_plan_operators(plan_of(QUERIES[name](spark, small_data)))
        if "Python" in op
    ]
    assert python_operators == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "name",
    [
        "daily_ingredient_usage",
        "approx_ingredient_reach",
        "sku_catalog",
        "sales_rollup",
    ],
)
def test_sales_are_aggregated_before_shuffle_or_join(spark, small_data, plan_of, name):
    operators_from_sales_scan = extract_plan_operators(
        plan_of(QUERIES[name](spark, small_data))
    )
    before_shuffle = operators_from_sales_scan[
        : operators_from_sales_scan.index("Exchange")
    ]
    assert before_shuffle[-1].endswith("HashAggregate")
    assert not any("Join" in op for op in before_shuffle)


def test_profiling_scans_each_column_separately(spark, plan_of, tmp_path):
    lines = [
        line(line_id=1, order_id=None),
        line(line_id=2, quantity=" "),
        line(line_id=2),
    ]
    profile_df = profile_columns(
        spark.read.parquet(
            write_parquet(tmp_path / "sales.parquet", lines, SALES_SCHEMA)
        ),
        "sales",
    )
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan_of(profile_df))
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [
        [name] for name in SALES_SCHEMA.names
    ]
    counts = {name: counts for _, name, *counts in rows(profile_df)}
    assert counts["line_id"] == [3, 0, 0, 2, None]
    assert counts["order_id"] == [3, 1, 0, 1, None]
    assert counts["quantity"] == [3, 0, 1, 2, 1]


def can_split_skewed_join(joined_df):
    """Return whether each side reads directly from a shuffle added for the join, which Spark needs to split skew."""
    node = joined_df._jdf.queryExecution().executedPlan().executedPlan()
    while "Join" not in node.nodeName():
        node = node.children().head()
    sides = [node.left(), node.right()]
    return all(
        "ENSURE_REQUIREMENTS" in side.children().head().simpleString(100)
        for side in sides
    )


@pytest.mark.parametrize(
    "name",
    [
        "all_sources_purchase_run",
        "approx_ingredient_reach",
        "daily_ingredient_usage",
        "forecast_release_run",
        "ingredient_daily_plan",
        "model_order_holdout",
        "order_backtest",
        "order_revision_delta",
        "recipe_explosion",
        "recipe_gap_estimates",
        "service_level_order",
        "top_ingredients",
        "usage_by_recipe_version",
        "weekly_ingredient_usage",
        "weekly_order_backfill",
        "weekly_purchase_run",
    ],
)
def test_recipe_joins_support_skew_splitting(spark, small_data, monkeypatch, name):
    dataframe_cls = type(spark.range(0))
    splittable_flags = []
    original_join = dataframe_cls.join

    def join_with_skew_check(left, right, *args):
        joined_df = original_join(left, right, *args)
        if {SKU_COL, "ingredient", "grams"} <= set(
            right.columns
        ) or GRAMS_COL in right.columns:
            splittable_flags.append(can_split_skewed_join(joined_df))
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", join_with_skew_check)
    with settings_unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        QUERIES[name](spark, small_data)
    assert splittable_flags and all(splittable_flags)


def test_superseded_amendments_are_dropped_before_shuffle(spark, small_data, plan_of):
    operators = extract_plan_operators(
        plan_of(get_latest_amendments(InputTables(spark, small_data).amendments()))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_hot_key_is_fully_counted_and_aggregated_to_one_point_per_day(spark):
    duplicated_df = raw_sales(spark, [line("hot", day) for day in range(3)]).withColumn(
        "copy", explode(sequence(lit(1), lit(100_000)))
    )
    raw_df = duplicated_df.drop("copy").repartition(4)
    assert rows(
        collect_histories(build_daily_series(clean_sales(raw_df))), "history.y"
    ) == [([100_000] * 3,)]
    assert rows(
        find_duplicate_lines(raw_df), "n_rows", "n_versions", "surplus_units"
    ) == [(300_000, 3, 299_997)]
