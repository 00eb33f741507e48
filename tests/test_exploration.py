"""Tests for exploratory analysis tables, rankings and the daily series."""

import pytest
from pyspark.sql.functions import spark_partition_id

from larder.operators import exploration
from larder.operators.ranking import add_rank
from larder.operators.series import (
    build_daily_series,
    detect_demand_spikes,
    fill_series_gaps,
    holdout_split,
    get_latest_day,
)
from larder.sources.schemas import SKU_COL
from tests.builders import make_date, line, collect_as_dict, rows, sales, series


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("within", [(), ("side",)])
def test_ranks_are_consecutive_across_partitions_and_ties(
    spark, many_partitions, within
):
    df = spark.range(600).selectExpr(
        "id", "int(id % 5 = 0) AS side", "double(if(id % 3 = 0, 9, id % 17)) AS n"
    )
    ranked_df = add_rank(df, "n", "id", within, running_total=True)
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    sorted_pdf = (
        ranked_df.toPandas()
        .assign(everything=0)
        .sort_values(["n", "id"], ascending=[False, True])
    )
    groups = sorted_pdf.groupby(["everything", *within])
    assert sorted_pdf["rank"].tolist() == (groups.cumcount() + 1).tolist()
    assert sorted_pdf["running_total"].tolist() == groups["n"].cumsum().tolist()


def test_moving_average_window_spans_rows_not_calendar_days(spark):
    days = [0, 1, 2, 5, 6, 7, 8, 20]
    lines = [
        line(on=day, total_price=str(revenue) if revenue else None)
        for revenue, day in enumerate(days)
    ]
    trend = rows(
        exploration.daily_revenue_trend(sales(spark, lines)), "revenue", "rolling_7"
    )
    assert trend == [*((revenue, None) for revenue in range(6)), (6, 3), (7, 4)]


def test_shares_are_null_without_revenue(spark):
    shares_df = exploration.category_revenue_share(
        sales(spark, [line(pizza_category=name) for name in "aB"])
    )
    assert rows(shares_df) == [(1, "B", 0, None), (2, "a", 0, None)]


def test_top_products_breaks_ties_at_limit_by_name(spark):
    lines = [line(pizza_name=name) for name in ("z", "z", "é", "b", None, None, None)]
    assert rows(exploration.top_products(sales(spark, lines), limit=2)) == [
        (1, "z", 2),
        (2, "b", 1),
    ]


def test_weekdays_without_sales_are_null(spark):
    weekday_rows = rows(
        exploration.weekday_units(sales(spark, [line(on=3, quantity=2)]))
    )
    assert [row[2] for row in weekday_rows] == [None, None, None, 2, None, None, None]
    assert [row[1] for row in weekday_rows if row[3]] == [
        "Friday",
        "Saturday",
        "Sunday",
    ]


def test_heatmap_uses_zero_for_empty_hours_and_null_for_empty_weekdays(spark):
    lines = [line(order_time="18:30:00", quantity=2), line(on=1, order_time="noon")]
    heatmap_df = exploration.weekday_hour_heatmap(
        exploration.add_sale_hour(sales(spark, lines))
    )
    monday, *other_days = rows(exploration.pivot_heatmap(heatmap_df))
    assert monday == (0, "Monday", *[0] * 18, 2, *[0] * 5)
    assert [row[2:] for row in other_days] == [(None,) * 24] * 6


def test_histogram_includes_upper_bound_and_widens_single_price_range(spark):
    prices = [
        ("S", "5"),
        ("S", "5"),
        ("M", "10"),
        ("M", "20"),
        ("M", None),
        ("Family", "30"),
    ]
    lines = [line(pizza_size=size, unit_price=price) for size, price in prices]
    bins = rows(
        exploration.price_histogram(
            exploration.count_lines_by_price(sales(spark, lines))
        )
    )
    assert len(bins) == 60
    assert [(row[0], row[1], row[4]) for row in bins if row[4]] == [
        ("M", 0, 1),
        ("M", 29, 1),
        ("S", 15, 2),
    ]
    assert (bins[30][2], bins[59][3]) == (4.5, 5.5)


def test_rollup_counts_distinct_order_ids_per_group(spark):
    order_ids = [0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), None]
    lines = [
        line(on=day, order_id=order_id, pizza_size=size)
        for order_id in order_ids
        for day in (0, 31)
        for size in "SM"
    ]
    rollup_df = exploration.sales_rollup(
        sales(spark, [*lines, line(order_id=None, pizza_size="all")])
    )
    assert rows(rollup_df.filter("n_orders != 8")) == [
        (3, "2024-01", "Garden", "ALL", 1, 1, 0, 0)
    ]
    assert collect_as_dict(rollup_df.groupBy("depth").count(), "depth", "count") == {
        0: 1,
        1: 2,
        2: 2,
        3: 5,
    }


def test_daily_series_merges_date_formats_and_groups_by_exact_sku(spark):
    lines = [
        line("a"),
        line("a", order_date="1/1/2024"),
        line("a "),
        line(None, pizza_name=None),
    ]
    assert rows(build_daily_series(sales(spark, lines))) == [
        ("a", make_date(0), 2),
        ("a ", make_date(0), 1),
    ]


def test_fills_gaps_from_first_sale_to_global_max_date(spark):
    series_df = series(spark, a={0: 2, 2: 1}, b={3: 5})
    assert rows(fill_series_gaps(series_df, get_latest_day(series_df))) == [
        ("a", make_date(0), 2, False),
        ("a", make_date(1), 0, True),
        ("a", make_date(2), 1, False),
        ("a", make_date(3), 0, True),
        ("b", make_date(3), 5, False),
    ]


def test_holds_out_last_week_per_sku(spark):
    split_df = holdout_split(series(spark, a={3: 1, 4: 1, 10: 1}, b={50: 1}))
    assert rows(split_df, SKU_COL, "ds", "split", "train_days") == [
        ("a", make_date(3), "train", 1),
        ("a", make_date(4), "validate", 1),
        ("a", make_date(10), "validate", 1),
        ("b", make_date(50), "validate", 0),
    ]


def test_spike_requires_min_history_and_demand_above_three_times_median(spark):
    series_df = series(
        spark,
        early=[1] * 19 + [99],
        level=[1, 2] * 10 + [4.5],
        spike=[9] * 40 + [1, 2] * 14 + [6],
    )
    assert rows(detect_demand_spikes(series_df)) == [
        ("spike", make_date(68), 6, 28, 1.5, 4)
    ]
