"""Test the boundary conditions of business rules against hand-calculated results."""

import pyarrow as pa

from larder.operators import coverage, exploration, forecasting, quality, replay, usage
from larder.operators.catalog import impute_recipe_gaps, sku_catalog
from larder.operators.series import (
    get_latest_day,
    compute_sku_totals,
    rank_skus_by_volume,
)
from larder.plans.all_sources_run import run_all_sources
from larder.plans.release_run import release_forecast
from larder.queries import intake, orders, updates
from larder.sources import schemas
from larder.sources.schemas import SKU_COL
from tests.builders import (
    RECIPE_HEADER,
    SALES_HEADER,
    make_amendment,
    make_date,
    make_df,
    line,
    collect_as_dict,
    make_noon_timestamp,
    raw_sales,
    read_csv,
    make_recipe,
    recipes,
    rows,
    sales,
    series,
    make_sheet,
    write_parquet,
)


def create_data_folder(path, lines, recipe_rows=(), amendments=(), recipe_sheets=()):
    write_parquet(path / "pizza_sales.parquet", lines, schemas.SALES_SCHEMA)
    write_parquet(
        path / "pizza_recipes.parquet",
        [make_recipe(*row) for row in recipe_rows],
        schemas.RECIPES_SCHEMA,
    )
    write_parquet(
        path / "sales_amendments.parquet", amendments, schemas.AMENDMENTS_SCHEMA
    )
    write_parquet(
        path / "recipe_sheets.parquet", recipe_sheets, schemas.SHEET_UPLOAD_SCHEMA
    )
    return str(path)


def test_week_is_covered_when_buffered_order_equals_usage(spark):
    weekly_usage = pa.table(
        {
            "ingredient": ["x"] * 3,
            "prev_grams": [None, 100.0, 110.0],
            "used_grams": [100.0, 110.0, 50.0],
        }
    )
    assert rows(
        usage.evaluate_safety_buffers(spark.createDataFrame(weekly_usage), (0, 10))
    ) == [
        ("x", 0, 2, 1, 60, 10),
        ("x", 10, 2, 2, 71, 0),
    ]


def test_year_ago_usage_uses_52_week_lag(spark):
    series_df = series(spark, a={0: 3, 7: 4, 7 * 53 + 6: 1})
    weekly_usage_df = usage.build_weekly_usage_history(
        series_df, recipes(spark, [("a", "Salt", 10)]), get_latest_day(series_df)
    )
    assert rows(weekly_usage_df, "week_end", "year_ago_grams")[-3:] == [
        (make_date(363), None),
        (make_date(370), 30),
        (make_date(377), 40),
    ]


def test_backtest_uses_point_in_time_data_and_scores_complete_weeks(spark):
    lines = [
        line("a", 0, 2),
        line("a", 1, 50, received_at=make_noon_timestamp(7)),
        line("a", 13, 20),
    ]
    arrivals_df = replay.aggregate_weekly_arrivals(raw_sales(spark, lines))
    backtest_df = replay.order_backtest(
        arrivals_df, recipes(spark, [("a", "Salt", 10)])
    )
    assert rows(backtest_df) == [(make_date(7), "Salt", 154, 200, 0, 46)]


def test_order_revision_delta_reports_added_removed_and_changed_ingredients(
    spark, tmp_path
):
    data_dir = create_data_folder(
        tmp_path,
        [line("a", line_id=1), line("b", line_id=2)],
        [("a", "Salt", 10), ("b", "Ham", 20)],
        [make_amendment(1, line_id=1, at=1, sku="a", quantity=3)],
        [make_sheet(1, f"{RECIPE_HEADER}\nb,Figs,5")],
    )
    assert rows(updates.order_revision_delta(spark, data_dir)) == [
        ("Figs", None, 38, None, 2, 38),
        ("Ham", 154, None, 1, None, -154),
        ("Salt", 77, 231, 2, 1, 154),
    ]


def test_settings_determine_which_skus_are_modelled_truncated_and_dropped(spark):
    totals_df = compute_sku_totals(
        series(spark, fresh=[1] * 10, fading=[1] * 4, gone=[1] * 3, sparse=[5] * 2)
    )
    assert rows(
        coverage.sweep_settings(totals_df, horizons=(7, 8), min_histories=(3, 4))
    ) == [
        (7, 3, 1, 3, 1, 1, 15, 17),
        (7, 4, 2, 2, 0, 1, 22, 14),
        (8, 3, 1, 3, 0, 2, 19, 17),
        (8, 4, 2, 2, 0, 1, 26, 14),
    ]


def test_volume_ranking_breaks_ties_by_sku_and_counts_days_to_global_last_sale(spark):
    assert rows(
        rank_skus_by_volume(series(spark, b={0: 1, 1: 1}, a={3: 2}, c={1: 6}))
    ) == [
        (1, "c", 6, 0.6, 1, 3, 6, 2),
        (2, "a", 2, 0.8, 1, 1, 2, 2),
        (3, "b", 2, 1.0, 2, 4, 1, 0.5),
    ]


def test_monthly_units_aggregate_same_month_across_years(spark):
    lines = [
        line(on=30),
        line(on=31, quantity=2),
        line(on=366, quantity=4),
        line(pizza_category=None),
    ]
    monthly_units_df = exploration.monthly_category_units(sales(spark, lines))
    assert rows(monthly_units_df) == [
        (1, "Garden", 5),
        (1, "Unknown", 1),
        (2, "Garden", 2),
    ]


def test_mean_fallback_applies_only_below_20_sale_days(spark):
    forecast_df = forecasting.build_mean_fallback_forecast(
        compute_sku_totals(series(spark, short=[10] * 19, enough=[1] * 20))
    )
    assert rows(forecast_df) == [
        ("short", make_date(day), 10, 7, 13, "mean_fallback") for day in range(20, 27)
    ]


def test_unmatched_skus_excludes_modelled_skus_inactive_for_a_week(spark, tmp_path):
    lines = [
        line(sku, day)
        for sku, sale_days in (("idle_six", 21), ("idle_seven", 20), ("sparse", 1))
        for day in range(sale_days)
    ]
    data_dir = create_data_folder(
        tmp_path, [*lines, line("known", 26)], [("known", "Salt", 1)]
    )
    assert rows(orders.unmatched_skus(spark, data_dir)) == [
        ("idle_six", 21, 21, make_date(20)),
        ("sparse", 1, 1, make_date(0)),
    ]
    assert rows(intake.input_shapes(spark, data_dir)) == [
        ("pizza_recipes", 1, 4),
        ("pizza_sales", 43, 12),
    ]


def test_column_profile_distinguishes_null_blank_and_unparseable_values(spark):
    recipe_rows = [
        ("a", "Salt", "1"),
        ("a", " ", " 1"),
        ("A", None, "40 g"),
        (None, "", ""),
        ("a", "Salt", None),
    ]
    raw_df = make_df(
        spark, [make_recipe(*row) for row in recipe_rows], schemas.RECIPE_SHEET_SCHEMA
    )
    assert rows(quality.profile_columns(raw_df, "recipes").drop("table_name")) == [
        (schemas.GRAMS_COL, 5, 1, 1, 4, 2),
        ("pizza_ingredients", 5, 1, 2, 3, None),
        (SKU_COL, 5, 1, 0, 2, None),
    ]


def test_imputes_recipe_gaps_from_other_sizes_scaled_by_weight(spark):
    size_by_sku = {
        "fig_s": "S",
        "fig_m": "M",
        "fig_l": "L",
        "fig_xl": "XL",
        "ham_l": "L",
    }
    sales_df = sales(
        spark,
        [
            line(sku, quantity=2, pizza_name=sku[:3], pizza_size=size)
            for sku, size in size_by_sku.items()
        ],
    )
    valid_recipe_rows = [
        ("fig_s", "Figs", 4),
        ("fig_s", "Figs", 6),
        ("fig_s", "Dough", 90),
    ]
    valid_recipe_rows += [("fig_m", "Dough", 200), ("ham_l", "Ham", 400)]
    recipes_df = recipes(
        spark,
        [
            *valid_recipe_rows,
            ("fig_m", "Figs", "pinch"),
            ("ham_l", "Salt", -1),
            ("unsold", "Figs", 0),
        ],
    )
    assert rows(impute_recipe_gaps(sku_catalog(sales_df, recipes_df), recipes_df)) == [
        ("fig_l", "Dough", "no_recipe", 2, 380, 760),
        ("fig_l", "Figs", "no_recipe", 1, 40, 80),
        ("fig_m", "Figs", "no_grams", 1, 20, 40),
        ("fig_xl", "Dough", "no_recipe", 2, None, None),
        ("fig_xl", "Figs", "no_recipe", 1, None, None),
        ("ham_l", "Salt", "no_grams", 0, None, None),
    ]


def test_release_falls_back_to_mean_only_for_short_histories(spark, folder):
    rising_units = [0.1] * 290 + [0.1 + day for day in range(75)]
    series_df = series(
        spark,
        a_year=rising_units,
        rising=dict(enumerate(rising_units[1:], 1)),
        flat=dict.fromkeys(range(340, 362), 2),
    )
    screened_df = release_forecast(
        series_df,
        recipes(spark, [("rising", "Salt", 4), ("rising", "Salt", 6)]),
        folder,
    )
    assert rows(screened_df, SKU_COL, "screened", "verdict") == [
        ("a_year", False, "ok"),
        ("flat", True, "ok"),
        ("rising", True, "too_high"),
    ]
    model_units = collect_as_dict(screened_df, SKU_COL, "model_units")
    mean_units = round(7 * sum(rising_units[1:]) / 364)
    assert collect_as_dict(screened_df, SKU_COL, "released_units") == {
        "a_year": model_units["a_year"],
        "flat": 8,
        "rising": mean_units,
    }
    assert collect_as_dict(screened_df, SKU_COL, "change_grams") == {
        "a_year": 0,
        "flat": 0,
        "rising": 10 * (mean_units - model_units["rising"]),
    }
    assert [
        float(record["required_grams"])
        for record in read_csv(f"{folder}/purchase_order")
    ] == [10 * mean_units]
    assert [record[SKU_COL] for record in read_csv(f"{folder}/replaced_skus")] == [
        "rising"
    ]


def test_builds_purchase_order_from_all_sources(spark, folder):
    recipe_rows = [
        make_recipe("daily", "Dough", 100),
        make_recipe("rare", "Ham", 9),
        make_recipe("voided", "Salt", 1),
    ]
    lines = [line("daily", day, 2, line_id=day) for day in range(19)]
    lines += [line("rare", line_id=50), line("voided", line_id=51)]
    amendments = [
        make_amendment(1, line_id=50, at=1, sku="rare", quantity=3),
        make_amendment(2, line_id=51, at=1, kind="void"),
        make_amendment(3, line_id=0, at=1, kind="hold"),
    ]
    sales_csv = (
        f"{SALES_HEADER}\n1/20/2024,,daily,,2,,,,\n1/1/2024,,rare,,1,,,,\nragged"
    )
    order_df = run_all_sources(
        raw_sales(spark, lines),
        make_df(spark, recipe_rows, schemas.RECIPES_SCHEMA),
        make_df(spark, amendments, schemas.AMENDMENTS_SCHEMA),
        make_df(
            spark,
            [
                make_sheet(1, sales_csv),
                make_sheet(2, sales_csv),
                make_sheet(3, "no header"),
            ],
            schemas.SHEET_UPLOAD_SCHEMA,
        ),
        make_df(
            spark,
            [make_sheet(1, f"{RECIPE_HEADER}\nrare,Dough,10")],
            schemas.SHEET_UPLOAD_SCHEMA,
        ),
        folder,
    )
    assert rows(order_df) == [(1, "Dough", 2, 3, 280, 1680, 1848, 1.848)]
    method_by_sku = {
        record[SKU_COL]: record["method"]
        for record in read_csv(f"{folder}/model_evaluation")
    }
    assert method_by_sku == {"rare": "mean_fallback", "daily": "seasonal_trend"}
    quarantined_df = spark.read.parquet(f"{folder}/quarantine/amendments")
    assert rows(quarantined_df, "amendment_id", "reason") == [(3, "unknown_kind")]
    assert rows(
        spark.read.parquet(f"{folder}/quarantine/sales_records"), "sheet_id", "reason"
    ) == [
        (1, "ragged_record"),
        (2, "ragged_record"),
        (3, "missing_columns"),
    ]
