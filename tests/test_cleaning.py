"""Tests for data cleaning and data quality reports. The dirty records are synthetic."""

import pytest

from larder.operators import catalog, quality
from larder.operators.cleaning import clean_recipes, clean_sales
from larder.plans import preparation
from larder.sources import schemas
from larder.sources.schemas import GRAMS_COL, SKU_COL, MissingColumnsError
from tests.builders import (
    assert_same_rows,
    make_date,
    make_df,
    line,
    collect_as_dict,
    make_noon_timestamp,
    raw_sales,
    make_recipe,
    recipes,
    rows,
    sales,
)

DIRTY_LINES = [
    line(line_id=1),
    line(line_id=2, order_date="13/13/2024", quantity="none", sku=None),
    line(line_id=3, quantity=0, unit_price="10", total_price="5"),
    line(line_id=4, quantity=None),
    line(line_id=5, sku=None, quantity=2, unit_price="10", total_price="19"),
    line(line_id=6, sku=None, pizza_name=None),
    line(line_id=7, sku=""),
]
EXPECTED_QUALITY_COUNTS = dict(
    raw_rows=7,
    bad_dates=1,
    bad_quantity=2,
    missing_id=2,
    price_mismatch=1,
    clean_rows=4,
)
DIRTY_RECIPES = [
    make_recipe("\ta ", "Dough\xa0", " 12"),
    make_recipe("a", "Dough", "pinch"),
    make_recipe("a", " ", -5),
    make_recipe(None, "Salt", None),
    make_recipe("b", None, 0),
]


def test_derives_sku_from_name_only_when_null(spark):
    cleaned_df = sales(spark, [*DIRTY_LINES, line(line_id=8, sku=" A ")])
    assert collect_as_dict(cleaned_df, "line_id", SKU_COL) == {
        1: "plain_m",
        5: "plain_pizza",
        6: None,
        7: "",
        8: " A ",
    }


def test_category_is_trimmed_but_size_is_not(spark):
    raw_values = [(None, None), ("  ", " s"), ("\t Veggie\n", "médium")]
    cleaned_df = sales(
        spark,
        [
            line(pizza_category=category, pizza_size=size)
            for category, size in raw_values
        ],
    )
    assert rows(cleaned_df, "pizza_category", "pizza_size") == [
        ("", " S"),
        ("Unknown", "M"),
        ("Veggie", "MÉDIUM"),
    ]


def test_corrects_totals_only_when_float_difference_exceeds_five_cents(spark):
    cases = [
        ("10", "19", 20.0),
        ("10", "20.004", 20.004),
        ("10", None, None),
        (None, "5", 5.0),
        ("10", "20.05", 20.0),
        ("1", "2.05", 2.05),
    ]
    lines = [
        line(line_id=i, quantity=2, unit_price=case[0], total_price=case[1])
        for i, case in enumerate(cases)
    ]
    assert collect_as_dict(sales(spark, lines), "line_id", "total_price") == {
        i: case[2] for i, case in enumerate(cases)
    }


def test_preserves_duplicates_and_extra_columns(spark):
    raw_df = raw_sales(spark, [line(), line()]).withColumnRenamed(
        "order_id", "shop no."
    )
    assert clean_sales(raw_df).columns == raw_df.columns
    assert clean_sales(raw_df).count() == 2


def test_clean_sales_is_idempotent(spark):
    cleaned_df = sales(spark, DIRTY_LINES)
    assert_same_rows(clean_sales(cleaned_df), cleaned_df)


def test_error_message_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="quantity, pizza_size"):
        clean_sales(raw_sales(spark, []).drop("pizza_size", "quantity"))
    with pytest.raises(MissingColumnsError, match=GRAMS_COL):
        clean_recipes(make_df(spark, [], schemas.RECIPES_SCHEMA).drop(GRAMS_COL))


def test_clean_recipes_accepts_padded_headers_and_is_idempotent(spark):
    raw_df = make_df(
        spark, DIRTY_RECIPES, schemas.RECIPE_SHEET_SCHEMA
    ).withColumnRenamed(GRAMS_COL, " Items_Qty_In_Grams\xa0")
    cleaned_df = clean_recipes(raw_df)
    assert rows(cleaned_df) == [("a", "", -5), ("a", "Dough", 0), ("a", "Dough", 12)]
    assert_same_rows(clean_recipes(cleaned_df), cleaned_df)


def test_sales_job_reports_quality_counts_and_overwrites_output(spark, folder, caplog):
    assert (
        preparation.write_clean_sales(raw_sales(spark, DIRTY_LINES), folder).counts
        == EXPECTED_QUALITY_COUNTS
    )
    assert "Kept 4 of 7" in caplog.text
    empty_result = preparation.write_clean_sales(raw_sales(spark, []), folder)
    assert empty_result.rows.count() == 0
    assert empty_result.counts == dict.fromkeys(EXPECTED_QUALITY_COUNTS, 0)


def test_missing_grams_are_counted_before_rows_are_dropped(spark, folder):
    raw_df = make_df(spark, DIRTY_RECIPES, schemas.RECIPES_SCHEMA)
    assert preparation.write_clean_recipes(raw_df, folder).counts == {
        "missing_grams": 2,
        "dropped_rows": 2,
    }
    assert rows(quality.compute_recipe_quality_counts(raw_df)) == [
        (5, 2, 2, 3, 1, 2, 1)
    ]


def test_audit_lists_findings_and_quarantines_dropped_rows_unchanged(spark, folder):
    audit_df = preparation.write_cleaning_audit(raw_sales(spark, DIRTY_LINES), folder)
    assert rows(audit_df.drop("received_at")) == [
        (2, "bad_date", "13/13/2024", None, None),
        (3, "bad_quantity", "0", None, None),
        (4, "bad_quantity", None, None, None),
        (5, "missing_id", "Plain Pizza", "plain_pizza", None),
        (5, "price_mismatch", "19", None, 20.0),
        (6, "missing_id", None, None, None),
    ]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert_same_rows(quarantine_df, raw_sales(spark, DIRTY_LINES[1:4]))
    assert collect_as_dict(quarantine_df, "line_id", "finding") == {
        2: "bad_date",
        3: "bad_quantity",
        4: "bad_quantity",
    }


def test_surplus_units_count_only_duplicates_of_valid_versions(spark):
    duplicates = [
        line(quantity=2, received_at=make_noon_timestamp(offset))
        for offset in (0, 0, 3)
    ]
    reused_id_lines = [
        line(quantity=5),
        line(order_date=None),
        line(order_date=None),
        line(quantity=-1),
        line(quantity=-1),
    ]
    duplicates_df = quality.find_duplicate_lines(
        raw_sales(spark, [*duplicates, *reused_id_lines, line(line_id=2)])
    )
    assert rows(duplicates_df) == [
        (1, 8, 4, make_noon_timestamp(0), make_noon_timestamp(3), 4.0)
    ]


def test_profiles_columns_of_empty_table(spark):
    profile_df = quality.profile_columns(
        make_df(spark, [], schemas.RECIPE_SHEET_SCHEMA), "recipes"
    )
    assert rows(profile_df.drop("table_name")) == [
        (GRAMS_COL, 0, 0, 0, 0, 0),
        ("pizza_ingredients", 0, 0, 0, 0, None),
        (SKU_COL, 0, 0, 0, 0, None),
    ]


def test_catalog_uses_most_frequent_value_and_breaks_ties_by_sort_order(spark):
    lines = [
        line("a", day, pizza_name=name)
        for day, name in enumerate([None, None, None, "b", "B"])
    ]
    catalog_df = catalog.sku_catalog(
        sales(spark, lines), recipes(spark, [("new", "Salt", 1), ("new", "Salt", 2)])
    )
    assert rows(catalog_df) == [
        ("a", "B", "Garden", "M", make_date(0), make_date(4), 5.0, 0, None),
        ("new", None, None, None, None, None, 0.0, 1, 3.0),
    ]


def test_sku_suggestion_requires_matching_name_and_size(spark):
    lines = [
        line("b"),
        line("b"),
        line("a"),
        line(None, quantity=3),
        line("B", pizza_size="L"),
    ]
    suggestions_df = catalog.suggest_skus(
        sales(spark, lines), recipes(spark, [("a", "x", 1), ("b", "x", 1)])
    )
    assert rows(suggestions_df, SKU_COL, "units", "suggested_id", "support") == [
        ("B", 1.0, None, 0),
        ("plain_pizza", 3.0, "b", 2),
    ]
