"""Test each built-in query on dirty data against its reference SQL, or for consistency with other queries."""

import functools
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.cli import QUERIES
from larder.queries import sql
from larder.sources.schemas import GRAMS_COL, SKU_COL
from tests.expected import assert_matches_statement

NON_NULL_COLUMNS = {
    "line_id",
    "received_at",
    "amendment_id",
    "amended_at",
    "sheet_id",
    "file_name",
}
DUPLICATE_FRACTIONS = {
    "pizza_sales": 0.05,
    "pizza_recipes": 0.05,
    "sales_amendments": 0.05,
    "sales_sheets": 0,
    "recipe_sheets": 0,
}


@pytest.fixture(scope="module")
def rough_data(small_data, tmp_path_factory):
    """Write shuffled copies of the small tables with extra nulls and duplicate rows injected."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(0)
    for name, duplicate_fraction in DUPLICATE_FRACTIONS.items():
        table = pq.read_table(f"{small_data}/{name}.parquet")
        rows = [
            {
                column: value
                for column, value in row.items()
                if column in NON_NULL_COLUMNS or rng.random() > 0.03
            }
            for row in table.to_pylist()
        ]
        rows += rng.choices(rows, k=int(duplicate_fraction * len(rows)))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def result(spark, rough_data):
    """Yield a result lookup by query name. Queries are precomputed concurrently, as each leaves most cores idle."""
    run_query = functools.cache(lambda name: QUERIES[name](spark, rough_data).toArrow())
    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in sorted(QUERIES)}
    yield lambda name: (
        run_query(name) if futures[name].cancel() else futures[name].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def table(result):
    return (
        lambda name, *key_columns: result(name)
        .to_pandas()
        .set_index(list(key_columns))
        .sort_index()
    )


def assert_close(actual, expected):
    pd.testing.assert_series_equal(
        actual, expected, check_names=False, check_dtype=False, rtol=1e-9
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) & sql.names()))
def test_query_matches_reference_sql(result, rough_data, name):
    assert_matches_statement(result(name), name, rough_data)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - sql.names()))
def test_estimates_are_finite(result, name):
    assert result(name).num_rows > 0
    double_columns = [
        column.drop_null()
        for column in result(name).columns
        if column.type == pa.float64()
    ]
    assert all(np.isfinite(column.to_numpy()).all() for column in double_columns)


def test_order_is_consistent_with_daily_forecast(table):
    units = (
        table("sku_forecast", SKU_COL)["yhat"].groupby(SKU_COL).sum().round(9).round()
    )
    assert_close(table("weekly_forecast", SKU_COL)["predicted_qty_week"], units)
    joined = table("clean_recipes", SKU_COL).join(units, how="inner")
    required_grams = (
        (joined[GRAMS_COL] * joined["yhat"]).groupby(joined["pizza_ingredients"]).sum()
    )
    assert_close(
        table("weekly_purchase_run", "ingredient")["required_grams"], required_grams
    )
    assert_close(table("forecast_release_run", SKU_COL)["model_units"], units)
    assert table("order_report", "field").loc["Total Ingredients", "value"] == str(
        len(required_grams)
    )


def test_digest_and_published_tables_match_weekly_run(table, result):
    top_ingredients = table("weekly_purchase_run", "rank").head(10)
    digest = table("order_digest", "position").loc[4:]
    assert digest["label"].tolist() == top_ingredients["ingredient"].tolist()
    assert digest["value"].tolist() == [
        f"{kg:.3f} kg" for kg in top_ingredients["with_buffer_kg"]
    ]
    published_counts = table("publish_run_outputs", "output_name")["n_rows"]
    assert len(published_counts) == 19
    assert {
        name: published_counts[name] for name in QUERIES if name in published_counts
    } == {
        name: result(name).num_rows
        for name in published_counts.index
        if name in QUERIES
    }


def test_cross_validation_trend_forecast_matches_gap_filled_forecast(table):
    future_rows = table("sarima_cross_validation", SKU_COL, "ds").query("y.isna()")
    trend_forecast = table("gap_filled_forecast", SKU_COL, "ds").query(
        "method == 'seasonal_trend'"
    )
    assert_close(future_rows["trend_yhat"], trend_forecast["yhat"])


def test_daily_plan_equals_forecast_times_recipe_grams(table):
    joined = (
        table("clean_recipes", SKU_COL)
        .join(table("sku_forecast", SKU_COL), how="inner")
        .reset_index()
    )
    required_grams = (
        (joined[GRAMS_COL] * joined["yhat"])
        .groupby([joined["pizza_ingredients"], joined["ds"]])
        .sum()
    )
    assert_close(
        table("ingredient_daily_plan", "ingredient", "ds")["expected_grams"],
        required_grams,
    )


def test_stored_and_reconciled_forecasts_use_same_base_models(table):
    forecast = table("sku_forecast", SKU_COL, "ds")["yhat"]
    assert_close(
        table("stored_model_forecast", SKU_COL, "ds").loc[forecast.index, "yhat"],
        forecast,
    )
    reconciled = table("category_reconciled_forecast", SKU_COL, "ds")
    assert_close(reconciled["base_yhat"], forecast)
    category_groups = reconciled.groupby(["pizza_category", "ds"])
    assert_close(
        category_groups["reconciled_yhat"].sum(), category_groups["category_yhat"].max()
    )


def test_mape_scores_match_holdout_predictions(table):
    holdout = table("holdout_predictions", SKU_COL)
    mape_by_sku = (
        ((holdout["y"] - holdout["yhat"]).abs() / holdout["y"]).groupby(SKU_COL).mean()
    )
    assert mape_by_sku.index.equals(
        table("forecast_coverage", SKU_COL).query("mape_defined").index
    )
    assert_close(table("model_evaluation", SKU_COL)["mape"].dropna(), mape_by_sku)
    assert_close(table("model_selection", SKU_COL)["seasonal_mape"], mape_by_sku)
    assert_close(
        table("changepoint_prior_tuning", "prior_scale", SKU_COL).loc[0.1, "mape"],
        mape_by_sku,
    )
    assert (
        table("order_report", "field").loc["Overall MAPE (%)", "value"]
        == f"{mape_by_sku.mean():.2%}"
    )
