"""Tests that each CLI command runs its job with the given options."""

import pytest

from larder.cli import main
from larder.plans.backfill import OrderArchive
from larder.plans.corrections import StoredSales
from larder.sources import schemas
from larder.streaming.totals import DraftOrder
from tests.builders import (
    RECIPE_HEADER,
    make_amendment,
    make_date,
    line,
    read_csv,
    make_recipe,
    rows,
    write_parquet,
)


@pytest.fixture
def sales(tmp_path):
    lines = [line("a", 0, 2, line_id=1), line("a", 8, 4, line_id=2)]
    return write_parquet(tmp_path / "pizza_sales.parquet", lines, schemas.SALES_SCHEMA)


@pytest.fixture
def recipes(tmp_path):
    return write_parquet(
        tmp_path / "pizza_recipes.parquet",
        [make_recipe("a", "Salt", 10)],
        schemas.RECIPES_SCHEMA,
    )


def test_explore(spark, sales, folder):
    main(["explore", "--sales", sales, "--output", folder])
    assert rows(spark.read.parquet(f"{folder}/top_products")) == [(1, "Plain Pizza", 6)]


def test_load_sheets(spark, tmp_path, folder):
    (tmp_path / "upload.csv").write_text(f"{RECIPE_HEADER}\na,Salt,1\n")
    main(["load-sheets", "recipe", "--sheets", str(tmp_path), "--output", folder])
    assert rows(
        spark.read.parquet(f"{folder}/rows"), *schemas.RECIPE_SHEET_SCHEMA.names
    ) == [("a", "Salt", "1")]


def test_amend(spark, sales, tmp_path, folder):
    amendments_path = write_parquet(
        tmp_path / "voids.parquet",
        [make_amendment(1, line_id=1, at=9, kind="void")],
        schemas.AMENDMENTS_SCHEMA,
    )
    main(
        ["amend", "--sales", sales, "--amendments", amendments_path, "--output", folder]
    )
    assert rows(StoredSales(spark, folder).table.read(), "line_id") == [(2,)]


def test_train_then_forecast(spark, sales, tmp_path, folder):
    main(["train", "--sales", sales, "--models", f"{tmp_path}/models"])
    main(
        [
            "forecast",
            "--models",
            f"{tmp_path}/models",
            "--output",
            folder,
            "--days",
            "2",
        ]
    )
    assert [record["yhat"] for record in read_csv(f"{folder}/daily_forecast")] == [
        "3.0",
        "3.0",
    ]


def test_backfill(spark, sales, recipes, folder):
    main(
        [
            "backfill",
            "--sales",
            sales,
            "--recipes",
            recipes,
            "--output",
            folder,
            "--last",
            "2024-01-08",
        ]
    )
    assert rows(OrderArchive(spark, folder).read()) == [
        (make_date(7), 1, "Salt", 140, 154, 0.154)
    ]


def test_follow(spark, sales, recipes, folder):
    with pytest.raises(SystemExit, match="needs --recipes"):
        main(["follow", "order", "--feed", sales, "--output", folder])
    main(
        [
            "follow",
            "order",
            "--feed",
            sales,
            "--recipes",
            recipes,
            "--output",
            folder,
            "--safety-buffer",
            "0.5",
        ]
    )
    assert rows(DraftOrder(spark, folder, recipes=None).result()) == [
        (1, "Salt", 210, 315, 0.315)
    ]


def test_query(spark, sales, tmp_path, folder):
    main(["query", "top_skus", "--data", str(tmp_path), "--output", folder])
    assert rows(spark.read.parquet(f"{folder}/top_skus")) == [(1, "a", 6)]


def test_query_preserves_job_side_outputs(spark, sales, recipes, tmp_path, folder):
    for query_name in ("model_order_holdout", "order_report"):
        main(["query", query_name, "--data", str(tmp_path), "--output", folder])
    forecast = read_csv(f"{folder}/jobs/model_order_holdout/weekly_forecast")
    assert forecast == [{schemas.SKU_COL: "a", "predicted_qty_week": "14"}]
    assert read_csv(f"{folder}/jobs/order_report/Digest")[-1]["value"] == "0.231 kg"


def test_release(spark, sales, recipes, folder):
    main(
        [
            "release",
            "--sales",
            sales,
            "--recipes",
            recipes,
            "--output",
            folder,
            "--horizon-days",
            "2",
        ]
    )
    assert [
        record["required_grams"] for record in read_csv(f"{folder}/purchase_order")
    ] == ["60.0"]


def test_all_sources_run_without_updates_matches_weekly_order(
    spark, sales, recipes, tmp_path, folder
):
    (tmp_path / "uploads").mkdir()
    update_args = [
        "--amendments",
        write_parquet(tmp_path / "none.parquet", [], schemas.AMENDMENTS_SCHEMA),
    ]
    update_args += [
        "--sales-sheets",
        f"{tmp_path}/uploads",
        "--recipe-sheets",
        f"{tmp_path}/uploads",
    ]
    main(
        [
            "all-sources-run",
            "--sales",
            sales,
            "--recipes",
            recipes,
            *update_args,
            "--output",
            folder,
        ]
    )
    assert [
        record["with_buffer_grams"] for record in read_csv(f"{folder}/purchase_order")
    ] == ["231.0"]
