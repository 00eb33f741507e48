"""End-to-end tests for the weekly purchase job."""

import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.types import StructType

from larder.cli import main
from larder.plans.publication import publish_run
from larder.plans.purchase_run import run_purchase
from larder.sources import schemas
from larder.sources.schemas import SKU_COL
from tests.builders import (
    RECIPE_HEADER,
    SALES_HEADER,
    line,
    read_csv,
    make_recipe,
    rows,
    write_parquet,
)

RECIPE_ROWS = [
    ("daily", "Dough", 200),
    ("daily", 'Peppers, "Hot"', 12.5),
    ("rare", "Dough", 150),
    ("rare", "Figs", 5),
]
DEMAND = np.random.default_rng(6).poisson(9, 400) + 1
SALES_LINES = [
    *(line("daily", day, quantity) for day, quantity in enumerate(DEMAND)),
    line("rare", 3, 2),
    line(" padded", 3),
    line("daily", 3, quantity=0),
]


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    return (
        write_parquet(
            input_dir / "pizza_sales.parquet", SALES_LINES, schemas.SALES_SCHEMA
        ),
        write_parquet(
            input_dir / "pizza_recipes.parquet",
            [make_recipe(*row) for row in RECIPE_ROWS],
            schemas.RECIPES_SCHEMA,
        ),
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("run"))


@pytest.fixture(scope="module")
def plan(spark, paths, output):
    return run_purchase(spark, *paths, output, generated_at=datetime(2025, 2, 4, 6, 30))


def test_written_order_is_consistent_with_written_forecast(plan, output):
    units = {
        record[SKU_COL]: int(record["predicted_qty_week"])
        for record in read_csv(f"{output}/weekly_forecast")
    }
    assert (units["rare"], units[" padded"]) == (14, 7)
    required_grams = Counter()
    for sku, ingredient, grams in RECIPE_ROWS:
        required_grams[ingredient] += units[sku] * grams
    expected = [
        (rank, ingredient, grams, round(grams * 1.1), round(grams * 1.1) / 1000)
        for rank, (ingredient, grams) in enumerate(
            required_grams.most_common(), start=1
        )
    ]
    written_rows = [
        tuple(record.values()) for record in read_csv(f"{output}/purchase_order")
    ]
    assert (
        [(int(rank), name, *map(float, grams)) for rank, name, *grams in written_rows]
        == expected
        == rows(plan.order)
    )


def test_summary_matches_model_evaluation(plan, output):
    (mape_pct,) = [
        record["mape_pct"]
        for record in read_csv(f"{output}/model_evaluation")
        if record["mape"]
    ]
    assert [
        tuple(record.values()) for record in read_csv(f"{output}/report/Summary")
    ] == [
        ("Report Generated", "2025-02-04 06:30"),
        ("Forecast Period", "2025-02-04  to  2025-02-10"),
        ("Forecast Horizon", "7 days"),
        ("Total SKUs Modelled", "3"),
        ("Seasonal Models", "1"),
        ("Mean-Fallback Models", "2"),
        ("Overall MAPE (%)", f"{float(mape_pct):.2f}%"),
        ("Safety Buffer Applied", "10%"),
        ("Total Ingredients", "3"),
    ]
    assert [
        tuple(record.values()) for record in read_csv(f"{output}/report/Digest")
    ] == [
        ("1", "summary", "Forecast horizon", "7 days"),
        ("2", "summary", "Overall MAPE", f"{float(mape_pct):.2f}%"),
        ("3", "summary", "Total unique ingr.", "3"),
        *(
            (str(3 + rank), "ingredient", name, f"{kg:.3f} kg")
            for rank, name, *_, kg in rows(plan.order)
        ),
    ]


def test_all_sheets_and_analysis_tables_are_written(plan, output):
    headers = {
        name: list(read_csv(f"{output}/report/{name}")[0])
        for name in os.listdir(f"{output}/report")
    }
    assert headers == {
        "Digest": ["position", "section", "label", "value"],
        "Summary": ["Field", "Value"],
        "Purchase Order": [
            "#",
            "Ingredient",
            "Base Requirement (g)",
            "Order Qty incl. 10% Buffer (g)",
            "Order Qty (kg)",
        ],
        "Forecast by SKU": ["Pizza SKU", "Predicted Units (Next Week)"],
        "Model Evaluation": ["Pizza SKU", "MAPE (%)", "Method"],
    }
    assert len(os.listdir(f"{output}/analysis")) == 10


def test_data_quality_issues_are_reported(spark, plan, output):
    assert rows(spark.read.parquet(f"{output}/quality/unmatched_skus")) == [
        (" padded", 7)
    ]
    assert rows(spark.read.parquet(f"{output}/quality/sales_counts")) == [
        (403, 0, 1, 0, 0, 402)
    ]


def test_run_without_reports_raises_if_stale_reports_exist(spark, paths, plan, output):
    with pytest.raises(FileExistsError):
        run_purchase(spark, *paths, output, with_reports=False)


def test_rerun_from_csv_with_new_settings_overwrites_outputs(
    spark, paths, tmp_path, folder, capsys
):
    run_purchase(spark, *paths, folder)
    (tmp_path / "sales.csv").write_text(f"{SALES_HEADER}\n1/5/2024,,rare,,2,,,,\n")
    (tmp_path / "recipes.csv").write_text(f"{RECIPE_HEADER}\nrare,Figs,5\n")
    input_args = [
        "--sales",
        f"{tmp_path}/sales.csv",
        "--recipes",
        f"{tmp_path}/recipes.csv",
    ]
    main(
        [
            "purchase-run",
            *input_args,
            "--output",
            folder,
            "--horizon-days",
            "10",
            "--safety-buffer",
            "0.29",
        ]
    )
    (order_row,) = read_csv(f"{folder}/report/Purchase Order")
    assert order_row["Order Qty incl. 29% Buffer (g)"] == "129.0"
    (forecast_row,) = read_csv(f"{folder}/report/Forecast by SKU")
    assert forecast_row == {"Pizza SKU": "rare", "Predicted Units (Next 10 Days)": "20"}
    assert {"Field": "Overall MAPE (%)", "Value": "N/A"} in read_csv(
        f"{folder}/report/Summary"
    )
    assert [record["position"] for record in read_csv(f"{folder}/report/Digest")] == [
        "1",
        "3",
        "4",
    ]
    assert capsys.readouterr().out.endswith(
        "Forecast horizon: 10 days\nTotal unique ingr.: 1\nFigs: 0.129 kg\n"
    )
    assert (
        len(read_csv(f"{folder}/purchase_order"))
        == len(read_csv(f"{folder}/model_evaluation"))
        == 1
    )


def test_publish_lists_outputs_and_preserves_unrelated_files(
    spark, paths, tmp_path, capsys
):
    recipe_records = [
        make_recipe(*row) for row in [*RECIPE_ROWS, ("rare", "Two\nlines", 1)]
    ]
    recipes_path = write_parquet(
        tmp_path / "recipes.parquet", recipe_records, schemas.RECIPES_SCHEMA
    )
    output_dir = tmp_path / "run"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("mine")
    manifest = rows(publish_run(spark, paths[0], recipes_path, str(output_dir)))
    counts = {
        name: n_rows
        for name, location, n_rows in manifest
        if (output_dir / location).is_dir()
    }
    assert len(counts) == 19
    assert (
        counts["purchase_order"]
        == counts["sheet_purchase_order"]
        == counts["top_ingredients"]
        == 4
    )
    assert (
        counts["order_digest"],
        counts["sales_quarantine"],
        counts["holdout_weekly_forecast"],
    ) == (7, 1, 3)
    assert (output_dir / "notes.txt").read_text() == "mine"
    assert f"Outputs are in {output_dir}" in capsys.readouterr().out
    log_text = (output_dir / "run.log").read_text()
    assert (
        "Kept 402 of 403 order lines" in log_text
        and "no recipe, led by ' padded'" in log_text
    )


def test_missing_column_fails_run_before_writing(spark, paths, tmp_path, folder):
    incomplete_path = write_parquet(
        tmp_path / "recipes.parquet", [], StructType(schemas.RECIPES_SCHEMA.fields[:3])
    )
    with pytest.raises(SystemExit, match=schemas.GRAMS_COL):
        main(
            [
                "purchase-run",
                "--sales",
                paths[0],
                "--recipes",
                incomplete_path,
                "--output",
                folder,
            ]
        )
    assert not os.path.exists(folder)
