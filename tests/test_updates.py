"""Test that stored tables reach the same state whether updates are batched, replayed or interrupted."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, get_json_object

from larder.operators.amendments import build_series_before_and_after, diff_series
from larder.operators.forecasting import build_daily_forecast, weekly_forecast
from larder.operators.recipe_versions import (
    extract_recipe_revisions,
    compute_usage_by_version,
)
from larder.plans.backfill import OrderArchive
from larder.plans.corrections import StoredSales, StoredSeries
from larder.plans.forecast_run import train_models
from larder.plans.model_store import ModelStore
from larder.plans.uploads import SeriesWithSheets, StoredRecipes
from larder.queries import updates
from larder.queries.inputs import InputTables
from larder.settings import Settings
from larder.sources import schemas
from larder.sources.schemas import SKU_COL
from tests.builders import (
    RECIPE_HEADER,
    SALES_HEADER,
    make_amendment,
    assert_same_rows,
    make_date,
    make_df,
    line,
    collect_as_dict,
    get_month_partition,
    make_noon_timestamp,
    partitioned_write_plan,
    partitions_read,
    physical_plan,
    plans_written,
    raw_sales,
    recipes,
    rows,
    series,
    make_sheet,
    stopped_at,
)

LINES = [
    line("a", 0, 1, line_id=1),
    line("a", 0, 1, line_id=1),
    line("a", 1, "1e30", line_id=2),
    line("a", 1, 3, line_id=3),
    line("a", 1, 3, line_id=3),
    line("b", 2, "two", line_id=4),
    line("b", 3, 5, line_id=5),
]
AMENDMENTS = [
    make_amendment(10, line_id=1, at=5, sku="c", on=9, quantity=7),
    make_amendment(11, line_id=2, at=5, kind="void"),
    make_amendment(12, line_id=3, at=5, kind="VOID"),
    make_amendment(13, line_id=4, at=5, kind="void"),
    make_amendment(14, line_id=4, at=5, sku="b", on=2, quantity=2),
    make_amendment(15, line_id=5, at=5, sku="b", on=3, quantity=5),
    make_amendment(16, line_id=98, at=5, kind="void"),
    make_amendment(17, line_id=99, at=5, kind=None),
    make_amendment(9, line_id=1, at=6, sku="b", on=0, quantity=4),
]
AMENDED_SERIES = [
    ("a", make_date(1), 6),
    ("b", make_date(0), 4),
    ("b", make_date(2), 2),
    ("b", make_date(3), 5),
]


def create_amendments_df(spark, amendments):
    return make_df(spark, amendments, schemas.AMENDMENTS_SCHEMA)


def create_sheets_df(spark, *sheets):
    return make_df(spark, sheets, schemas.SHEET_UPLOAD_SCHEMA)


@pytest.mark.parametrize(
    "batches",
    [[AMENDMENTS * 2], [AMENDMENTS[4:], AMENDMENTS[:5]]],
    ids=["one", "reversed"],
)
def test_merge_applies_latest_amendment_per_line_regardless_of_batching(
    spark, folder, batches
):
    store = StoredSales(spark, folder)
    store.start_from(raw_sales(spark, LINES))
    with stopped_at(store.table, "merge"):
        store.merge(create_amendments_df(spark, batches[0]))
    for batch in batches:
        store = StoredSales(spark, folder)
        store.start_from(raw_sales(spark, LINES))
        store.merge(create_amendments_df(spark, batch))
    assert rows(
        store.table.read(), "line_id", "quantity", "received_at", "amended"
    ) == [
        (1, "4", make_noon_timestamp(6), True),
        (3, "3", make_noon_timestamp(1), False),
        (3, "3", make_noon_timestamp(1), False),
        (4, "2", make_noon_timestamp(5), True),
        (5, "5", make_noon_timestamp(5), True),
    ]
    assert rows(store.log.quarantine.read(), "amendment_id") == [(12,), (17,)]


def test_amend_series_reports_only_net_changes_and_is_idempotent(spark, folder):
    store = StoredSeries(spark, folder)
    store.start_from(raw_sales(spark, LINES))
    assert rows(store.amend(create_amendments_df(spark, AMENDMENTS))) == [
        ("a", make_date(0), "delete", 2, None),
        ("a", make_date(1), "update", 1e30, 6),
        ("b", make_date(0), "insert", None, 4),
        ("b", make_date(2), "insert", None, 2),
    ]
    assert rows(store.amend(create_amendments_df(spark, AMENDMENTS))) == []
    assert rows(store.table.read()) == AMENDED_SERIES


def test_later_amendment_supersedes_earlier_one_after_restart(spark, folder):
    store = StoredSeries(spark, folder)
    store.start_from(raw_sales(spark, LINES))
    store.amend(create_amendments_df(spark, AMENDMENTS[:4]))
    with stopped_at(store.table, "merge"):
        store.amend(create_amendments_df(spark, AMENDMENTS[4:]))
    StoredSeries(spark, folder).amend(create_amendments_df(spark, AMENDMENTS[4:]))
    assert rows(store.table.read()) == AMENDED_SERIES


def test_amendment_rewrites_only_its_line_id_partition(spark, folder):
    store = StoredSales(spark, folder)
    store.start_from(
        raw_sales(spark, [line(line_id=line_id) for line_id in range(50)]),
        "line_id div 10",
    )
    original_files = set(store.table.read().inputFiles())
    with partitions_read() as scanned_partitions:
        store.merge(
            create_amendments_df(
                spark, [make_amendment(1, line_id=23, at=1, quantity=2)]
            )
        )
    assert scanned_partitions == {("sales", 2)}
    assert len(original_files - set(store.table.read().inputFiles())) == 1
    assert "Exchange" not in physical_plan(store.table.read())


def test_sales_initial_load_and_merge_do_not_sort(spark, folder):
    store = StoredSales(spark, folder)
    original_conf = spark.conf.getAll
    with plans_written(partitioned_write_plan) as plans:
        store.start_from(raw_sales(spark, LINES), "line_id div 2")
        store.merge(create_amendments_df(spark, AMENDMENTS))
    assert [("WriteFiles" in plan, "- Sort " in plan) for plan in plans["sales"]] == [
        (True, False)
    ] * 2
    assert spark.conf.getAll == original_conf


def test_preserves_edge_case_rows_when_partitions_exceed_max_concurrent_writers(
    spark, folder
):
    # Synthetic edge cases: unordered and duplicate IDs, a line with a null ID, and a line with only an ID.
    lines = [line(line_id=i * 7 % 40) for i in range(80)] + [
        line(line_id=None),
        {"line_id": 40},
    ]
    raw_df = raw_sales(spark, lines).coalesce(1)
    store = StoredSales(spark, folder)
    store.start_from(raw_df, "line_id div 2")
    store.merge(create_amendments_df(spark, []))
    assert_same_rows(store.table.read(), raw_df)
    store.merge(
        create_amendments_df(
            spark,
            [
                make_amendment(odd_id, line_id=odd_id, at=1, kind="void")
                for odd_id in range(1, 42, 2)
            ],
        )
    )
    assert_same_rows(
        store.table.read(), raw_df.filter("line_id IS NULL OR line_id % 2 = 0")
    )


def test_amending_old_and_recent_lines_skips_intermediate_month_partitions(
    spark, folder
):
    store = StoredSeries(spark, folder)
    store.start_from(
        raw_sales(spark, [line("a", day, line_id=day) for day in range(150)]),
        "line_id div 50",
    )
    with partitions_read() as scanned_partitions:
        changes_df = store.amend(
            create_amendments_df(
                spark,
                [
                    make_amendment(day, line_id=day, at=200, kind="void")
                    for day in (0, 149)
                ],
            )
        )
    assert rows(changes_df, "ds") == [(make_date(0),), (make_date(149),)]
    month_partitions = {
        (table_name, get_month_partition(day))
        for table_name in ("series", "lines_by_month", "overrides")
        for day in (0, 149)
    }
    assert scanned_partitions == {
        ("lines_by_id", 0),
        ("lines_by_id", 2),
        *month_partitions,
    }


def test_sheet_merge_rewrites_only_its_month_partition(spark, folder):
    store = SeriesWithSheets(spark, folder)
    store.start_from(series(spark, a=[1] * 100))
    with partitions_read() as scanned_partitions:
        store.merge(
            create_sheets_df(
                spark, make_sheet(1, f"{SALES_HEADER}\n2/9/2024,,a,,2,,,,")
            )
        )
    assert {
        partition
        for table_name, partition in scanned_partitions
        if table_name == "series"
    } == {get_month_partition(39)}


def test_each_distinct_sales_sheet_is_loaded_exactly_once_after_restart(spark, folder):
    duplicate_rows_csv, new_sku_csv = (
        SALES_HEADER + records
        for records in ("\n1/1/2024,,a,,2,,,," * 2, "\n1/2/2024,,,New,.5,,,,")
    )
    store = SeriesWithSheets(spark, folder)
    store.start_from(series(spark, a=[1, 1]))
    with stopped_at(store.table, "add"):
        store.merge(
            create_sheets_df(
                spark,
                make_sheet(1, duplicate_rows_csv),
                make_sheet(2, duplicate_rows_csv),
                make_sheet(3, None),
            )
        )
    resumed_store = SeriesWithSheets(spark, folder)
    resumed_store.merge(
        create_sheets_df(
            spark, make_sheet(1, duplicate_rows_csv), make_sheet(4, new_sku_csv)
        )
    )
    resumed_store.merge(
        create_sheets_df(
            spark, make_sheet(4, new_sku_csv), make_sheet(5, duplicate_rows_csv)
        )
    )
    assert rows(resumed_store.table.read()) == [
        ("a", make_date(0), 5, 4),
        ("a", make_date(1), 1, 0),
        ("new", make_date(1), 0.5, 0.5),
    ]
    expected_statuses = ["loaded", "copy", "rejected", "loaded", "copy"]
    assert rows(resumed_store.ledger(), "sheet_id", "status") == list(
        enumerate(expected_statuses, start=1)
    )


def test_older_recipe_sheet_does_not_overwrite_newer_one(spark, folder):
    store = StoredRecipes(spark, folder)
    store.start_from(
        recipes(
            spark,
            [("a", "Ham", 1), ("a", "Salt", 1), ("b", "Salt", 1), ("b", "Salt", 2)],
        )
    )
    latest_sheet = make_sheet(2, f"{RECIPE_HEADER}\n a,Salt,2\na,Salt,3\nb,,9", at=5)
    store.merge(create_sheets_df(spark, latest_sheet))
    tied_sheet = make_sheet(1, f"{RECIPE_HEADER}\na,Figs,1", at=5)
    older_sheet = make_sheet(3, f"{RECIPE_HEADER}\na,Figs,1\nc,Figs,?")
    store.merge(create_sheets_df(spark, tied_sheet, older_sheet))
    assert rows(store.table.read().drop("received_at")) == [
        ("a", "Salt", 5, 2),
        ("b", "Salt", 3, None),
        ("c", "Figs", 0, 3),
    ]


def test_recipe_revision_takes_effect_the_day_after_arrival(spark):
    midnight_sheet = {
        **make_sheet(1, f"{RECIPE_HEADER}\na,Salt,100\nnew,Figs,1"),
        "received_at": datetime(2024, 1, 2),
    }
    revisions_df = extract_recipe_revisions(create_sheets_df(spark, midnight_sheet))
    usage_df = compute_usage_by_version(
        series(spark, a=[1, 1, 1], new=[5, 5, 7]),
        recipes(spark, [("a", "Salt", 1)]),
        revisions_df,
    )
    assert rows(usage_df) == [
        ("Figs", make_date(0), 7, 7),
        ("Salt", make_date(0), 102, 100),
    ]


def test_stored_model_forecasts_match_retrained_models_and_include_stale_skus(
    spark, folder
):
    series_df = series(
        spark, noisy=np.random.default_rng(7).poisson(9, 60) + 1, stale=[2] * 25
    )
    ModelStore(spark, folder).train(series_df)
    store = ModelStore(spark, folder)
    min_history = get_json_object("settings", "$.min_history")
    assert rows(store.models.read(), "last_day", SKU_COL, min_history) == [
        (make_date(24), "stale", "20"),
        (make_date(59), "noisy", "20"),
    ]
    forecast_rows = rows(store.forecast(days=28))
    assert forecast_rows[:7] == rows(build_daily_forecast(train_models(series_df)))
    assert [row[1:3] for row in forecast_rows[28:]] == [
        (make_date(day), 2) for day in range(60, 88)
    ]


def test_incremental_refit_matches_full_run_when_latest_day_advances(spark, folder):
    unchanged_series = {"steady": [2] * 30, "fading": [3] * 24}
    initial_store = ModelStore(spark, folder)
    initial_store.train(
        series(spark, **unchanged_series, corrected=[1] * 19, voided=[4])
    )
    initial_store.update_weekly_forecast()

    amended_df = series(spark, **unchanged_series, corrected=[1] * 31)
    store = ModelStore(spark, folder)
    assert rows(store.refit(amended_df)) == [("corrected",)]
    store.update_weekly_forecast()
    assert_same_rows(store.weekly.read(), weekly_forecast(train_models(amended_df)))
    assert collect_as_dict(store.weekly.read(), SKU_COL, "predicted_qty_week") == {
        "steady": 12,
        "corrected": 7,
    }
    assert collect_as_dict(store.models.read(), SKU_COL, "sale_days") == {
        "steady": 30,
        "fading": 24,
        "corrected": 31,
    }
    assert store.refit(amended_df).count() == 0
    assert (
        ModelStore(spark, folder, Settings(min_history=25)).refit(amended_df).count()
        == 3
    )


def test_change_below_tolerance_does_not_trigger_refit(spark, folder):
    before_df = series(spark, a=[1], b=[1])
    after_df = series(spark, a=[1.0000000001], b=[1.00000001])
    store = ModelStore(spark, folder)
    store.train(before_df)
    assert (
        rows(store.refit(after_df))
        == rows(diff_series(before_df, after_df), SKU_COL)
        == [("b",)]
    )


def test_refits_exactly_the_amended_skus(spark, small_data):
    inputs = InputTables(spark, small_data)
    before_df, after_df = build_series_before_and_after(
        inputs.raw_sales(), inputs.amendments()
    )
    changed_skus = {row[SKU_COL] for row in diff_series(before_df, after_df).collect()}
    full_run_rows = rows(
        weekly_forecast(train_models(after_df)), SKU_COL, "method", "predicted_qty_week"
    )
    refit_rows = rows(updates.refit_changed_skus(spark, small_data))
    assert refit_rows == [
        (sku, sku in changed_skus, method, units)
        for sku, method, units in full_run_rows
    ]
    assert {row[1] for row in refit_rows} == {True, False}


def test_backfill_uses_point_in_time_data_and_overwrites_only_requested_dates(
    spark, folder
):
    late_line = line("a", 0, 3, received_at=datetime(2024, 1, 8))
    undated_line = line(on=21, order_date=None)
    raw_df = raw_sales(spark, [line("a", 0, 1), late_line, undated_line])
    recipes_df = recipes(spark, [("a", "Salt", 10)])
    archive = OrderArchive(spark, folder)

    def read_archived_orders():
        return rows(archive.read(), "run_date", "required_grams")

    assert archive.backfill(raw_df, recipes_df, last=make_date(7)) == [make_date(7)]
    assert archive.backfill(raw_df, recipes_df, only_missing=True) == [
        make_date(14),
        make_date(28),
    ]
    assert read_archived_orders() == [
        (make_date(7), 70),
        (make_date(14), 280),
        (make_date(28), 280),
    ]
    archive.backfill(
        raw_df.filter(col("received_at") > make_noon_timestamp(0)),
        recipes_df,
        first=make_date(14),
        last=make_date(14),
    )
    assert read_archived_orders() == [
        (make_date(7), 70),
        (make_date(14), 210),
        (make_date(28), 280),
    ]
    archive.backfill(raw_df, recipes(spark, []), first=make_date(28))
    assert read_archived_orders() == [(make_date(7), 70), (make_date(14), 210)]
