"""Tests for parsing uploaded CSV files. The ragged and malformed files are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from larder.plans.preparation import load_sheets
from larder.sources import schemas
from larder.sources.sheets import (
    RECIPE_SHEET_LAYOUT,
    SALES_SHEET_LAYOUT,
    read_sheet_folder,
    extract_valid_records,
    validate_sheets,
)
from tests.builders import RECIPE_HEADER, SALES_HEADER, make_df, rows, make_sheet

CELL_STRATEGY = st.text('ab ,"\\\r\né🔥', max_size=6)
TABLE_STRATEGY = st.lists(
    st.tuples(CELL_STRATEGY, CELL_STRATEGY, CELL_STRATEGY), min_size=1, max_size=6
)


def create_sheets_df(spark, *csv_texts):
    return make_df(
        spark,
        [make_sheet(sheet_id, text) for sheet_id, text in enumerate(csv_texts)],
        schemas.SHEET_UPLOAD_SCHEMA,
    )


def parse_sheet_rows(sheets_df):
    return rows(
        extract_valid_records(sheets_df, RECIPE_SHEET_LAYOUT).drop("received_at")
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(TABLE_STRATEGY, min_size=10, max_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, tables, quoting):
    def to_csv_text(table):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(
            [RECIPE_SHEET_LAYOUT.headers, *table]
        )
        return buffer.getvalue()

    assert parse_sheet_rows(create_sheets_df(spark, *map(to_csv_text, tables))) == [
        (sheet_id, row_no, *(cell or None for cell in record))
        for sheet_id, table in enumerate(tables)
        for row_no, record in enumerate(table, start=1)
    ]


def test_columns_resolve_to_first_matching_trimmed_header(spark):
    text = '\ufeff\r\n"Items_Qty_In_Grams\xa0",note, pizza_name_id,pizza_name_id,pizza_ingredients\r\nNaN,,a,b, x'
    assert parse_sheet_rows(create_sheets_df(spark, text)) == [(0, 1, "a", " x", "NaN")]


def test_validation_reports_shape_and_missing_columns(spark):
    all_missing = (0, 0, 0, SALES_HEADER, False)
    invalid_header = SALES_HEADER.replace("quantity", " quantity").replace(
        "order_time", "Order_Time"
    )
    csv_texts = [
        None,
        "\n\r\n",
        SALES_HEADER,
        f'{SALES_HEADER}\n\n,,,,,,,,\n \n""\n',
        invalid_header,
    ]
    assert rows(
        validate_sheets(create_sheets_df(spark, *csv_texts), SALES_SHEET_LAYOUT).drop(
            "sheet_kind"
        )
    ) == [
        (0, *all_missing),
        (1, *all_missing),
        (2, 9, 0, 0, "", True),
        (3, 9, 3, 2, "", True),
        (4, 9, 0, 0, "order_time,quantity", False),
    ]


def test_every_record_is_loaded_or_quarantined(spark, folder):
    sheets_df = create_sheets_df(
        spark, f"{RECIPE_HEADER}\na,x\n\na,x,1\na,x,1,2", "pizza_name_id\na", None
    )
    assert rows(
        load_sheets(sheets_df, RECIPE_SHEET_LAYOUT, folder), "sheet_id", "row_no"
    ) == [(0, 2)]
    assert rows(
        spark.read.parquet(f"{folder}/quarantine"),
        "sheet_id",
        "row_no",
        "reason",
        "record",
    ) == [
        (0, 1, "ragged_record", "a,x"),
        (0, 3, "ragged_record", "a,x,1,2"),
        (1, 1, "missing_columns", "a"),
        (2, None, "missing_columns", None),
    ]


def test_malformed_quotes_do_not_affect_later_records(spark):
    sheets_df = create_sheets_df(
        spark, f'{RECIPE_HEADER}\na,12" base,1\nb,9" base,2\nc,"open,3\nd,x,4'
    )
    assert [row[3] for row in parse_sheet_rows(sheets_df)] == [
        '12" base',
        '9" base',
        '"open',
        "x",
    ]


def test_long_cells_and_records_are_not_truncated(spark):
    long_cell = 'a "b",\n' * 50_000
    extra_columns = "," * 20_000
    escaped_cell = long_cell.replace('"', '""')
    assert parse_sheet_rows(
        create_sheets_df(
            spark,
            f'{RECIPE_HEADER}{extra_columns}\na,"{escaped_cell}",1{extra_columns}',
        )
    ) == [(0, 1, "a", long_cell, "1")]


def test_sheets_read_from_folder_have_stable_ids(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        f"\ufeff{RECIPE_HEADER}\na,Crème,1\n", encoding="utf-8"
    )
    (tmp_path / "notes.txt").write_text("not a sheet")
    (first_row,) = parse_sheet_rows(read_sheet_folder(spark, str(tmp_path)))
    (tmp_path / "TWO.CSV").write_text(f"{RECIPE_HEADER}\nb,Salt,2\n")
    all_rows = parse_sheet_rows(read_sheet_folder(spark, str(tmp_path)))
    assert first_row in all_rows
    assert sorted(row[2:] for row in all_rows) == [
        ("a", "Crème", "1"),
        ("b", "Salt", "2"),
    ]


def test_every_file_in_folder_is_loaded_or_rejected(spark, tmp_path, folder):
    for name in ("ok.csv", "_north east.csv", ".south.csv", "notes.txt"):
        (tmp_path / name).write_text(f"{RECIPE_HEADER}\n{name},Salt,1\n")
    (tmp_path / "empty.csv").touch()
    loaded_df = load_sheets(
        read_sheet_folder(spark, str(tmp_path)), RECIPE_SHEET_LAYOUT, folder
    )
    assert rows(loaded_df, schemas.SKU_COL) == [
        (".south.csv",),
        ("_north east.csv",),
        ("ok.csv",),
    ]
    rejected_df = spark.read.parquet(f"{folder}/rejected_sheets")
    assert rows(rejected_df, "file_name", "reason") == [
        ("empty.csv", "no_csv_text"),
        ("notes.txt", "no_csv_text"),
    ]
    assert rows(spark.read.parquet(f"{folder}/quarantine"), "sheet_id") == rows(
        rejected_df, "sheet_id"
    )
