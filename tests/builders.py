"""Test data builders and helpers. All products, prices and dirty values are synthetic."""

import csv
import re
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from larder.operators.cleaning import clean_recipes, clean_sales
from larder.sources import schemas
from larder.sources.schemas import SKU_COL

BASE_MONDAY = date(2024, 1, 1)
SALES_HEADER = ",".join(schemas.SALES_SHEET_COLUMNS)
RECIPE_HEADER = "pizza_name_id,pizza_ingredients,Items_Qty_In_Grams"


def make_date(offset):
    """Return the date ``offset`` days after the first Monday of 2024."""
    return BASE_MONDAY + timedelta(int(offset))


def make_noon_timestamp(offset):
    return datetime(2024, 1, 1, 12) + timedelta(offset)


def line(sku="plain_m", on=0, quantity=1, **overrides):
    """Build a raw order line with valid defaults, applying any column ``overrides``."""
    return {
        "line_id": 1,
        "order_id": 1,
        "order_date": make_date(on).isoformat(),
        "order_time": "12:00:00",
        SKU_COL: sku,
        "pizza_name": "Plain Pizza",
        "quantity": None if quantity is None else str(quantity),
        "unit_price": None,
        "total_price": None,
        "pizza_category": "Garden",
        "pizza_size": "M",
        "received_at": make_noon_timestamp(on),
        **overrides,
    }


def make_recipe(sku, ingredient, grams):
    return {
        SKU_COL: sku,
        "pizza_ingredients": ingredient,
        schemas.GRAMS_COL: None if grams is None else str(grams),
    }


def make_amendment(amendment_id, line_id, at, kind="upsert", **overrides):
    """Build an amendment timestamped ``at`` days after ``BASE_MONDAY``."""
    amendment = {
        "amendment_id": amendment_id,
        "line_id": line_id,
        "amended_at": make_noon_timestamp(at),
        "amend_kind": kind,
    }
    return amendment if kind == "void" else {**line(**overrides), **amendment}


def make_sheet(sheet_id, csv_text, at=0):
    return {
        "sheet_id": sheet_id,
        "file_name": "upload.csv",
        "received_at": make_noon_timestamp(at),
        "csv_text": csv_text,
    }


def make_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_parquet(path, records, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)
    return str(path)


def raw_sales(spark, lines):
    return make_df(spark, lines, schemas.SALES_SCHEMA)


def sales(spark, lines):
    return clean_sales(raw_sales(spark, lines))


def recipes(spark, recipe_rows):
    """Build a cleaned recipes DataFrame from ``(sku, ingredient, grams)`` tuples."""
    return clean_recipes(
        make_df(
            spark, [make_recipe(*row) for row in recipe_rows], schemas.RECIPES_SCHEMA
        )
    )


def series(spark, **units_by_sku):
    """Build a daily series. Each SKU's units are a list starting at day 0 or a dict keyed by day offset."""
    daily_units = {
        sku: units if isinstance(units, dict) else dict(enumerate(units))
        for sku, units in units_by_sku.items()
    }
    records = [
        {SKU_COL: sku, "ds": make_date(offset), "y": float(y)}
        for sku, units in daily_units.items()
        for offset, y in units.items()
    ]
    schema = pa.schema({SKU_COL: pa.string(), "ds": pa.date32(), "y": pa.float64()})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def evaluate_expression(spark, expression, values):
    """Evaluate ``expression`` over a column named ``value`` and return the results in input order."""
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"value": values}))
        .select(expression)
        .collect()
    ]


def rows(table, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    collected_rows = [
        tuple(row) for row in (table.select(*columns) if columns else table).collect()
    ]
    return sorted(
        collected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(table, key_col, value_col):
    return dict(rows(table, key_col, value_col))


def assert_same_rows(actual_df, expected_df):
    assert Counter(rows(actual_df, *expected_df.columns)) == Counter(rows(expected_df))


def read_csv(folder):
    """Read the CSV records in ``folder``, in part file order."""
    records = []
    for part_path in sorted(Path(folder).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records


@contextmanager
def stopped_at(target, method_name):
    """Simulate a job crash by patching a method to raise, and assert that the error propagates."""
    with mock.patch.object(
        target, method_name, side_effect=RuntimeError("job stopped")
    ):
        with pytest.raises(Exception, match="job stopped"):
            yield


@contextmanager
def partitions_read():
    """Capture the table name and partition ID of every stored partition that is opened for reading."""
    partitions = set()
    original_read = DataFrameReader.parquet

    def read_spy(reader, *paths, **options):
        partitions.update(
            (table_name, int(partition_id))
            for table_name, partition_id in re.findall(
                r"(\w+)/rows/[^/]+/_part=(-?\d+)", " ".join(paths)
            )
        )
        return original_read(reader, *paths, **options)

    with mock.patch.object(DataFrameReader, "parquet", read_spy):
        yield partitions


def get_month_partition(offset):
    """Return the ID of the monthly partition that contains ``make_date(offset)``."""
    return (make_date(offset).replace(day=1) - date(1970, 1, 1)).days


def physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def partitioned_write_plan(table):
    """Like ``physical_plan``, but include the operators that Spark adds for a partitioned write."""
    spark = table.sparkSession
    table_name = f"planned_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table_name} ({table.schema.toDDL()}) USING parquet PARTITIONED BY (_part)"
    )
    return (
        spark.sql(
            f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {{table}}", table=table
        )
        .first()
        .plan
    )


@contextmanager
def plans_written(get_plan=physical_plan):
    """Capture the physical plan of every write to a stored table, keyed by table name."""
    plans_by_table = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        for table_name in re.findall(r"(\w+)/rows/\d+-", path):
            plans_by_table[table_name].append(get_plan(writer._df))
        return original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans_by_table
