"""Data quality checks on the raw inputs, and an audit of the changes made by cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from larder.functions.cells import read_date, read_hour, read_number
from larder.functions.numeric import clip_at_zero, sum_or_zero
from larder.functions.text import trim_whitespace
from larder.operators.cleaning import (
    BAD_DATE,
    BAD_QUANTITY,
    assess_recipes,
    assess_sales,
    is_valid_sale,
)
from larder.sources.schemas import GRAMS_COL, SKU_COL
from larder.sources.workspace import materialize, materialize_as_table

_COLUMN_PARSERS = (
    (read_date, ("order_date",)),
    (read_hour, ("order_time",)),
    (read_number, ("quantity", "unit_price", "total_price", GRAMS_COL)),
)
# Equality on these types matches equality on their string forms, and the native values are more compact.
_NATIVE_COMPARISON_TYPES = ("int", "bigint", "date", "timestamp_ntz")


def _count(row_count: Column, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, row_count)), lit(0))


def build_sales_quality_aggregates(line_count: Column | int = 1) -> list[Column]:
    """Build aggregates that count the findings of ``assess_sales``, weighting each row by ``line_count``."""
    conditions = {
        "raw_rows": lit(True),
        "bad_dates": col("drop_reason") == BAD_DATE,
        "bad_quantity": col("drop_reason") == BAD_QUANTITY,
        "missing_id": col("missing_id"),
        "price_mismatch": col("price_mismatch"),
        "clean_rows": is_valid_sale(),
    }
    return [
        _count(lit(line_count), condition).alias(name)
        for name, condition in conditions.items()
    ]


def compute_sales_quality_counts(raw_sales: DataFrame) -> DataFrame:
    """Return a single row counting the sales lines that cleaning drops, fills, repairs and keeps."""
    return assess_sales(raw_sales).agg(*build_sales_quality_aggregates())


def compute_recipe_quality_counts(raw_recipes: DataFrame) -> DataFrame:
    """Return a single row counting missing grams, dropped rows and duplicate SKU-ingredient pairs."""
    pair_counts = (
        assess_recipes(raw_recipes)
        .groupBy(SKU_COL, "pizza_ingredients", "is_complete")
        .agg(count("*").alias("rows"), count_if("missing_grams").alias("missing_grams"))
    )
    row_count = col("rows")
    is_complete = col("is_complete")
    return pair_counts.agg(
        _count(row_count, lit(True)).alias("raw_rows"),
        _count(col("missing_grams"), lit(True)).alias("missing_grams"),
        _count(row_count, ~is_complete).alias("dropped_rows"),
        _count(row_count, is_complete).alias("clean_rows"),
        count_distinct(when(is_complete, col(SKU_COL))).alias("skus"),
        count_distinct(when(is_complete, col("pizza_ingredients"))).alias(
            "ingredients"
        ),
        count_if(is_complete & (row_count > 1)).alias("repeated_pairs"),
    )


def build_cleaning_audit(raw_sales: DataFrame) -> DataFrame:
    """Return one row per sales line and finding, with the raw value and any replacement made by cleaning."""
    drop_reason = col("drop_reason")
    finding = col("finding")
    findings = array(
        drop_reason,
        when(col("missing_id"), "missing_id"),
        when(col("price_mismatch"), "price_mismatch"),
    )
    raw_value = (
        when(finding == BAD_DATE, col("order_date"))
        .when(finding == BAD_QUANTITY, col("quantity"))
        .when(finding == "missing_id", col("pizza_name"))
        .otherwise(col("total_price"))
    )
    return (
        assess_sales(raw_sales)
        .withColumn("finding", explode(findings))
        .filter(finding.isNotNull())
        .select(
            "line_id",
            "received_at",
            "finding",
            raw_value.alias("raw_value"),
            when(finding == "missing_id", col(f"clean_{SKU_COL}")).alias("new_id"),
            when(finding == "price_mismatch", col("clean_total_price")).alias(
                "new_total"
            ),
        )
    )


def find_duplicate_lines(raw_sales: DataFrame) -> DataFrame:
    """Return duplicate line ids and the units that the extra copies add to the clean sales.

    Rows that differ in any column other than ``received_at`` are separate versions: the id was reused. Duplicate
    ids are found from the id column alone, so only their few rows are compared across all columns.
    """
    duplicate_ids = materialize_as_table(
        raw_sales.groupBy("line_id").count().filter("count > 1").select("line_id")
    )
    # Materialize so that the join can split a hot key instead of keeping it in one partition for the aggregation.
    duplicates = materialize(raw_sales.join(duplicate_ids, "line_id", "left_semi"))
    versions = duplicates.groupBy(
        [name for name in raw_sales.columns if name != "received_at"]
    ).agg(
        count("*").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    extra_copies = col("copies") - 1
    quantity = read_number("quantity")
    adds_units = (extra_copies > 0) & read_date("order_date").isNotNull()
    return (
        versions.withColumn(
            "surplus", when(adds_units, extra_copies * clip_at_zero(quantity))
        )
        .groupBy("line_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            sum_or_zero("surplus").alias("surplus_units"),
        )
    )


def get_table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Return a single row with the table's row and column counts."""
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact counts of null, blank, distinct and unparseable values for every column.

    Rows are grouped by value first, so each distinct value is shuffled and parsed only once. Each column
    is scanned separately, so a task holds the distinct values of only one column.
    """
    profiles = (_profile_column(df, name, dtype) for name, dtype in df.dtypes)
    return reduce(DataFrame.union, profiles).select(
        lit(table_name).alias("table_name"), "*"
    )


def _profile_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    value = col("value")
    row_count = col("cells")
    compare_as_string = dtype not in _NATIVE_COMPARISON_TYPES
    values = df.select(
        (df[name].cast("string") if compare_as_string else df[name]).alias("value")
    )
    parser = next((parser for parser, names in _COLUMN_PARSERS if name in names), None)
    unparseable_count = (
        _count(row_count, value.isNotNull() & parser("value").isNull())
        if parser
        else lit(None).cast("long")
    )
    return (
        values.groupBy(value)
        .agg(count("*").alias("cells"))
        .agg(
            lit(name).alias("column_name"),
            _count(row_count, lit(True)).alias("n_rows"),
            _count(row_count, value.isNull()).alias("n_null"),
            _count(
                row_count,
                trim_whitespace("value") == "" if compare_as_string else lit(False),
            ).alias("n_blank"),
            count(value).alias("n_distinct"),
            unparseable_count.alias("n_unreadable"),
        )
    )
