"""Select valid order line amendments and apply them to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from larder.functions.numeric import decimal_sum
from larder.operators.cleaning import clean_sales
from larder.operators.series import select_sku_sales
from larder.sources.schemas import SALES_SHEET_COLUMNS, SKU_COL
from larder.sources.workspace import materialize, materialize_as_table

UPSERT, VOID = "upsert", "void"

_AMOUNT_TOLERANCE = 1e-9


def is_valid_amendment() -> Column:
    """Return whether ``amend_kind`` is ``upsert`` or ``void``."""
    return coalesce(col("amend_kind").isin(UPSERT, VOID), lit(False))


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest valid amendment for each line, breaking ties by highest ``amendment_id``.

    Spark keeps only the top row per line in each partition before the shuffle, so a frequently amended
    line does not cause skew.
    """
    latest_first = Window.partitionBy("line_id").orderBy(
        desc("amended_at"), desc("amendment_id")
    )
    ranked = amendments.filter(is_valid_amendment()).withColumn(
        "_age", row_number().over(latest_first)
    )
    return ranked.filter("_age = 1").drop("_age")


def get_upserted_lines(amendments: DataFrame) -> DataFrame:
    """Return the upserts in ``amendments`` as raw sales rows."""
    return amendments.filter(col("amend_kind") == UPSERT).select(
        "line_id",
        "order_id",
        *SALES_SHEET_COLUMNS,
        col("amended_at").alias("received_at"),
    )


def amended_sales(raw_sales: DataFrame, amendments: DataFrame) -> DataFrame:
    """Apply each line's latest amendment to the raw sales: an upsert replaces all its rows and a void deletes them."""
    latest_amendments = materialize_as_table(get_latest_amendments(amendments))
    return raw_sales.join(latest_amendments, "line_id", "left_anti").unionByName(
        get_upserted_lines(latest_amendments)
    )


def build_series_before_and_after(
    raw_sales: DataFrame, amendments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the daily series before and after amendments in a single scan of the sales."""
    latest_amendments = materialize_as_table(get_latest_amendments(amendments))
    existing_lines = raw_sales.join(
        latest_amendments.select("line_id", lit(True).alias("is_replaced")),
        "line_id",
        "left",
    )
    upserted_lines = get_upserted_lines(latest_amendments).withColumn(
        "is_added", lit(True)
    )
    daily_totals = materialize(
        select_sku_sales(
            clean_sales(
                existing_lines.unionByName(upserted_lines, allowMissingColumns=True)
            )
        )
        .groupBy(SKU_COL, "ds")
        .agg(
            decimal_sum("if(is_added, NULL, quantity)").alias("before"),
            decimal_sum("if(is_replaced, NULL, quantity)").alias("after"),
        )
    )
    before, after = (
        daily_totals.select(SKU_COL, "ds", col(column).alias("y")).dropna()
        for column in ("before", "after")
    )
    return before, after


def diff_series(old_series: DataFrame, new_series: DataFrame) -> DataFrame:
    """Return the SKU-days that differ between two series, labelled ``insert``, ``delete`` or ``update``."""
    old_y, new_y = col("old_y"), col("new_y")
    change_kind = (
        when(old_y.isNull(), "insert")
        .when(new_y.isNull(), "delete")
        .when(F.abs(new_y - old_y) > _AMOUNT_TOLERANCE, "update")
    )
    return (
        old_series.withColumnRenamed("y", "old_y")
        .join(new_series.withColumnRenamed("y", "new_y"), [SKU_COL, "ds"], "full")
        .select(SKU_COL, "ds", change_kind.alias("change_kind"), old_y, new_y)
        .filter(col("change_kind").isNotNull())
    )
