"""Pre-aggregate the raw sales in a single scan, so the rest of a run reads only small aggregate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from larder.functions.numeric import decimal_sum
from larder.operators.cleaning import (
    assess_sales,
    select_cleaned_columns,
    is_valid_sale,
)
from larder.operators.exploration import add_sale_hour
from larder.sources.schemas import SALES_SHEET_COLUMNS, SKU_COL
from larder.sources.sinks import write_table
from larder.sources.workspace import create_temp_folder

AGGREGATE_KEYS = {
    "sku_days": (SKU_COL, "order_date", "missing_id", "price_mismatch"),
    "hours": ("order_date", "hour", "pizza_category"),
    "products": ("pizza_name",),
    "prices": ("pizza_size", "unit_price"),
}

_MEASURES = ("n_lines", "quantity", "total_price")


class SalesAggregates:
    """``n_lines``, ``quantity`` and ``total_price`` aggregated for each named grouping set.

    The constructor eagerly scans the sales and writes the aggregates to a shared temporary folder.
    """

    def __init__(self, raw_sales: DataFrame, names: Sequence[str]):
        quality_cols = ("drop_reason", "missing_id", "price_mismatch")
        sales = add_sale_hour(
            select_cleaned_columns(
                assess_sales(raw_sales), [*SALES_SHEET_COLUMNS, *quality_cols]
            )
        )
        self._sets = {name: ["drop_reason", *AGGREGATE_KEYS[name]] for name in names}
        self._keys = list(
            dict.fromkeys(key for keys in self._sets.values() for key in keys)
        )
        aggregates = sales.groupingSets(list(self._sets.values()), *self._keys).agg(
            count("*").alias("n_lines"),
            decimal_sum("quantity").alias("quantity"),
            decimal_sum("total_price").alias("total_price"),
            F.grouping_id().alias("tally"),
        )
        self._stored = write_table(
            aggregates,
            f"{create_temp_folder(raw_sales.sparkSession, 'tallies')}/rows",
            ["tally"],
        )

    def assessed(self, name: str) -> DataFrame:
        """Return the named aggregate over all order lines, with rejected lines grouped by ``drop_reason``."""
        keys = self._sets[name]
        # Spark's grouping ID is a bitmask with one bit per key, set when the key is not in the grouping set.
        grouping_id = int("".join("0" if key in keys else "1" for key in self._keys), 2)
        return self._stored.filter(col("tally") == grouping_id).select(
            *keys, *_MEASURES
        )

    def clean(self, name: str) -> DataFrame:
        """Return the named aggregate over valid order lines only."""
        return self.assessed(name).filter(is_valid_sale()).drop("drop_reason")
