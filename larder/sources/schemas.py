"""Declared schemas of the raw inputs.

Manually entered fields are read as strings. They are cast during cleaning, not by the file reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SKU_COL = "pizza_name_id"
GRAMS_COL = "items_qty_in_grams"

SALES_SHEET_COLUMNS = (
    "order_date",
    "order_time",
    SKU_COL,
    "pizza_name",
    "quantity",
    "unit_price",
    "total_price",
    "pizza_category",
    "pizza_size",
)


def _build_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# The sales and recipe columns required for planning; spreadsheet exports contain only these.
SALES_SHEET_SCHEMA = StructType(_build_fields(StringType(), *SALES_SHEET_COLUMNS))
RECIPE_SHEET_SCHEMA = StructType(
    _build_fields(StringType(), SKU_COL, "pizza_ingredients", GRAMS_COL)
)

SALES_SCHEMA = StructType(
    [
        *_build_fields(LongType(), "line_id", "order_id"),
        *SALES_SHEET_SCHEMA,
        *_build_fields(TimestampNTZType(), "received_at"),
    ]
)
RECIPES_SCHEMA = StructType(
    _build_fields(StringType(), SKU_COL, "pizza_name", "pizza_ingredients", GRAMS_COL)
)
AMENDMENTS_SCHEMA = StructType(
    [
        *_build_fields(LongType(), "amendment_id"),
        *_build_fields(TimestampNTZType(), "amended_at"),
        *_build_fields(StringType(), "amend_kind"),
        *_build_fields(LongType(), "line_id", "order_id"),
        *SALES_SHEET_SCHEMA,
    ]
)
SHEET_UPLOAD_SCHEMA = StructType(
    [
        *_build_fields(LongType(), "sheet_id"),
        *_build_fields(StringType(), "file_name"),
        *_build_fields(TimestampNTZType(), "received_at"),
        *_build_fields(StringType(), "csv_text"),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source}: missing required column(s) {', '.join(missing)}; found {', '.join(available) or 'none'}"
        )


def plain_name(header: str) -> str:
    """Normalize a column name by trimming whitespace and lowercasing it."""
    return header.strip().lower()


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast the columns in ``schema``. For duplicate column names, use the first occurrence."""
    normalized_names = [plain_name(name) for name in df.columns]
    require_columns(normalized_names, schema.names, source)
    positional_df = df.toDF(
        *(f"_{position}" for position in range(len(normalized_names)))
    )
    return positional_df.selectExpr(
        *(
            f"CAST(_{normalized_names.index(f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )
