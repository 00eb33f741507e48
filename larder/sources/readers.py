"""Read a raw input with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, unix_date
from pyspark.sql.types import StructType

from larder.sources.schemas import conform_to_schema

# RFC 4180: a quote is escaped by doubling it, and surrounding whitespace is part of the field.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as all-string CSV if it ends in ``.csv`` or ``.csv.gz``, otherwise as Parquet."""
    if path.rstrip("/").lower().endswith((".csv", ".csv.gz")):
        return spark.read.options(
            **CSV_DIALECT, multiLine=True, enforceSchema=False
        ).csv(path)
    return spark.read.parquet(path)


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` and cast them to their declared types.

    Columns are validated against the file before any row is read. Passing the schema directly to Spark's
    reader would silently fill a missing column with nulls, resulting in an empty purchase order.
    """
    return conform_to_schema(read_table(spark, path), schema, path)


def split_into_batches(
    df: DataFrame, timestamp_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into batches covering equal date ranges of ``timestamp_col``, oldest first.

    Batching keeps each merge small and preserves completed merges if the job is interrupted.
    """
    epoch_day = unix_date(col(timestamp_col).cast("date"))
    min_day, max_day = df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    if min_day == max_day:
        return [df]
    batch_index = coalesce(
        floor((epoch_day - min_day) * num_batches / (max_day - min_day + 1)), lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]
