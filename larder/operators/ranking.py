"""Rank rows without shuffling them all into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from larder.functions.numeric import decimal_sum
from larder.sources.workspace import materialize


def get_top_n(
    df: DataFrame, measure_col: str, tiebreak_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by ``measure_col``, with ``rank`` as the first column.

    Each partition keeps only its own top rows, so the window processes at most ``limit`` rows.
    """
    sort_order = [desc(measure_col), asc(tiebreak_col)]
    top_rows = df.orderBy(sort_order).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(sort_order)).alias("rank"), "*"
    )


def add_rank(
    df: DataFrame,
    measure_col: str,
    tiebreak_col: str,
    within: Sequence[str] = (),
    running_total: bool = False,
) -> DataFrame:
    """Prepend a 1-based ``rank`` column ordered by descending ``measure_col``.

    ``row_number`` would sort a whole table, or a whole ``within`` group, in one task. Instead, rows are
    range-partitioned and numbered within each partition, and only the partition sizes are combined.
    With ``running_total``, a column of that name holds the cumulative sum of ``measure_col`` in rank order.
    With neither option, the rows are returned in rank order.
    """
    # Range bounds are sampled, so materialize the sorted rows before reading them twice.
    sorted_rows = materialize(
        df.orderBy(*within, desc(measure_col), tiebreak_col).withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*within).orderBy("_range")
    offsets = (
        sorted_rows.groupBy("_range", *within)
        .agg(
            count("*").alias("rows"),
            F.max("_row").alias("last_row"),
            decimal_sum(measure_col).alias("total"),
        )
        .select(
            "_range",
            *within,
            (F.sum("rows").over(cumulative_window) - col("last_row")).alias(
                "_rank_offset"
            ),
            F.sum("total")
            .over(cumulative_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_total_offset"),
        )
    )
    if not within:
        # There is only one offset per partition, so collect them once to avoid recomputing them downstream.
        offsets = broadcast(df.sparkSession.createDataFrame(offsets.toArrow()))
    with_offsets = sorted_rows.join(offsets, ["_range", *within])
    columns = [
        (col("_row") + col("_rank_offset")).cast("int").alias("rank"),
        *df.columns,
    ]
    if running_total:
        partition_running_total = decimal_sum(
            measure_col, Window.partitionBy("_range", *within).orderBy("_row")
        )
        columns.append(
            (coalesce("_total_offset", lit(0.0)) + partition_running_total).alias(
                "running_total"
            )
        )
    return with_offsets.select(columns)


def argmax(value_col: str, score_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``score_col``, breaking ties by smallest value."""
    sort_key = struct((-col(score_col)).alias("behind"), value_col)
    return F.min(when(col(value_col).isNotNull(), sort_key))[value_col]
