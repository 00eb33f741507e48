"""Ingest the feed into a clean sales table, deduplicating redelivered order lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from larder.functions.cells import read_date
from larder.operators.cleaning import clean_sales, get_rejected_sales
from larder.session import compute_task_count
from larder.sources.schemas import SALES_SCHEMA
from larder.sources.sinks import run_concurrently
from larder.sources.stored_tables import KeyedTable, partition_by_period
from larder.sources.workspace import materialize_as_table
from larder.streaming.feed import StreamingJob

_LINE_COLUMNS = [name for name in SALES_SCHEMA.names if name != "received_at"]
_LINES_PER_TASK = 500_000
# Upper bound on the number of distinct dates that ``read_date`` accepts.
_MAX_DAYS = 250_000


class SalesIngest(StreamingJob):
    """Appends new, cleaned order lines to a stored table and quarantines invalid rows.

    Duplicates can arrive arbitrarily late, so stateful deduplication would need unbounded state.
    Instead, each stored line has a ``fingerprint`` of its raw values, and each batch is deduplicated
    against the stored rows for its sale dates. The table is partitioned by sale ``period``:
    ``month``, or ``week`` or ``day`` for a high-volume feed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        super().__init__(spark, folder)
        key = ["order_date", "fingerprint"]
        layout = partition_by_period("order_date", period)
        self.table = KeyedTable(spark, f"{folder}/clean_sales", key, layout)
        self._quarantine = KeyedTable(spark, f"{folder}/quarantine", ["batch_id"])

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df, daily_counts = _get_dropped_rows_and_daily_counts(batch_df)
        rejected_df = rejected_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        raw_df = batch_df.select(_LINE_COLUMNS)
        clean_df = _clean_and_deduplicate_lines(
            self._not_yet_stored(raw_df) if self.table.exists() else raw_df,
            daily_counts,
        )
        writes = [
            partial(self.table.append, clean_df, batch_id, is_arranged=True),
            partial(self._quarantine.append, rejected_df, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def result(self) -> DataFrame:
        return self.table.read().select(_LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return all rows rejected for an invalid date or quantity, with their ``finding`` and ``batch_id``."""
        return self._quarantine.read()

    def _not_yet_stored(self, raw_df: DataFrame) -> DataFrame:
        """Filter out rows that are already stored, first finding the duplicates from the key columns alone.

        This avoids shuffling the stored rows when the batch is small, or the batch when it has few duplicates.
        """
        keys_df = materialize_as_table(
            raw_df.select(
                read_date("order_date").alias("order_date"), _compute_fingerprint()
            )
        ).dropna()
        (order_dates,) = keys_df.agg(collect_set("order_date")).first()
        candidates_df = self.table.read_around(keys_df).filter(
            col("order_date").isin(order_dates)
        )
        duplicates_df = materialize_as_table(
            candidates_df.select("fingerprint").join(
                keys_df, "fingerprint", "left_semi"
            )
        )
        return (
            raw_df.select("*", _compute_fingerprint())
            .join(duplicates_df, "fingerprint", "left_anti")
            .select(_LINE_COLUMNS)
        )


def _compute_fingerprint() -> Column:
    # Two salted 64-bit hashes give 128 bits. xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*_LINE_COLUMNS, *(isnull(name) for name in _LINE_COLUMNS)]
    return struct(
        [xxhash64(lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low")]
    ).alias("fingerprint")


def _get_epoch_day() -> Column:
    return unix_date(read_date("order_date"))


def _get_dropped_rows_and_daily_counts(
    batch_df: DataFrame,
) -> tuple[DataFrame, dict[int | None, int]]:
    """Return the rows rejected by cleaning and the total row count per epoch day, in a single scan.

    Observations do not support grouping, but ``approx_top_k`` gives exact counts when it can track every day.
    """
    observation = Observation()
    max_items = lit(_MAX_DAYS)
    daily_counts_expr = call_function(
        "approx_top_k", col("_day"), max_items, max_items
    ).alias("per_day")
    observed_df = (
        batch_df.withColumn("_day", _get_epoch_day())
        .observe(observation, daily_counts_expr)
        .drop("_day")
    )
    rejected_df = materialize_as_table(get_rejected_sales(observed_df))
    return rejected_df, dict(observation.get["per_day"])


def _repartition_by_day(
    raw_df: DataFrame, daily_counts: Mapping[int | None, int]
) -> DataFrame:
    """Range-partition rows evenly by day, splitting skewed days. Duplicates are assigned the same ``_task``.

    A row's position is its day's cumulative offset plus a hash within that day. Undated rows hash across all tasks.
    """
    spark = raw_df.sparkSession
    days = sorted(daily_counts.keys() - {None})
    num_tasks = compute_task_count(spark, sum(daily_counts.values()), _LINES_PER_TASK)
    row_counts = [daily_counts[day] for day in days]
    *start_offsets, end_offset = accumulate(row_counts, initial=0)
    day_ranges = pa.table({"_day": days, "_start": start_offsets, "_size": row_counts})
    day_ranges = spark.createDataFrame(
        day_ranges, "_day int, _start bigint, _size bigint"
    )

    num_positions = lit(max(end_offset, 1))
    position = coalesce("_start", lit(0)) + pmod(
        xxhash64(*_LINE_COLUMNS), coalesce("_size", num_positions)
    )
    return (
        raw_df.join(broadcast(day_ranges), _get_epoch_day() == col("_day"), "left")
        .select(
            *_LINE_COLUMNS,
            (position * num_tasks / num_positions).cast("int").alias("_task"),
        )
        .repartitionById(num_tasks, "_task")
    )


def _clean_and_deduplicate_lines(
    raw_df: DataFrame, daily_counts: Mapping[int | None, int]
) -> DataFrame:
    """Deduplicate and clean rows. One shuffle both co-locates duplicates and limits the partitions each task writes."""
    return clean_sales(
        _repartition_by_day(raw_df, daily_counts)
        .distinct()
        .select(*_LINE_COLUMNS, _compute_fingerprint())
    )
