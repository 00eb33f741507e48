"""Idempotently merge uploaded sheets into stored tables. Batches may be out of order, duplicated or retried."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, inline, lit, struct, when

from larder.functions.numeric import decimal_sum
from larder.operators.cleaning import clean_sales
from larder.operators.recipe_versions import (
    get_latest_revisions,
    to_versioned_recipes,
    extract_recipe_revisions,
    build_version_sort_key,
)
from larder.operators.series import select_sku_sales
from larder.sources.schemas import SKU_COL
from larder.sources.sheets import (
    SALES_SHEET_LAYOUT,
    deduplicate_sheets,
    has_required_headers,
    extract_valid_records,
    compute_text_digest,
)
from larder.sources.sinks import run_concurrently
from larder.sources.stored_tables import (
    KeyedTable,
    partition_by_hash,
    partition_by_period,
)
from larder.sources.workspace import materialize_as_table

LOADED = "loaded"
COPY = "copy"
REJECTED = "rejected"


class StoredRecipes:
    """Stores the bill of materials, keeping the latest recipe version for each SKU."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/recipes", [SKU_COL], partition_by_hash(SKU_COL)
        )

    def start_from(self, recipes: DataFrame) -> None:
        """Initialise the table from the cleaned ``recipes`` if it does not exist."""
        if not self.table.exists():
            self.table.replace(to_versioned_recipes(recipes))

    def merge(self, sheets: DataFrame) -> None:
        """Upsert the full recipe of each SKU that is new or has a newer version in ``sheets``."""
        revisions = materialize_as_table(
            get_latest_revisions(extract_recipe_revisions(sheets))
        )
        stored_versions = materialize_as_table(
            self.table.look_up(revisions)
            .groupBy(SKU_COL)
            .agg(F.max(build_version_sort_key()).alias("stored"))
        )
        is_newer = col("stored").isNull() | (build_version_sort_key() > col("stored"))
        self.table.merge(
            revisions.join(stored_versions, SKU_COL, "left")
            .filter(is_newer)
            .drop("stored")
        )


class SeriesWithSheets:
    """A daily series updated incrementally from uploaded sales sheets, loading each distinct file exactly once.

    Each batch is first staged with the units that its sheets add. It is then applied to the series and the ledger
    under its version number, so each table can tell whether it is still pending. Only new, deduplicated sheets are
    parsed, and only the affected month partitions are read and rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{folder}/series", [SKU_COL, "ds"], partition_by_period("ds")
        )
        self._ledger = KeyedTable(spark, f"{folder}/ledger", ["sheet_id"])
        self._batch = KeyedTable(spark, f"{folder}/last_batch", ["sheet_id"])

    def start_from(self, series: DataFrame) -> None:
        """Initialise the table from ``series`` if it does not exist."""
        if not self.table.exists():
            self.table.replace(series.withColumn("sheet_units", lit(0.0)))

    def ledger(self) -> DataFrame:
        """Return every processed sheet with its ``status``: loaded, skipped as a duplicate, or rejected."""
        return self._ledger.read().select(
            "sheet_id", "file_name", "received_at", "status"
        )

    def merge(self, sheets: DataFrame) -> None:
        """Complete any interrupted batch, then record ``sheets`` in the ledger and add their sales to the series."""
        if not self.table.exists():
            raise FileNotFoundError(
                f"No series is stored at {self.table.path}; call start_from first"
            )
        if self._batch.exists():
            self._apply_batch()
        self._batch.replace(self._entries(sheets))
        self._apply_batch()

    def _apply_batch(self) -> None:
        entries = self._batch.read()
        version = self._batch.version()
        increments = entries.select(inline("sku_days")).withColumn(
            "sheet_units", col("y")
        )
        steps = [
            partial(self.table.add, increments, version),
            partial(self._ledger.append, entries.drop("sku_days"), version),
        ]
        run_concurrently(self.spark, steps)

    def _entries(self, sheets: DataFrame) -> DataFrame:
        metadata_cols = [
            "sheet_id",
            "file_name",
            "received_at",
            compute_text_digest(),
            has_required_headers(SALES_SHEET_LAYOUT).alias("accepted"),
        ]
        new_sheets = self._not_in_ledger(
            materialize_as_table(sheets.select(metadata_cols)), "sheet_id"
        )
        ids_to_load = materialize_as_table(
            self._not_in_ledger(
                deduplicate_sheets(new_sheets.filter("accepted")), "digest"
            ).select("sheet_id")
        )
        increments = (
            select_sku_sales(
                clean_sales(
                    extract_valid_records(
                        sheets.join(ids_to_load, "sheet_id", "left_semi"),
                        SALES_SHEET_LAYOUT,
                    )
                )
            )
            .groupBy("sheet_id", SKU_COL, "ds")
            .agg(decimal_sum("quantity").alias("y"))
            .groupBy("sheet_id")
            .agg(collect_list(struct(SKU_COL, "ds", "y")).alias("sku_days"))
        )
        status = coalesce("status", when(col("accepted"), COPY).otherwise(REJECTED))
        loaded = ids_to_load.withColumn("status", lit(LOADED)).join(
            increments, "sheet_id", "left"
        )
        return (
            new_sheets.join(loaded, "sheet_id", "left")
            .withColumn("status", status)
            .drop("accepted")
        )

    def _not_in_ledger(self, sheets: DataFrame, join_key: str) -> DataFrame:
        """Anti-join ``sheets`` with the ledger. A semi-join runs first so its key column is scanned but not shuffled."""
        if not self._ledger.exists():
            return sheets
        existing_keys = (
            self._ledger.read()
            .join(sheets, join_key, "left_semi")
            .select(join_key)
            .distinct()
        )
        return sheets.join(existing_keys, join_key, "left_anti")
