"""Apply order line amendments to stored tables.

Each batch is logged first, and the affected rows are then rebuilt from the log. The result does not depend
on the table's previous state, so batches are idempotent: they can arrive out of order, be duplicated or be
retried after an interruption. A batch reads and rewrites only the affected line ID range and month partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.operators.amendments import (
    is_valid_amendment,
    diff_series,
    get_upserted_lines,
    get_latest_amendments,
)
from larder.operators.cleaning import clean_sales
from larder.operators.series import build_daily_series, select_sku_sales
from larder.session import settings_unless_set
from larder.sources.schemas import AMENDMENTS_SCHEMA, SKU_COL
from larder.sources.sinks import run_concurrently
from larder.sources.stored_tables import (
    KeyedTable,
    partition_by_id_range,
    partition_by_period,
)
from larder.sources.workspace import materialize, materialize_as_table

_SKU_DAY_KEYS = [SKU_COL, "ds"]
_LINE_DAY_KEYS = ["line_id", *_SKU_DAY_KEYS]

# In a partitioned write, each task sorts all its rows, which take over ten times their on-disk size. Concurrent
# writers avoid the sort by keeping one file open per output partition. Small tasks limit the number of open files,
# and a task that still hits the writer limit falls back to sorting its remaining rows.
_CONCURRENT_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


class AmendmentLog:
    """Log of each batch's latest amendment per line. Amendments of unknown kind are quarantined.

    An amendment superseded within its own batch can never be the latest, so a line has at most one row per batch.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.contenders = KeyedTable(spark, f"{base_dir}/contenders", ["line_id"])
        quarantine_keys = ["amendment_id", "amended_at"]
        self.quarantine = KeyedTable(
            spark,
            f"{base_dir}/quarantine",
            quarantine_keys,
            partition_by_period("amended_at"),
        )

    def start(self, id_partition_expr: str) -> None:
        """Create an empty log partitioned by ``id_partition_expr``."""
        self.contenders.replace(
            self.spark.read.schema(AMENDMENTS_SCHEMA).parquet(), id_partition_expr
        )

    def record(self, batch: DataFrame) -> DataFrame:
        """Log ``batch`` and return the full logged amendment history of the lines it affects."""

        def log_latest_amendments() -> DataFrame:
            latest_amendments = materialize_as_table(get_latest_amendments(batch))
            amendment_history = materialize_as_table(
                latest_amendments.unionByName(
                    self.contenders.look_up(latest_amendments)
                ).distinct()
            )
            self.contenders.merge(amendment_history)
            return amendment_history

        quarantine_invalid = partial(
            self.quarantine.merge, batch.filter(~is_valid_amendment()).distinct()
        )
        return run_concurrently(
            self.spark, [log_latest_amendments, quarantine_invalid]
        )[0]


class StoredSales:
    """A stored copy of the raw sales that supports amendments. ``amended`` flags the upserted rows.

    Writes temporarily change the Spark session config, so concurrent jobs should use a separate session.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.table = KeyedTable(spark, f"{base_dir}/sales", ["line_id"])
        self.log = AmendmentLog(spark, f"{base_dir}/amendments")

    def start_from(
        self, raw_sales: DataFrame, id_partition_expr: str | None = None
    ) -> None:
        """Load ``raw_sales`` unless the table exists. By default, ID range partitions are derived from the data."""
        if not self.table.exists():
            id_partition_expr = id_partition_expr or partition_by_id_range(
                raw_sales, "line_id"
            )
            self.log.start(id_partition_expr)
            with settings_unless_set(self.spark, _CONCURRENT_WRITE_CONF):
                self.table.replace(
                    raw_sales.withColumn("amended", lit(False)), id_partition_expr
                )

    def merge(self, amendments: DataFrame) -> None:
        """Apply each amended line's latest amendment: an upsert replaces all its rows, and a void deletes them."""
        latest_amendments = get_latest_amendments(self.log.record(amendments))
        with settings_unless_set(self.spark, _CONCURRENT_WRITE_CONF):
            self.table.merge(
                get_upserted_lines(latest_amendments).withColumn("amended", lit(True)),
                clear=latest_amendments,
            )


class StoredSeries:
    """A stored daily series that is updated incrementally from amendments.

    The cleaned source lines are stored in two narrow, immutable tables: one partitioned by ID to look up a line's
    dates, and one by month to look up a date's lines. ``overrides`` has a row for every SKU and date that an
    amended line has ever had, with a non-null quantity only for the current one.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{base_dir}/series", _SKU_DAY_KEYS, partition_by_period("ds")
        )
        self.log = AmendmentLog(spark, f"{base_dir}/amendments")
        self._lines_by_id = KeyedTable(spark, f"{base_dir}/lines_by_id", ["line_id"])
        self._lines_by_month = KeyedTable(
            spark,
            f"{base_dir}/lines_by_month",
            _SKU_DAY_KEYS,
            partition_by_period("ds"),
        )
        self._overrides = KeyedTable(
            spark, f"{base_dir}/overrides", _LINE_DAY_KEYS, partition_by_period("ds")
        )

    def start_from(
        self, raw_sales: DataFrame, id_partition_expr: str | None = None
    ) -> None:
        """Build and store the series from ``raw_sales`` unless the table exists."""
        if not self.table.exists():
            id_partition_expr = id_partition_expr or partition_by_id_range(
                raw_sales, "line_id"
            )
            self._lines_by_month.replace(_prepare_clean_lines(raw_sales))
            lines = self._lines_by_month.read()
            index_writes = [
                partial(
                    self._lines_by_id.replace,
                    lines.select(_LINE_DAY_KEYS),
                    id_partition_expr,
                )
            ]
            run_concurrently(
                self.spark, [*index_writes, partial(self.log.start, id_partition_expr)]
            )
            self.table.replace(build_daily_series(lines))

    def amend(self, amendments: DataFrame) -> DataFrame:
        """Recompute every current or former SKU day of the amended lines, and return the ``diff_series`` result.

        Totals are recomputed rather than adjusted by a delta: subtracting a huge mistyped quantity from a
        total would not recover the floating-point precision lost when it was added.
        """
        amendment_history = self.log.record(amendments)
        upsert_keys = _prepare_clean_lines(
            get_upserted_lines(amendment_history)
        ).select(_LINE_DAY_KEYS)
        affected_keys = materialize_as_table(
            upsert_keys.unionByName(
                self._lines_by_id.look_up(amendment_history)
            ).distinct()
        )
        current_lines = _prepare_clean_lines(
            get_upserted_lines(get_latest_amendments(amendment_history))
        )
        self._overrides.merge(
            current_lines.unionByName(affected_keys, allowMissingColumns=True)
        )

        overrides = self._overrides.look_up(affected_keys, _SKU_DAY_KEYS)
        unamended_lines = self._lines_by_month.look_up(affected_keys).join(
            overrides, "line_id", "left_anti"
        )
        before = self.table.look_up(affected_keys)
        after = materialize(
            build_daily_series(
                unamended_lines.unionByName(overrides.dropna(subset="quantity"))
            )
        )
        self.table.merge(after, clear=affected_keys)
        return diff_series(before, after)


def _prepare_clean_lines(raw_sales: DataFrame) -> DataFrame:
    return select_sku_sales(clean_sales(raw_sales)).select(*_LINE_DAY_KEYS, "quantity")
