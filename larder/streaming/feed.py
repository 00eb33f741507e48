"""Reader for the point-of-sale feed and base class for restartable streaming jobs.

These jobs do not use watermarks. An order line counts toward its sale date however late it arrives, so
results never depend on micro-batch boundaries. Streaming state is aggregated by day, hour or SKU and
never holds individual order lines.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.session import settings_unless_set
from larder.sources.schemas import SALES_SCHEMA, require_columns
from larder.sources.workspace import path_exists

# Late data can update any past day, so state is never evicted. RocksDB keeps it on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_sales_stream(
    spark: SparkSession, path: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read raw order lines as a stream from a Parquet file or a landing folder of Parquet files."""
    path = path.rstrip("/")
    if path.endswith(".parquet") or path_exists(spark, f"{path}/*.parquet"):
        require_columns(spark.read.parquet(path).columns, SALES_SCHEMA.names, path)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    pattern = f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path
    return (
        spark.readStream.schema(SALES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(pattern)
    )


class StreamingJob(ABC):
    """Base class for a streaming job that stores its checkpoint and output tables in one folder.

    After a restart, Spark replays the uncommitted micro-batch with the same batch ID, so every
    ``store`` implementation must be idempotent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to ``feed``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of ``transform`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the latest snapshot of the job's main output table."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with settings_unless_set(feed.sparkSession, _STATE_STORE_CONF):
            return (
                self.transform(feed)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/progress")
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return ``result()``."""
        self.start(feed).awaitTermination()
        return self.result()
