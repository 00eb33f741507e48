"""Backfill and store the purchase orders for past Monday runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from larder.operators.ordering import rank_requirements
from larder.operators.replay import (
    compute_requirements_as_of,
    get_run_dates,
    aggregate_weekly_arrivals,
)
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.workspace import materialize, path_exists

_ORDER_SCHEMA = (
    "run_date date, rank int, ingredient string, "
    "required_grams double, with_buffer_grams double, with_buffer_kg double"
)


class OrderArchive:
    """Archive of mean-based purchase orders, partitioned by ``run_date``, with a log of completed runs."""

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.settings = settings
        self._orders_path = f"{base_dir}/orders"
        self._finished_path = f"{base_dir}/finished_runs"

    def backfill(
        self,
        raw_sales: DataFrame,
        recipes: DataFrame,
        first: date = date.min,
        last: date = date.max,
        only_missing: bool = False,
    ) -> list[date]:
        """Write the order for every run date from ``first`` through ``last``, and return the dates processed.

        Other partitions are left unchanged. Set ``only_missing`` to skip completed runs when resuming.
        """
        arrivals = materialize(aggregate_weekly_arrivals(raw_sales))
        skipped_dates = self.finished_dates() if only_missing else set()
        run_dates = [
            day
            for day in get_run_dates(arrivals)
            if first <= day <= last and day not in skipped_dates
        ]
        if run_dates:
            requirements = compute_requirements_as_of(
                arrivals, recipes, run_dates, self.settings
            )
            self._store(rank_requirements(requirements, per=["run_date"]), run_dates)
        return run_dates

    def read(self) -> DataFrame:
        """Read all stored orders."""
        if not path_exists(self.spark, self._orders_path):
            return self.spark.createDataFrame([], _ORDER_SCHEMA)
        orders = self.spark.read.schema(_ORDER_SCHEMA).parquet(self._orders_path)
        return orders.select("run_date", *orders.drop("run_date").columns)

    def finished_dates(self) -> set[date]:
        """Return the run dates whose orders have been fully written."""
        if not path_exists(self.spark, self._finished_path):
            return set()
        return _collect_run_dates(
            self.spark.read.schema("run_date date").parquet(self._finished_path)
        )

    def _store(self, orders: DataFrame, run_dates: Sequence[date]) -> None:
        if path_exists(self.spark, self._orders_path):
            # Dynamic partition overwrite would leave stale rows for dates whose new order is empty.
            for day in set(run_dates) - _collect_run_dates(orders):
                empty_order = orders.limit(0).drop("run_date")
                empty_order.write.parquet(
                    f"{self._orders_path}/run_date={day}", mode="overwrite"
                )
        writer = orders.write.partitionBy("run_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._orders_path, mode="overwrite")
        finished_runs = self.spark.range(0, 1, 1, 1).select(
            explode(lit(list(run_dates))).alias("run_date")
        )
        finished_runs.write.parquet(self._finished_path, mode="append")


def _collect_run_dates(df: DataFrame) -> set[date]:
    return {row["run_date"] for row in df.select("run_date").distinct().collect()}
