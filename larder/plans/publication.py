"""Publish all outputs of a weekly run to one folder, with the run log and a manifest."""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from larder.operators.cleaning import get_rejected_sales
from larder.plans.exploration_run import EXPLORATION_TABLES
from larder.plans.forecast_run import write_holdout_forecast
from larder.plans.purchase_run import run_purchase
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.readers import CSV_DIALECT, read_input
from larder.sources.schemas import SALES_SCHEMA
from larder.sources.sinks import run_concurrently, write_table
from larder.sources.workspace import get_persistent_folder, materialize, write_text

# Published table names, mapped to their paths relative to the output folder.
_PARQUET_OUTPUTS = {
    **{
        name: f"analysis/{name}"
        for name in (*EXPLORATION_TABLES, "top_sku_weekly_outlook", "top_ingredients")
    },
    "sales_quarantine": "quality/sales_quarantine",
}
_CSV_OUTPUTS = {
    "purchase_order": "purchase_order",
    "weekly_forecast": "weekly_forecast",
    "model_evaluation": "model_evaluation",
    "order_digest": "report/Digest",
    "sheet_summary": "report/Summary",
    "sheet_purchase_order": "report/Purchase Order",
    "sheet_forecast": "report/Forecast by SKU",
    "sheet_evaluation": "report/Model Evaluation",
    "holdout_weekly_forecast": "holdout/weekly_forecast",
}


def publish_run(
    spark: SparkSession,
    sales_path: str,
    recipes_path: str,
    folder: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the weekly job, write the holdout forecast and rejected sales, and return a manifest of the tables.

    ``folder`` defaults to ``weekly_run`` under ``spark.larder.output.dir``, or under the Spark warehouse if unset.
    The log is written to ``run.log`` and the manifest to ``contents``, with each table's ``output_name``, relative
    ``location`` and row count (``n_rows``). A rerun overwrites these outputs and leaves other files untouched.
    """
    folder = folder or get_persistent_folder(spark, "weekly_run")
    raw_sales = read_input(spark, sales_path, SALES_SCHEMA)
    with _capture_logs(spark, f"{folder}/run.log"):
        plan = run_purchase(spark, sales_path, recipes_path, folder, settings)
        extra_steps = [
            lambda: write_holdout_forecast(
                materialize(plan.series), f"{folder}/holdout", settings
            ),
            partial(
                write_table,
                get_rejected_sales(raw_sales),
                f"{folder}/{_PARQUET_OUTPUTS['sales_quarantine']}",
            ),
        ]
        run_concurrently(spark, extra_steps)
    manifest = write_table(_contents(spark, folder), f"{folder}/contents")
    print(
        f"Outputs are in {folder}",
        *(f"  {path}: {n_rows} rows" for _, path, n_rows in sorted(manifest.collect())),
        sep="\n",
    )
    return materialize(manifest)


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    def build_manifest_row(name: str, location: str) -> DataFrame:
        # A row count reads no columns, so use a placeholder schema to skip schema inference.
        options = (
            {"format": "csv", "multiLine": True, **CSV_DIALECT}
            if name in _CSV_OUTPUTS
            else {"format": "parquet"}
        )
        table = spark.read.load(
            f"{folder}/{location}", schema="unused string", **options
        )
        return table.agg(lit(name), lit(location), count("*")).toDF(
            "output_name", "location", "n_rows"
        )

    return reduce(
        DataFrame.union,
        (
            build_manifest_row(*output)
            for output in (_PARQUET_OUTPUTS | _CSV_OUTPUTS).items()
        ),
    )


@contextmanager
def _capture_logs(spark: SparkSession, log_path: str) -> Iterator[None]:
    """Capture the library's logs at INFO and above, and write them to ``log_path`` if the block succeeds."""
    logger = logging.getLogger("larder")
    handler = logging.StreamHandler(io.StringIO())
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    original_level = logger.level
    logger.setLevel(min(logger.getEffectiveLevel(), logging.INFO))
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)
        logger.setLevel(original_level)
    write_text(spark, log_path, handler.stream.getvalue())
