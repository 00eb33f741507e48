"""Write result tables. All writers are idempotent, so reruns do not duplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from larder.sources.readers import CSV_DIALECT

Result = TypeVar("Result")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV table at ``path``. Each part file has a header, and sort order is preserved."""
    df.write.options(**CSV_DIALECT).csv(path, mode="overwrite")


def write_all(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    write_fn: Callable[[DataFrame, str], Result] = write_table,
) -> dict[str, Result]:
    """Write all tables concurrently, each to a subdirectory of ``output_dir`` named after the table."""
    spark = next(iter(tables.values())).sparkSession
    write_steps = [
        partial(write_fn, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_steps)))


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool, since Spark jobs on small tables leave most cores idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
