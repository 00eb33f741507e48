"""Spark session configuration for the planning jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Intermediate results are checkpointed; let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run has a few hundred small stages; share and cache their generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``conf`` overriding the defaults in ``SESSION_CONF``.

    If ``master`` is omitted, the value passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("larder").config(
        map={**SESSION_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def compute_task_count(
    spark: SparkSession, row_count: int, max_rows_per_task: int
) -> int:
    """Return a task count targeting ``max_rows_per_task``, scaled up to one task per core if there are enough rows."""
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, 10 * row_count // max_rows_per_task
    )
    return max(-(-row_count // max_rows_per_task), min_parallelism, 1)


@contextmanager
def settings_unless_set(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
