"""Materialize intermediate tables in the shared folder and collect metrics during the write."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from larder.sources.workspace import materialize_as_table

BROADCAST_THRESHOLD_KEY = "spark.larder.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the named aggregate metrics, computed in the same pass."""
    observation = Observation()
    materialized = materialize_as_table(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if its measured size is within the threshold.

    The threshold is the session's ``spark.larder.broadcastBytes``. Above it, both sides are reshuffled so that
    Spark can split skewed keys on the other side.
    """
    cell_bytes = (
        coalesce(octet_length(df[name].cast("string")), lit(0)) for name in df.columns
    )
    materialized, metrics = materialize_with_metrics(
        df, bytes=F.sum(sum(cell_bytes, lit(_ROW_OVERHEAD_BYTES)))
    )
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        broadcast(materialized)
        if (metrics["bytes"] or 0) <= threshold
        else materialized
    )
