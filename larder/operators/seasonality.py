"""Weekday and month effects pooled across all SKUs, so that sparse SKUs also get a seasonality estimate."""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, unix_date

from larder.functions.numeric import sum_or_zero
from larder.operators.series import compute_sku_totals
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize

log = logging.getLogger(__name__)

_FACTOR_SCHEMA = "factor_kind string, member string, units double, factor double"
_MAX_SWEEPS = 20_000
_SETTLED_GAP = 1e-10
_ACCEPTED_GAP = 1e-6


class SeasonalFactors(NamedTuple):
    """Fitted factors and the maximum relative error between fitted and actual marginal totals."""

    factors: DataFrame
    worst_gap: float

    @property
    def sums_met(self) -> bool:
        """Whether fitted totals match the actual units of every SKU, weekday and month within tolerance."""
        return self.worst_gap <= _ACCEPTED_GAP


def fit_seasonal_factors(series: DataFrame) -> SeasonalFactors:
    """Fit a multiplicative model to the gap-filled series: SKU level * weekday factor * month factor.

    SKUs with the same first sale date are active on the same days, so the fit only needs their combined
    units. Spark aggregates the series to two values per calendar day, regardless of the number of SKUs.
    Only those are collected to the driver, and one value per day is broadcast back.
    """
    spark = series.sparkSession
    sku_totals = materialize(compute_sku_totals(series))
    sold_units = series.select("ds", col("y").alias("sold"))
    cohort_units = sku_totals.select(
        col("first_sale").alias("ds"), col("units").alias("starting")
    )
    daily_totals = (
        sold_units.unionByName(cohort_units, allowMissingColumns=True)
        .groupBy(unix_date("ds").alias("day"))
        .agg(
            sum_or_zero("sold").alias("sold"), sum_or_zero("starting").alias("starting")
        )
        .toPandas()
    )
    if daily_totals.empty:
        return SeasonalFactors(spark.createDataFrame([], _FACTOR_SCHEMA), 0.0)

    seasonal_factors, exposure, max_error = _run_iterative_proportional_fit(
        daily_totals
    )
    sku_levels = sku_totals.join(
        broadcast(spark.createDataFrame(exposure)),
        unix_date("first_sale") == col("day"),
    ).select(lit("sku"), SKU_COL, "units", col("units") / col("exposure"))
    result = SeasonalFactors(
        spark.createDataFrame(seasonal_factors).union(sku_levels), max_error
    )
    if result.sums_met:
        log.info("Seasonal factors meet all sums, within %.1e", max_error)
    else:
        log.warning(
            "Seasonal factors do not meet all sums; the worst is off by %.1e of itself",
            max_error,
        )
    return result


def _run_iterative_proportional_fit(
    daily_totals: pd.DataFrame,
) -> tuple[pa.Table, pa.Table, float]:
    """Alternately scale the weekday and month factors to match their marginal totals.

    A day's exposure is the sum of the daily seasonal multipliers from that day onward.
    """
    days = np.arange(daily_totals["day"].min(), daily_totals["day"].max() + 1)
    sold_units, cohort_units = (
        daily_totals.set_index("day")
        .reindex(days, fill_value=0.0)[["sold", "starting"]]
        .T.to_numpy()
    )
    dates = pd.to_datetime(days, unit="D")
    members = {"weekday": dates.weekday.to_numpy(), "month": dates.month.to_numpy()}
    totals = {kind: np.bincount(member, sold_units) for kind, member in members.items()}
    factors = {kind: np.ones_like(total) for kind, total in totals.items()}

    def compute_seasonality() -> np.ndarray:
        return (
            factors["weekday"][members["weekday"]] * factors["month"][members["month"]]
        )

    def compute_exposure() -> np.ndarray:
        return compute_seasonality()[::-1].cumsum()[::-1]

    def compute_correction(kind: str) -> np.ndarray:
        fitted = np.bincount(
            members[kind],
            (cohort_units / compute_exposure()).cumsum() * compute_seasonality(),
        )
        return np.divide(
            totals[kind], fitted, out=np.ones_like(fitted), where=fitted > 0
        )

    observed_members = {kind: np.unique(member) for kind, member in members.items()}
    for _ in range(_MAX_SWEEPS):
        for kind in members:
            factors[kind] *= compute_correction(kind)
            factors[kind] /= factors[kind][observed_members[kind]].mean()
        max_error = max(
            float(np.abs(compute_correction(kind) - 1).max()) for kind in members
        )
        if not max_error > _SETTLED_GAP:
            break
    rows = [
        (kind, str(i), totals[kind][i], factors[kind][i])
        for kind in members
        for i in observed_members[kind]
    ]
    factor_table = pa.table(
        list(zip(*rows)), names=["factor_kind", "member", "units", "factor"]
    )
    return (
        factor_table,
        pa.table({"day": days, "exposure": compute_exposure()}),
        max_error,
    )
