"""A pooled demand model across all SKUs, so that sparse SKUs benefit from the others' data.

Spark builds the features and reduces them to sufficient statistics whose size is independent of the number of
SKUs. The few shared weights are solved on the driver, then applied to every SKU in Spark.
"""

from __future__ import annotations

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expr,
    floor,
    lit,
    struct,
    unix_date,
    when,
)

from larder.functions.calendar import DAYS_PER_WEEK, WEEKDAY_NAMES
from larder.functions.numeric import clip_at_zero, zero_if_null
from larder.operators.series import fill_series_gaps, get_latest_day
from larder.session import compute_task_count
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize

log = logging.getLogger(__name__)

_ROLLING_WINDOW_DAYS = (7, 28, 91)
_MEAN_COLUMNS = (
    "long_mean",
    "weekday_mean",
    *(f"mean_{days}" for days in _ROLLING_WINDOW_DAYS),
)
_FEATURE_COLUMNS = (*_MEAN_COLUMNS, "newness", "is_first_day")
# Ridge penalty: shrinks the weights toward predicting ``long_mean`` with the strength of about this many units sold.
_PRIOR_UNITS = 30.0
# Pseudo-count: the pooled level has the same weight as this many days of a SKU's own history.
_POOLED_DAYS = 1
_DAYS_PER_TASK = 500_000


def predict_pooled_holdout(series: DataFrame) -> DataFrame:
    """Train a pooled regression on all SKUs with the last week held out, then predict that week.

    Daily units are a weighted sum of the SKU's own means over several windows, all computed from prior weeks.
    The weights vary by weekday and are shared by all SKUs. The shorter a SKU's history, the less its means
    contribute and the more its ``newness`` does, whose weight is the pooled level for that weekday.
    ``baseline`` is the unadjusted mean.
    """
    test_day = when(
        ~col("is_training"), struct(SKU_COL, "ds", "y", "baseline", *_FEATURE_COLUMNS)
    )
    # Single pass: training days aggregate to one row of sums per weekday, while each test day keeps its own row.
    summary = materialize(
        _build_features(series)
        .groupBy(F.weekday("ds").alias("weekday"), test_day.alias("test_day"))
        .agg(_sum_weighted_products().alias("products"))
    )
    weights = _solve_weights(
        summary.filter(col("test_day").isNull()).select("weekday", "products").collect()
    )
    prediction = sum(
        col("weights")[i] * col(name) for i, name in enumerate(_FEATURE_COLUMNS)
    )
    return (
        summary.filter(col("test_day.baseline").isNotNull())
        .select("test_day.*", lit(weights.tolist())[col("weekday")].alias("weights"))
        .select(SKU_COL, "ds", "y", "baseline", clip_at_zero(prediction).alias("yhat"))
    )


def _build_features(series: DataFrame) -> DataFrame:
    latest = get_latest_day(series)
    week_window = Window.partitionBy(SKU_COL).orderBy("week")
    prior_weeks_window = week_window.rangeBetween(Window.unboundedPreceding, -1)
    weekday_window = (
        Window.partitionBy(SKU_COL, F.weekday("ds"))
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windows = [
        prior_weeks_window,
        weekday_window,
        *(
            week_window.rangeBetween(-days // DAYS_PER_WEEK, -1)
            for days in _ROLLING_WINDOW_DAYS
        ),
    ]
    return (
        fill_series_gaps(_repartition_for_gap_fill(series), latest)
        # Weeks are aligned to end on the latest day; the last week has index 0.
        .withColumn("week", -floor(datediff(latest, "ds") / DAYS_PER_WEEK))
        .withColumns(
            {
                **{
                    name: avg("y").over(window)
                    for name, window in zip(_MEAN_COLUMNS, windows)
                },
                "newness": _POOLED_DAYS
                / (count("*").over(prior_weeks_window) + _POOLED_DAYS),
                # A series always starts with a sale, so its first day is not predictive of later days.
                "is_first_day": (col("ds") == F.min("ds").over(week_window)).cast(
                    "double"
                ),
            }
        )
        .select(
            SKU_COL,
            "ds",
            "y",
            (col("week") < 0).alias("is_training"),
            col("long_mean").alias("baseline"),
            *(
                ((1 - col("newness")) * zero_if_null(name)).alias(name)
                for name in _MEAN_COLUMNS
            ),
            "newness",
            "is_first_day",
        )
    )


def _repartition_for_gap_fill(series: DataFrame) -> DataFrame:
    """Repartition by SKU based on the row count after gap filling.

    By default, Spark sizes tasks by the shuffled sale days, which gap filling then multiplies many times.
    """
    date_bounds = series.groupBy(SKU_COL).agg(
        unix_date(F.min("ds")).alias("first"), unix_date(F.max("ds")).alias("last")
    )
    (total_days,) = date_bounds.agg(
        count("*") * (F.max("last") + 1) - F.sum("first")
    ).first()
    return series.repartition(
        compute_task_count(series.sparkSession, total_days or 0, _DAYS_PER_TASK),
        SKU_COL,
    )


def _sum_weighted_products() -> Column:
    """Sum the weighted pairwise products of the features and the target.

    The variance of counts grows with their mean, so high-volume SKUs are down-weighted.
    """
    pairs = combinations_with_replacement((*_FEATURE_COLUMNS, "y"), 2)
    return array(
        [expr(f"sum({left} * {right} / (mean_28 + 1))") for left, right in pairs]
    )


def _solve_weights(products_by_weekday: list[Row]) -> np.ndarray:
    """Solve one ridge regression per weekday."""
    num_features = len(_FEATURE_COLUMNS)
    upper_indices = np.triu_indices(num_features + 1)
    prior = np.eye(num_features)[0]
    weights = np.tile(prior, (DAYS_PER_WEEK, 1))
    for weekday, sums in products_by_weekday:
        if np.isfinite(sums).all():
            moments = np.zeros((num_features + 1, num_features + 1))
            moments[upper_indices] = moments.T[upper_indices] = sums
            gram = moments[:num_features, :num_features] + _PRIOR_UNITS * np.eye(
                num_features
            )
            target = moments[:num_features, num_features]
            weights[weekday] = np.linalg.lstsq(
                gram, target + _PRIOR_UNITS * prior, rcond=None
            )[0]
        else:
            log.warning(
                "Quantities overflow on %ss, which are predicted by the mean alone",
                WEEKDAY_NAMES[weekday],
            )
    # Round off floating-point noise from the distributed sums to keep results reproducible.
    return weights.round(8)
