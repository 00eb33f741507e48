"""Train one demand model per series.

A *history* is a series collected into one row: ``history`` is a date-ordered array of ``(ds, y)``, bounded
in size by the date range. Slicing a history for a holdout or a backtest is then an array filter, so any number
of fits per series costs a single shuffle. A *model* holds a history's totals and its fitted ``curve``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from larder.functions import curve as curves
from larder.functions.curve_fit import FIT_TYPE, fit_curve
from larder.functions.numeric import decimal_sum
from larder.operators.series import get_latest_day
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import is_local_master

SEASONAL_TREND = "seasonal_trend"
MEAN_FALLBACK = "mean_fallback"


def collect_histories(
    series: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    key: str = SKU_COL,
    latest: Column | None = None,
) -> DataFrame:
    """Return one row per ``key`` with ``history``, ``history_days``, ``sale_days``, ``units`` and ``last_day``.

    If ``settings.fill_gaps`` is set, days without sales are zero-filled through ``latest``, which defaults to
    the latest day in ``series``.
    """
    partitioned = series.select(key, "ds", "y").repartition(
        get_fit_partition_count(series.sparkSession), key
    )
    histories = partitioned.groupBy(key).agg(
        sort_array(collect_list(struct("ds", "y"))).alias("history"),
        count("*").cast("int").alias("history_days"),
        count("*").cast("int").alias("sale_days"),
        decimal_sum("y").alias("units"),
        F.max("ds").alias("last_day"),
    )
    if not settings.fill_gaps:
        return histories
    return _fill_history_gaps(
        histories, get_latest_day(series) if latest is None else latest
    )


def _fill_history_gaps(histories: DataFrame, latest: Column) -> DataFrame:
    """Zero-fill missing days within each array. As rows, they would far outnumber the sales and all need sorting."""

    def pad_with_zeros(point: Column, next_date: Column) -> Column:
        def build_point(offset: Column) -> Column:
            y = when(offset > 0, 0.0).otherwise(point["y"])
            return struct(date_add(point["ds"], offset).alias("ds"), y.alias("y"))

        return transform(
            sequence(lit(0), datediff(next_date, point["ds"]) - 1), build_point
        )

    next_dates = concat(
        F.slice("history.ds", 2, col("sale_days")), array(date_add("last_day", 1))
    )
    return histories.withColumn("last_day", greatest("last_day", latest)).withColumns(
        {
            "history": flatten(zip_with("history", next_dates, pad_with_zeros)),
            "history_days": datediff("last_day", get("history", 0)["ds"]) + 1,
        }
    )


def get_fit_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for model fitting.

    Fitting is CPU-heavy on little data, so an explicit count stops Spark from coalescing the partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local_master(spark.sparkContext.master):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def filter_history_through(history: Column, cutoff: Column) -> Column:
    """Return the history points on or before ``cutoff``."""
    return F.filter(history, lambda point: point["ds"] <= cutoff)


def filter_history_after(history: Column, cutoff: Column, num_days: int) -> Column:
    """Return the history points in the ``num_days`` days after ``cutoff``."""
    return F.filter(
        history, lambda point: datediff(point["ds"], cutoff).between(1, num_days)
    )


def fit_curve_when(condition: Column, history: Column, settings: Settings) -> Column:
    """Apply ``fit_curve`` to rows matching ``condition``. Other rows' histories are not sent to Python."""
    if not settings.fits_models:
        return lit(None).cast(FIT_TYPE)
    return fit_curve(
        when(condition, history), settings.changepoint_prior, settings.yearly_min_span
    )


def train(histories: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit a model per series, replacing ``history`` with ``curve``, ``fit_error`` and ``method``.

    A series with too few sale days, or whose fit fails, has a null curve and falls back to its mean.
    """
    fit = fit_curve_when(
        col("sale_days") >= settings.min_history, col("history"), settings
    )
    method = when(col("curve").isNotNull(), SEASONAL_TREND).otherwise(MEAN_FALLBACK)
    return (
        histories.withColumn("fit", fit)
        .select("*", "fit.*")
        .drop("fit", "history")
        .withColumn("method", method)
    )


def decompose(histories: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Decompose each modelled SKU's history into ``trend``, ``weekly`` and ``yearly`` components."""
    curve, day = col("curve"), col("ds")
    models = train(histories.withColumn("observed", col("history")), settings).filter(
        curve.isNotNull()
    )
    components = models.select(SKU_COL, curve, inline("observed")).select(
        SKU_COL,
        "ds",
        "y",
        curves.trend(curve, day).alias("trend"),
        curves.weekly_effect(curve, day).alias("weekly"),
        curves.yearly_effect(curve, day).alias("yearly"),
    )
    return components.withColumn(
        "fitted", col("trend") * (1 + col("weekly") + col("yearly"))
    )


def find_trend_changepoints(models: DataFrame) -> DataFrame:
    """Return the changepoints of each fitted trend, with the slope in units per day before and after.

    The prior shrinks most candidate slope changes to exactly zero, so the rest are supported by the data.
    ``turn`` is ``peak`` or ``trough`` where the slope changes sign, and otherwise ``upturn`` or ``downturn``.
    """
    curve, day = col("curve"), col("ds")
    growth_before = col("growth_before")
    growth_after = col("growth_after")
    changepoint_type = (
        when((growth_before > 0) & (growth_after < 0), "peak")
        .when((growth_before < 0) & (growth_after > 0), "trough")
        .when(growth_after > growth_before, "upturn")
        .otherwise("downturn")
    )
    return (
        models.select(SKU_COL, curve, explode("curve.bends.day").alias("ds"))
        .withColumn("ds", date_from_unix_date(day))
        .select(
            SKU_COL,
            "ds",
            curves.trend(curve, day).alias("trend"),
            curves.trend_slope(curve, date_sub(day, 1)).alias("growth_before"),
            curves.trend_slope(curve, day).alias("growth_after"),
        )
        .withColumn("turn", changepoint_type)
    )
