"""Evaluate a fitted demand curve with built-in expressions.

A curve is the struct produced by ``fit_curve``. It is plain data, so it can be stored as Parquet, and
prediction needs no Python worker. A null curve always evaluates to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    element_at,
    greatest,
    hypot,
    lit,
    log2,
    sin,
    sqrt,
    unix_date,
    weekday,
    when,
)

from larder.functions.curve_fit import NEAR_DAYS
from larder.functions.numeric import clip_at_zero


def array_sum(array_col: Column, term_fn: Callable[[Column], Column]) -> Column:
    """Sum ``term_fn`` over the elements of an array, in array order."""
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + term_fn(x))


def trend(curve: Column, day: Column) -> Column:
    """Return demand on ``day`` without seasonality, in units."""
    epoch_day = unix_date(day)
    base_trend = curve["level"] + curve["slope"] * (epoch_day - curve["first_day"])
    changepoint_effect = array_sum(
        curve["bends"],
        lambda changepoint: changepoint["change"]
        * clip_at_zero(epoch_day - changepoint["day"]),
    )
    return curve["scale"] * (base_trend + changepoint_effect)


def trend_slope(curve: Column, day: Column) -> Column:
    """Return the change in trend from ``day`` to the next day, in units."""
    past_changepoints = F.filter(
        curve["bends"], lambda changepoint: changepoint["day"] <= unix_date(day)
    )
    return curve["scale"] * (
        curve["slope"]
        + array_sum(past_changepoints, lambda changepoint: changepoint["change"])
    )


def weekly_effect(curve: Column, day: Column) -> Column:
    """Return the weekly seasonality on ``day`` as a fraction of the trend."""
    return curve["weekday_effects"][weekday(day)]


def yearly_effect(curve: Column, day: Column) -> Column:
    """Return the yearly seasonality on ``day`` as a fraction of the trend."""
    epoch_day = unix_date(day)
    return array_sum(
        curve["yearly_waves"],
        lambda harmonic: harmonic["amplitude"]
        * sin(harmonic["frequency"] * epoch_day + harmonic["phase"]),
    )


def seasonal_factor(curve: Column, day: Column) -> Column:
    """Return the seasonal multiplier applied to the trend on ``day``."""
    return 1 + weekly_effect(curve, day) + yearly_effect(curve, day)


def evaluate_curve(curve: Column, day: Column) -> Column:
    """Evaluate the curve on ``day``. The result may be negative."""
    return trend(curve, day) * seasonal_factor(curve, day)


def predict_demand(curve: Column, day: Column) -> Column:
    """Predict demand on ``day`` as the curve value clipped at zero."""
    return when(curve.isNotNull(), clip_at_zero(evaluate_curve(curve, day)))


def noise_stddev(curve: Column) -> Column:
    """Return the standard deviation of the daily observation noise, in units."""
    return curve["scale"] * sqrt(curve["noise_variance"])


def drift_stddev(curve: Column, day: Column) -> Column:
    """Return the standard deviation on ``day`` due to changepoints after the last observation, in units.

    Random changepoints make the slope a random walk and the trend its integral, whose variance grows with the
    cube of time. The closed form needs no simulation, so intervals do not depend on a seed.
    """
    days_ahead = clip_at_zero(unix_date(day) - curve["last_day"])
    trend_stddev = sqrt(curve["slope_variance"] * F.pow(days_ahead, 3) / 3)
    return curve["scale"] * trend_stddev * F.abs(seasonal_factor(curve, day))


def fit_stddev(curve: Column, day: Column) -> Column:
    """Return the standard error of the curve on ``day`` due to coefficient uncertainty, in units."""
    days_ahead = greatest(unix_date(day) - curve["last_day"], lit(1))
    variance_idx = when(days_ahead <= NEAR_DAYS, days_ahead).otherwise(
        NEAR_DAYS + ceil(log2(days_ahead / NEAR_DAYS)).cast("int")
    )
    return curve["scale"] * sqrt(element_at(curve["fit_variances"], variance_idx))


def prediction_stddev(curve: Column, day: Column) -> Column:
    """Return the standard deviation of demand around its prediction on ``day``, in units."""
    return hypot(
        noise_stddev(curve), hypot(fit_stddev(curve, day), drift_stddev(curve, day))
    )
