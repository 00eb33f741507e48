"""Jobs that train the SKU models and publish what follows from them."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, struct, when

from larder.operators.evaluation import (
    summarise_evaluation,
    model_evaluation,
    with_holdout_error,
)
from larder.operators.forecasting import weekly_forecast, add_forecast_horizon
from larder.operators.models import collect_histories, train
from larder.operators.ordering import explode_recipes, compute_requirements
from larder.operators.series import get_latest_day
from larder.operators.usage import daily_usage, compare_order_to_usage
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.sinks import write_all, write_csv
from larder.sources.workspace import materialize

log = logging.getLogger(__name__)


def train_models(
    series: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    score: bool = False,
    latest: Column | None = None,
) -> DataFrame:
    """Fit every SKU once, keep the models for all their readers, and return them ``with_horizon``.

    With ``score``, each model also gets the hold-out error that ``model_evaluation`` needs.
    """
    histories = collect_histories(series, settings, latest=latest)
    models = materialize(
        train(with_holdout_error(histories, settings) if score else histories, settings)
    )
    log_failed_fits(models)
    return add_forecast_horizon(models, settings, latest)


def log_failed_fits(models: DataFrame) -> None:
    """Warn if any SKU fell back on its mean because its fit failed, or has a fit that had not come to rest."""
    failure = when(col("fit_error").isNotNull(), struct(SKU_COL, "fit_error"))
    unsettled = when(~col("curve.converged"), col(SKU_COL))
    found = models.agg(
        count(failure), F.min(failure), count(unsettled), F.min(unsettled)
    ).first()
    if found[0]:
        log.warning(
            "%d fit(s) failed and fell back on the mean, such as that of %r: %s",
            found[0],
            *found[1],
        )
    if found[2]:
        log.warning(
            "%d fit(s) did not converge and are used as they were, such as that of %r",
            *found[2:],
        )


def select_weekly_units(weekly: DataFrame) -> DataFrame:
    """The two columns of the weekly forecast that are published."""
    return weekly.select(SKU_COL, "predicted_qty_week")


def write_weekly_forecast(
    series: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    latest: Column | None = None,
) -> DataFrame:
    """Forecast each SKU's units for the horizon and write them as the CSV table ``weekly_forecast``."""
    weekly = weekly_forecast(train_models(series, settings, latest=latest))
    write_csv(select_weekly_units(weekly), f"{folder}/weekly_forecast")
    return weekly


def write_model_evaluation(
    series: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each SKU's model, and write the CSV tables ``model_evaluation`` and ``evaluation_summary``."""
    evaluation = model_evaluation(train_models(series, settings, score=True))
    write_all(
        {
            "model_evaluation": evaluation,
            "evaluation_summary": summarise_evaluation(evaluation),
        },
        folder,
        write_csv,
    )
    return evaluation


def write_holdout_forecast(
    series: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """``write_weekly_forecast`` for the last known days, from the days before them."""
    cutoff = _get_holdout_cutoff(series, settings)
    return write_weekly_forecast(
        series.filter(col("ds") <= cutoff), folder, settings, latest=cutoff
    )


def _get_holdout_cutoff(series: DataFrame, settings: Settings) -> Column:
    return date_sub(get_latest_day(series), settings.horizon_days)


def evaluate_holdout_order(
    series: DataFrame,
    recipes: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Order for the last known days as if they were still to come, and compare with what they used.

    The weekly forecast that the order came from is written to ``folder``.
    """
    order = compute_requirements(
        explode_recipes(write_holdout_forecast(series, folder, settings), recipes),
        settings,
    )
    usage = daily_usage(
        series.filter(col("ds") > _get_holdout_cutoff(series, settings)), recipes
    )
    return compare_order_to_usage(order, usage).select(
        "ingredient",
        "in_order",
        "used_grams",
        "ordered_grams",
        "error_grams",
        "covered",
    )
