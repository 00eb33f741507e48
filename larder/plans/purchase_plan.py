"""One forecast, and the tables that follow from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.operators.evaluation import model_evaluation
from larder.operators.forecasting import weekly_forecast
from larder.operators.ordering import purchase_order
from larder.plans.forecast_run import train_models, select_weekly_units
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.workspace import materialize


@dataclass(frozen=True)
class PurchasePlan:
    """A series with its models, their evaluation, weekly forecast and order. All share one set of fits."""

    settings: Settings
    series: DataFrame
    models: DataFrame
    evaluation: DataFrame
    weekly: DataFrame
    order: DataFrame


def plan_purchase(
    series: DataFrame, recipes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> PurchasePlan:
    """Train and score every SKU's model, and turn its forecast into the purchase order."""
    models = train_models(series, settings, score=True)
    weekly = materialize(select_weekly_units(weekly_forecast(models)))
    order = purchase_order(weekly, recipes, settings)
    return PurchasePlan(
        settings, series, models, model_evaluation(models), weekly, order
    )
