"""Screen forecasts before release and build the purchase order from the released quantities."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.operators.ordering import purchase_order
from larder.operators.screening import OK, screen_forecasts
from larder.plans.forecast_run import train_models
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.sinks import write_all, write_csv
from larder.sources.workspace import materialize

log = logging.getLogger(__name__)


def release_forecast(
    series: DataFrame,
    recipes: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Screen every forecast, overwrite three CSV tables in ``folder`` and return the screening results.

    The tables are the released ``weekly_forecast``, the ``purchase_order`` built from it, and ``replaced_skus``.
    """
    screened = materialize(
        screen_forecasts(train_models(series, settings), recipes, settings)
    )
    released = screened.select(
        SKU_COL, col("released_units").alias("predicted_qty_week")
    )
    replaced = screened.filter(col("verdict") != OK)
    order = purchase_order(released, recipes, settings)
    write_all(
        {
            "weekly_forecast": released,
            "purchase_order": order,
            "replaced_skus": replaced,
        },
        folder,
        write_csv,
    )
    if replaced_count := replaced.count():
        log.warning(
            "%d forecast(s) were replaced by the mean; see %s/replaced_skus",
            replaced_count,
            folder,
        )
    return screened
