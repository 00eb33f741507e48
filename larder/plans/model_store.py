"""Persist trained models for repeated forecasting and incremental retraining."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, xxhash64

from larder.operators.amendments import diff_series
from larder.operators.forecasting import (
    build_daily_forecast,
    weekly_forecast,
    add_forecast_horizon,
)
from larder.operators.models import collect_histories, train
from larder.plans.forecast_run import log_failed_fits
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.stored_tables import KeyedTable, partition_by_hash
from larder.sources.workspace import materialize


class ModelStore:
    """Stores one model per SKU, with its ``settings``, ``last_day`` and training history (``trained_on``)."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.settings = settings
        self.models = KeyedTable(
            spark, f"{folder}/models", [SKU_COL], partition_by_hash(SKU_COL)
        )
        self.weekly = KeyedTable(
            spark, f"{folder}/weekly_forecast", [SKU_COL], partition_by_hash(SKU_COL)
        )

    def train(self, series: DataFrame) -> None:
        """Train a model for every SKU in ``series`` and overwrite the stored models."""
        self.models.replace(train(self._histories(series), self.settings))
        log_failed_fits(self.models.read())

    def forecast(self, days: int) -> DataFrame:
        """Forecast ``days`` days ahead for every SKU, including stale ones, using only the stored models."""
        settings = replace(self.settings, horizon_days=days, extend_stale=True)
        return build_daily_forecast(
            add_forecast_horizon(self.models.read(), settings), settings
        )

    def refit(self, series: DataFrame) -> DataFrame:
        """Retrain SKUs whose series changed, delete SKUs missing from ``series``, and return the retrained SKUs.

        ``diff_series`` compares each series with its model's training history, so no change is missed after an
        interrupted run. SKUs with an unchanged fingerprint skip the diff. Changing the settings retrains every SKU.
        """
        stored_models = self.models.read()
        candidates = materialize(
            self._histories(series).join(
                stored_models, [SKU_COL, "fingerprint"], "left_anti"
            )
        )
        old_series = stored_models.join(
            candidates, [SKU_COL, "settings"], "left_semi"
        ).select(SKU_COL, inline("trained_on"))
        changes = diff_series(old_series, candidates.select(SKU_COL, inline("history")))
        refitted = materialize(
            train(candidates.join(changes, SKU_COL, "left_semi"), self.settings)
        )
        self.models.merge(
            refitted,
            clear=stored_models.join(
                series.select(SKU_COL).distinct(), SKU_COL, "left_anti"
            ),
        )
        log_failed_fits(refitted)
        return refitted.select(SKU_COL)

    def update_weekly_forecast(self) -> None:
        """Sync the stored weekly forecast with the models, upserting only the changed rows.

        Forecasts are recomputed for all models, without refitting, because a change in the latest sale date
        also shifts the horizon of SKUs that were not retrained.
        """
        new_forecast = weekly_forecast(
            add_forecast_horizon(self.models.read(), self.settings)
        )
        if not self.weekly.exists():
            self.weekly.replace(new_forecast)
            return
        new_forecast = materialize(new_forecast)
        stored = self.weekly.read()
        self.weekly.merge(
            new_forecast.join(stored, new_forecast.columns, "left_anti"),
            stored.join(new_forecast, SKU_COL, "left_anti"),
        )

    def _histories(self, series: DataFrame) -> DataFrame:
        settings_json = lit(json.dumps(asdict(self.settings)))
        metadata_cols = {
            "settings": settings_json,
            "trained_on": col("history"),
            "fingerprint": xxhash64("history", settings_json),
        }
        return collect_histories(series, self.settings).withColumns(metadata_cols)
