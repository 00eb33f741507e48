"""Queries for demand series, model training, forecasting and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from larder.operators import (
    baselines,
    coverage,
    evaluation,
    forecasting,
    hierarchy,
    models,
    pooled,
    promotions,
    seasonality,
    series,
)
from larder.operators.models import collect_histories
from larder.operators.series import get_latest_day
from larder.plans.forecast_run import (
    train_models,
    write_model_evaluation,
    write_weekly_forecast,
)
from larder.plans.model_comparison import compare_models
from larder.plans.model_store import ModelStore
from larder.plans.preparation import write_daily_series
from larder.queries.inputs import InputTables
from larder.settings import Settings
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import get_job_folder, materialize


def daily_sku_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return units per SKU and sale date with calendar features, the input to all forecasts."""
    return write_daily_series(
        InputTables(spark, folder).sales(), get_job_folder(spark, "daily_sku_series")
    )


def gap_filled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's daily series, zero-filled on days without sales."""
    daily_series = InputTables(spark, folder).shared_series()
    return series.fill_series_gaps(daily_series, get_latest_day(daily_series))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each SKU's series into a training set and a final holdout week."""
    return series.holdout_split(InputTables(spark, folder).series())


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each SKU's eligibility for modelling and evaluation, and its number of forecast days, without training."""
    return coverage.forecast_coverage(InputTables(spark, folder).series())


def forecast_settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Show how horizon and minimum history affect which SKUs are modelled, averaged or excluded from the order."""
    return coverage.sweep_settings(InputTables(spark, folder).shared_totals())


def mean_fallback_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week from the mean daily quantity for SKUs with insufficient history."""
    return forecasting.build_mean_fallback_forecast(
        InputTables(spark, folder).shared_totals()
    )


def sku_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each modelled SKU's history into trend, weekly and yearly components."""
    return models.decompose(collect_histories(InputTables(spark, folder).series()))


def trend_changepoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's trend changepoints, with the daily growth before and after each one."""
    return models.find_trend_changepoints(
        models.train(collect_histories(InputTables(spark, folder).series()))
    )


def sku_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next seven days with intervals, using one model per SKU or the mean for sparse SKUs."""
    return forecasting.build_daily_forecast(
        train_models(InputTables(spark, folder).series())
    )


def weekly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return next week's forecast per SKU, in whole units."""
    output_folder = get_job_folder(spark, "weekly_forecast")
    return write_weekly_forecast(
        InputTables(spark, folder).series(), output_folder
    ).drop("method")


def implausible_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return SKUs whose weekly model forecast is far from their mean, for manual review before ordering."""
    return forecasting.find_outlier_forecasts(
        train_models(InputTables(spark, folder).series())
    )


def top_sku_weekly_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly actuals and forecasts for the six top-selling SKUs. Only their models are trained."""
    daily_series = InputTables(spark, folder).shared_series()
    top_skus = materialize(series.top_skus(series.compute_sku_totals(daily_series)))
    top_sku_series = daily_series.join(broadcast(top_skus), SKU_COL, "left_semi")
    sku_models = forecasting.add_forecast_horizon(
        models.train(collect_histories(top_sku_series)),
        latest=get_latest_day(daily_series),
    )
    return forecasting.build_weekly_outlook(
        top_skus, daily_series, forecasting.build_daily_forecast(sku_models)
    )


def gap_filled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week from zero-filled series to avoid over-ordering SKUs with intermittent demand."""
    settings = Settings(fill_gaps=True)
    sku_models = train_models(InputTables(spark, folder).shared_series(), settings)
    return forecasting.build_daily_forecast(sku_models, settings).select(
        SKU_COL, "ds", "method", "yhat"
    )


def stored_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store all models, then forecast four weeks from the stored models, including stale SKUs."""
    store = ModelStore(spark, get_job_folder(spark, "stored_model_forecast"))
    store.train(InputTables(spark, folder).series())
    return store.forecast(days=28).select(SKU_COL, "ds", "method", "yhat")


def intermittent_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week from smoothed demand sizes and intervals, which suits slow-moving SKUs."""
    histories = materialize(collect_histories(InputTables(spark, folder).series()))
    return baselines.forecast_intermittent_demand(
        histories, get_latest_day(histories, "last_day")
    )


def category_reconciled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Scale SKU forecasts so that they sum to the more stable category-level forecast."""
    return hierarchy.build_reconciled_forecast(InputTables(spark, folder).sales())


def pooled_seasonal_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday and month factors pooled across all SKUs, and each SKU's deseasonalised level."""
    return seasonality.fit_seasonal_factors(
        InputTables(spark, folder).shared_series()
    ).factors


def pooled_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the last observed week with one model trained across all SKUs, alongside the mean baseline."""
    return pooled.predict_pooled_holdout(InputTables(spark, folder).shared_series())


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions, intervals and actuals for each SKU's holdout week."""
    return evaluation.holdout_predictions(
        collect_histories(InputTables(spark, folder).series())
    )


def model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each SKU's forecast method and holdout MAPE."""
    return write_model_evaluation(
        InputTables(spark, folder).series(), get_job_folder(spark, "model_evaluation")
    )


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with SKU counts by method and the overall holdout error."""
    scored_models = models.train(
        evaluation.with_holdout_error(
            collect_histories(InputTables(spark, folder).series())
        )
    )
    return evaluation.summarise_evaluation(evaluation.model_evaluation(scored_models))


def mean_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the mean forecast over every past week to get a baseline error for the models."""
    daily_series = InputTables(spark, folder).shared_series()
    return baselines.backtest_mean_forecast(daily_series, get_latest_day(daily_series))


def rolling_origin_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run walk-forward validation, retraining and evaluating every model for each of the last four weeks."""
    daily_series = InputTables(spark, folder).shared_series()
    return evaluation.rolling_origin_backtest(
        collect_histories(daily_series), get_latest_day(daily_series)
    )


def model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best of the seasonal model and two baselines for each SKU, and use it to forecast next week."""
    daily_series = InputTables(spark, folder).shared_series()
    return evaluation.select_models(
        collect_histories(daily_series), get_latest_day(daily_series)
    )


def changepoint_prior_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's holdout error for low, default and high changepoint prior scales."""
    return evaluation.tune_changepoint_prior(
        collect_histories(InputTables(spark, folder).series())
    )


def promotion_holiday_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each SKU's model with promotion and holiday effects, and forecast next week with and without a promotion."""
    return promotions.forecast_with_events(
        materialize(promotions.flag_offer_days(InputTables(spark, folder).sales()))
    )


def sarima_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare seasonal ARIMA with the trend model on each of the last four weeks and on next week's forecast."""
    return compare_models(
        InputTables(spark, folder).shared_series(),
        get_job_folder(spark, "sarima_cross_validation"),
    )
