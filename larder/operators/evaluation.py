"""Evaluate models on held-out data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    reverse,
    row_number,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from larder.functions import curve as curves
from larder.functions.calendar import DAYS_PER_WEEK, date_range
from larder.functions.curve_fit import fit_curve_from_arrays, fit_curve
from larder.functions.numeric import clip_at_zero, round_half_even
from larder.functions.sarima import fit_sarima, sarima_expected
from larder.operators.forecasting import build_curve_prediction_columns
from larder.operators.models import (
    MEAN_FALLBACK,
    SEASONAL_TREND,
    filter_history_after,
    filter_history_through,
    fit_curve_when,
)
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL

Predictor = Callable[[Column], Column]


def mape(actuals: Column, predict: Predictor) -> Column:
    """Compute the mean of ``|y - prediction| / y`` over the days with positive sales."""
    positive_actuals = F.filter(actuals, lambda point: point["y"] > 0)
    error_sum = curves.array_sum(
        positive_actuals,
        lambda point: F.abs(point["y"] - predict(point["ds"])) / point["y"],
    )
    return try_divide(error_sum, size(positive_actuals))


def _curve_predictor(curve_col: str) -> Predictor:
    return lambda day: curves.predict_demand(col(curve_col), day)


def split_histories(
    histories: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each history into ``train`` and ``validate`` sets and add a ``can_score`` flag.

    A model forecasts only ``holdout_days`` past its last training day, so it covers the whole holdout
    period only if the SKU has a sale on the cutoff date.
    """
    history, train = col("history"), col("train")
    cutoff = date_sub("last_day", settings.holdout_days)
    splits = {
        "train": filter_history_through(history, cutoff),
        "validate": filter_history_after(history, cutoff, settings.holdout_days),
    }
    can_score = (size(train) >= settings.min_history) & array_contains(
        train["ds"], cutoff
    )
    return histories.withColumns(splits).withColumn(
        "can_score", can_score & (col("sale_days") >= settings.min_history)
    )


def _fit_on_train(split_df: DataFrame, settings: Settings) -> DataFrame:
    return split_df.withColumn(
        "holdout", fit_curve_when(col("can_score"), col("train"), settings)
    )


def with_holdout_error(
    histories: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``holdout_mape``, the holdout error of a model fitted on the training set, or null if none is fitted."""
    if not settings.fits_models:
        return histories.withColumn("holdout_mape", lit(None).cast("double"))
    fitted_df = _fit_on_train(split_histories(histories, settings), settings)
    error = mape(col("validate"), _curve_predictor("holdout.curve"))
    return fitted_df.select(*histories.columns, error.alias("holdout_mape"))


def model_evaluation(scored_models: DataFrame) -> DataFrame:
    """Return the method and holdout error of each model trained on the ``with_holdout_error`` output."""
    error = when(col("method") == SEASONAL_TREND, col("holdout_mape"))
    error_pct = round_half_even(error * 100, 2)
    return scored_models.select(
        SKU_COL, error.alias("mape"), "method", error_pct.alias("mape_pct")
    )


def summarise_evaluation(evaluation: DataFrame) -> DataFrame:
    """Return a single row with SKU counts by method and the unweighted mean MAPE of the scored SKUs."""
    return evaluation.agg(
        count("*").alias("skus"),
        count_if(col("method") == SEASONAL_TREND).alias("seasonal_skus"),
        count_if(col("method") == MEAN_FALLBACK).alias("fallback_skus"),
        count("mape").alias("scored_skus"),
        avg("mape").alias("overall_mape"),
    )


def holdout_predictions(
    histories: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actual units with the out-of-sample prediction and interval for each holdout day."""
    fitted_df = _fit_on_train(split_histories(histories, settings), settings)
    holdout_df = fitted_df.filter(col("holdout.curve").isNotNull()).select(
        SKU_COL, "holdout.curve", inline("validate")
    )
    return holdout_df.withColumns(build_curve_prediction_columns(settings)).drop(
        "curve"
    )


def tune_changepoint_prior(
    histories: DataFrame,
    scales: Sequence[float] = (0.01, 0.1, 0.5),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the holdout error per scorable SKU and prior scale. Ties go to the smallest (least flexible) scale."""
    rank_window = Window.partitionBy(SKU_COL).orderBy(
        asc_nulls_last("mape"), "prior_scale"
    )
    return (
        split_histories(histories, settings)
        .filter("can_score")
        .select(
            SKU_COL,
            "train",
            "validate",
            explode(lit(list(scales))).alias("prior_scale"),
        )
        .withColumn(
            "fit", fit_curve(col("train"), col("prior_scale"), settings.yearly_min_span)
        )
        .select(
            SKU_COL,
            "prior_scale",
            size("train").alias("train_days"),
            mape(col("validate"), _curve_predictor("fit.curve")).alias("mape"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def rolling_origin_backtest(
    histories: DataFrame,
    latest: Column,
    weeks: int = 4,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit each SKU at the start of each of the last ``weeks`` weeks, and score it on that week's sale days."""
    history = col("history")
    origin = col("origin")
    test = col("test")
    actual = col("actual_units")
    predicted = col("predicted_units")
    predict = _curve_predictor("fit.curve")
    origins = date_range(
        date_sub("_latest", weeks * DAYS_PER_WEEK),
        date_sub("_latest", DAYS_PER_WEEK),
        DAYS_PER_WEEK,
    )
    return (
        histories.withColumn("_latest", latest)
        .withColumn("origin", explode(origins))
        .withColumns(
            {
                "train": filter_history_through(history, origin),
                "test": filter_history_after(history, origin, DAYS_PER_WEEK),
            }
        )
        .filter((size(test) > 0) & (size("train") >= settings.min_history))
        .withColumn(
            "fit",
            fit_curve(
                col("train"), settings.changepoint_prior, settings.yearly_min_span
            ),
        )
        .select(
            SKU_COL,
            "origin",
            size("train").alias("train_days"),
            size(test).alias("test_days"),
            curves.array_sum(test, lambda point: point["y"]).alias("actual_units"),
            curves.array_sum(test["ds"], predict).alias("predicted_units"),
            mape(test, predict).alias("daily_mape"),
        )
        .withColumn("weekly_ape", try_divide(F.abs(actual - predicted), actual))
    )


def cross_validate_models(
    histories: DataFrame,
    latest: Column,
    weeks: int = 4,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each of the last ``weeks`` weeks and the next one from the gap-filled history before it.

    Compares a seasonal naive forecast (the same day a week earlier), the trend model and a seasonal ARIMA. A model
    that fails to fit falls back to the training mean, with the reason in ``fit_error``.
    """
    train = col("train")
    day = col("ds")
    days_ahead = datediff("ds", "origin")
    fits = {
        "trend": fit_curve_from_arrays(
            col("train_days"),
            train,
            settings.changepoint_prior,
            settings.yearly_min_span,
        ),
        "sarima": fit_sarima(train),
        "mean": _mean(train, lambda y: y),
        "last_week": F.slice(reverse(train), 1, DAYS_PER_WEEK),
    }
    return (
        _build_folds(histories, latest, weeks)
        .filter(size(array_remove(train, 0.0)) >= settings.min_history)
        .select(
            SKU_COL,
            "origin",
            "test",
            *(column.alias(name) for name, column in fits.items()),
        )
        .withColumn(
            "ds",
            explode(
                date_range(date_add("origin", 1), date_add("origin", DAYS_PER_WEEK))
            ),
        )
        .select(
            SKU_COL,
            "origin",
            "ds",
            get("test", days_ahead - 1).alias("y"),
            get("last_week", DAYS_PER_WEEK - days_ahead).alias("naive_yhat"),
            coalesce(curves.predict_demand(col("trend.curve"), day), "mean").alias(
                "trend_yhat"
            ),
            clip_at_zero(
                coalesce(sarima_expected(col("sarima.model"), days_ahead), "mean")
            ).alias("sarima_yhat"),
            coalesce("trend.fit_error", "sarima.fit_error").alias("fit_error"),
        )
    )


def _build_folds(histories: DataFrame, latest: Column, weeks: int) -> DataFrame:
    """Build one fold per gap-filled history and ``origin``, with ``train_days``, ``train`` and ``test`` arrays.

    Spark buffers every row of a batch until its fits return, so rows hold plain array slices, not the full history.
    """
    train_size = greatest(datediff("origin", get("days", 0)) + 1, lit(0))
    return (
        histories.select(
            SKU_COL,
            col("history.ds").alias("days"),
            "history.y",
            latest.alias("_latest"),
        )
        .withColumn(
            "origin",
            explode(
                date_range(
                    date_sub("_latest", weeks * DAYS_PER_WEEK),
                    col("_latest"),
                    DAYS_PER_WEEK,
                )
            ),
        )
        .select(
            SKU_COL,
            "origin",
            F.slice("days", 1, train_size).alias("train_days"),
            F.slice("y", 1, train_size).alias("train"),
            F.slice("y", train_size + 1, DAYS_PER_WEEK).alias("test"),
        )
    )


def _mean(
    history: Column, get_value: Callable[[Column], Column] = lambda point: point["y"]
) -> Column:
    """Compute the mean from offsets to the first value, so that the result is exact for a constant series."""
    first = get_value(get(history, 0))
    return first + try_divide(
        curves.array_sum(history, lambda point: get_value(point) - first), size(history)
    )


def _weekday_means(history: Column) -> Column:
    """Return the mean for each weekday, starting with Monday. Weekdays without sales are null."""
    by_weekday = transform(
        sequence(lit(0), lit(DAYS_PER_WEEK - 1)),
        lambda weekday: F.filter(
            history, lambda point: F.weekday(point["ds"]) == weekday
        ),
    )
    return transform(by_weekday, lambda points: _mean(points))


def _fit_baselines(df: DataFrame, history_col: str) -> DataFrame:
    return df.withColumns(
        {
            "mean": _mean(col(history_col)),
            "weekday_means": _weekday_means(col(history_col)),
        }
    )


def _predict_mean(_day: Column) -> Column:
    return col("mean")


def _predict_weekday_mean(day: Column) -> Column:
    return coalesce(col("weekday_means")[F.weekday(day)], "mean")


def select_models(
    histories: DataFrame, latest: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each scorable SKU's best method by holdout error, refit it on the full history, and forecast.

    The candidates are the overall mean, the weekday mean and the seasonal model. Ties go to the simpler method.
    """
    validation_set = col("validate")
    best_method = col("best_method")
    scorable_df = (
        split_histories(histories, settings)
        .filter("can_score")
        .withColumn("_latest", latest)
    )
    scores = {
        "mean_mape": mape(validation_set, _predict_mean),
        "weekday_mape": mape(validation_set, _predict_weekday_mean),
        "seasonal_mape": mape(validation_set, _curve_predictor("holdout.curve")),
    }
    min_mape = least(*scores)
    best_method_expr = (
        when(col("mean_mape") == min_mape, "mean")
        .when(col("weekday_mape") == min_mape, "weekday_mean")
        .otherwise(SEASONAL_TREND)
    )
    selected_models = (
        _fit_baselines(_fit_on_train(scorable_df, settings), "train")
        .withColumns(scores)
        .withColumn("best_method", best_method_expr)
        .withColumn(
            "final",
            fit_curve_when(best_method == SEASONAL_TREND, col("history"), settings),
        )
    )

    def predict_with_best_method(day: Column) -> Column:
        weekday_prediction = when(
            best_method == "weekday_mean", _predict_weekday_mean(day)
        )
        return coalesce(
            _curve_predictor("final.curve")(day), weekday_prediction, _predict_mean(day)
        )

    horizon = date_range(
        date_add("_latest", 1), date_add("_latest", settings.horizon_days)
    )
    return _fit_baselines(selected_models, "history").select(
        SKU_COL,
        *scores,
        best_method,
        curves.array_sum(horizon, predict_with_best_method).alias("next_week_units"),
    )
