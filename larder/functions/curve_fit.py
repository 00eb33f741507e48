"""Estimate the coefficients of a demand curve from a time series.

The model follows Taylor and Letham, "Forecasting at Scale" (2018)::

    y = trend * (1 + weekly + yearly + events) + noise

with a piecewise linear trend, a Laplace prior on its slope changes and normal priors on the Fourier
coefficients of both seasonalities and on any event effects. Only the fitting runs in Python. Aggregating
the series and all downstream use of the coefficients (see ``larder.functions.curve``) stay in Spark.

Series of equal length are fitted as one batch, with arrays of shape (series, days, features). Each series is
optimized independently with no reductions across series, so a curve does not depend on the rest of its batch.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

from larder.functions.stacks import fit_in_batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Model structure: seasonal periods in days, Fourier orders, and changepoint count and range.
WEEK_DAYS, WEEKLY_ORDER = 7, 3
YEAR_DAYS, YEARLY_ORDER = 365.25, 10
MAX_BENDS, BEND_RANGE = 25, 0.8

# Prior standard deviations, for time scaled to 0..1 and y scaled by its maximum absolute value.
SEASON_PRIOR = 10.0
LINE_PRIOR = 5.0
NOISE_PRIOR = 0.5

# A series with fewer observations than coefficients can be fitted exactly, making its posterior unbounded.
NOISE_FLOOR = 1e-3
# Such a fit says little about the noise, so add a first-difference estimate weighted as this many residuals.
_SCATTER_WEIGHT = 3

# A curve stores its fit variance for each of the next ``NEAR_DAYS`` days, then at doubling horizons.
NEAR_DAYS, _DOUBLINGS = 14, 14

_MAX_STEPS = 200
_MAX_HALVINGS = 20
_TOLERANCE = 1e-6
_DAMPING = 1e-10
_FIRST_MONDAY_EPOCH_DAY = 4  # 1970-01-05, in days since the epoch

# Dates are epoch days and slopes are per day. Values are normalized by ``scale``.
_CURVE_ARROW_TYPE = pa.struct(
    {
        "scale": pa.float64(),
        "first_day": pa.int32(),
        "last_day": pa.int32(),
        "level": pa.float64(),
        "slope": pa.float64(),
        "bends": pa.list_(pa.struct({"day": pa.int32(), "change": pa.float64()})),
        "weekday_effects": pa.list_(pa.float64()),
        "yearly_waves": pa.list_(
            pa.struct(dict.fromkeys(("frequency", "amplitude", "phase"), pa.float64()))
        ),
        "event_effects": pa.list_(pa.float64()),
        "noise_variance": pa.float64(),
        "fit_variances": pa.list_(pa.float64()),
        "slope_variance": pa.float64(),
        "converged": pa.bool_(),
    }
)
_FIT_ARROW_TYPE = pa.struct({"curve": _CURVE_ARROW_TYPE, "fit_error": pa.string()})
FIT_TYPE = from_arrow_type(_FIT_ARROW_TYPE)


def fit_curve(
    history: Column,
    changepoint_prior: Column | float,
    yearly_min_span: int,
    events: Sequence[str] = (),
) -> Column:
    """Fit a date-ordered array of ``(ds, y)`` and return a struct of ``curve`` and ``fit_error``.

    ``events`` names additional boolean fields of the array, each fitted as a separate regressor.
    Both outputs are null for a null history. A failed fit sets only the error and does not affect other series.
    """
    event_flags = (history[event] for event in events)
    return fit_curve_from_arrays(
        history["ds"], history["y"], changepoint_prior, yearly_min_span, *event_flags
    )


def fit_curve_from_arrays(
    days: Column,
    y: Column,
    changepoint_prior: Column | float,
    yearly_min_span: int,
    *events: Column,
) -> Column:
    """Fit a curve like ``fit_curve``, taking each history field as a separate array column."""
    # Marked nondeterministic only so that the optimizer never copies the call into a filter.
    fit_udf = arrow_udf(_fit_batch, FIT_TYPE).asNondeterministic()
    return fit_udf(days, y, lit(changepoint_prior), lit(yearly_min_span), *events)


def _fit_batch(
    dates: pa.Array,
    y: pa.Array,
    priors: pa.Array,
    min_spans: pa.Array,
    *events: pa.Array,
) -> pa.Array:
    columns = [dates.cast(pa.list_(pa.int32())), y, *events]
    flat_columns = [
        (column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist())
        for column in columns
    ]
    hyperparams = list(zip(priors.to_pylist(), min_spans.to_pylist()))
    lengths = enumerate(dates.value_lengths().to_pylist())
    batch_keys = {row: (n, *hyperparams[row]) for row, n in lengths if n is not None}

    def fit_rows(rows: Sequence[int]) -> list[dict]:
        batch = [
            [
                values[offsets[row] : offsets[row + 1]]
                for values, offsets in flat_columns
            ]
            for row in rows
        ]
        return _estimate_curves(batch, *hyperparams[rows[0]])

    results = fit_in_batches(batch_keys, fit_rows, "curve")
    return pa.array(
        [results.get(row, {}) for row in range(len(dates))], _FIT_ARROW_TYPE
    )


def estimate_curve(
    days: np.ndarray,
    y: np.ndarray,
    changepoint_prior: float,
    yearly_min_span: int = 0,
    events: Sequence[np.ndarray] = (),
) -> dict:
    """Fit the maximum a posteriori (MAP) curve to values ``y`` observed on ascending epoch ``days``."""
    return _estimate_curves([[days, y, *events]], changepoint_prior, yearly_min_span)[0]


def _estimate_curves(
    batch: Sequence[Sequence[np.ndarray]],
    changepoint_prior: float,
    yearly_min_span: int,
) -> list[dict]:
    """Fit curves to a batch of equal-length series, each given as its days, values and event flags."""
    days, y, *events = map(np.stack, zip(*batch))
    if not np.isfinite(y).all():
        raise FloatingPointError("a day's amount overflows")
    (n_series, n), scale = y.shape, np.abs(y).max(axis=1)
    scale[scale == 0] = 1.0
    span = np.maximum(days[:, -1:] - days[:, :1], 1)
    knots = days[:, _changepoint_indices(n)]
    horizons = np.append(
        np.arange(1, NEAR_DAYS + 1), NEAR_DAYS << np.arange(1, _DOUBLINGS + 1)
    )

    trend_coef = np.column_stack([y[:, 0] / scale, np.zeros(knots.shape)])
    season_coef = np.zeros((n_series, 2 * (WEEKLY_ORDER + YEARLY_ORDER) + len(events)))
    noise_variance = np.zeros(n_series)
    fit_variances = np.zeros((n_series, len(horizons)))
    converged = np.ones(n_series, bool)
    is_varying = y.min(axis=1) != y.max(axis=1)
    if is_varying.any():
        all_days = np.hstack([days, days[:, -1:] + horizons])[is_varying]
        event_flags = [event[is_varying] for event in events]
        trend_features, season_features = _build_design_matrices(
            all_days, event_flags, knots[is_varying], span[is_varying], yearly_min_span
        )
        y_scaled = (y / scale[:, None])[is_varying]
        best, converged[is_varying] = _maximise_posterior(
            _Observations(trend_features[:, :n], season_features[:, :n], y_scaled),
            changepoint_prior,
        )
        trend_coef[is_varying], season_coef[is_varying] = best.trend, best.season
        noise_variance[is_varying], fit_variances[is_varying] = _estimate_variances(
            trend_features, season_features, y_scaled, best, changepoint_prior
        )

    weekly_coef, sin_coef, cos_coef, event_effects = np.hsplit(
        season_coef, np.cumsum([2 * WEEKLY_ORDER, YEARLY_ORDER, YEARLY_ORDER])
    )
    slope_changes = trend_coef[:, 2:] / span
    frequencies = _fourier_frequencies(YEAR_DAYS, YEARLY_ORDER).tolist()
    yearly_harmonics = zip(
        np.hypot(sin_coef, cos_coef).tolist(), np.arctan2(cos_coef, sin_coef).tolist()
    )
    fields = {
        "scale": scale,
        "first_day": days[:, 0],
        "last_day": days[:, -1],
        "level": trend_coef[:, 0],
        "slope": trend_coef[:, 1] / span[:, 0],
        "bends": [
            [changepoint for changepoint in zip(*row) if changepoint[1]]
            for row in zip(knots[:, 1:].tolist(), slope_changes.tolist())
        ],
        "weekday_effects": _batch_matvec(
            _fourier_features(
                _FIRST_MONDAY_EPOCH_DAY + np.arange(WEEK_DAYS), WEEK_DAYS, WEEKLY_ORDER
            ),
            weekly_coef,
        ),
        "yearly_waves": [list(zip(frequencies, *row)) for row in yearly_harmonics],
        "event_effects": event_effects,
        "noise_variance": noise_variance,
        "fit_variances": fit_variances,
        # Assume future slope changes have the same frequency and magnitude as historical ones.
        "slope_variance": 2
        * np.abs(slope_changes).sum(axis=1) ** 2
        / max(slope_changes.shape[1], 1)
        / span[:, 0],
        "converged": converged.tolist(),
    }
    return [dict(zip(fields, curve)) for curve in zip(*fields.values())]


def _changepoint_indices(n: int) -> np.ndarray:
    """Return index 0 followed by the candidate changepoint indices for ``n`` observations."""
    last_idx = max(int(n * BEND_RANGE) - 1, 0)
    return np.linspace(0, last_idx, min(MAX_BENDS, last_idx) + 1).round().astype(int)


def _fourier_frequencies(period: float, order: int) -> np.ndarray:
    return 2 * np.pi / period * np.arange(1, order + 1)


def _fourier_features(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = np.outer(days % period, _fourier_frequencies(period, order))
    return np.hstack([np.sin(angles), np.cos(angles)])


def _build_design_matrices(
    days: np.ndarray,
    event_flags: Sequence[np.ndarray],
    knots: np.ndarray,
    span: np.ndarray,
    yearly_min_span: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build two design matrices for ``days``: one for the trend and one for seasonality and events."""
    trend_features = np.ones((*days.shape, 1 + knots.shape[1]))
    np.divide(
        np.maximum(days[:, :, None] - knots[:, None], 0),
        span[:, None],
        out=trend_features[:, :, 1:],
    )
    unique_days, inverse_idx = np.unique(days, return_inverse=True)
    fourier_terms = [
        _fourier_features(unique_days, WEEK_DAYS, WEEKLY_ORDER),
        _fourier_features(unique_days, YEAR_DAYS, YEARLY_ORDER),
    ]
    season_features = np.hstack(
        [*fourier_terms, np.zeros((len(unique_days), len(event_flags)))]
    )[inverse_idx.reshape(days.shape)]
    season_features[span[:, 0] < yearly_min_span, :, 2 * WEEKLY_ORDER :] *= 0
    for feature_idx, flags in enumerate(
        event_flags, season_features.shape[2] - len(event_flags)
    ):
        season_features[:, : flags.shape[1], feature_idx] = flags
    return trend_features, season_features


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[:, :, None])[:, :, 0]


def _batch_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[..., None, :] @ right[:, :, None])[:, 0, 0]


def _batch_solve(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrices, vectors[:, :, None])[:, :, 0]


class _Observations(NamedTuple):
    lines: np.ndarray
    waves: np.ndarray
    y: np.ndarray


class _Estimate(NamedTuple):
    cost: np.ndarray
    trend: np.ndarray
    season: np.ndarray
    variance: np.ndarray
    level: np.ndarray
    season_gram: np.ndarray


def _select_rows(batch: tuple, indices: np.ndarray) -> tuple:
    return (
        batch
        if len(indices) == len(batch[0])
        else type(batch)(*(array[indices] for array in batch))
    )


def _update_rows(
    batch: _Estimate, indices: np.ndarray, updates: _Estimate
) -> _Estimate:
    if len(indices) == len(batch.cost):
        return updates
    for array, update in zip(batch, updates):
        array[indices] = update
    return batch


def _estimate_variances(
    trend_features: np.ndarray,
    season_features: np.ndarray,
    y: np.ndarray,
    best: _Estimate,
    changepoint_prior: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the noise variance and the variance of the fitted curve on the future days beyond ``y``.

    Near the optimum the fit is a ridge regression. Its effective degrees of freedom correct the noise
    estimate, and its coefficient error combines sampling variance with shrinkage bias from the priors.
    """
    n, variance = y.shape[1], best.variance[:, None]
    level = _batch_matvec(trend_features, best.trend)
    season_factor = 1 + _batch_matvec(season_features, best.season)
    train_jac, future_jac = np.hsplit(
        np.dstack(
            [
                trend_features * season_factor[:, :, None],
                season_features * level[:, :, None],
            ]
        ),
        [n],
    )
    coef_counts = [2, trend_features.shape[2] - 2, season_features.shape[2]]
    penalty = variance * np.repeat(
        [LINE_PRIOR**-2, changepoint_prior**-2 / 2, SEASON_PRIOR**-2], coef_counts
    )
    gram_inv = np.linalg.inv(
        _batch_transpose(train_jac) @ train_jac
        + penalty[:, None] * np.eye(sum(coef_counts))
    )
    residual_dof = np.maximum(
        n - sum(coef_counts) + _batch_dot(gram_inv.diagonal(axis1=1, axis2=2), penalty),
        0,
    )
    sse = np.square(y - (level * season_factor)[:, :n]).sum(axis=1)
    noise_variance = (
        sse + _SCATTER_WEIGHT * np.square(np.diff(y)).mean(axis=1) / 2
    ) / (residual_dof + _SCATTER_WEIGHT)
    sensitivity = gram_inv @ _batch_transpose(future_jac)
    squared_bias = ((variance * penalty)[:, None] @ np.square(sensitivity))[:, 0]
    return (
        noise_variance,
        noise_variance[:, None] * np.square(train_jac @ sensitivity).sum(axis=1)
        + squared_bias,
    )


def _maximise_posterior(
    observations: _Observations, changepoint_prior: float
) -> tuple[_Estimate, np.ndarray]:
    """Run Gauss-Newton on the trend, solving seasonality and noise exactly for each candidate trend.

    Returns the best estimate and a convergence flag for each series.
    """
    (n_series, n), n_changepoints = (
        observations.y.shape,
        observations.lines.shape[2] - 2,
    )
    l2_weights = np.append([LINE_PRIOR**-2] * 2, np.zeros(n_changepoints))
    l1_weights = np.append([0.0, 0.0], np.full(n_changepoints, 1 / changepoint_prior))
    trend_ridge = np.diag(l2_weights)
    season_ridge = np.eye(observations.waves.shape[2]) / SEASON_PRIOR**2
    damping = _DAMPING * np.eye(len(l2_weights))
    trend_buffer = np.empty(observations.lines.shape)
    season_buffer = np.empty(observations.waves.shape)

    def fit_given_trend(
        batch: _Observations, trend_coef: np.ndarray, variance: np.ndarray
    ) -> _Estimate:
        level = _batch_matvec(batch.lines, trend_coef)
        season_jac = np.multiply(
            batch.waves, level[:, :, None], out=season_buffer[: len(trend_coef)]
        )
        gram = _batch_transpose(season_jac) @ season_jac
        detrended = batch.y - level
        season_coef = _batch_solve(
            gram + variance[:, None, None] * season_ridge,
            _batch_matvec(_batch_transpose(season_jac), detrended),
        )
        sse = np.square(detrended - _batch_matvec(season_jac, season_coef)).sum(axis=1)
        variance = np.maximum(
            2 * sse / (n + np.sqrt(n * n + 4 * sse / NOISE_PRIOR**2)), NOISE_FLOOR**2
        )
        l2_penalty = (
            variance / NOISE_PRIOR**2
            + _batch_dot(l2_weights, trend_coef**2)
            + _batch_dot(season_coef, season_coef) / SEASON_PRIOR**2
        )
        cost = (n * np.log(variance) + sse / variance + l2_penalty) / 2 + _batch_dot(
            l1_weights, np.abs(trend_coef)
        )
        return _Estimate(cost, trend_coef, season_coef, variance, level, gram)

    def take_gauss_newton_step(
        batch: _Observations, best: _Estimate
    ) -> tuple[_Estimate, np.ndarray]:
        cost, trend_coef, season_coef, variance, level, season_gram = best
        trend_jac = np.multiply(
            batch.lines,
            1 + batch.waves @ season_coef[:, :, None],
            out=trend_buffer[: len(cost)],
        )
        season_jac_t = _batch_transpose(
            np.multiply(batch.waves, level[:, :, None], out=season_buffer[: len(cost)])
        )
        residual = batch.y - _batch_matvec(trend_jac, trend_coef)
        cross_gram = season_jac_t @ trend_jac
        season_penalty = variance[:, None, None] * season_ridge
        projection_coef = _batch_transpose(
            np.linalg.solve(season_gram + season_penalty, cross_gram)
        )
        gram = (
            _batch_transpose(trend_jac) @ trend_jac
            - projection_coef @ cross_gram
            + damping
        )
        season_neg_grad = _batch_matvec(season_jac_t, residual) - _batch_matvec(
            season_penalty, season_coef
        )
        rhs = (
            _batch_matvec(_batch_transpose(trend_jac), residual)
            - _batch_matvec(projection_coef, season_neg_grad)
            + _batch_matvec(gram, trend_coef)
        )
        gram += variance[:, None, None] * trend_ridge
        proposed_coef, solved = _solve_lasso(
            gram, rhs, variance[:, None] * l1_weights, trend_coef
        )
        pending_idx = np.arange(len(cost))
        for halvings in range(_MAX_HALVINGS):
            candidate = fit_given_trend(
                batch,
                (trend_coef + (proposed_coef - trend_coef) / 2**halvings)[pending_idx],
                variance[pending_idx],
            )
            is_accepted = candidate.cost <= cost[pending_idx]
            (accepted_idx,), (rejected_idx,) = (
                is_accepted.nonzero(),
                (~is_accepted).nonzero(),
            )
            best = _update_rows(
                best, pending_idx[accepted_idx], _select_rows(candidate, accepted_idx)
            )
            if not rejected_idx.size:
                break
            batch = _select_rows(batch, rejected_idx)
            pending_idx = pending_idx[rejected_idx]
        return best, solved

    initial_coef = np.column_stack(
        [observations.y.mean(axis=1), np.zeros((n_series, n_changepoints + 1))]
    )
    result = best = fit_given_trend(
        observations,
        initial_coef,
        np.maximum(observations.y.var(axis=1), NOISE_FLOOR**2),
    )
    running_idx = np.arange(n_series)
    converged = np.zeros(n_series, bool)
    for _ in range(_MAX_STEPS):
        prev_cost = best.cost.copy()
        best, solved = take_gauss_newton_step(observations, best)
        if (is_done := prev_cost - best.cost < _TOLERANCE).any():
            (done_idx,), (remaining_idx,) = is_done.nonzero(), (~is_done).nonzero()
            result, converged[running_idx[done_idx]] = (
                _update_rows(
                    result, running_idx[done_idx], _select_rows(best, done_idx)
                ),
                solved[is_done],
            )
            if not remaining_idx.size:
                return result, converged
            observations, best, running_idx = (
                _select_rows(observations, remaining_idx),
                _select_rows(best, remaining_idx),
                running_idx[remaining_idx],
            )
    return _update_rows(result, running_idx, best), converged


def _solve_lasso(
    gram: np.ndarray, rhs: np.ndarray, penalty: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise each ``x @ gram @ x / 2 - rhs @ x + penalty @ abs(x)`` by active-set search and flag convergence."""
    result = start.copy()
    solved = np.ones(len(start), bool)
    rows, x, sign = np.arange(len(start)), start, np.sign(start)
    for _ in range(_MAX_STEPS):
        active = (penalty == 0) | (sign != 0)
        x_next = _solve_active_set(gram, rhs - penalty * sign, active)
        crosses_zero = (penalty != 0) & (x_next * sign < 0)
        has_crossing = crosses_zero.any(axis=1)
        if has_crossing.any():
            step_sizes = np.divide(
                x, x - x_next, out=np.full_like(x, np.inf), where=crosses_zero
            )[has_crossing]
            x_next[has_crossing] = (
                x[has_crossing]
                + step_sizes.min(axis=1, keepdims=True) * (x_next - x)[has_crossing]
            )
            leaving_idx = has_crossing, step_sizes.argmin(axis=1)
            x_next[leaving_idx] = sign[leaving_idx] = 0
        result[rows] = x = x_next
        neg_grad = rhs - _batch_matvec(gram, x)
        kkt_violation = np.where(
            active, 0, np.abs(neg_grad) - penalty * (1 + _TOLERANCE)
        )
        has_entering = ~has_crossing & (kkt_violation > 0).any(axis=1)
        (remaining_idx,) = (has_crossing | has_entering).nonzero()
        if not remaining_idx.size:
            return result, solved
        entering_idx = has_entering, kkt_violation[has_entering].argmax(axis=1)
        sign[entering_idx] = np.sign(neg_grad[entering_idx])
        if remaining_idx.size < rows.size:
            rows, x, sign, gram, rhs, penalty = (
                array[remaining_idx] for array in (rows, x, sign, gram, rhs, penalty)
            )
    solved[rows] = False
    return result, solved


def _solve_active_set(
    gram: np.ndarray, rhs: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Solve each system for its ``active`` variables, with the others fixed at zero."""
    x, sizes = np.zeros(rhs.shape), active.sum(axis=1)
    for size in set(sizes.tolist()):
        (rows,) = (sizes == size).nonzero()
        rows, cols = rows[:, None], active[rows].nonzero()[1].reshape(-1, size)
        x[rows, cols] = _batch_solve(
            gram[rows[:, None], cols[:, :, None], cols[:, None]], rhs[rows, cols]
        )
    return x
