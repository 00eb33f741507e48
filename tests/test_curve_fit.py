"""Tests for the demand model on synthetic series with known trend and seasonality."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from larder.functions import curve_fit
from larder.functions.curve_fit import estimate_curve
from larder.operators.models import (
    decompose,
    collect_histories,
    train,
    find_trend_changepoints,
)
from larder.plans.forecast_run import train_models
from larder.sources.schemas import SKU_COL
from tests.builders import make_date, series

WEEKDAY_EFFECTS = np.array([-0.2, -0.2, -0.1, 0.0, 0.2, 0.3, 0.0])
DAYS = np.arange(1000)
TREND = 40 + 0.05 * DAYS - 0.1 * np.maximum(DAYS - 500, 0)
YEARLY_EFFECTS = 0.15 * np.sin(2 * np.pi * DAYS / 365.25)
DEMAND = TREND * (
    1 + WEEKDAY_EFFECTS[DAYS % 7] + YEARLY_EFFECTS
) + np.random.default_rng(0).normal(0, 1.5, len(DAYS))


@pytest.fixture(scope="module")
def fits(spark):
    rng = np.random.default_rng(1)
    sparse_demand = dict(
        zip(rng.choice(700, 20, replace=False), rng.integers(1, 4, 20))
    )
    series_df = series(
        spark,
        bent=DEMAND,
        doubled=2 * DEMAND,
        flat=[2.3] * 25,
        sparse=sparse_demand,
        short=[1, 2] * 9,
    )
    return dict(
        list(
            decompose(collect_histories(series_df))
            .toPandas()
            .sort_values("ds")
            .groupby(SKU_COL)
        )
    )


def test_recovers_trend_and_seasonality(fits):
    np.testing.assert_allclose(fits["bent"]["trend"], TREND, rtol=0.03)
    np.testing.assert_allclose(
        fits["bent"]["weekly"], WEEKDAY_EFFECTS[DAYS % 7], atol=0.01
    )
    np.testing.assert_allclose(fits["bent"]["yearly"], YEARLY_EFFECTS, atol=0.03)


def test_fit_maximizes_posterior(fits):
    """Each changepoint's gradient magnitude is at most the L1 penalty, with equality at active changepoints."""
    fit = fits["bent"]
    residual = ((fit["y"] - fit["fitted"]) / DEMAND.max()).to_numpy()
    changepoints = np.linspace(0, 799, 26).round().astype(int)[1:]
    hinge_basis = np.maximum(DAYS[:, None] - changepoints, 0) / DAYS[-1]
    gradient = (
        hinge_basis.T
        @ (residual * (1 + fit["weekly"] + fit["yearly"]))
        / np.mean(residual**2)
    )
    slope_changes = np.diff(fit["trend"], 2)
    is_active = np.abs(slope_changes[changepoints - 1]) > 1e-9
    assert is_active.sum() == (np.abs(slope_changes) > 1e-9).sum() > 0
    np.testing.assert_allclose(
        gradient[is_active],
        10 * np.sign(slope_changes[changepoints - 1][is_active]),
        rtol=0.01,
    )
    assert np.abs(gradient).max() <= 10.1


def test_fits_constant_series_exactly(fits):
    assert set(fits["flat"]["fitted"]) == {2.3}


def test_doubling_demand_doubles_the_trend(fits):
    np.testing.assert_array_equal(fits["doubled"]["trend"], 2 * fits["bent"]["trend"])
    np.testing.assert_array_equal(fits["doubled"]["yearly"], fits["bent"]["yearly"])


def test_fit_on_twenty_sale_days_beats_mean_baseline(fits):
    fit = fits["sparse"]
    assert "short" not in fits
    assert ((fit["y"] - fit["fitted"]) ** 2).sum() < (
        (fit["y"] - fit["y"].mean()) ** 2
    ).sum()


def test_detects_changepoint_at_trend_reversal(spark):
    models_df = train(collect_histories(series(spark, bent=DEMAND, flat=[2] * 30)))
    changepoints_pdf = find_trend_changepoints(models_df).toPandas().sort_values("ds")
    assert set(changepoints_pdf[SKU_COL]) == {"bent"}
    (peak_date,) = changepoints_pdf.loc[changepoints_pdf["turn"] == "peak", "ds"]
    assert make_date(468) <= peak_date <= make_date(532)
    np.testing.assert_allclose(
        changepoints_pdf["growth_before"][1:], changepoints_pdf["growth_after"][:-1]
    )
    assert changepoints_pdf["growth_before"].iloc[0] == pytest.approx(0.05, abs=0.01)
    assert changepoints_pdf["growth_after"].iloc[-1] == pytest.approx(-0.05, abs=0.01)


def test_unconverged_fit_is_flagged_and_logged(spark, monkeypatch, caplog):
    assert estimate_curve(DAYS, DEMAND, 0.1)["converged"]
    monkeypatch.setattr(curve_fit, "_MAX_STEPS", 1)
    models_df = train_models(series(spark, bent=DEMAND, flat=[2] * 30))
    assert dict(models_df.select(SKU_COL, "curve.converged").collect()) == {
        "bent": False,
        "flat": True,
    }
    assert "1 fit(s) did not converge" in caplog.text


def test_smaller_prior_scale_shrinks_slope_changes():
    total_changes = [
        sum(
            abs(change)
            for _, change in estimate_curve(DAYS, DEMAND, prior_scale)["bends"]
        )
        for prior_scale in (1e-4, 0.1)
    ]
    assert total_changes[0] == 0 < total_changes[1]


@pytest.mark.parametrize("length", [1, 2, 3, 20, 45, 200])
@pytest.mark.parametrize("spacing", [1, 7, 365])
def test_edge_case_series_produce_finite_parameters(length, spacing):
    rng = np.random.default_rng(length)
    single_sale = np.eye(length)[0]
    for y in (
        single_sale,
        np.zeros(length),
        rng.normal(0, 1e200, length),
        rng.lognormal(0, 6, length),
    ):
        with np.errstate(all="raise", under="ignore"):
            curve = estimate_curve(np.arange(length) * spacing, y, 0.1)
        assert np.isfinite(
            [curve["level"], curve["slope"], *curve["weekday_effects"]]
        ).all()


def test_batch_fit_matches_individual_fits_with_fewer_solver_calls():
    def fit_and_count_calls(batch):
        dates = pa.array([[make_date(2 * i) for i in range(len(y))] for y in batch])
        settings = pa.array([0.1] * len(batch)), pa.array([0] * len(batch))
        with mock.patch.object(np.linalg, "solve", wraps=np.linalg.solve) as solve_spy:
            return (
                curve_fit._fit_batch(dates, pa.array(batch), *settings).to_pylist(),
                solve_spy.call_count,
            )

    noisy_series = np.random.default_rng(2).poisson(3, (60, 90)) + 1.0
    all_series = [
        *noisy_series,
        np.full(90, 2.0),
        np.full(90, np.inf),
        noisy_series[0, :25],
        noisy_series[1, :25],
    ]
    batch_fits, batch_calls = fit_and_count_calls(all_series)
    individual_results = [fit_and_count_calls([y]) for y in all_series]
    assert batch_fits == [fit for (fit,), _ in individual_results]
    assert [i for i, fit in enumerate(batch_fits) if fit["fit_error"]] == [61]
    assert batch_calls < sum(count for _, count in individual_results) / 2
