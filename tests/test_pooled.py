"""Tests for seasonal factors, pooled models and clustering across all SKUs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from larder.operators import clustering, pooled, seasonality
from larder.operators.series import fill_series_gaps, get_latest_day
from larder.settings import Settings
from larder.sources.schemas import SKU_COL
from tests.builders import make_date, collect_as_dict, rows, series


def generate_random_demand(num_skus, num_days, weekday_rates):
    """Generate Poisson sales at the given weekday rates for SKUs with random start days."""
    rng = np.random.default_rng(5)
    demand = {}
    for i in range(num_skus):
        active_days = range(rng.integers(num_days // 2), num_days)
        quantities = {
            day: rng.poisson((1 + i % 4) * weekday_rates[day % 7])
            for day in active_days
        }
        demand[f"sku_{i:02d}"] = {day: y for day, y in quantities.items() if y}
    return demand


def test_seasonal_factors_reproduce_marginal_totals(spark):
    daily_df = series(
        spark, **generate_random_demand(12, 150, [0, 0.5, 0.5, 1, 2, 3, 1])
    )
    result = seasonality.fit_seasonal_factors(daily_df)
    factors = result.factors.toPandas().set_index(["factor_kind", "member"])
    filled = fill_series_gaps(daily_df, get_latest_day(daily_df)).toPandas()
    dates = pd.to_datetime(filled["ds"]).dt
    members = {
        "sku": filled[SKU_COL],
        "weekday": dates.weekday.astype(str),
        "month": dates.month.astype(str),
    }
    filled["fitted"] = np.prod(
        [member.map(factors.loc[kind, "factor"]) for kind, member in members.items()], 0
    )
    assert result.sums_met
    for kind, member in members.items():
        totals = filled.groupby(member)[["y", "fitted"]].sum()
        np.testing.assert_allclose(totals["fitted"], totals["y"], rtol=1e-8)
        assert factors.loc[kind, "units"].to_dict() == totals["y"].to_dict()
    assert [
        factors.loc[kind, "factor"].mean() for kind in ("weekday", "month")
    ] == pytest.approx([1, 1])


def test_seasonal_factors_report_non_convergence(spark, caplog):
    assert not seasonality.fit_seasonal_factors(
        series(spark, first={0: 1}, second={1: 1})
    ).sums_met
    assert "do not meet" in caplog.text


def test_pooled_model_learns_weekly_seasonality_without_holdout_leakage(spark):
    demand = {
        **generate_random_demand(12, 140, [1, 1, 1, 1, 4, 6, 2]),
        "young": {131: 4},
        "too_new": {135: 1},
    }
    perturbed_demand = {
        sku: {day: y * (50 if day >= 133 else 1) for day, y in quantities.items()}
        for sku, quantities in demand.items()
    }
    original, perturbed = (
        pooled.predict_pooled_holdout(series(spark, **dataset))
        .toPandas()
        .set_index([SKU_COL, "ds"])
        .sort_index()
        for dataset in (demand, perturbed_demand)
    )
    assert (
        len(original) == 13 * 7
        and original.loc[("young", make_date(133)), "baseline"] == 2
    )
    pd.testing.assert_frame_equal(
        original.drop(columns="y"), perturbed.drop(columns="y"), check_exact=True
    )
    assert ((original["y"] - original["yhat"]) ** 2).sum() < 0.5 * (
        (original["y"] - original["baseline"]) ** 2
    ).sum()


def test_sku_with_short_history_uses_pooled_weekday_pattern(spark):
    demand = {
        **generate_random_demand(60, 140, [1, 1, 1, 1, 4, 6, 2]),
        "young": dict.fromkeys(range(128, 133), 3),
    }
    yhat_by_date = collect_as_dict(
        pooled.predict_pooled_holdout(series(spark, **demand)).filter(
            f"{SKU_COL} = 'young'"
        ),
        "ds",
        "yhat",
    )
    monday_to_thursday, friday_and_saturday = (
        [yhat_by_date[make_date(day)] for day in days]
        for days in (range(133, 137), (137, 138))
    )
    assert min(friday_and_saturday) > 2 * max(monday_to_thursday) > 0


def test_partitions_are_sized_by_gap_filled_row_count(spark, monkeypatch):
    monkeypatch.setattr(pooled, "_DAYS_PER_TASK", 1000, raising=False)
    daily_df = series(spark, **{f"sku_{i}": {0: 1, 49: 1} for i in range(200)})
    partition_sizes = [
        count
        for _, count in rows(
            pooled._build_features(daily_df).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 200 * 50 and max(partition_sizes) < 2000


def test_training_overflow_is_logged(spark, caplog):
    predictions = pooled.predict_pooled_holdout(
        series(spark, plain=[2] * 28, absurd={0: 1e200})
    ).toPandas()
    assert np.isfinite(predictions["yhat"]).all()
    assert "Quantities overflow on Mondays" in caplog.text


def test_clusters_converge_to_same_assignments_regardless_of_partitioning(spark):
    daily_df = series(spark, **generate_random_demand(1100, 80, [1] * 7))
    clusters = (
        clustering.cluster_profiles(daily_df).toPandas().set_index(SKU_COL).sort_index()
    )
    profiles = (
        clustering.build_weekday_profiles(daily_df)
        .toPandas()
        .set_index(SKU_COL)
        .sort_index()
        .filter(like="share")
    )
    centroids = profiles.groupby(clusters["cluster_id"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(clusters) > 1000
    assert clusters["cluster_id"].unique().tolist() == [1, 2, 3, 4]
    assert clusters["cluster_id"].tolist() == (distances.argmin(axis=1) + 1).tolist()
    np.testing.assert_allclose(clusters["distance"], distances.min(axis=1), atol=1e-10)
    reclustered_df = clustering.cluster_profiles(daily_df.repartition(7))
    assert (
        collect_as_dict(reclustered_df, SKU_COL, "cluster_id")
        == clusters["cluster_id"].to_dict()
    )


def test_equal_profiles_share_a_cluster(spark):
    daily_df = series(spark, a=[1] * 7, b=[5] * 7, c=[1] * 6 + [9], too_short=[1])
    clusters_df = clustering.cluster_profiles(
        daily_df, settings=Settings(min_history=7)
    )
    assert rows(clusters_df, SKU_COL, "cluster_id") == [("a", 1), ("b", 1), ("c", 2)]


def test_empty_cluster_is_reinitialized(spark):
    profiles_df = clustering.build_weekday_profiles(
        series(spark, a=[1] * 21, b=[1, 2, 1] * 7 + [9], c=[1] * 20 + [90])
    )
    _, centroids, cluster_ids = clustering._run_kmeans(
        profiles_df, [[1 / 7] * 7, [50.0] * 7]
    )
    assert cluster_ids == [1, 2]
    assert centroids[1][6] == pytest.approx(92 / 110)
