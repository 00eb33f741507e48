"""Cluster SKUs by their weekday demand distribution."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    expr,
    from_json,
    lit,
    sqrt,
    xxhash64,
)

from larder.functions.calendar import DAYS_PER_WEEK
from larder.functions.numeric import decimal_sum
from larder.settings import DEFAULT_SETTINGS, Settings
from larder.sources.schemas import SKU_COL
from larder.sources.workspace import materialize

Points = list[list[float]]

_SHARE_COLUMNS = [f"share_{weekday}" for weekday in range(DAYS_PER_WEEK)]
# Each iteration lowers the sum of squared distances, so k-means converges. Only rounding could make it oscillate.
_MAX_ITERATIONS = 10_000


def build_weekday_profiles(
    series: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute total ``units`` and the share sold on each weekday for every SKU with enough history."""
    units = decimal_sum("y")
    shares = [
        (decimal_sum(f"if(weekday = {weekday}, y, 0)") / units).alias(name)
        for weekday, name in enumerate(_SHARE_COLUMNS)
    ]
    return (
        series.withColumn("weekday", F.weekday("ds"))
        .groupBy(SKU_COL)
        .agg(count("*").alias("sale_days"), units.alias("units"), *shares)
        .filter(col("sale_days") >= settings.min_history)
    )


def cluster_profiles(
    series: DataFrame, num_clusters: int = 4, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run k-means on the weekday profiles and return each SKU's ``cluster_id`` and ``distance`` to its centroid.

    Unlike MLlib's k-means, the result does not depend on how the data is partitioned and no cluster is
    ever empty. Iterates until no assignment changes; each iteration is one aggregation that returns at most
    ``num_clusters`` squared rows. Cluster IDs are ordered by each cluster's minimum SKU.
    """
    profiles = materialize(build_weekday_profiles(series, settings))
    distinct_profiles = profiles.select(_SHARE_COLUMNS).distinct()
    initial_centroids = (
        distinct_profiles.orderBy(xxhash64(lit(settings.seed), *_SHARE_COLUMNS))
        .limit(num_clusters)
        .collect()
    )
    if not initial_centroids:
        return profiles.select(
            SKU_COL, "units", lit(1).alias("cluster_id"), lit(0.0).alias("distance")
        )

    prev_centroids, centroids, cluster_ids = _run_kmeans(
        profiles, [list(row) for row in initial_centroids]
    )
    cluster_index = col("cluster")
    assignments = _with_nearest_centroid(
        _with_nearest_centroid(profiles, prev_centroids, "cluster"),
        centroids,
        "nearest",
    )
    return assignments.select(
        SKU_COL,
        "units",
        lit(cluster_ids)[cluster_index].alias("cluster_id"),
        sqrt(col("squared_distances")[cluster_index]).alias("distance"),
    )


def _with_nearest_centroid(
    profiles: DataFrame, centroids: Points, output_col: str
) -> DataFrame:
    """Add ``squared_distances`` to all ``centroids``, and the index of the nearest one as ``output_col``."""
    # A single array literal lets the centroids change between iterations without recompiling generated code.
    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    squared_distance_sql = " + ".join(
        f"pow({share} - point[{i}], 2)" for i, share in enumerate(_SHARE_COLUMNS)
    )
    nearest_index = (
        array_position("squared_distances", array_min("squared_distances")).cast("int")
        - 1
    )
    return (
        profiles.withColumn("points", centroid_array)
        .withColumn(
            "squared_distances",
            expr(f"transform(points, point -> {squared_distance_sql})"),
        )
        .withColumn(output_col, nearest_index)
    )


def _run_kmeans(
    profiles: DataFrame, initial_centroids: Points
) -> tuple[Points, Points, list[int]]:
    """Return the centroids used for the final assignment, the resulting cluster means and the cluster IDs."""
    prev_centroids = centroids = initial_centroids
    for _ in range(_MAX_ITERATIONS):
        transitions = (
            _with_nearest_centroid(
                _with_nearest_centroid(profiles, prev_centroids, "was"),
                centroids,
                "now",
            )
            .groupBy("was", "now")
            .agg(
                count("*").alias("skus"),
                F.min(SKU_COL).alias(SKU_COL),
                *(F.sum(s).alias(s) for s in _SHARE_COLUMNS),
            )
            .toPandas()
        )
        if (
            centroids is not prev_centroids
            and (transitions["was"] == transitions["now"]).all()
        ):
            return (
                prev_centroids,
                centroids,
                transitions.groupby("was")[SKU_COL].min().rank().astype(int).tolist(),
            )
        sums = transitions.groupby("now")[["skus", *_SHARE_COLUMNS]].sum()
        if len(sums) == len(initial_centroids):
            # Round off floating-point error from the distributed sums to keep results reproducible.
            prev_centroids, centroids = (
                centroids,
                sums[_SHARE_COLUMNS]
                .div(sums["skus"], axis=0)
                .round(13)
                .to_numpy()
                .tolist(),
            )
        else:
            nonempty_centroids = [centroids[index] for index in sums.index]
            prev_centroids = centroids = [
                *nonempty_centroids,
                _find_farthest_profile(profiles, nonempty_centroids),
            ]
    raise RuntimeError(f"Clusters did not settle in {_MAX_ITERATIONS} passes")


def _find_farthest_profile(profiles: DataFrame, centroids: Points) -> list[float]:
    farthest_first = _with_nearest_centroid(profiles, centroids, "nearest").orderBy(
        -array_min("squared_distances"), SKU_COL
    )
    return list(farthest_first.select(_SHARE_COLUMNS).first())
