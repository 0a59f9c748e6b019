"""Identify trading regimes by clustering hourly per-symbol features."""

from itertools import starmap

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import HOUR, with_floor
from wickwork.functions.numbers import is_above
from wickwork.session import materialize

FEATURES = ("momentum", "trend_share", "activity")
NUM_REGIMES = 5
# k-means converges to a local optimum that depends on initialization. The points are therefore
# first reduced to microclusters, and the best of many restarts on those seeds the full fit.
MICROCLUSTERS_PER_REGIME = 20
NUM_INITS = 100
# The fit has converged when an iteration reduces the squared error by less than this fraction.
TOLERANCE = 1e-4


def symbol_hours(traded_df: DataFrame) -> DataFrame:
    """Compute three features in the range [0, 1] for each symbol and hour with trades."""
    return (
        with_floor(traded_df, "hour_start", "window_start", HOUR)
        .groupBy("symbol", "trade_date", "hour_start")
        .agg(
            F.expr("avg(rsi_14) / 100 AS momentum"),
            F.avg(is_above("close_price", "sma_20").cast("double")).alias(
                "trend_share"
            ),
            F.expr("count(*) / 60 AS activity"),
        )
        .drop("trade_date")
    )


def with_regimes(
    hourly_df: DataFrame, num_regimes: int = NUM_REGIMES, num_inits: int = NUM_INITS
) -> DataFrame:
    """Add a ``regime`` label to each hour. Regimes are numbered from 0 by ascending momentum."""
    hourly_df = materialize(hourly_df, "symbol-hours")
    if hourly_df.isEmpty():
        return hourly_df.withColumn("regime", F.lit(0))
    points_df = materialize(
        hourly_df.groupBy(*FEATURES).agg(F.expr("count(*) AS hours")), "points"
    )
    centroids = _init_centroids(points_df, num_regimes, num_inits)
    while True:
        assigned_df = points_df.selectExpr("*", f"inline(array({_nearest(centroids)}))")
        means, weights, errors = _compute_cluster_stats(assigned_df)
        squared_shifts = ((means[:, None] - centroids) ** 2).sum(2).min(1)
        if weights @ squared_shifts <= TOLERANCE * errors.sum() or np.allclose(
            squared_shifts, 0, atol=1e-28
        ):
            break
        centroids = means
    return hourly_df.selectExpr("*", f"{_nearest(means)}.regime AS regime")


def _init_centroids(
    points_df: DataFrame, num_regimes: int, num_inits: int
) -> np.ndarray:
    vectors_df = points_df.withColumn("features", array_to_vector(F.array(*FEATURES)))
    kmeans = KMeans(
        k=MICROCLUSTERS_PER_REGIME * num_regimes, seed=0, maxIter=3, weightCol="hours"
    )
    assigned_df = (
        kmeans.setPredictionCol("regime").fit(vectors_df).transform(vectors_df)
    )
    means, weights, _ = _compute_cluster_stats(
        assigned_df.withColumn("distance", F.lit(0.0))
    )
    rng = np.random.default_rng(0)
    fits = [
        _fit_weighted_kmeans(means, weights, num_regimes, rng) for _ in range(num_inits)
    ]
    return min(fits, key=lambda fit: fit[0])[1]


def _fit_weighted_kmeans(
    means: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ on the microcluster means; return the squared error and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centroids) ** 2).sum(2)

    centroids, sampling_weights = means[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(means, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(1)
    error = np.inf
    while (new_error := weights @ squared_distances(centroids).min(1)) < error:
        error = new_error
        labels = squared_distances(centroids).argmin(1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = member_weights @ means / member_weights.sum(1, keepdims=True)
    return error, centroids


def _compute_cluster_stats(
    points_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weighted mean, hour count and total ``distance`` of each ``regime``."""
    weighted_sums = [
        F.expr(f"sum(hours * {name})") for name in (*FEATURES, "1", "distance")
    ]
    stats = np.array(
        sorted(points_df.groupBy("regime").agg(*weighted_sums).collect()), float
    )
    return stats[:, 1:-2] / stats[:, -2:-1], stats[:, -2], stats[:, -1]


def _nearest(centroids: np.ndarray) -> str:
    """Build SQL for the nearest centroid's squared ``distance`` and sorted index (``regime``)."""

    def build_candidate(index: int, centroid: list[float]) -> str:
        terms = (
            f"pow({name} - {value!r}D, 2)" for name, value in zip(FEATURES, centroid)
        )
        return f"struct({' + '.join(terms)} AS distance, {index} AS regime)"

    candidates = starmap(build_candidate, enumerate(sorted(centroids.tolist())))
    return f"array_min(array({', '.join(candidates)}))"
