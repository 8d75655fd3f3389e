"""Cluster postal codes into compact service zones using k-means weighted by delivery count.

MLlib's k-means ignores weights during initialization and may leave clusters empty. This
implementation initializes centroids from a coarse weighted grid. Each pass over the codes is a
single aggregation, which also provides the points used to reseed empty clusters.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, get, inline, lit

from cepmill.operators.resolve import prepare_deliveries, filter_addresses_in_bounds
from cepmill.schemas import COORDINATE_FIELDS
from cepmill.scratch import materialize_with_metrics

# Initialization uses at most (_GRID_STEPS + 1) ** 2 grid cells, regardless of the number of codes.
_GRID_STEPS = 96
_INIT_RESTARTS = 16
_INIT_ITERATIONS = 30


def weight_codes_by_deliveries(
    deliveries: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return delivery codes that have valid coordinates, with their delivery count as `weight`."""
    weights = (
        prepare_deliveries(deliveries)
        .groupBy("zipcode")
        .agg(count("*").alias("weight"))
    )
    return weights.join(filter_addresses_in_bounds(addresses), "zipcode")


def assign_zones(
    points: DataFrame, zones: int = 20, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add `zone_id` and the zone's weighted centroid as `centre_latitude` and `centre_longitude`.

    The result has `zones` non-empty zones, unless there are fewer distinct points. Iteration stops
    once reassigning points to their nearest centroid would reduce the weighted sum of squared
    distances by no more than the relative `tolerance`.
    """
    span_exprs = {name: F.max(name) - F.min(name) for name in COORDINATE_FIELDS}
    points, spans = materialize_with_metrics(points, **span_exprs)
    centroids = _init_centroids(
        points, max(span or 0.0 for span in spans.values()), zones, seed
    )
    centroids, stats = _reseed_empty_clusters(points, centroids, zones)
    while stats:
        means = np.array([zone.mean for zone in stats])
        # Moving each centroid to its cluster's mean reduces the cost by exactly this amount.
        cost_reduction = [zone.weight for zone in stats] @ (
            (means - centroids) ** 2
        ).sum(axis=1)
        cost = sum(zone.cost for zone in stats) - cost_reduction
        next_centroids, next_stats = _reseed_empty_clusters(points, means, zones)
        if sum(zone.cost for zone in next_stats) >= cost * (1 - tolerance):
            break
        centroids, stats = next_centroids, next_stats

    assigned = _with_zone(points, centroids).drop("squared_distance")
    for axis, name in enumerate(COORDINATE_FIELDS):
        means = lit([zone.mean[axis] for zone in stats]).cast("array<double>")
        assigned = assigned.withColumn(f"centre_{name}", get(means, "zone_id"))
    return assigned


def _with_zone(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the `zone_id` of each point's nearest centroid and the `squared_distance` to it."""
    distance_exprs = [
        f"struct(pow(latitude - {lat!r}D, 2) + pow(longitude - {lon!r}D, 2), {zone_id})"
        for zone_id, (lat, lon) in enumerate(centroids.tolist())
    ]
    nearest = array(expr(f"array_min(array({', '.join(distance_exprs)}))"))
    return points.select("*", inline(nearest).alias("squared_distance", "zone_id"))


def _reseed_empty_clusters(
    points: DataFrame, centroids: np.ndarray, zones: int
) -> tuple[np.ndarray, list[Row]]:
    """Return centroids with no empty clusters, and one row of statistics per cluster.

    Empty or missing clusters are reeded at the highest-cost points.
    """
    weight = col("weight")
    cost = weight * col("squared_distance")

    def weighted_mean(name: str) -> Column:
        return F.sum(weight * col(name)) / F.sum(weight)

    while True:
        stats = sorted(
            _with_zone(points, centroids)
            .groupBy("zone_id")
            .agg(
                F.sum(weight).alias("weight"),
                F.sum(cost).alias("cost"),
                array(*map(weighted_mean, COORDINATE_FIELDS)).alias("mean"),
                F.max(array(cost, *COORDINATE_FIELDS)).alias("costliest"),
                (
                    F.min(array(*COORDINATE_FIELDS)) < F.max(array(*COORDINATE_FIELDS))
                ).alias("divisible"),
            )
            .collect()
        )
        candidates = sorted(
            (zone.costliest for zone in stats if zone.divisible), reverse=True
        )
        new_centroids = [point for _, *point in candidates[: zones - len(stats)]]
        if stats:
            centroids = np.array(
                [*(centroids[zone.zone_id] for zone in stats), *new_centroids]
            )
        if not new_centroids:
            return centroids, stats


def _init_centroids(
    points: DataFrame, extent: float, zones: int, seed: int
) -> np.ndarray:
    """Return initial centroids from the best of several k-means++ runs on a weighted grid."""
    cell_size = extent / _GRID_STEPS or 1.0
    weight = col("weight")
    grid = sorted(
        points.groupBy(*(floor(col(name) / cell_size) for name in COORDINATE_FIELDS))
        .agg(
            F.sum(weight),
            *(F.sum(weight * col(name)) / F.sum(weight) for name in COORDINATE_FIELDS),
        )
        .collect()
    )
    if not grid:
        return np.zeros((1, 2))
    grid = np.array(grid, dtype=float)
    weights, cells = grid[:, 2], grid[:, 3:]
    if len(cells) <= zones:
        return cells
    rng = np.random.default_rng(seed)
    runs = [_k_means(cells, weights, zones, rng) for _ in range(_INIT_RESTARTS)]
    return min(runs, key=lambda run: run[0])[1]


def _k_means(
    cells: np.ndarray, weights: np.ndarray, zones: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return its cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum((cells[:, [axis]] - centroids[:, axis]) ** 2 for axis in (0, 1))

    centroids, scores = np.empty((0, 2)), weights
    while len(centroids) < zones:
        centroids = np.vstack([centroids, rng.choice(cells, p=scores / scores.sum())])
        scores = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_INIT_ITERATIONS):
        zone_weights = (
            np.eye(zones)[squared_distances(centroids).argmin(axis=1)].T * weights
        )
        used = zone_weights.any(axis=1)
        centroids[used] = (
            zone_weights[used] @ cells / zone_weights[used].sum(axis=1, keepdims=True)
        )
    return weights @ squared_distances(centroids).min(axis=1), centroids
