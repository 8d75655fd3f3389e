"""Compute each city's geometric median, the point minimizing total distance to its addresses.

Each pass bins a city's addresses into a log-polar grid around its current centre. Rings widen with
distance, so even the largest city reduces to tens of thousands of weighted points, whose median
one task can compute quickly. Replacing points with their centroid can only reduce total distance,
so the minimum over the aggregated cells is a lower bound on the true minimum. A centre has
converged once its exact total is within tolerance of that bound, which usually takes two passes.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    radians,
)

from cepmill.functions.coordinates import EARTH_RADIUS_KM, distance_km, unit_vector
from cepmill.functions.text import is_non_empty
from cepmill.operators.resolve import filter_addresses_in_bounds
from cepmill.schemas import COORDINATE_FIELDS
from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.skew.joins import LookupTable

_CITY_KEYS = ("state", "city")
_CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")

# The width of a sector in radians, and of a ring relative to its radius.
_CELL_ANGLE = 0.05
_INNERMOST_RING_KM = 0.0002
_TOLERANCE_KM_PER_ADDRESS = 0.0005
_SOLVER_STEPS = 200
_SOLVER_PRECISION = 1e-5
_MAX_PASSES = 20

_STEP_SCHEMA = (
    "state string, city string, address_count long, latitude double, longitude double, "
    "total_km double, least_km double, centre_latitude double, centre_longitude double"
)


def compute_city_centres(addresses: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Approximate the geometric median of each city's addresses.

    `total_km` exceeds the minimum by at most the relative `tolerance` plus 0.5 m per address.
    """
    with_city_df = addresses.filter(
        is_non_empty(col("state")) & is_non_empty(col("city"))
    )
    points = materialize(
        filter_addresses_in_bounds(with_city_df, *_CITY_KEYS).drop("zipcode")
    )
    centres = points.groupBy(*_CITY_KEYS).agg(
        *(
            avg(name).alias(centre_col)
            for name, centre_col in zip(COORDINATE_FIELDS, _CENTRE_COLUMNS)
        )
    )
    abs_tolerance_km = col("address_count") * _TOLERANCE_KM_PER_ADDRESS
    is_converged = (
        col("total_km") <= col("least_km") * (1 + tolerance) + abs_tolerance_km
    )

    converged_dfs = []
    for pass_index in range(_MAX_PASSES):
        # Slow convergence indicates a very flat optimum; finer cells tighten the lower bound.
        cell_angle = _CELL_ANGLE / (1 + pass_index // 4)
        points_with_centres = LookupTable(centres, *_CITY_KEYS).attach_to(
            points, "inner"
        )
        cells = _aggregate_polar_cells(points_with_centres, cell_angle)
        estimates = cells.groupBy(*_CITY_KEYS).applyInArrow(
            _make_median_solver(), _STEP_SCHEMA
        )
        estimates, metrics = materialize_with_metrics(
            estimates, unfinished=count_if(~is_converged)
        )
        converged_dfs.append(
            estimates.filter(is_converged).drop("least_km", *_CENTRE_COLUMNS)
        )
        if not metrics["unfinished"]:
            return functools.reduce(DataFrame.unionByName, converged_dfs)
        centres = estimates.filter(~is_converged).select(*_CITY_KEYS, *_CENTRE_COLUMNS)
    raise ArithmeticError(
        f"some centres are not within {tolerance} after {_MAX_PASSES} passes"
    )


def _aggregate_polar_cells(points: DataFrame, cell_angle: float) -> DataFrame:
    """Aggregate each polar cell's point count (`weight`), exact total `km` and unit vector sum."""
    delta_lat, delta_lon = (
        col(name) - col(centre_col)
        for name, centre_col in zip(COORDINATE_FIELDS, _CENTRE_COLUMNS)
    )
    sector = floor(atan2(delta_lat, delta_lon * cos(radians("latitude"))) / cell_angle)
    ring = floor(log(greatest("km", lit(_INNERMOST_RING_KM))) / cell_angle)
    return (
        points.withColumn("km", distance_km(COORDINATE_FIELDS, _CENTRE_COLUMNS))
        .groupBy(
            *_CITY_KEYS, *_CENTRE_COLUMNS, ring.alias("ring"), sector.alias("sector")
        )
        .agg(
            count("*").alias("weight"),
            F.sum("km").alias("km"),
            *(F.sum(value).alias(axis) for axis, value in unit_vector().items()),
        )
    )


def _make_median_solver() -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow function that computes the weighted geometric median of one city's cells.

    It is a closure so that executors do not need to import the library.

    The solver uses the ellipsoid method, which unlike Weiszfeld's algorithm doesn't slow down near
    a heavily weighted point. It works in the tangent plane at the current centre (a gnomonic
    projection), where great circles are straight lines.
    """

    def solve(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("ring", "ascending"), ("sector", "ascending")])
        city = cells.slice(0, 1).to_pylist()[0]
        weights = cells["weight"].to_numpy()
        points = np.stack([cells[axis].to_numpy() for axis in "xyz"])
        points /= np.linalg.norm(points, axis=0)

        lat, lon = np.radians([city[name] for name in _CENTRE_COLUMNS])
        up = np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        east = np.array([-np.sin(lon), np.cos(lon), 0.0])
        tangent_basis = np.stack([east, np.cross(up, east)])

        # Invariant: the ellipse `position` + `axes` @ (unit disc) contains the optimum.
        position = np.zeros(2)
        axes = (
            np.eye(2)
            * np.linalg.norm(tangent_basis @ points / (up @ points), axis=0).max()
        )
        best_cost, best_point = np.inf, up
        for _ in range(_SOLVER_STEPS):
            candidate = up + position @ tangent_basis
            candidate /= np.sqrt(candidate @ candidate)
            offsets = candidate[:, None] - points
            arcs = 2 * np.arcsin(np.sqrt((offsets * offsets).sum(axis=0)) / 2)
            if weights @ arcs < best_cost:
                best_cost, best_point = weights @ arcs, candidate
            gradient = offsets @ (weights / np.maximum(np.sin(arcs), 1e-15))
            cut_normal = axes.T @ (
                tangent_basis @ (gradient - (gradient @ candidate) * candidate)
            )
            gap_bound = np.sqrt(cut_normal @ cut_normal)
            if gap_bound <= best_cost * _SOLVER_PRECISION:
                break
            # Discard the half the gradient points into; enclose the rest in the smallest ellipse.
            cut_normal /= gap_bound
            position = position - axes @ cut_normal / 3
            axes = (
                (axes + (3**-0.5 - 1) * np.outer(axes @ cut_normal, cut_normal))
                * 2
                / 3**0.5
            )

        result = {
            "state": city["state"],
            "city": city["city"],
            "address_count": int(weights.sum()),
            "latitude": city["centre_latitude"],
            "longitude": city["centre_longitude"],
            "total_km": cells["km"].to_numpy().sum(),
            "least_km": best_cost * EARTH_RADIUS_KM,
            "centre_latitude": np.degrees(np.arcsin(best_point[2])),
            "centre_longitude": np.degrees(np.arctan2(best_point[1], best_point[0])),
        }
        return pa.Table.from_pylist([result])

    return solve
