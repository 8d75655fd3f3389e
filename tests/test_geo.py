"""Compare spatial jobs with brute-force results on synthetic dense, tied and boundary points."""

import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal
from unittest import mock

import pytest

from cepmill import schemas
from cepmill.geo import nearest
from cepmill.geo.centres import compute_city_centres
from cepmill.geo.clusters import cluster_addresses
from cepmill.geo.nearest import find_nearest_sites
from cepmill.geo.quality import repair_coordinates
from cepmill.geo.queries import city_centre_points
from cepmill.skew.joins import LookupTable
from tests.support import fetch_sql_rows, make_df, haversine_metres, values

DEGREES_PER_METRE = 1 / 111_194.92664455873


def generate_random_points(
    rng, count: int, centre: tuple[float, float], max_offset_metres: float
) -> list[tuple]:
    return [
        tuple(
            round(
                c
                + rng.uniform(-max_offset_metres, max_offset_metres)
                * DEGREES_PER_METRE,
                9,
            )
            for c in centre
        )
        for _ in range(count)
    ]


def make_addresses_df(spark, points, cities=None):
    rows = [
        {
            "zipcode": f"{index:08d}",
            "state": "SP",
            "city": city,
            "latitude": Decimal(f"{latitude:.9f}"),
            "longitude": Decimal(f"{longitude:.9f}"),
        }
        for index, ((latitude, longitude), city) in enumerate(
            zip(points, cities or itertools.repeat(None))
        )
    ]
    return make_df(spark, schemas.ADDRESSES_SCHEMA, rows)


@pytest.mark.parametrize("count, cell_capacity", [(1, 1000), (1, 8), (3, 8)])
def test_nearest_sites_match_brute_force(spark, count, cell_capacity):
    rng = random.Random(count)
    southern_point = (-33.9, -53.0)
    sites = (
        generate_random_points(rng, 60, southern_point, 1500)
        + generate_random_points(rng, 80, southern_point, 3)
        + [southern_point] * 20
    )
    query_points = (
        generate_random_points(rng, 150, southern_point, 2500)
        + generate_random_points(rng, 30, southern_point, 5)
        + [southern_point]
    )
    # Add one site with query points just inside and outside the radius, and two equidistant sites.
    sites += [(0.0, -50.0), (1.0, -50.001), (1.0, -49.999)]
    query_points += [
        (500.0004 * DEGREES_PER_METRE, -50.0),
        (500.0006 * DEGREES_PER_METRE, -50.0),
        (1.0, -50.0),
    ]
    rng.shuffle(sites)

    def make_df_and_key(id_column: str, points):
        rows = [(index, *point) for index, point in enumerate(points)]
        return (
            make_df(spark, f"{id_column} int, latitude double, longitude double", rows),
            id_column,
        )

    nearest_df = find_nearest_sites(
        *make_df_and_key("seeker", query_points),
        *make_df_and_key("site", sites),
        500,
        count,
        cell_capacity,
    )
    expected = []
    for query_id, point in enumerate(query_points):
        candidates = sorted(
            (round(haversine_metres(point, s) * 1000), n) for n, s in enumerate(sites)
        )
        ranked = enumerate(candidates[:count], 1)
        expected += [
            (query_id, rank, site_id)
            for rank, (distance_mm, site_id) in ranked
            if distance_mm <= 500_000
        ]
    assert values(nearest_df, "seeker", "rank", "site") == expected


def test_nearest_sites_shuffle_each_query_point_once_and_prune_candidates(
    spark, tight_limits
):
    rng = random.Random(0)
    sites, query_points = (
        generate_random_points(rng, size, (-23.5, -46.6), 1000) for size in (800, 200)
    )

    def make_df_and_key(id_column: str, points):
        rows = [(index, *point) for index, point in enumerate(points)]
        return (
            make_df(spark, f"{id_column} int, latitude double, longitude double", rows),
            id_column,
        )

    def spy_on(target, name: str):
        return mock.patch.object(
            target, name, autospec=True, side_effect=getattr(target, name)
        )

    with spy_on(LookupTable, "attach_to") as join_spy, spy_on(
        nearest, "first_per_key"
    ) as rank_spy:
        nearest_df = find_nearest_sites(
            *make_df_and_key("seeker", query_points),
            *make_df_and_key("site", sites),
            500,
        )
    assert join_spy.call_args.args[1].count() == len(query_points)
    assert rank_spy.call_args.args[0].count() <= 2 * len(query_points)
    assert values(nearest_df, "seeker", "site") == [
        (
            query_id,
            min(
                (round(haversine_metres(point, s) * 1000), n)
                for n, s in enumerate(sites)
            )[1],
        )
        for query_id, point in enumerate(query_points)
    ]


@pytest.mark.parametrize("cell_capacity", [1000, 6])
def test_clusters_match_brute_force(spark, cell_capacity):
    rng = random.Random(0)
    points = (
        generate_random_points(rng, 150, (-33.9, -53.0), 1500) + [(-20.0, -45.0)] * 10
    )
    # Add an 80 km chain spanning multiple tiles, and dense groups linked by only some of their points.
    points += [
        (-10 + n * 140 * DEGREES_PER_METRE, -50 - n * 140 * DEGREES_PER_METRE)
        for n in range(400)
    ]
    for offset_metres in itertools.accumulate([0, 205, 211, 207, 209]):
        points += generate_random_points(
            rng, 30, (offset_metres * DEGREES_PER_METRE, -60.0), 5
        )
    points += [(-34.0, -74.0), (-34.0, -28.0), (6.0, -28.0), (-33.9987, -74.0)]

    unvisited, expected = set(range(len(points))), []
    while unvisited:
        members = [min(unvisited)]
        unvisited -= set(members)
        for member in members:
            neighbours = [
                n
                for n in unvisited
                if haversine_metres(points[member], points[n]) < 200.0005
            ]
            unvisited -= set(neighbours)
            members += neighbours
        expected += [(f"{n:08d}", f"{members[0]:08d}", len(members)) for n in members]

    clusters_df = cluster_addresses(
        make_addresses_df(spark, points), 200, cell_capacity
    )
    assert values(clusters_df, "zipcode", "cluster_code", "cluster_size") == sorted(
        expected
    )


def test_malformed_coordinates_are_repaired_only_if_result_is_within_city(spark):
    valid_points = [(-2.1, -44.3)] * 3
    malformed_points = [
        (-44.31, -2.11),
        (-212000.0, -4432000.0),
        (-2.13, -44330.0),
        (-50.0, -20.0),
        (0, 0),
    ]
    repaired_df = repair_coordinates(
        make_addresses_df(spark, valid_points + malformed_points, ["Tibergo"] * 8)
    )
    assert values(repaired_df, "zipcode", "slip", "latitude", "longitude") == [
        ("00000003", "swapped", -2.11, -44.31),
        ("00000004", "lost_point", -2.12, -44.32),
        ("00000005", "lost_point", -2.13, -44.33),
    ]


def total_km(centre, points) -> float:
    return sum(haversine_metres(centre, point) for point in points) / 1000


def find_min_total_km(points) -> float:
    """Minimize total distance by compass search with shrinking steps, starting at the best point."""
    best, step = min(set(points), key=lambda point: total_km(point, points)), 1.0
    while step > 1e-7:
        angles = (n * math.pi / 8 for n in range(16))
        candidates = [
            (best[0] + step * math.sin(a), best[1] + step * math.cos(a)) for a in angles
        ]
        best_candidate = min(candidates, key=lambda point: total_km(point, points))
        if total_km(best_candidate, points) < total_km(best, points) * (1 - 1e-7):
            best = best_candidate
        else:
            step /= 4
    return total_km(best, points)


def assert_optimal_centres(centres, points_by_city: dict) -> None:
    assert len(centres) == len(points_by_city)
    for row in centres:
        points = points_by_city[row.state, row.city]
        assert row.address_count == len(points)
        expected_total_km = total_km((row.latitude, row.longitude), points)
        assert row.total_km == pytest.approx(expected_total_km, abs=1e-6)
        assert row.total_km <= find_min_total_km(points) * 1.001 + 0.001 * len(
            points
        ), row.city


def test_centres_of_edge_case_cities_are_near_optimal(spark):
    rng = random.Random(0)
    points_by_city = {
        "one": [(-10.0, -50.0)],
        "two": [(-10.0, -50.0), (5.0, -30.0)],
        "one point": [(-10.0, -50.0)] * 4,
        "best is an address": [(-10.0, -50.0)] * 51 + [(-30.0, -70.0)] * 50,
        "one stray": [(-10.0, -50.0)] * 99 + [(6.0, -28.0)],
        "corners": [
            (-34.0, -74.0),
            (-34.0, -28.0),
            (6.0, -74.0),
            (6.0, -28.0),
            (6.0, -29.0),
        ],
        "line": [(-10.0, -50.0 + n**2 / 100) for n in range(21)],
        "strays": generate_random_points(rng, 80, (-23.0, -46.0), 900)
        + generate_random_points(rng, 9, (-9, -50), 9e5),
    }
    names, points = zip(
        *((name, point) for name, points in points_by_city.items() for point in points)
    )
    centres = compute_city_centres(make_addresses_df(spark, points, names)).collect()
    assert_optimal_centres(
        centres, {("SP", name): points for name, points in points_by_city.items()}
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_centres_of_stored_cities_are_near_optimal(spark, request, folder):
    folder = request.getfixturevalue(folder)
    points_by_city = defaultdict(list)
    geocoded_rows = fetch_sql_rows(
        "SELECT state, city, latitude, longitude FROM located_rows", folder
    )
    for state, city, *point in geocoded_rows:
        if state and city:
            points_by_city[state, city].append(tuple(point))
    assert_optimal_centres(city_centre_points(spark, folder).collect(), points_by_city)
