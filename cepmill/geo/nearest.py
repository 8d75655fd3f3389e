"""Exact k-nearest-neighbour search within a radius, and the jobs that use it."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cepmill.functions.coordinates import has_valid_coordinates, unit_vector
from cepmill.geo.grid import (
    AXES,
    CELL_KEYS,
    TOLERANCE_M,
    SUBCELL_KEYS,
    Grid,
    metres_to_chord,
    max_degree_span,
    explode_adjacent_blocks,
    assign_block,
    is_within,
    length,
    chord_to_metres,
    round_to_millimetres,
)
from cepmill.operators.codes import with_clean_code
from cepmill.operators.resolve import prepare_deliveries, filter_addresses_in_bounds
from cepmill.schemas import COORDINATE_FIELDS, DROP_POINT_FIELDS
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable
from cepmill.skew.limits import repartition_for_parallelism
from cepmill.skew.ranking import first_per_key, top_per_key

_ORIGIN_COLUMNS = tuple(f"from_{axis}" for axis in AXES)


def find_nearest_sites(
    queries: DataFrame,
    query_id: str,
    sites: DataFrame,
    site_id: str,
    radius_m: float,
    count: int = 1,
    cell_capacity: int = 128,
) -> DataFrame:
    """Return each query point's `count` nearest sites in the radius, with `rank` and `distance_m`.

    Both inputs must have a unique id and a `latitude` and `longitude` inside the country. Distances
    are compared in whole millimetres, and ties go to the smaller site id.

    Each query starts as a single row keyed by its block, and entries from bordering cells are
    replicated to that block. The search then descends the grid by branch and bound: the search
    radius (`reach`) shrinks to cover just `count` entries, and only subcells within it are expanded.
    Queries already partitioned by id are ranked without an extra shuffle.
    """
    grid = Grid(*max_degree_span(radius_m + TOLERANCE_M))
    # Among sites with identical coordinates, only the first `count` by id can appear in a result.
    sites = top_per_key(
        sites.select(site_id, *COORDINATE_FIELDS), COORDINATE_FIELDS, [site_id], count
    )
    initial_columns = {
        **dict(zip(_ORIGIN_COLUMNS, unit_vector().values())),
        **grid.cell(),
        "reach": lit(metres_to_chord(radius_m + TOLERANCE_M)),
    }
    queries = queries.withColumns(initial_columns).select(query_id, *initial_columns)
    probes = assign_block(_with_cell_hash(queries))

    matches_by_level = []
    is_site = isnull(SUBCELL_KEYS[0])
    levels = grid.levels(sites.drop("rank"), max(cell_capacity, count))
    for depth, (entries, is_last) in enumerate(levels):
        bucket = pmod(xxhash64(site_id, *AXES), lit(_num_buckets(count)))
        entries = _with_cell_hash(entries).withColumn("lot", bucket)
        entries = entries if depth else explode_adjacent_blocks(entries)
        table = LookupTable(entries, *CELL_KEYS, gathered_as="entries")
        probe_count = 0 if table.is_small else probes.count()
        candidates = _find_candidates_in_radius(probes, probe_count, table, count)
        if not is_last:
            search_radii = _compute_search_radius(candidates, query_id, count)
            # Use a sort-merge join: both sides scale with the queries, but Spark underestimates the probes.
            probes = probes.drop("reach").join(search_radii.hint("merge"), query_id)
            candidates = _find_candidates_in_radius(probes, probe_count, table, count)
            candidates = materialize(
                candidates.select(
                    query_id, *_ORIGIN_COLUMNS, site_id, *SUBCELL_KEYS, "chord", "reach"
                )
            )
            probes = candidates.filter(~is_site).select(
                query_id, *_ORIGIN_COLUMNS, *SUBCELL_KEYS, "reach"
            )
            probes = _with_cell_hash(
                probes.withColumnsRenamed(dict(zip(SUBCELL_KEYS, CELL_KEYS)))
            )
        matches_by_level.append(
            candidates.filter(is_site).select(query_id, site_id, "chord")
        )

    distance = chord_to_metres(col("chord"))
    within_radius = (
        functools.reduce(DataFrame.unionByName, matches_by_level)
        .filter(is_within(col("chord"), radius_m))
        .withColumns(
            {"distance_m": distance, "millimetres": round_to_millimetres(distance)}
        )
    )
    order_by = ["millimetres", site_id]
    if count == 1:
        ranked = first_per_key(within_radius, [query_id], order_by).withColumn(
            "rank", lit(1)
        )
    else:
        ranked = top_per_key(within_radius, [query_id], order_by, count)
    return ranked.select(query_id, site_id, "rank", "distance_m")


def reverse_geocode_deliveries(
    deliveries: DataFrame, addresses: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Find each drop point's nearest stored zipcode; `agrees` flags a match with the entered one."""
    valid_deliveries = deliveries.filter(has_valid_coordinates(*DROP_POINT_FIELDS))
    drop_points = prepare_deliveries(valid_deliveries, *DROP_POINT_FIELDS).toDF(
        "delivery_id", "zipcode", *COORDINATE_FIELDS
    )
    drop_points = materialize(drop_points)
    sites = filter_addresses_in_bounds(addresses).withColumnRenamed(
        "zipcode", "nearest_code"
    )
    nearest = find_nearest_sites(
        drop_points, "delivery_id", sites, "nearest_code", radius_m
    )
    is_same_code = coalesce(col("nearest_code") == col("zipcode"), lit(False))
    return drop_points.join(nearest, "delivery_id", "left").select(
        "delivery_id", "nearest_code", "distance_m", is_same_code.alias("agrees")
    )


def find_nearest_pickup_points(
    addresses: DataFrame,
    pickup_points: DataFrame,
    count: int = 3,
    radius_m: float = 5000,
) -> DataFrame:
    """Return each address's nearest pickup points, geocoding the pickup points by zipcode."""
    valid_addresses = filter_addresses_in_bounds(addresses)
    cleaned_points = with_clean_code(pickup_points, "cep_number").select(
        "point_id", "zipcode"
    )
    sites = top_per_key(cleaned_points, ["zipcode"], ["point_id"], count).join(
        valid_addresses, "zipcode"
    )
    queries = repartition_for_parallelism(valid_addresses, "zipcode")
    return find_nearest_sites(
        queries, "zipcode", sites, "point_id", radius_m, count
    ).select(
        "zipcode",
        "point_id",
        col("rank").alias("point_rank"),
        (col("distance_m") / 1000).alias("distance_km"),
    )


def _with_cell_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("home", F.hash(*CELL_KEYS))


def _find_candidates_in_radius(
    probes: DataFrame, probe_count: int, table: LookupTable, count: int
) -> DataFrame:
    """Return the entries within each probe's search radius, with the `chord` to their centre.

    Any `count` entries give an upper bound on the radius. Entries in the probe's own cell (`home`)
    give a bound tight enough to keep the output small, however dense the area is.
    """

    def chord_to(entry: Column) -> Column:
        return length(
            entry[axis] - col(origin) for axis, origin in zip(AXES, _ORIGIN_COLUMNS)
        )

    same_cell_entries = F.filter("entries", lambda entry: entry.home == col("home"))
    max_distances = transform(
        same_cell_entries, lambda entry: chord_to(entry) + entry.radius
    )
    radius_bound = get(sort_array(max_distances), count - 1) + metres_to_chord(
        TOLERANCE_M
    )
    candidates = (
        table.attach_to(probes, "inner", fact_count=probe_count)
        .withColumn("reach", least("reach", radius_bound))
        .select(*probes.drop("home").columns, inline("entries"))
        .withColumn("chord", chord_to(struct(*AXES)))
    )
    return candidates.filter(col("chord") - col("radius") <= col("reach"))


def _compute_search_radius(
    candidates: DataFrame, query_id: str, count: int
) -> DataFrame:
    """Compute a radius covering each query's `count` nearest sites, without sorting the entries.

    Entries are hashed into buckets (`lot`). A radius that covers the nearest entry in `count`
    distinct buckets contains at least that many sites.
    """
    max_distance = col("chord") + col("radius")
    bucket_minima = [
        F.min(when(col("lot") == bucket, max_distance))
        for bucket in range(_num_buckets(count))
    ]
    radius_bound = array_sort(array(*bucket_minima))[count - 1] + metres_to_chord(
        TOLERANCE_M
    )
    return candidates.groupBy(query_id).agg(
        least(F.min("reach"), radius_bound).alias("reach")
    )


def _num_buckets(count: int) -> int:
    """Return the bucket count, oversized to reduce hash collisions among the nearest entries."""
    return 2 * count - 1
