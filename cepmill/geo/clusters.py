"""Group nearby addresses into neighbourhoods using single-linkage clustering.

Grid cells are small enough that any two points in the same cell are linked, as in grid-based
DBSCAN (Gan and Tao, SIGMOD 2015). This yields a bounded-degree graph of cells, regardless of how
many addresses they contain. Connected components are computed within map tiles first, then merged
across tile boundaries.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, isnotnull, some

from cepmill.functions.coordinates import LATITUDE_RANGE, LONGITUDE_RANGE
from cepmill.geo.grid import (
    AXES,
    BOUNDING_SPHERE_COLUMNS,
    CELL_KEYS,
    TOLERANCE_M,
    SUBCELL_KEYS,
    Grid,
    max_degree_span,
    is_within,
    length,
    explode_neighbour_cells,
)
from cepmill.operators.resolve import filter_addresses_in_bounds
from cepmill.schemas import COORDINATE_FIELDS
from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.skew.joins import LookupTable

# Tile side length: in cells at the first level, and in lower-level tiles after that.
_TILE_SIDE = 256


def cluster_addresses(
    addresses: DataFrame, link_m: float = 200, cell_capacity: int = 32
) -> DataFrame:
    """Assign each in-bounds address a `cluster_code` (lowest member code) and `cluster_size`."""
    cell_size, _ = max_degree_span((link_m - TOLERANCE_M) / math.sqrt(2))
    indexer = _CellIndexer(Grid(cell_size, cell_size))
    geocoded_df = filter_addresses_in_bounds(addresses).withColumns(indexer.grid.cell())
    geocoded_df = materialize(geocoded_df.withColumn("node", indexer.number()))

    edge_dfs = _find_cell_edges(geocoded_df, indexer, link_m, cell_capacity)
    edges = materialize(functools.reduce(DataFrame.unionByName, edge_dfs).distinct())
    members = geocoded_df.select("zipcode", "node")
    for roots in _merge_by_tiles(edges, indexer):
        members = _relabel(members, "node", roots)

    members = materialize(members)
    clusters = members.groupBy("node").agg(
        F.min("zipcode").alias("cluster_code"), count("*").alias("cluster_size")
    )
    return LookupTable(clusters, "node").attach_to(members, "inner").drop("node")


class _CellIndexer:
    """Assigns row-major IDs to the grid cells in Brazil's bounding box."""

    def __init__(self, grid: Grid):
        self.grid = grid
        self._first_row, last_row = (
            math.floor(bound / grid.height) for bound in LATITUDE_RANGE
        )
        self._first_column, last_column = (
            math.floor(bound / grid.width) for bound in LONGITUDE_RANGE
        )
        self.across = (
            max(last_row - self._first_row, last_column - self._first_column) + 1
        )

    def number(self) -> Column:
        """Return the cell ID for a row's `CELL_KEYS`."""
        row, column = map(col, CELL_KEYS)
        return (row - self._first_row) * self.across + (column - self._first_column)

    def tile(self, cell_id_col: str, tile_size: int) -> Column:
        """Return the tile ID for the cell in `cell_id_col`, using tiles `tile_size` cells wide."""
        row = floor(col(cell_id_col) / self.across)
        column = col(cell_id_col) % self.across
        return floor(row / tile_size) * self.across + floor(column / tile_size)


def _find_cell_edges(
    geocoded_df: DataFrame, indexer: _CellIndexer, link_m: float, cell_capacity: int
) -> Iterator[DataFrame]:
    """Yield edges (`a`, `b`) between cells that have points within `link_m` of each other.

    Dense cells are compared by subcell, stopping as soon as a link between them is found.
    """
    row_span, column_span = (
        math.ceil(d / indexer.grid.height)
        for d in max_degree_span(link_m + TOLERANCE_M)
    )
    offsets = itertools.product(
        range(row_span + 1), range(-column_span, column_span + 1)
    )
    occupied_cells = geocoded_df.select(col("node").alias("a"), *CELL_KEYS).distinct()
    pairs = (
        explode_neighbour_cells(
            occupied_cells.withColumns({f"a_{name}": col(name) for name in CELL_KEYS}),
            [offset for offset in offsets if offset > (0, 0)],
        )
        .withColumn("b", indexer.number())
        .withColumnsRenamed({name: f"b_{name}" for name in CELL_KEYS})
    )

    chord = length(col(f"a_{axis}") - col(f"b_{axis}") for axis in AXES)
    radius_sum = col("a_radius") + col("b_radius")
    is_link = is_within(chord + radius_sum, link_m)
    is_candidate = is_within(chord - radius_sum, link_m + TOLERANCE_M)
    needs_refinement = ~col("linked") & (
        isnotnull("a_cell_row") | isnotnull("b_cell_row")
    )

    points = geocoded_df.select(*COORDINATE_FIELDS).distinct()
    for entries, is_last in indexer.grid.levels(points, cell_capacity):
        # Expand endpoint `b` first: most neighbouring cells are empty, so the join prunes them.
        pairs = _expand_cell_endpoint(
            _expand_cell_endpoint(pairs, "b", entries), "a", entries
        )
        if is_last:
            yield pairs.filter(is_link).select("a", "b")
            return
        candidate_pairs = pairs.filter(is_candidate)
        flagged_pairs = candidate_pairs.withColumn(
            "linked", some(is_link).over(Window.partitionBy("a", "b"))
        )
        pairs, metrics = materialize_with_metrics(
            flagged_pairs.filter(is_link | needs_refinement),
            undecided=count_if(needs_refinement),
        )
        yield pairs.filter("linked").select("a", "b")
        if not metrics["undecided"]:
            return
        pairs = pairs.filter(needs_refinement).drop("linked")


def _expand_cell_endpoint(
    pairs: DataFrame, endpoint: str, entries: DataFrame
) -> DataFrame:
    """Expand the cell at `endpoint` of each pair into its entries. Points are left unchanged."""
    join_keys = [f"{endpoint}_{name}" for name in CELL_KEYS]
    sphere_columns = {
        f"{endpoint}_{name}": col(name) for name in BOUNDING_SPHERE_COLUMNS
    }
    subcell_columns = dict(zip(join_keys, map(col, SUBCELL_KEYS)))
    is_cell = isnotnull(join_keys[0])
    expanded_pairs = (
        pairs.filter(is_cell)
        .join(
            entries.withColumnsRenamed(dict(zip(CELL_KEYS, join_keys))).hint(
                "shuffle_hash"
            ),
            join_keys,
        )
        .withColumns(sphere_columns | subcell_columns)
        .drop(*BOUNDING_SPHERE_COLUMNS, *SUBCELL_KEYS)
    )
    was_expanded = f"{endpoint}_x" in pairs.columns
    return (
        expanded_pairs.unionByName(pairs.filter(~is_cell))
        if was_expanded
        else expanded_pairs
    )


def _merge_by_tiles(edges: DataFrame, indexer: _CellIndexer) -> Iterator[LookupTable]:
    """Yield a lookup from `node` to its component `root` for each tile level.

    Each task processes the edges within one tile or, at higher levels, the edges between its
    subtiles. The grid bounds the number of edges per task, regardless of the address count.
    """
    edges = edges.withColumns({"left": col("a"), "right": col("b")})
    tile_size = _TILE_SIDE
    while True:
        is_same_tile = indexer.tile("a", tile_size) == indexer.tile("b", tile_size)
        tile_edges = edges.filter(is_same_tile).select(
            indexer.tile("a", tile_size).alias("tile"), "left", "right"
        )
        components = (
            tile_edges.distinct()
            .groupBy("tile")
            .applyInArrow(_make_tile_merger(), "node long, root long")
        )
        roots = LookupTable(components, "node")
        yield roots
        if tile_size >= indexer.across:
            return
        edges = _relabel(
            _relabel(edges.filter(~is_same_tile), "left", roots), "right", roots
        )
        tile_size *= _TILE_SIDE


def _relabel(df: DataFrame, column: str, roots: LookupTable) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined_df = roots.attach_to(df.withColumn("node", col(column)))
    return joined_df.withColumn(column, coalesce("root", column)).select(*df.columns)


def _make_tile_merger() -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow function that finds one tile's connected components using union-find.

    It is a closure so that executors do not need to import the library.
    """

    def find_components(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [edges["left"].to_numpy(), edges["right"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(node_indices, 2)
        parent = np.arange(len(nodes))
        while (left != right).any():
            # Link each root to its smallest neighbour, then apply path compression.
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            left, right = parent[left], parent[right]
        return pa.table({"node": nodes, "root": nodes[parent]})

    return find_components
