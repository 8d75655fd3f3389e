"""An adaptive spatial grid over the country that recursively subdivides dense cells.

Spatial joins pair a point with the *entries* of nearby cells. A sparse cell's entries are its
points. A dense cell's entries are its subcells, each represented by the bounding sphere of its
points; a point is a sphere of `radius` 0. This bounds the entries per cell, so joins never emit all
pairs in a dense area: a search expands only the subcells it cannot prune by bounding sphere.

Positions are unit vectors. The Euclidean distance between two of them, the chord length, increases
monotonically with great-circle distance and needs no trigonometry.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    sequence,
    sqrt,
)

from cepmill.functions.coordinates import EARTH_RADIUS_KM, LATITUDE_RANGE, unit_vector
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable

EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000
# Distances are compared in whole millimetres, so bounds are padded by slightly more than 1 mm.
TOLERANCE_M = 0.002

AXES = ("x", "y", "z")
CELL_KEYS = ("cell_row", "cell_column")
SUBCELL_KEYS = ("subcell_row", "subcell_column")
BOUNDING_SPHERE_COLUMNS = (*AXES, "radius")

# A power of two, so that subcells nest exactly in floating point.
_SUBDIVISION = 4
# Block side length in cells. Larger blocks replicate fewer rows but produce more distant pairs.
_BLOCK_SIDE = 3
# Stored coordinates have nine decimal places, so a smaller cell holds only one distinct point.
_SMALLEST_CELL_DEGREES = 1e-10


class GridLevel(NamedTuple):
    """The cell entries at one depth. `SUBCELL_KEYS` are non-null only for subcell entries."""

    entries: DataFrame
    is_last: bool


@dataclass(frozen=True)
class Grid:
    """A grid with cells of `height` by `width` degrees."""

    height: float
    width: float

    def cell(
        self, depth: int = 0, key_names: tuple[str, str] = CELL_KEYS
    ) -> dict[str, Column]:
        """Return the cell key columns for `latitude` and `longitude` after `depth` subdivisions."""
        position = col("latitude") / self.height, col("longitude") / self.width
        scale = float(_SUBDIVISION**depth)
        return {name: floor(value * scale) for name, value in zip(key_names, position)}

    def levels(self, points: DataFrame, cell_capacity: int) -> Iterator[GridLevel]:
        """Yield the entries at each depth, subdividing cells that exceed `cell_capacity`."""
        points = materialize(points.withColumns(unit_vector()))
        for depth in itertools.count():
            indexed_points = points.withColumns(self.cell(depth))
            cell_counts = indexed_points.groupBy(*CELL_KEYS).count()
            dense_cells = LookupTable(
                cell_counts.filter(col("count") > cell_capacity).drop("count"),
                *CELL_KEYS,
            )
            if (
                not dense_cells.row_count
                or self.height / _SUBDIVISION**depth < _SMALLEST_CELL_DEGREES
            ):
                yield GridLevel(_point_entries(indexed_points), True)
                return
            points = materialize(dense_cells.attach_to(indexed_points, "left_semi"))
            subcells = _subcell_entries(
                points.withColumns(self.cell(depth + 1, SUBCELL_KEYS))
            )
            sparse_entries = _point_entries(
                dense_cells.attach_to(indexed_points, "left_anti")
            )
            yield GridLevel(
                sparse_entries.unionByName(subcells, allowMissingColumns=True), False
            )


def max_degree_span(metres: float) -> tuple[float, float]:
    """Return the maximum degrees of latitude and longitude a distance can span in the country."""
    angle = metres / EARTH_RADIUS_M
    min_cos_latitude = math.cos(math.radians(max(map(abs, LATITUDE_RANGE))))
    longitude_span = 2 * math.asin(min(1.0, math.sin(angle / 2) / min_cos_latitude))
    return math.degrees(angle), math.degrees(longitude_span)


def explode_neighbour_cells(
    cells: DataFrame, offsets: Iterable[tuple[int, int]]
) -> DataFrame:
    """Replicate each row once per (row, column) offset, shifting its `CELL_KEYS` by that offset."""
    offset_array = expr(
        "array({})".format(", ".join(f"struct{offset}" for offset in offsets))
    )
    shifted_keys = {name: col(name) + col(f"_{name}") for name in CELL_KEYS}
    offset_columns = [f"_{name}" for name in CELL_KEYS]
    return (
        cells.select("*", inline(offset_array).alias(*offset_columns))
        .withColumns(shifted_keys)
        .drop(*offset_columns)
    )


def assign_block(cells: DataFrame) -> DataFrame:
    """Replace each row's `CELL_KEYS` with the keys of the square block containing its cell."""
    return cells.withColumns({name: _block(col(name)) for name in CELL_KEYS})


def explode_adjacent_blocks(cells: DataFrame) -> DataFrame:
    """Replicate each row for every block that contains or borders its cell (at most four)."""
    for name in CELL_KEYS:
        blocks = sequence(_block(col(name) - 1), _block(col(name) + 1))
        cells = cells.withColumn(name, explode(blocks))
    return cells


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(metres / EARTH_RADIUS_M / 2)


def chord_to_metres(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in metres."""
    return 2 * EARTH_RADIUS_M * asin(chord / 2)


def round_to_millimetres(metres: Column) -> Column:
    """Convert to whole millimetres so that floating-point error can't affect ties or thresholds."""
    return floor(metres * 1000 + 0.5)


def is_within(chord: Column, metres: float) -> Column:
    """Check that a chord's great-circle distance, rounded to millimetres, is at most `metres`."""
    return chord < metres_to_chord(metres + 0.0005)


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = components
    return sqrt(x * x + y * y + z * z)


def _block(cell: Column) -> Column:
    return floor(cell / _BLOCK_SIDE)


def _point_entries(points: DataFrame) -> DataFrame:
    null_subcell_keys = {name: lit(None).cast("long") for name in SUBCELL_KEYS}
    return points.withColumns({"radius": lit(0.0), **null_subcell_keys}).drop(
        "latitude", "longitude"
    )


def _subcell_entries(points: DataFrame) -> DataFrame:
    centre = [((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES]
    radius = length(F.max(axis) - F.min(axis) for axis in AXES) / 2
    return points.groupBy(*CELL_KEYS, *SUBCELL_KEYS).agg(
        radius.alias("radius"), *centre
    )
