"""Split a zone into square tiles, each of which represents the zone exactly within its own bounds.

A ray cast north from a point in a tile crosses the edges that overlap the tile, and then chains of edges that lie
entirely north of the tile's row. A chain's contribution to the crossing count depends only on its endpoints, that
is, on the edges that leave or enter the row. The chains can therefore be replaced by one virtual edge per such edge,
running from its northern endpoint to the far west (Nehab and Hoppe, "Random-access rendering of general vector
graphics", 2008).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from roofatlas.functions.geometry import BBOX_FIELDS, get_usable_geometries
from roofatlas.functions.outlines import (
    Edges,
    GeometryBatch,
    build_lists,
    expand_counts,
)

# Each tile extends this far (about 200 m) beyond its grid cell to the east and north. The value is a power of two,
# so dividing a coordinate by it is exact.
MARGIN = 2.0**-9
# A grid cell at level n is 4^n margins wide. Each zone is split at one of these levels.
SPLIT_LEVELS = range(1, 6)
# Each zone is also indexed unsplit under every cell at this level (8 degrees) that its bounding box overlaps.
UNSPLIT_LEVEL = 6

_EDGES_PER_TILE = 4
_FAR_OFFSET_DEGREES = 360.0
_TILE_KEY_FIELDS = [
    StructField(name, LongType()) for name in ("level", "tile_x", "tile_y")
]
_TILE_SCHEMA = StructType(
    [*_TILE_KEY_FIELDS, *BBOX_FIELDS, StructField("edges", BinaryType())]
)


class _Placed(NamedTuple):
    """Edges, each with the level, column and row of the tile it is assigned to."""

    edges: Edges
    level: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def take(self, selector: np.ndarray) -> "_Placed":
        return _Placed(
            self.edges.take(selector),
            self.level[selector],
            self.x[selector],
            self.y[selector],
        )


def _containing_tile_index(coordinate: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Return the column or row of the grid cell that contains a coordinate."""
    return np.floor(coordinate / MARGIN).astype(np.int64) >> (2 * level)


def _first_tile_index(coordinate: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Return the first tile column or row that covers a coordinate, including margins."""
    return (np.floor(coordinate / MARGIN).astype(np.int64) - 1) >> (2 * level)


def _place(edges: Edges, level: np.ndarray, tile_range: list[np.ndarray]) -> _Placed:
    """Assign each edge to every tile in its range, given as first column, first row, last column and last row."""
    west, south, east, north = tile_range
    width = east - west + 1
    edge_index, offset = expand_counts(width * (north - south + 1))
    return _Placed(
        edges.take(edge_index),
        level[edge_index],
        west[edge_index] + offset % width[edge_index],
        south[edge_index] + offset // width[edge_index],
    )


def _choose_tile_levels(batch: GeometryBatch, edges: Edges) -> np.ndarray:
    """Choose the finest level at which each zone has far fewer tiles than edges and its edges span few tiles."""
    west, south, east, north = batch.box()
    n_edges = np.maximum(batch.n_vertices, 1)
    mean_edge_length = (
        np.bincount(
            edges.row, abs(edges.x2 - edges.x1) + abs(edges.y2 - edges.y1), batch.n_rows
        )
        / n_edges
    )
    target_size = np.maximum(
        np.sqrt(_EDGES_PER_TILE * (east - west) * (north - south) / n_edges),
        mean_edge_length,
    )
    return SPLIT_LEVELS[0] + np.searchsorted(
        [MARGIN * 4**level for level in SPLIT_LEVELS[:-1]], target_size
    )


def _assign_edges_to_tiles(edges: Edges, level: np.ndarray) -> _Placed:
    """Assign each edge to the tiles that its bounding box overlaps."""
    west, south, east, north = edges.box()
    tile_range = [
        _first_tile_index(west, level),
        _first_tile_index(south, level),
        _containing_tile_index(east, level),
        _containing_tile_index(north, level),
    ]
    return _place(edges, level, tile_range)


def _row_crossing_direction(tiled_edges: _Placed) -> np.ndarray:
    """Return 1 for an edge that leaves its tile's row to the north, -1 for one that enters from the north, else 0."""
    starts_north, ends_north = (
        _first_tile_index(y, tiled_edges.level) > tiled_edges.y
        for y in (tiled_edges.edges.y1, tiled_edges.edges.y2)
    )
    return ends_north.astype(np.int64) - starts_north


def _build_virtual_edges(crossings: _Placed) -> _Placed:
    """For each edge that leaves or enters a row, build a virtual edge between its northern endpoint and the far west."""
    edges = crossings.edges
    leaves_row = _row_crossing_direction(crossings) > 0
    north_y = np.where(leaves_row, edges.y2, edges.y1)
    start_x = np.where(leaves_row, edges.x2, -_FAR_OFFSET_DEGREES)
    end_x = np.where(leaves_row, -_FAR_OFFSET_DEGREES, edges.x1)
    return crossings._replace(
        edges=edges._replace(x1=start_x, y1=north_y, x2=end_x, y2=north_y)
    )


def _build_spanning_virtual_edges(crossings: _Placed) -> _Placed:
    """Build the virtual edges for tiles entirely west of the crossing edges, where opposite directions cancel out.

    A cumulative sum from the east gives the net winding number, which returns to 0 at the western end of each row of
    each polygon. This is how tiles that lie entirely inside a zone get an edge.
    """
    westernmost = crossings.take(
        crossings.x == _first_tile_index(crossings.edges.box()[0], crossings.level)
    )
    east_to_west = westernmost.take(
        np.lexsort((-westernmost.x, westernmost.y, westernmost.edges.polygon))
    )
    winding = np.cumsum(_row_crossing_direction(east_to_west))[:-1]
    span_index, offset = expand_counts(abs(winding) * -np.diff(east_to_west.x))
    tiled_edges = east_to_west.take(span_index)
    winding = winding[span_index]
    start_x = np.sign(winding) * _FAR_OFFSET_DEGREES
    spanning_edges = tiled_edges.edges._replace(
        x1=start_x, y1=abs(start_x), x2=-start_x, y2=abs(start_x)
    )
    return tiled_edges._replace(
        edges=spanning_edges, x=tiled_edges.x - 1 - offset // abs(winding)
    )


def _build_tile_array(parts: list[_Placed], batch: GeometryBatch) -> pa.Array:
    edges = Edges.joined(*(part.edges for part in parts))
    keys = np.vstack(
        [np.hstack([(part.level, part.x, part.y) for part in parts]), edges.row]
    )
    order = np.lexsort(keys)
    tile_starts = np.flatnonzero(np.diff(keys[:, order], prepend=-1).any(axis=0))
    level, x, y, row = (column[order[tile_starts]] for column in keys)
    fields = [
        level,
        x,
        y,
        *(bound[row] for bound in batch.box()),
        edges.take(order).packed(tile_starts),
    ]
    return build_lists(
        pa.StructArray.from_arrays(fields, _TILE_SCHEMA.names),
        np.bincount(row, minlength=batch.n_rows),
    )


@arrow_udf(ArrayType(_TILE_SCHEMA))
def tile_list(geom: pa.Array) -> pa.Array:
    """Split a usable geometry into tiles with ``level``, ``tile_x``, ``tile_y``, its bounding box and packed ``edges``."""
    batch = get_usable_geometries(geom)
    edges = batch.edges()
    tiled_edges = _assign_edges_to_tiles(
        edges, _choose_tile_levels(batch, edges)[edges.row]
    )
    crossings = tiled_edges.take(_row_crossing_direction(tiled_edges) != 0)
    unsplit_levels = np.full(len(edges.row), UNSPLIT_LEVEL)
    unsplit_edges = _place(
        edges,
        unsplit_levels,
        [
            _containing_tile_index(bound[edges.row], unsplit_levels)
            for bound in batch.box()
        ],
    )
    return _build_tile_array(
        [
            tiled_edges,
            _build_virtual_edges(crossings),
            _build_spanning_virtual_edges(crossings),
            unsplit_edges,
        ],
        batch,
    )
