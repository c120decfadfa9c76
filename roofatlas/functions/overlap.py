"""Exact intersection tests between a geometry and a zone's packed edges, for refining spatial join candidates.

A polygon covers its boundary and every point from which a ray crosses its rings an odd number of times (the
even-odd rule).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, DoubleType

from roofatlas.functions.geometry import get_usable_geometries
from roofatlas.functions.outlines import Edges, GeometryBatch, indices_to_mask


def _find_containing_rows(
    edges: Edges, row: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the rows where a polygon contains one of the row's points, using northward ray casting."""
    matches = []
    for i, j in edges.beside(row):
        spans_x = (edges.x1[j] > x[i]) != (edges.x2[j] > x[i])
        i, candidates = i[spans_x], edges.take(j[spans_x])
        is_above = (candidates.side(x[i], y[i]) < 0) == (candidates.x2 > candidates.x1)
        point_polygon_keys, crossings = np.unique(
            i[is_above] << 32 | candidates.polygon[is_above], return_counts=True
        )
        matches.append(row[point_polygon_keys[crossings % 2 == 1] >> 32])
    return np.concatenate(matches)


def _find_intersecting_rows(left: Edges, right: Edges) -> np.ndarray:
    combined, matches = Edges.joined(left, right), []
    for i, j in combined.close_pairs():
        is_left_right_pair = (i < len(left.row)) != (j < len(left.row))
        edges_a = combined.take(i[is_left_right_pair])
        edges_b = combined.take(j[is_left_right_pair])
        matches.append(
            edges_a.row[
                (edges_a.straddled_by(edges_b) <= 0)
                & (edges_b.straddled_by(edges_a) <= 0)
            ]
        )
    return np.concatenate(matches)


def _filter_edges_by_bbox(edges: Edges, bboxes: list[np.ndarray]) -> Edges:
    """Keep the edges whose bounding box intersects their row's box in `bboxes`."""
    (west, south, east, north), (left, bottom, right, top) = edges.box(), (
        bound[edges.row] for bound in bboxes
    )
    return edges.take(
        np.flatnonzero(
            (west <= right) & (left <= east) & (south <= top) & (bottom <= north)
        )
    )


@arrow_udf(BooleanType())
def shape_meets(geom: pa.Array, zone_edges: pa.Array) -> pa.Array:
    """Check whether the geometry intersects the zone; null for unusable geometries.

    True if one of its rings starts inside the zone, or if a zone edge touches the geometry or starts inside it.
    """
    batch = get_usable_geometries(geom)
    zone = Edges.unpack(zone_edges)
    ring_starts = (batch.ring_row, batch.x[batch.ring_first], batch.y[batch.ring_first])
    intersects = indices_to_mask(
        batch.n_rows, _find_containing_rows(zone, *ring_starts)
    )

    candidates = _filter_edges_by_bbox(zone.take(~intersects[zone.row]), batch.box())
    geom_edges = GeometryBatch(
        geom.field("coordinates"), only=indices_to_mask(batch.n_rows, candidates.row)
    ).edges()
    intersects[_find_intersecting_rows(candidates, geom_edges)] = True

    candidates = candidates.take(~intersects[candidates.row])
    intersects[
        _find_containing_rows(geom_edges, candidates.row, candidates.x1, candidates.y1)
    ] = True
    return pa.array(intersects, mask=batch.n_polygons == 0)


@arrow_udf(BooleanType())
def point_meets(
    longitude: pa.Array, latitude: pa.Array, zone_edges: pa.Array
) -> pa.Array:
    """Check whether a point lies inside the zone or on its boundary."""
    x = longitude.to_numpy()
    y = latitude.to_numpy()
    zone = Edges.unpack(zone_edges)
    candidates = _filter_edges_by_bbox(zone, [x, y, x, y])
    boundary_rows = candidates.row[
        candidates.side(x[candidates.row], y[candidates.row]) == 0
    ]
    return pa.array(
        indices_to_mask(
            len(x), boundary_rows, _find_containing_rows(zone, np.arange(len(x)), x, y)
        )
    )


def _interpolate_heights(edges: Edges, x: np.ndarray, base_y: np.ndarray) -> np.ndarray:
    return (edges.y1 - base_y) + (edges.y2 - edges.y1) * (
        (x - edges.x1) / (edges.x2 - edges.x1)
    )


@arrow_udf(DoubleType())
def share_inside(coordinates: pa.Array, zone_edges: pa.Array) -> pa.Array:
    """Compute the fraction of the geometry's area that lies inside the zone; null if it has no area.

    A region is the signed sum of the trapezoids below its edges, so the intersection area of two regions is the signed
    sum of their pairwise trapezoid overlaps. This needs no polygon clipping and no special case for touching edges.
    """
    batch = GeometryBatch(coordinates)
    zone = Edges.unpack(zone_edges)
    geom_edges, south = batch.edges(), batch.box()[1]
    (geom_west, _, geom_east, _), (zone_west, _, zone_east, _) = (
        geom_edges.box(),
        zone.box(),
    )
    overlap_area = np.zeros(batch.n_rows)
    for i, j in zone.beside(geom_edges.row):
        span = np.array(
            [
                np.maximum(geom_west[i], zone_west[j]),
                np.minimum(geom_east[i], zone_east[j]),
            ]
        )
        overlaps_x = span[0] < span[1]
        edges_a = geom_edges.take(i[overlaps_x])
        edges_b = zone.take(j[overlaps_x])
        span = span[:, overlaps_x]
        y_a = _interpolate_heights(edges_a, span, south[edges_a.row])
        y_b = _interpolate_heights(edges_b, span, south[edges_a.row])
        min_y, dy = np.minimum(y_a, y_b), y_a - y_b
        # Where the edges cross, their lower envelope peaks above the line between its endpoints, adding a triangle.
        crosses = dy[0] * dy[1] < 0
        peak_height = np.divide(
            abs(dy[0] * dy[1]),
            abs(dy).sum(axis=0),
            out=np.zeros(len(crosses)),
            where=crosses,
        )
        sign = np.sign(edges_a.x1 - edges_a.x2) * np.sign(edges_b.x1 - edges_b.x2)
        overlap_area += np.bincount(
            edges_a.row,
            sign * (span[1] - span[0]) * (min_y.sum(axis=0) + peak_height) / 2,
            batch.n_rows,
        )
    area = batch.areas(batch.y)
    return pa.array(overlap_area / np.where(area > 0, area, 1), mask=area <= 0)
