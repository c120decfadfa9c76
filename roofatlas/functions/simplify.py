"""Douglas-Peucker (1973) line simplification, vectorised over all rings in a batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from roofatlas.functions.geometry import COORDINATES_TYPE
from roofatlas.functions.outlines import GeometryBatch, indices_to_mask, build_lists

_MIN_RING_VERTICES = 4
_SIMPLIFIED_SCHEMA = StructType(
    [
        StructField("coordinates", COORDINATES_TYPE),
        StructField("max_error", DoubleType()),
    ]
)


def select_vertices_to_keep(
    batch: GeometryBatch, points: np.ndarray, tolerance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vertices to keep, and each vertex's distance from the simplified ring.

    `points` holds the vertices as complex numbers, and `tolerance` the maximum distance allowed for each.
    """
    keep_mask = indices_to_mask(len(points), batch.ring_first, batch.ring_last)
    error = np.zeros(len(points))
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        kept_indices = np.flatnonzero(keep_mask)
        segment_end = np.searchsorted(kept_indices, candidates)
        start = points[kept_indices[segment_end - 1]]
        offset = points[candidates] - start
        chord = points[kept_indices[segment_end]] - start
        fraction = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real.clip(0, 1)
        error[candidates] = abs(offset - fraction * chord)

        distance_order = np.lexsort((-error[candidates], segment_end))
        is_first_in_segment = np.diff(segment_end, prepend=-1) != 0
        farthest = candidates[distance_order[is_first_in_segment]]
        has_too_few_vertices = (
            np.bincount(batch.vertex_ring[kept_indices]) < _MIN_RING_VERTICES
        )
        should_split = (error[farthest] > tolerance[farthest]) | has_too_few_vertices[
            batch.vertex_ring[farthest]
        ]
        keep_mask[farthest[should_split]] = True
        candidates = candidates[
            should_split[np.cumsum(is_first_in_segment) - 1] & ~keep_mask[candidates]
        ]
    return keep_mask, np.where(keep_mask, 0, error)


@arrow_udf(_SIMPLIFIED_SCHEMA)
def simplify(coordinates: pa.Array, tolerance: pa.Array) -> pa.Array:
    """Simplify usable polygons, preserving all rings. Return the coordinates and the maximum error of a dropped vertex."""
    batch = GeometryBatch(coordinates)
    keep_mask, error = select_vertices_to_keep(
        batch, batch.x + 1j * batch.y, tolerance.to_numpy()[batch.vertex_row]
    )
    vertices = build_lists(
        pa.array(np.column_stack([batch.x, batch.y])[keep_mask].ravel()),
        np.full(keep_mask.sum(), 2),
    )
    polygons = build_lists(
        build_lists(vertices, np.bincount(batch.vertex_ring[keep_mask])), batch.n_rings
    )
    return pa.StructArray.from_arrays(
        [build_lists(polygons, batch.n_polygons), batch.per_row(np.fmax, error)],
        _SIMPLIFIED_SCHEMA.names,
    )
