"""Vectorised assembly of region boundary edges into polygons. Vertices are represented as complex numbers."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from roofatlas.functions.geometry import COORDINATES_TYPE
from roofatlas.functions.outlines import (
    build_lists,
    iter_range_pairs,
    expand_counts,
    flatten_lists,
)


def _find_next_edges(
    group: np.ndarray, start: np.ndarray, end: np.ndarray, turn_sign: int
) -> np.ndarray:
    """Find each edge's successor in its group, taking the sharpest left (`turn_sign` 1) or right (-1) turn."""
    _, vertex_ids = np.unique(np.append(start, end), return_inverse=True)
    start_keys, end_keys = group << 32 | vertex_ids.reshape(2, -1)
    by_start = np.argsort(start_keys)
    next_edge = np.arange(len(start))
    for i, j in iter_range_pairs(
        *(
            np.searchsorted(start_keys[by_start], end_keys, side)
            for side in ("left", "right")
        )
    ):
        j = by_start[j]
        order = np.lexsort(
            (turn_sign * np.angle((end[j] - start[j]) / (end[i] - start[i])), i)
        )
        sharpest = order[np.diff(i, append=-1) != 0]
        next_edge[i[sharpest]] = j[sharpest]
    return next_edge


def _label_cycles(next_edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum edge index in each edge's cycle and the number of steps to it, using pointer doubling."""
    min_edge = np.arange(len(next_edge))
    steps = np.zeros(len(next_edge), np.int64)
    for iteration in range(len(next_edge).bit_length()):
        is_smaller = min_edge[next_edge] < min_edge
        steps = np.where(is_smaller, steps[next_edge] + (1 << iteration), steps)
        min_edge = np.minimum(min_edge, min_edge[next_edge])
        next_edge = next_edge[next_edge]
    return min_edge, steps


def _find_enclosing_shells(
    row: np.ndarray,
    area: np.ndarray,
    ring: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Map each hole to the smallest enclosing shell in its row, and each shell to itself."""
    by_area = np.lexsort((area, row))
    holes = np.flatnonzero(area < 0)
    rank = np.argsort(by_area)
    shell = np.arange(len(area))
    longest_edge = np.lexsort((abs(end - start), ring))[
        np.searchsorted(ring, holes, "right") - 1
    ]
    midpoint = (start[longest_edge] + end[longest_edge]) / 2
    min_rank = np.searchsorted(row, row[holes], "right") - 1
    for i, j in iter_range_pairs(
        *(np.searchsorted(row[ring], row[holes], side) for side in ("left", "right"))
    ):
        pair_keys, pair_idx = np.unique(i << 32 | ring[j], return_inverse=True)
        winding_angle = np.bincount(
            pair_idx,
            np.angle((start[j] - midpoint[i]).conjugate() * (end[j] - midpoint[i])),
        )
        hole, enclosing_ring = np.divmod(pair_keys[winding_angle > np.pi], 1 << 32)
        np.minimum.at(
            min_rank,
            hole[area[enclosing_ring] > 0],
            rank[enclosing_ring[area[enclosing_ring] > 0]],
        )
    shell[holes] = by_area[min_rank]
    return shell


@arrow_udf(COORDINATES_TYPE)
def link_edges(boundaries: pa.Array) -> pa.Array:
    """Build MultiPolygon coordinates from edges that have the interior on their left and meet only at endpoints."""
    edges, row, _ = flatten_lists(boundaries)
    x1, y1, x2, y2 = (field.to_numpy() for field in edges.flatten())
    order = np.lexsort((y2, x2, y1, x1, row))
    start = (x1 + 1j * y1)[order]
    end = (x2 + 1j * y2)[order]
    # Left turns separate components that touch at a vertex. Right turns then split each component into its rings.
    component, _ = _label_cycles(_find_next_edges(row, start, end, 1))
    min_edge, steps = _label_cycles(_find_next_edges(component, start, end, -1))
    order = np.lexsort((-steps, min_edge))
    start, end = start[order], end[order]
    min_edge, first, ring, length = np.unique(
        min_edge[order], return_index=True, return_inverse=True, return_counts=True
    )

    area = (
        np.bincount(
            ring,
            (
                (start - start[first][ring]).conjugate() * (end - start[first][ring])
            ).imag,
        )
        / 2
    )
    shell = _find_enclosing_shells(row[min_edge], area, ring, start, end)
    rings = np.lexsort((area, area < 0, shell, -area[shell], row[min_edge]))
    rings = rings[(area[rings] != 0) & (area[shell[rings]] > 0)]
    ring_idx, offsets = expand_counts(length[rings] + 1)
    vertices = start[first[rings][ring_idx] + offsets % length[rings][ring_idx]]

    closed_rings = build_lists(
        build_lists(pa.array(vertices.view(np.float64)), np.full(len(vertices), 2)),
        length[rings] + 1,
    )
    polygons = build_lists(
        closed_rings, np.diff(np.flatnonzero(area[rings] > 0), append=len(rings))
    )
    return build_lists(
        polygons, np.bincount(row[min_edge][area > 0], minlength=len(boundaries))
    )
