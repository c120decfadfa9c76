"""Flat NumPy representation of an Arrow batch of geometries.

Spark interprets lambdas over nested arrays, outside whole-stage code generation. Per-vertex operations are several
times faster on Arrow's existing flat buffers, so this package's vectorised UDFs are built on this module.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PAIRS_PER_CHUNK = 1 << 15
# Five doubles: the polygon index and the coordinates of both endpoints.
_PACKED_EDGE_BYTES = 40
# Relative error bound: a determinant larger than this fraction of its terms has the correct sign (Shewchuk, 1997).
_ORIENTATION_ERROR_BOUND = 4e-16


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened items, each item's parent list index, and each list's length (0 for null)."""
    lengths = _list_lengths(lists)
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths), lengths


def build_lists(items: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array from flat items and list lengths. The inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), items
    )


def indices_to_mask(size: int, *index_arrays: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the given indices."""
    mask = np.zeros(size, dtype=bool)
    for indices in index_arrays:
        mask[indices] = True
    return mask


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index ``i`` ``counts[i]`` times, and return the indices with each repeat's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def iter_range_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all ``(i, j)`` with ``starts[i] <= j < stops[i]``, in chunks of bounded size."""
    lengths = stops - starts
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // _PAIRS_PER_CHUNK)) + 1
    for chunk in np.split(np.arange(len(lengths)), split_points):
        indices, offsets = expand_counts(lengths[chunk])
        yield chunk[indices], starts[chunk][indices] + offsets


class Edges(NamedTuple):
    """Line segments in columnar form, each with its batch row index and polygon index."""

    row: np.ndarray
    polygon: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    @classmethod
    def joined(cls, *parts: "Edges") -> "Edges":
        return cls(*map(np.concatenate, zip(*parts)))

    def packed(self, starts: np.ndarray) -> pa.Array:
        """Serialize the edges to binary, split at `starts`. Spark transfers binary far faster than nested lists."""
        values = np.column_stack(self[1:])
        offsets = np.append(starts, len(values)).astype(np.int64) * _PACKED_EDGE_BYTES
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Edges":
        packed = packed.cast(pa.large_binary())
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        polygon, *endpoints = (
            np.frombuffer(data[offsets[0] : offsets[-1]]).reshape(-1, 5).T
        )
        row = np.repeat(np.arange(len(packed)), np.diff(offsets) // _PACKED_EDGE_BYTES)
        return cls(row, polygon.astype(np.int64), *endpoints)

    def box(self) -> list[np.ndarray]:
        """Return each edge's bounding box as west, south, east and north."""
        return [
            func(*coords)
            for func in (np.minimum, np.maximum)
            for coords in ((self.x1, self.x2), (self.y1, self.y2))
        ]

    def take(self, indices: np.ndarray) -> "Edges":
        return Edges(*(column[indices] for column in self))

    def beside(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs ``(i, j)`` for every edge ``j`` in row ``rows[i]``. The edges must be sorted by row."""
        return iter_range_pairs(
            np.searchsorted(self.row, rows, "left"),
            np.searchsorted(self.row, rows, "right"),
        )

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of same-row edges whose bounding boxes intersect, using a west-to-east sweep line."""
        west, south, east, north = self.box()
        # Complex numbers sort by their real part first, so they act as a composite (row, x) sort key.
        start_key = self.row + 1j * west
        end_key = self.row + 1j * east
        order = np.argsort(start_key, kind="stable")
        for i, j in iter_range_pairs(
            np.arange(len(order)) + 1,
            np.searchsorted(start_key[order], end_key[order], "right"),
        ):
            i, j = order[i], order[j]
            overlaps_y = (south[i] <= north[j]) & (south[j] <= north[i])
            yield i[overlaps_y], j[overlaps_y]

    def side(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return each point's exact orientation to its edge's line: 1 if left, -1 if right, 0 if collinear."""
        det_left = (self.x2 - self.x1) * (y - self.y1)
        det_right = (self.y2 - self.y1) * (x - self.x1)
        sign = np.sign(det_left - det_right)
        at_end = (x == self.x2) & (y == self.y2)
        for i in np.flatnonzero(
            (
                abs(det_left - det_right)
                < _ORIENTATION_ERROR_BOUND * (abs(det_left) + abs(det_right))
            )
            & ~at_end
        ):
            x1, y1, x2, y2, px, py = (
                Fraction(column[i]) for column in (*self[2:], x, y)
            )
            exact_det = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            sign[i] = (exact_det > 0) - (exact_det < 0)
        return sign

    def straddled_by(self, other: "Edges") -> np.ndarray:
        """Return -1 if `other` has an endpoint on each side of this edge's line, 0 if either is on it, else 1."""
        return self.side(other.x1, other.y1) * self.side(other.x2, other.y2)


class GeometryBatch:
    """Flattened ``coordinates`` of a batch, optionally masked by `only`. Vertices that are not two numbers read as NaN."""

    def __init__(self, coordinates: pa.Array, only: np.ndarray | None = None):
        if only is not None:
            coordinates = coordinates.take(pa.array(np.arange(len(only)), mask=~only))
        self.n_rows = len(coordinates)
        polygons, self.polygon_row, self.n_polygons = flatten_lists(coordinates)
        rings, self.ring_polygon, self.n_rings = flatten_lists(polygons)
        vertices, self.vertex_ring, self.ring_length = flatten_lists(rings)
        n_dims = _list_lengths(vertices)
        values = np.append(
            vertices.flatten().to_numpy(zero_copy_only=False), [np.nan, np.nan]
        )
        x_idx = np.where(n_dims == 2, np.cumsum(n_dims), 0) - 2
        self.x, self.y = values[x_idx], values[x_idx + 1]

        self.ring_row = self.polygon_row[self.ring_polygon]
        self.vertex_row = self.ring_row[self.vertex_ring]
        self.n_vertices = np.bincount(self.vertex_row, minlength=self.n_rows)
        self.ring_last = np.cumsum(self.ring_length) - 1
        self.ring_first = self.ring_last - self.ring_length + 1
        self.is_hole = np.diff(self.ring_polygon, prepend=-1) == 0

    def per_row(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-vertex values by row; NaN for rows with no vertices."""
        counts = self.n_vertices
        result = np.full(self.n_rows, np.nan)
        result[counts > 0] = reduction.reduceat(
            values, (np.cumsum(counts) - counts)[counts > 0]
        )
        return result

    def box(self) -> list[np.ndarray]:
        """Return each row's bounding box as west, south, east and north."""
        return [
            self.per_row(reduction, axis)
            for reduction in (np.fmin, np.fmax)
            for axis in (self.x, self.y)
        ]

    def _edge_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end vertex indices of the edges of usable geometries. A Point is one zero-length edge."""
        start = np.flatnonzero(
            ~indices_to_mask(len(self.x), self.ring_last[self.ring_length > 1])
        )
        return start, np.minimum(start + 1, self.ring_last[self.vertex_ring[start]])

    def ring_areas(self, y: np.ndarray) -> np.ndarray:
        """Compute each ring's signed area using the given `y` coordinates; positive for anticlockwise rings."""
        start, end = self._edge_ends()
        ring = self.vertex_ring[start]
        # Measure y from the ring's first vertex to preserve precision for small rings far from the origin.
        base_y = y[self.ring_first[ring]]
        trapezoid_areas = (
            (self.x[start] - self.x[end])
            * ((y[start] - base_y) + (y[end] - base_y))
            / 2
        )
        return np.bincount(ring, trapezoid_areas, minlength=len(self.ring_length))

    def areas(self, y: np.ndarray) -> np.ndarray:
        """Compute each row's area as shells minus holes, regardless of winding order."""
        signed_areas = np.where(self.is_hole, -1.0, 1.0) * abs(self.ring_areas(y))
        return np.bincount(self.ring_row, signed_areas, minlength=self.n_rows).astype(
            float
        )

    def edges(self) -> Edges:
        """Return the edges of usable geometries, oriented with the interior on their left."""
        start, end = self._edge_ends()
        ring = self.vertex_ring[start]
        is_reversed = ((self.ring_areas(self.y) > 0) == self.is_hole)[ring]
        start, end = np.where(is_reversed, end, start), np.where(
            is_reversed, start, end
        )
        endpoints = (self.x[start], self.y[start], self.x[end], self.y[end])
        return Edges(self.ring_row[ring], self.ring_polygon[ring], *endpoints)
