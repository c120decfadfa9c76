"""Encode polygons as web map tiles in the public Mapbox Vector Tile (MVT) format, version 2.1."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType

from roofatlas.functions.outlines import (
    GeometryBatch,
    build_lists,
    expand_counts,
    flatten_lists,
)
from roofatlas.functions.positions import MERCATOR_LATITUDE_LIMIT
from roofatlas.functions.simplify import select_vertices_to_keep

# In tile units: the tile's side length, the clipping buffer around it, and the simplification tolerance.
EXTENT = 4096
BUFFER = 64
_SIMPLIFY_TOLERANCE = 4.0

_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_POLYGON_GEOM_TYPE = 3


def _next_in_ring(ring_ids: np.ndarray) -> np.ndarray:
    return np.where(
        np.diff(ring_ids, append=-1) == 0,
        np.arange(len(ring_ids)) + 1,
        np.searchsorted(ring_ids, ring_ids),
    )


def _clip_rings(
    points: np.ndarray, ring_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip all rings to the buffered tile using the Sutherland-Hodgman (1974) algorithm."""
    for outward_normal in (1, 1j, -1, -1j):
        signed_distance = ((points - EXTENT / 2 * (1 + 1j)) / outward_normal).real - (
            EXTENT / 2 + BUFFER
        )
        next_index = _next_in_ring(ring_ids)
        crosses = (signed_distance <= 0) != (signed_distance[next_index] <= 0)
        fraction = np.divide(
            signed_distance,
            signed_distance - signed_distance[next_index],
            out=np.zeros(len(ring_ids)),
            where=crosses,
        )
        keep_mask = np.column_stack([signed_distance <= 0, crosses]).ravel()
        points = np.column_stack(
            [points, points + fraction * (points[next_index] - points)]
        ).ravel()[keep_mask]
        ring_ids = np.repeat(ring_ids, 2)[keep_mask]
    return points, ring_ids


@arrow_udf(ArrayType(ArrayType(LongType())))
def drawn_rings(
    coordinates: pa.Array, zoom: pa.Array, tile_x: pa.Array, tile_y: pa.Array
) -> pa.Array:
    """Return the rings visible in a tile, each as ``x, y, x, y, ...`` in tile units and in MVT winding order."""
    batch = GeometryBatch(coordinates)
    zoom, tile_x, tile_y = (
        column.to_numpy()[batch.vertex_row] for column in (zoom, tile_x, tile_y)
    )
    northing = np.arcsinh(
        np.tan(
            np.radians(batch.y.clip(-MERCATOR_LATITUDE_LIMIT, MERCATOR_LATITUDE_LIMIT))
        )
    )
    points = (
        ((batch.x + 180) / 360 + 1j * (1 - northing / np.pi) / 2) * 2.0**zoom
        - tile_x
        - 1j * tile_y
    ) * EXTENT
    keep_mask, _ = select_vertices_to_keep(
        batch, points, np.full(len(points), _SIMPLIFY_TOLERANCE)
    )
    points, ring_ids = _clip_rings(points[keep_mask], batch.vertex_ring[keep_mask])
    points = points.round()
    is_distinct = points != points[_next_in_ring(ring_ids)]
    points = points[is_distinct]
    ring_ids = ring_ids[is_distinct]

    n_rings = len(batch.ring_row)
    signed_area = np.bincount(
        ring_ids, (points.conjugate() * points[_next_in_ring(ring_ids)]).imag, n_rings
    )
    is_visible = (signed_area != 0) & (signed_area[~batch.is_hole] != 0)[
        batch.ring_polygon
    ]
    direction = np.where((signed_area > 0) == batch.is_hole, -1, 1)
    order = np.lexsort((direction[ring_ids] * np.arange(len(ring_ids)), ring_ids))
    flat_coords = points[order[is_visible[ring_ids]]].view(np.float64).astype(np.int64)
    rings = build_lists(
        pa.array(flat_coords), 2 * np.bincount(ring_ids, minlength=n_rings)[is_visible]
    )
    return build_lists(
        rings, np.bincount(batch.ring_row[is_visible], minlength=batch.n_rows)
    )


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())],
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    values = np.asarray(values).astype(np.uint64)
    lengths = 1 + np.searchsorted(
        np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64), values, "right"
    )
    value_index, byte_index = expand_counts(lengths)
    groups = (values[value_index] >> (7 * byte_index).astype(np.uint64)).astype(
        np.uint8
    )
    return _to_binary_array(
        np.where(byte_index + 1 < lengths[value_index], groups | 128, groups & 127),
        lengths,
    )


def _concat_columns(*columns: pa.Array | pa.Scalar | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*columns, b"")


def _concat_runs(items: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(build_lists(items, lengths), b"")


def _encode_field(field_number: int, values: pa.Array) -> pa.Array:
    """Encode each value as a protobuf field, preserving nulls."""
    if pa.types.is_integer(values.type):
        parts = bytes([field_number << 3]), _encode_varints(values.fill_null(0))
    elif pa.types.is_floating(values.type):
        parts = bytes([field_number << 3 | 1]), _to_binary_array(
            np.asarray(values, "<f8"), np.full(len(values), 8)
        )
    else:
        parts = (
            bytes([field_number << 3 | 2]),
            _encode_varints(pc.binary_length(values).fill_null(0)),
            values.cast(pa.binary()),
        )
    return pc.if_else(values.is_valid(), _concat_columns(*parts), None)


def _encode_geometries(features: pa.Array) -> pa.Array:
    """Encode each feature's rings as MVT geometry commands with delta- and zigzag-encoded vertices."""
    rings, feature_ids, n_rings = flatten_lists(features)
    flat_coords, ring_ids, ring_lengths = flatten_lists(rings)
    vertices = flat_coords.to_numpy().reshape(-1, 2)
    is_same_feature = np.diff(feature_ids[ring_ids[::2]], prepend=-1) == 0
    deltas = (
        vertices - np.roll(vertices, 1, axis=0) * is_same_feature[:, None]
    ).ravel()
    ring_starts = np.cumsum(ring_lengths + 3) - ring_lengths - 3
    commands = np.full(len(deltas) + 3 * len(rings), 1 << 3 | _CLOSE_PATH)
    coord_index = expand_counts(ring_lengths)[1]
    commands[ring_starts], commands[ring_starts + 3] = (
        1 << 3 | _MOVE_TO,
        (ring_lengths // 2 - 1) << 3 | _LINE_TO,
    )
    commands[ring_starts[ring_ids] + coord_index + 1 + (coord_index > 1)] = (
        deltas << 1
    ) ^ (deltas >> 63)
    return _concat_runs(
        _concat_runs(_encode_varints(commands), ring_lengths + 3), n_rings
    )


def _encode_properties(
    properties: pa.Array, tile_ids: np.ndarray, n_tiles: int
) -> tuple[pa.Array, pa.Array]:
    """Encode each feature's tags (key and value index pairs) and each tile's table of distinct values."""

    def encode_values(column: pa.Array) -> pa.Array:
        return _encode_field(
            (
                4
                if pa.types.is_integer(column.type)
                else 3 if pa.types.is_floating(column.type) else 1
            ),
            column,
        )

    dictionary_array = pa.concat_arrays(
        map(encode_values, properties.flatten())
    ).dictionary_encode()
    codes = (
        dictionary_array.indices.fill_null(-1)
        .to_numpy()
        .reshape(properties.type.num_fields, -1)
        .T
    )
    feature_ids, key_ids = np.nonzero(codes >= 0)
    tile_codes, inverse = np.unique(
        tile_ids[feature_ids] << 32 | codes[feature_ids, key_ids], return_inverse=True
    )
    tag_indices = np.column_stack(
        [key_ids, inverse - np.searchsorted(tile_codes, tile_ids[feature_ids] << 32)]
    ).ravel()
    tags = _concat_runs(
        _encode_varints(tag_indices),
        2 * np.bincount(feature_ids, minlength=len(tile_ids)),
    )
    values = _encode_field(4, dictionary_array.dictionary.take(tile_codes & 0xFFFFFFFF))
    return tags, _concat_runs(values, np.bincount(tile_codes >> 32, minlength=n_tiles))


@arrow_udf(BinaryType())
def encode_tile(layer: pa.Array, features: pa.Array) -> pa.Array:
    """Encode a single-layer tile from structs of ``id``, ``rings`` (from `drawn_rings`) and ``properties``."""
    flat_features, tile_ids, n_features = flatten_lists(features)
    ids, rings, properties = flat_features.flatten()
    tags, values = _encode_properties(properties, tile_ids, len(features))
    geom_type, version, extent = (
        _encode_field(field_number, pa.array([value]))[0]
        for field_number, value in ((3, _POLYGON_GEOM_TYPE), (15, 2), (5, EXTENT))
    )
    messages = _encode_field(
        2,
        _concat_columns(
            _encode_field(1, ids),
            _encode_field(2, tags),
            geom_type,
            _encode_field(4, _encode_geometries(rings)),
        ),
    )
    keys = b"".join(_encode_field(3, pa.array(properties.type.names)).to_pylist())
    return _encode_field(
        3,
        _concat_columns(
            version,
            _encode_field(1, layer),
            extent,
            _concat_runs(messages, n_features),
            keys,
            values,
        ),
    )
