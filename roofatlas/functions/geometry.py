"""Validation and measurement of geometry columns.

A geometry is a struct of its GeoJSON ``type`` and its ``coordinates``, always nested as polygon, ring, vertex,
``[longitude, latitude]``; Points and Polygons are wrapped to that depth. A polygon's first ring is its shell
(exterior ring) and the others are holes. Functions that take the whole struct accept invalid input; functions that
take ``coordinates`` require usable geometries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_size, arrow_udf, flatten
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from roofatlas.functions.outlines import GeometryBatch, indices_to_mask, build_lists

GEOMETRY_TYPE = "struct<type: string, coordinates: array<array<array<array<double>>>>>"
COORDINATES_TYPE = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))
BBOX_COLUMNS = ("west", "south", "east", "north")
BBOX_FIELDS = [StructField(name, DoubleType()) for name in BBOX_COLUMNS]

# In order of precedence: a geometry gets the first status that applies.
STATUSES = (
    "missing",
    "empty",
    "bad_vertex",
    "bad_type",
    "point",
    "bad_ring",
    "self_crossing",
    "ok",
)
USABLE_STATUSES = ("point", "ok")
_POINT, _SELF_CROSSING, _OK = map(STATUSES.index, ("point", "self_crossing", "ok"))

_EDGE_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in ("x1", "y1", "x2", "y2")]
)
_INSPECTION_SCHEMA = StructType([StructField("status", StringType()), *BBOX_FIELDS])
_AUDIT_SCHEMA = StructType([*_INSPECTION_SCHEMA, StructField("area", DoubleType())])


def _validate_structure(geom: pa.Array) -> tuple[np.ndarray, GeometryBatch]:
    """Return each geometry's index in `STATUSES` and the flattened batch. Does not check for self-intersections."""
    geom_type, coordinates = geom.flatten()
    batch = GeometryBatch(coordinates)
    n_rows = batch.n_rows

    def has_type(*names: str) -> np.ndarray:
        return pc.is_in(geom_type, pa.array(names, geom_type.type)).to_numpy(
            zero_copy_only=False
        )

    is_point = has_type("Point") & (batch.n_vertices == 1)
    has_min_length = batch.ring_length >= 4
    first = batch.ring_first[has_min_length]
    last = batch.ring_last[has_min_length]
    is_unclosed = (batch.x[first] != batch.x[last]) | (batch.y[first] != batch.y[last])
    has_empty_part = indices_to_mask(
        n_rows,
        batch.polygon_row[batch.n_rings == 0],
        batch.ring_row[batch.ring_length == 0],
    )
    status_masks = {
        "missing": geom.is_null().to_numpy(zero_copy_only=False),
        "empty": (batch.n_polygons == 0) | has_empty_part,
        "bad_vertex": indices_to_mask(
            n_rows, batch.vertex_row[~((abs(batch.x) <= 180) & (abs(batch.y) <= 90))]
        ),
        "bad_type": ~(is_point | has_type("Polygon", "MultiPolygon")),
        "point": is_point,
        "bad_ring": indices_to_mask(
            n_rows,
            batch.ring_row[~has_min_length],
            batch.ring_row[has_min_length][is_unclosed],
        ),
    }
    return (
        np.select(
            list(status_masks.values()), list(map(STATUSES.index, status_masks)), _OK
        ),
        batch,
    )


def get_usable_geometries(geom: pa.Array) -> GeometryBatch:
    """Return a batch in which unusable geometries are masked out, leaving their rows with no polygons."""
    return GeometryBatch(
        geom.field("coordinates"),
        only=np.isin(_validate_structure(geom)[0], (_POINT, _OK)),
    )


def _has_self_intersection(batch: GeometryBatch) -> np.ndarray:
    edges = batch.edges()
    self_intersects = np.zeros(batch.n_rows, dtype=bool)
    for i, j in edges.close_pairs():
        edges_a, edges_b = edges.take(i), edges.take(j)
        self_intersects[
            edges_a.row[
                (edges_a.straddled_by(edges_b) < 0)
                & (edges_b.straddled_by(edges_a) < 0)
            ]
        ] = True
    return self_intersects


@arrow_udf(_INSPECTION_SCHEMA)
def inspect_geometry(geom: pa.Array) -> pa.Array:
    """Return the bounding box and a ``status``: the first structural error found, otherwise 'point' or 'ok'."""
    status, batch = _validate_structure(geom)
    return pa.StructArray.from_arrays(
        [pa.array(STATUSES).take(status), *batch.box()], _INSPECTION_SCHEMA.names
    )


@arrow_udf(_AUDIT_SCHEMA)
def audit_geometry(geom: pa.Array) -> pa.Array:
    """Like `inspect_geometry`, but also return the ``area`` in square degrees of 'ok' geometries.

    The status is 'self_crossing' instead if two edges intersect at a single point that is an endpoint of neither.
    """
    status, _ = _validate_structure(geom)
    batch = GeometryBatch(geom.field("coordinates"), only=status == _OK)
    status[_has_self_intersection(batch)] = _SELF_CROSSING
    columns = [pa.array(STATUSES).take(status), *batch.box(), batch.areas(batch.y)]
    return pa.StructArray.from_arrays(columns, _AUDIT_SCHEMA.names)


@arrow_udf(DoubleType())
def sphere_area(geom: pa.Array) -> pa.Array:
    """Compute the area in the cylindrical equal-area projection of the unit sphere; null for unusable geometries."""
    batch = get_usable_geometries(geom)
    return pa.array(
        np.radians(batch.areas(np.sin(np.radians(batch.y)))), mask=batch.n_polygons == 0
    )


@arrow_udf(ArrayType(_EDGE_SCHEMA))
def edge_list(geom: pa.Array) -> pa.Array:
    """Return all edges, oriented with the interior on their left; empty for unusable geometries."""
    edges = get_usable_geometries(geom).edges()
    return build_lists(
        pa.StructArray.from_arrays(edges[2:], _EDGE_SCHEMA.names),
        np.bincount(edges.row, minlength=len(geom)),
    )


def vertex_count(coordinates: Column | str) -> Column:
    """Count all vertices, including the closing vertex of each ring."""
    return array_size(flatten(flatten(coordinates)))
