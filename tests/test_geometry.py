"""Compare the vectorised geometry helpers with exact rational arithmetic, using lattice shapes so they often touch."""

import math

import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from roofatlas.functions.geometry import audit_geometry
from roofatlas.functions.outlines import GeometryBatch
from roofatlas.functions.overlap import point_meets, shape_meets, share_inside
from roofatlas.functions.tiling import MARGIN, UNSPLIT_LEVEL, tile_list
from tests.brute.geometry import Shape, polygons_area, sweep_line_area

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def vertices(step, max_steps):
    return st.lists(
        st.integers(-max_steps, max_steps).map(lambda n: n * step),
        min_size=2,
        max_size=2,
    )


def shapes(step=1.0, max_steps=4, most=2, corners=6):
    rings = st.lists(vertices(step, max_steps), min_size=3, max_size=corners).map(
        lambda ring: [*ring, ring[0]]
    )
    return st.lists(
        st.lists(rings, min_size=1, max_size=most), min_size=1, max_size=most
    )


def column(*rows):
    return pa.array(rows, pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))


def to_geometry_array(*rows):
    return pa.StructArray.from_arrays(
        [["MultiPolygon"] * len(rows), column(*rows)], ["type", "coordinates"]
    )


def packed_edges(*rows):
    edges = GeometryBatch(column(*rows)).edges()
    return edges.packed(edges.row.searchsorted(range(len(rows))))


shapes_or_points = (
    shapes()
    | shapes(most=1, corners=3)
    | vertices(1.0, 4).map(lambda vertex: [[[vertex]]])
)


@thorough_settings
@given(st.lists(st.tuples(shapes_or_points, shapes_or_points), min_size=1, max_size=4))
def test_shape_intersection_matches_reference(pairs):
    left_shapes, right_shapes = zip(*pairs)
    types = [
        "Point" if len(left[0][0]) == 1 else "MultiPolygon" for left in left_shapes
    ]
    geoms = pa.StructArray.from_arrays(
        [types, column(*left_shapes)], ["type", "coordinates"]
    )
    actual = shape_meets.func(geoms, packed_edges(*right_shapes)).to_pylist()
    assert actual == [Shape(left).meets(Shape(right)) for left, right in pairs]
    assert (
        shape_meets.func(geoms[1:], packed_edges(*right_shapes)[1:]).to_pylist()
        == actual[1:]
    )


@thorough_settings
@given(st.lists(shapes(corners=4), min_size=1, max_size=4))
def test_audit_geometry_detects_self_intersections(rows):
    statuses = (
        audit_geometry.func(to_geometry_array(None, *rows)).field("status").to_pylist()
    )
    assert statuses == [
        "empty",
        *("ok" if Shape(row).is_sound() else "self_crossing" for row in rows),
    ]


@thorough_settings
@given(shapes(most=1, corners=3), shapes(most=1, corners=3))
def test_intersection_area_matches_reference(left, right):
    assume(polygons_area(left) > 0)
    (fraction,) = share_inside.func(column(left), packed_edges(right)).to_pylist()
    assert fraction * polygons_area(left) == pytest.approx(
        sweep_line_area([Shape(left), Shape(right)], all), abs=1e-9
    )


@thorough_settings
@given(
    shapes(2 * MARGIN, 8, corners=30),
    st.lists(vertices(MARGIN / 2, 34), min_size=10, max_size=20),
)
def test_point_in_polygon_is_correct_for_every_tile_within_margin(zone, points):
    split_tiles = [
        tile
        for tile in tile_list.func(to_geometry_array(zone))[0]
        if tile["level"].as_py() != UNSPLIT_LEVEL
    ]
    tile_size = MARGIN * 4 ** split_tiles[0]["level"].as_py()
    tiles = {
        (tile["tile_x"].as_py(), tile["tile_y"].as_py()): pa.array([tile["edges"]])
        for tile in split_tiles
    }
    for x, y in points:
        for key in {
            (math.floor((x - dx) / tile_size), math.floor((y - dy) / tile_size))
            for dx in (0, MARGIN)
            for dy in (0, MARGIN)
        }:
            intersects = (
                key in tiles
                and point_meets.func(pa.array([x]), pa.array([y]), tiles[key])[
                    0
                ].as_py()
            )
            assert intersects == Shape(zone).covers([x, y])


def test_point_in_polygon_is_exact_on_diagonal_edge():
    zone = [[[[0.1, 0.1], [12.3, 36.7], [-5.0, 20.0], [0.1, 0.1]]]]
    points = [[0.1 + 12.2 * n / 500, 0.1 + 36.6 * n / 500] for n in range(500)]
    actual = point_meets.func(
        *map(pa.array, zip(*points)), packed_edges(*[zone] * 500)
    ).to_pylist()
    assert (
        actual == [Shape(zone).covers(point) for point in points]
        and len(set(actual)) == 2
    )
