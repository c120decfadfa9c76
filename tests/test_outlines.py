"""Tests for jobs that output geometries. Exact vertices may vary, so these check coverage and measurements instead."""

import json
import math
import random
import struct
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from roofatlas.plans.zone_outlines import (
    simplified_zone_shapes,
    zip_prefix_outlines,
    zone_vector_tiles,
)
from tests.brute import zones
from tests.brute.geometry import Shape, edge_distance, polygons_area, sweep_line_area
from tests.helpers import write_tables
from tests.odd_rows import box, polygon, ring, square


def collect_dissolved_outlines(spark, folder, groups):
    rows = [
        (f"{prefix:03}00", geom)
        for prefix, geoms in enumerate(groups)
        for geom in geoms
    ]
    source = write_tables(folder, zones=[(gid, *row) for gid, row in enumerate(rows)])
    return zip_prefix_outlines(spark, source).orderBy("prefix").collect()


def assert_outline_matches_shapes(row, shapes):
    polygons = json.loads(row.geojson)["coordinates"]
    rings = [ring for polygon_rings in polygons for ring in polygon_rings]
    assert row.n_zones == len(shapes)
    assert row.area == pytest.approx(sweep_line_area(shapes, any), abs=1e-11)
    assert row.area == pytest.approx(polygons_area(polygons), abs=1e-11)
    assert row.perimeter == pytest.approx(
        sum(math.dist(*edge) for ring in rings for edge in pairwise(ring))
    )
    for a, b in (
        edge for ring in rings for edge in pairwise(ring) if math.dist(*edge) > 1e-7
    ):
        x, y, offset = (
            a[0] + (b[0] - a[0]) * 0.37,
            a[1] + (b[1] - a[1]) * 0.37,
            1e-10 / math.dist(a, b),
        )
        side_points = (
            [x - sign * offset * (b[1] - a[1]), y + sign * offset * (b[0] - a[0])]
            for sign in (1, -1)
        )
        assert [
            any(shape.covers(point) for shape in shapes) for point in side_points
        ] == [True, False]


def test_dissolves_touching_and_overlapping_shapes(spark, tmp_path):
    known_cases = [
        ([polygon(square(0, 0, 2)), polygon(square(2, 1, 2))], 8, 14, [1]),
        (
            [polygon(square(0, 0, 3), square(1, 1, 1)), polygon(square(1, 1, 1))],
            9,
            12,
            [1],
        ),
        ([polygon(square(0, 0, 1)), polygon(square(1, 1, 1))], 2, 8, [1, 1]),
        (
            [
                polygon(square(0, 0, 2)),
                polygon(square(0, 0, 2)[::-1]),
                polygon(square(1, 1, 2)),
            ],
            7,
            12,
            [1],
        ),
        (
            [
                polygon(square(0, 0, 9), square(1, 1, 7)),
                polygon(square(2, 2, 5), square(3, 3, 1)),
            ],
            56,
            88,
            [2, 2],
        ),
        (
            [
                polygon(square(x, y, 1))
                for x, y in [(0, 0), (1, 0), (2, 0), (2, 1), (0, 1), (0, 2), (1, 2)]
            ],
            7,
            16,
            [2],
        ),
    ]
    rng = random.Random(1)
    lattice = [(x, y) for x in range(7) for y in range(7)]
    random_groups = [
        [
            polygon(
                rng.choice(
                    [ring(*rng.sample(lattice, 3)), box(*rng.choice(lattice), 2)]
                )
            )
            for _ in range(6)
        ]
        for _ in range(150)
    ]
    rows = collect_dissolved_outlines(
        spark, tmp_path, [geoms for geoms, *_ in known_cases] + random_groups
    )
    for row, (_, area, perimeter, n_rings) in zip(rows, known_cases):
        assert (row.area, row.perimeter) == (area, perimeter)
        assert [
            len(polygon_rings)
            for polygon_rings in json.loads(row.geojson)["coordinates"]
        ] == n_rings
    for row, geoms in zip(rows[len(known_cases) :], random_groups, strict=True):
        assert_outline_matches_shapes(row, [Shape.of(geom) for geom in geoms])


def test_dissolves_nearly_parallel_edges_with_decimal_coordinates(spark, tmp_path):
    rng = random.Random(2)
    lattice = [
        [round(-96 + x * 0.01, 6), round(38 + y * 0.01, 6)]
        for x in range(7)
        for y in range(7)
    ]
    triangles = ([rng.sample(lattice, 3) for _ in range(5)] for _ in range(400))
    random_groups = [
        [polygon(vertices + vertices[:1]) for vertices in group] for group in triangles
    ]
    for row, geoms in zip(
        collect_dissolved_outlines(spark, tmp_path, random_groups),
        random_groups,
        strict=True,
    ):
        expected_area = pytest.approx(
            sweep_line_area([Shape.of(geom) for geom in geoms], any), abs=1e-11
        )
        assert (
            row.area == expected_area
            and polygons_area(json.loads(row.geojson)["coordinates"]) == expected_area
        )


def douglas_peucker_size(line, tolerance):
    farthest = max(
        ((edge_distance(line[0], line[-1], p), n) for n, p in enumerate(line[1:-1], 1)),
        default=(0, 0),
    )
    if farthest[0] <= tolerance:
        return 2
    return (
        sum(
            douglas_peucker_size(part, tolerance)
            for part in (line[: farthest[1] + 1], line[farthest[1] :])
        )
        - 1
    )


def test_simplified_shapes_stay_within_tolerance(spark, tables):
    originals = {
        z.gid: z for z in zones.usable_zones(tables)[0] if z.geom["type"] != "Point"
    }
    rows = simplified_zone_shapes(spark, tables.folder).collect()
    reference_vertex_count = 0
    assert sorted(row.gid for row in rows) == sorted(originals)
    for row in rows:
        zone = originals[row.gid]
        geometry = json.loads(row.geojson)
        errors = [0]
        polygons = (
            [geometry["coordinates"]]
            if geometry["type"] == "Polygon"
            else geometry["coordinates"]
        )
        assert (geometry["type"], list(map(len, polygons))) == (
            zone.geom["type"],
            list(map(len, zone.shape.polygons)),
        )
        assert (row.n_before, row.n_after) == (
            zone.shape.n_vertices,
            Shape(polygons).n_vertices,
        )
        for before, after in zip(sum(zone.shape.polygons, []), sum(polygons, [])):
            assert len(after) >= 4 and after[0] == after[-1] == before[0]
            retained_indices = [
                *accumulate(
                    after[1:-1],
                    lambda prev_index, vertex: before.index(vertex, prev_index + 1),
                    initial=0,
                ),
                len(before) - 1,
            ]
            errors += [
                edge_distance(before[a], before[b], p)
                for a, b in pairwise(retained_indices)
                for p in before[a + 1 : b]
            ]
            reference_vertex_count += max(4, douglas_peucker_size(before, 0.002))
        assert (
            max(errors) == pytest.approx(row.max_error, abs=1e-12)
            and row.max_error <= 0.002
        )
    assert sum(row.n_after for row in rows) <= 1.1 * reference_vertex_count


def read_varint(data):
    value = shift = 0
    while (byte := data.pop(0)) > 127:
        value = value | (byte & 127) << shift
        shift = shift + 7
    return value | byte << shift


def packed(data):
    data, values = bytearray(data), []
    while data:
        values.append(read_varint(data))
    return values


def message(data):
    data, fields = bytearray(data), defaultdict(list)
    while data:
        field_number, wire_type = divmod(read_varint(data), 8)
        size = {0: 0, 1: 8}[wire_type] if wire_type != 2 else read_varint(data)
        fields[field_number].append(
            bytes(data[:size]) if wire_type else read_varint(data)
        )
        del data[:size]
    return fields


def decode_tile(data):
    layer = message(*message(data)[3])
    assert (layer[15], layer[1], layer[5]) == ([2], [b"zones"], [4096])
    values = [
        v[1][0].decode() if v[1] else struct.unpack("<d", *v[3])[0] if v[3] else v[4][0]
        for v in map(message, layer[4])
    ]
    features = {}
    for feature in map(message, layer[2]):
        tags, commands, cursor, rings = (
            packed(*feature[2]),
            iter(packed(*feature[4])),
            [0, 0],
            [],
        )
        for command in commands:
            rings += [[]] * (command & 7 == 1)
            for _ in range(command >> 3):
                if command & 7 != 7:
                    cursor = [
                        coord + ((delta >> 1) ^ -(delta & 1))
                        for coord, delta in zip(cursor, commands)
                    ]
                rings[-1].append(rings[-1][0] if command & 7 == 7 else cursor)
        features[feature[1][0]] = (
            {layer[3][k].decode(): values[v] for k, v in zip(tags[::2], tags[1::2])},
            rings,
        )
    return features
