"""Reference planar geometry, using exact rational arithmetic and pairwise edge comparisons."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np


def valid_position(latitude, longitude):
    return (
        latitude is not None
        and longitude is not None
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def haversine_metres(latitude, longitude, latitudes, longitudes):
    phi1 = np.radians(latitude)
    phi2 = np.radians(latitudes)
    h = (
        np.sin((phi2 - phi1) / 2) ** 2
        + np.cos(phi1)
        * np.cos(phi2)
        * np.sin(np.radians(longitudes - longitude) / 2) ** 2
    )
    return 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def structure_status(geom):
    if geom is None:
        return "missing"
    polygons = geom["coordinates"]
    if not polygons or not all(polygon and all(polygon) for polygon in polygons):
        return "empty"
    rings = [ring for polygon in polygons for ring in polygon]
    vertices = [vertex for ring in rings for vertex in ring]
    if not all(
        vertex and len(vertex) == 2 and valid_position(vertex[1], vertex[0])
        for vertex in vertices
    ):
        return "bad_vertex"
    if geom["type"] == "Point" and len(vertices) == 1:
        return "point"
    if geom["type"] not in ("Polygon", "MultiPolygon"):
        return "bad_type"
    return (
        "bad_ring"
        if any(len(ring) < 4 or ring[0] != ring[-1] for ring in rings)
        else "ok"
    )


def orientation(a, b, c):
    cross_product = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    if abs(cross_product) < 1e-9 and c != a and c != b:
        a, b, c = ([Fraction(x) for x in point] for point in (a, b, c))
        cross_product = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (cross_product > 0) - (cross_product < 0)


def is_on_segment(a, b, p):
    return (
        all(min(a[k], b[k]) <= p[k] <= max(a[k], b[k]) for k in (0, 1))
        and orientation(a, b, p) == 0
    )


def segments_cross(a, b, c, d):
    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def segments_intersect(a, b, c, d):
    return (
        is_on_segment(a, b, c)
        or is_on_segment(a, b, d)
        or is_on_segment(c, d, a)
        or is_on_segment(c, d, b)
        or segments_cross(a, b, c, d)
    )


def edge_distance(a, b, p):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = (
        max(0, min(1, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)))
        if dx or dy
        else 0
    )
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def ring_area(ring):
    points = [(Fraction(x), Fraction(y)) for x, y in ring]
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(points)) / 2


def polygons_area(polygons):
    return float(
        sum(
            abs(ring_area(polygon[0]))
            - sum(abs(ring_area(hole)) for hole in polygon[1:])
            for polygon in polygons
        )
    )


def find_intersecting_boxes(boxes, box, tolerance=0):
    """Return the indices of the bounding boxes in `boxes` that intersect `box` expanded by `tolerance`."""
    boxes = boxes.reshape(-1, 4)
    return np.flatnonzero(
        (boxes[:, :2] <= np.add(box[2:], tolerance)).all(1)
        & (boxes[:, 2:] >= np.add(box[:2], -tolerance)).all(1)
    )


class Shape:
    def __init__(self, polygons):
        self.polygons = polygons
        indexed_edges = [
            (i, edge)
            for i, polygon in enumerate(polygons)
            for ring in polygon
            for edge in pairwise(ring if len(ring) > 1 else ring * 2)
        ]
        self.owners, self.edges = zip(*indexed_edges)
        endpoints = np.array(self.edges)
        self.boxes = np.hstack([endpoints.min(1), endpoints.max(1)])
        self.box = [*endpoints.min((0, 1)).tolist(), *endpoints.max((0, 1)).tolist()]
        self.anchor = [(self.box[0] + self.box[2]) / 2, (self.box[1] + self.box[3]) / 2]
        self.n_vertices = sum(len(ring) for polygon in polygons for ring in polygon)

    @classmethod
    def of(cls, geom):
        return (
            cls(geom["coordinates"])
            if structure_status(geom) in ("ok", "point")
            else None
        )

    def edges_near(self, box, tolerance=0):
        return [
            self.edges[i] for i in find_intersecting_boxes(self.boxes, box, tolerance)
        ]

    def covers(self, p):
        odd_crossing_polygons = set()
        for i in find_intersecting_boxes(self.boxes, [p[0], p[1], math.inf, p[1]]):
            a, b = self.edges[i]
            if is_on_segment(a, b, p):
                return True
            if (a[1] > p[1]) != (b[1] > p[1]) and (orientation(a, b, p) > 0) == (
                b[1] > a[1]
            ):
                odd_crossing_polygons ^= {self.owners[i]}
        return bool(odd_crossing_polygons)

    def _edge_pairs(self, other):
        for i in find_intersecting_boxes(self.boxes, other.box):
            for edge in other.edges_near(self.boxes[i]):
                yield *self.edges[i], *edge

    def meets(self, other):
        return (
            any(other.covers(ring[0]) for polygon in self.polygons for ring in polygon)
            or any(
                self.covers(ring[0]) for polygon in other.polygons for ring in polygon
            )
            or any(segments_intersect(*pair) for pair in self._edge_pairs(other))
        )

    def is_sound(self):
        return self.n_vertices > 1 and not any(
            segments_cross(*pair) for pair in self._edge_pairs(self)
        )

    def distance(self, p):
        return (
            0.0
            if self.covers(p)
            else min(edge_distance(a, b, p) for a, b in self.edges)
        )

    def spans_at(self, x):
        """Return the y-intervals that each polygon covers on the vertical line at `x`."""
        crossings_by_polygon = {}
        for i in find_intersecting_boxes(
            self.boxes, [float(x), -90, float(x), 90], 1e-9
        ):
            (x1, y1), (x2, y2) = (
                [Fraction(value) for value in endpoint] for endpoint in self.edges[i]
            )
            if (x1 < x) != (x2 < x):
                crossings_by_polygon.setdefault(self.owners[i], []).append(
                    y1 + (y2 - y1) * (x - x1) / (x2 - x1)
                )
        return [
            span
            for ys in map(sorted, crossings_by_polygon.values())
            for span in zip(ys[::2], ys[1::2])
        ]


def sweep_line_area(shapes, quantifier, west=-180, east=180):
    """Return the area of the shapes' union (`quantifier` is any) or intersection (all), using exact vertical slabs."""
    event_xs = {
        Fraction(a[0])
        for shape in shapes
        for a, _ in shape.edges
        if west <= a[0] <= east
    }
    for i, shape in enumerate(shapes):
        for other in shapes[:i]:
            for pair in (
                pair for pair in other._edge_pairs(shape) if segments_cross(*pair)
            ):
                a, b, c, d = (
                    [Fraction(value) for value in endpoint] for endpoint in pair
                )
                cross_a, cross_b = (
                    (d[0] - c[0]) * (p[1] - c[1]) - (d[1] - c[1]) * (p[0] - c[0])
                    for p in (a, b)
                )
                event_xs.add(a[0] + (b[0] - a[0]) * cross_a / (cross_a - cross_b))
    area = 0
    for left, right in pairwise(sorted(event_xs)):
        spans_by_shape = [shape.spans_at((left + right) / 2) for shape in shapes]
        for low, high in pairwise(
            sorted(y for spans in spans_by_shape for span in spans for y in span)
        ):
            if quantifier(
                any(bottom <= low and high <= top for bottom, top in spans)
                for spans in spans_by_shape
            ):
                area += (right - left) * (high - low)
    return float(area)
