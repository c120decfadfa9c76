"""Brute-force reference implementations of the jobs that process footprints, zones and their files."""

import math
import re
from functools import cache
from itertools import count
from types import SimpleNamespace

import numpy as np

from tests.brute import hexes
from tests.brute.geometry import Shape, find_intersecting_boxes


@cache
def usable_zones(t):
    zones = [
        SimpleNamespace(**vars(zone), shape=shape)
        for zone in t.zones
        if (shape := Shape.of(zone.geom))
    ]
    return zones, np.array([zone.shape.box for zone in zones])


def find_nearby_zones(t, bbox, tolerance=0):
    zones, bboxes = usable_zones(t)
    return [zones[i] for i in find_intersecting_boxes(bboxes, bbox, tolerance)]


@cache
def zones_at(t, latitude, longitude):
    return [
        zone
        for zone in find_nearby_zones(t, [longitude, latitude] * 2)
        if zone.shape.covers([longitude, latitude])
    ]


@cache
def neighbours(t):
    adjacency = {zone.gid: set() for zone in t.zones}
    for zone in usable_zones(t)[0]:
        for other in find_nearby_zones(t, zone.shape.box):
            if zone.gid < other.gid and zone.shape.meets(other.shape):
                adjacency[zone.gid].add(other.gid)
                adjacency[other.gid].add(zone.gid)
    return adjacency


def _is_nested_float_list(value, depth):
    return (
        isinstance(value, list)
        and all(_is_nested_float_list(v, depth - 1) for v in value)
        if depth
        else isinstance(value, float)
    )


def zone_hex_crosswalk(t):
    rows = []
    for zone in usable_zones(t)[0]:
        centres = set()
        for west, south, east, north in (
            Shape([polygon]).box for polygon in zone.shape.polygons
        ):
            xs, ys = np.arange(west - 0.02, east + 0.02, 0.02), np.arange(
                south - 0.02, north + 0.02, 0.02
            )
            centres |= {hexes.nearest_cell_centre(y, x) for x in xs for y in ys}
        cells = {
            hexes.hex_of(*centre)
            for centre in centres
            if zone.shape.covers(list(centre[::-1]))
        }
        rows += [(zone.gid, cell, zone.zcta5ce10, len(cells)) for cell in cells]
    return rows
