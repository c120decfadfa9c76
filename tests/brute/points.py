"""Brute-force reference implementations of the point export and insured unit jobs."""

import csv
import math
import re
from collections import Counter
from functools import cache
from types import SimpleNamespace

import numpy as np
from tests.brute.geometry import valid_position


def _parse_csv_fields(line):
    """Parse a CSV line, or return None on an unclosed quote (detected when the record consumes the next line)."""
    fields, *remaining_records = csv.reader(
        [line + "\n", "next\n"], skipinitialspace=True
    )
    return [field.strip(" ") for field in fields] if remaining_records else None


def _make_unit(row):
    position = (row.unit_latitude, row.unit_longitude)
    is_low = row.score_binned is not None and row.score_binned <= 1
    return SimpleNamespace(
        **vars(row),
        position=position,
        is_placed=valid_position(*position),
        is_low=is_low
    )


@cache
def units(t):
    return [_make_unit(row) for row in t.unit_scores]


def geolocated_units(t):
    return [unit for unit in units(t) if unit.is_placed]


def _countable_units(t):
    return [unit for unit in geolocated_units(t) if unit.unit_id is not None]


def tile_of(latitude, longitude, zoom):
    n_tiles, lat_rad = 2**zoom, math.radians(latitude)
    tile_coords = (
        n_tiles * (longitude + 180) / 360,
        n_tiles
        * (1 - math.log(math.tan(lat_rad) + 1 / math.cos(lat_rad)) / math.pi)
        / 2,
    )
    return tuple(max(0, min(n_tiles - 1, math.floor(value))) for value in tile_coords)


def stacked_positions(t):
    n_valid = len(geolocated_units(t))
    return [
        (*position, n, n_valid)
        for position, n in Counter(
            unit.position for unit in geolocated_units(t)
        ).items()
        if n >= n_valid / 1000
    ]
