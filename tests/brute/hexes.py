"""Scalar reference implementation of H3, using nearest-lattice-point search instead of the library's closed forms."""

import cmath
import math
from functools import cache
from itertools import product

import numpy as np

from roofatlas.functions import icosahedron
from roofatlas.functions.icosahedron import OMEGA, resolution_scale_factor, step

_CENTRES, _PLANES = (
    np.array(part) for part in zip(*map(icosahedron.face_axes, range(20)))
)
_base_cell_at = cache(icosahedron.base_cell_at)


def _nearest_lattice_point(z):
    i, j = map(math.floor, icosahedron.to_axial(z))
    return min(
        (i + di + (j + dj) * OMEGA for di, dj in product((0, 1), repeat=2)),
        key=lambda point: abs(point - z),
    )


def _direction_vector(face, z):
    plane = _PLANES[face]
    direction = _CENTRES[face] + (z.real * plane.real + z.imag * plane.imag) / (
        plane.real @ plane.real
    )
    return direction / np.linalg.norm(direction)


def _place(direction, resolution):
    face = int(np.argmax(_CENTRES @ direction))
    z = complex(direction @ _PLANES[face] / (direction @ _CENTRES[face]))
    return face, _nearest_lattice_point(z * resolution_scale_factor(resolution))


@cache
def _encode_hex(face, z, resolution):
    digits = []
    for level in range(resolution, 0, -1):
        factor = resolution_scale_factor(level) / resolution_scale_factor(level - 1)
        parent = _nearest_lattice_point(z / factor)
        digits.insert(
            0, min(range(7), key=lambda digit: abs(parent * factor + step(digit) - z))
        )
        z = parent
    base_cell, rotations = _base_cell_at(face, *icosahedron.lattice(z))
    rotation = rotations[next((digit for digit in digits if digit), 0)]
    octal_digits = "".join(str(digit * rotation % 7) for digit in digits).ljust(15, "7")
    return f"{1 << 59 | resolution << 52 | base_cell << 45 | int(octal_digits, 8):x}"


def _unit_vector(latitude, longitude):
    lat_rad = math.radians(latitude)
    lon_rad = math.radians(longitude)
    return np.array(
        [
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        ]
    )


@cache
def hex_of(latitude, longitude, resolution=6):
    return _encode_hex(
        *_place(_unit_vector(latitude, longitude), resolution), resolution
    )


@cache
def _decode_hex(name):
    """Return a cell's face, lattice point and resolution by exhaustive search, or None if the H3 index is invalid."""
    if len(name) != 15 or set(name) - set("0123456789abcdef"):
        return None
    h3_index = int(name, 16)
    resolution = h3_index >> 52 & 15
    base_cell = h3_index >> 45 & 127
    digits = [h3_index >> 3 * (15 - level) & 7 for level in range(1, resolution + 1)]
    for face, i, j in product(range(20), range(-2, 3), range(-2, 3)):
        for rotation in (
            range(1, 7) if _base_cell_at(face, i, j)[0] == base_cell else ()
        ):
            z = (
                i
                + j * OMEGA
                + sum(
                    step(d * rotation % 7) / resolution_scale_factor(level)
                    for level, d in enumerate(digits, 1)
                )
            )
            face_coords = _place(_direction_vector(face, z), resolution)
            if _encode_hex(*face_coords, resolution) == name:
                return *face_coords, resolution
    return None


def is_hex(name, resolution=6):
    return _decode_hex(name) is not None and _decode_hex(name)[2] == resolution


def _lattice_to_lat_lon(face, z, resolution):
    x, y, sin_lat = _direction_vector(face, z / resolution_scale_factor(resolution))
    return math.degrees(math.asin(sin_lat)), math.degrees(math.atan2(y, x))


def cell_centre(name):
    return _lattice_to_lat_lon(*_decode_hex(name))


def nearest_cell_centre(latitude, longitude, resolution=6):
    return _lattice_to_lat_lon(
        *_place(_unit_vector(latitude, longitude), resolution), resolution
    )


@cache
def neighbours(name):
    face, z, resolution = _decode_hex(name)
    ring_samples = (
        _direction_vector(
            face,
            (z + cmath.rect(0.9, k * math.tau / 23))
            / resolution_scale_factor(resolution),
        )
        for k in range(23)
    )
    return {
        _encode_hex(*_place(direction, resolution), resolution)
        for direction in ring_samples
    } - {name}


def ancestor(name, resolution):
    bits = f"{int(name, 16):064b}"
    return f"{int(bits[:8] + format(resolution, '04b') + bits[12 : 19 + 3 * resolution].ljust(52, '1'), 2):x}"
