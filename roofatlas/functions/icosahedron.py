"""Constants of the public H3 grid, and small lookup tables derived from them.

H3 overlays a hexagonal lattice on each face of an icosahedron. Points in a face's plane are represented as complex
numbers, with the face centre at 0 and its corners at 2, 2w and 2w^2 for w = `OMEGA`. Lattice points are ``i + j w``.
"""

import cmath
import math
from functools import cache
from typing import NamedTuple

import numpy as np

# The 20 faces: latitude and longitude of the centre, and the azimuth of the first corner, all in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Home face of each of the 122 base cells, numbered from north to south. A cell's digits use its home face's axes.
_HOME_FACES_TEXT = """
     1  2  1  2  0  1  1  2  0  2  1  1  3  3 11  4  0  6  0  2
     7  2  0  6 10  6  3 11  4  3  0  4  5  0  7 11  7 10 12  6
     7  4  3  3  4  6 11  8  5 14  5 12 10  4 12  7 11 10 13 10
    11  9  8  6  8  9 14  5 16  8  5 12  7 12 10  9 13 16 15 15
    16 14 13  5  8 14  9 14 17 12 16 17 15 16  9 15 13  8 13 17
    19 14 19 17 13 17 16  9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
"""
HOME_FACES = tuple(map(int, _HOME_FACES_TEXT.split()))

OMEGA = cmath.exp(2j * math.pi / 3)
CORNERS = tuple(2 * OMEGA**k for k in range(3))
# The distance between base cells in a plane tangent to the unit sphere.
_BASE_SPACING = (3 - math.sqrt(5)) / 2

# The digits of a cell's six outer children, anticlockwise. A pentagon has no child 1.
DIGITS_ANTICLOCKWISE = (3, 1, 5, 4, 6, 2)
PENTAGON_DELETED_DIGIT = 1
_PENTAGON_DIGITS = tuple(
    digit for digit in DIGITS_ANTICLOCKWISE if digit != PENTAGON_DELETED_DIGIT
)


class FaceFrame(NamedTuple):
    """A base cell's origin on a face, and the rotation from the cell's axes to the face's axes."""

    face: int
    origin: complex
    rotation: complex


def step(digit: int) -> complex:
    """Return the lattice offset from a cell's centre to the child with the given digit."""
    return (digit >> 2) + (digit >> 1 & 1) * OMEGA + (digit & 1) * OMEGA**2


def resolution_scale_factor(resolution: int) -> complex:
    """Return the factor from base-cell to `resolution` coordinates: sqrt(7) per level, with alternating rotation."""
    return 7 ** (resolution // 2) * (2 - OMEGA) ** (resolution % 2)


def to_axial(point: complex) -> tuple[float, float]:
    """Convert a point to axial coordinates ``(i, j)``."""
    j = point.imag / OMEGA.imag
    return point.real + j / 2, j


def lattice(point: complex) -> tuple[int, int]:
    i, j = to_axial(point)
    return round(i), round(j)


@cache
def face_axes(face: int) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors ``centre`` and ``plane``: a direction p projects onto the face at ``(p @ plane) / (p @ centre)``."""
    latitude, longitude, azimuth = FACES[face]
    cos_latitude = math.cos(latitude)
    centre = np.array(
        [
            cos_latitude * math.cos(longitude),
            cos_latitude * math.sin(longitude),
            math.sin(latitude),
        ]
    )
    east = np.array([-math.sin(longitude), math.cos(longitude), 0.0])
    i_axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
    return centre, (i_axis + 1j * np.cross(centre, i_axis)) / _BASE_SPACING


def opposite_face(face: int) -> int:
    return min(
        range(len(FACES)), key=lambda other: face_axes(other)[0] @ face_axes(face)[0]
    )


def _project_to_face(face: int, direction: np.ndarray) -> complex:
    centre, plane = face_axes(face)
    return complex(direction @ plane / (direction @ centre))


def _unproject_from_face(face: int, point: complex) -> np.ndarray:
    centre, plane = face_axes(face)
    direction = centre + _BASE_SPACING**2 * (point.conjugate() * plane).real
    return direction / np.linalg.norm(direction)


@cache
def _compute_base_cell_centres() -> np.ndarray:
    # Each face has ten base cells: at its centre, halfway to each corner, at each corner and at each edge midpoint.
    face_points = [
        0j,
        *(corner * scale for corner in CORNERS for scale in (0.5, 1, -0.5)),
    ]
    centres = np.array(
        [
            _unproject_from_face(face, point)
            for face in range(len(FACES))
            for point in face_points
        ]
    )
    centres = centres[np.argsort(-centres[:, 2])]
    return centres[np.diff(centres[:, 2], prepend=2) < -1e-9]


@cache
def _get_adjacent_faces(base: int) -> tuple[int, ...]:
    """Return the faces that touch a base cell's centre, ordered anticlockwise from its home face."""
    centre = _compute_base_cell_centres()[base]
    home_face = HOME_FACES[base]
    face_centres = np.array([face_axes(face)[0] for face in range(len(FACES))])
    faces = np.flatnonzero(
        face_centres @ centre > face_centres[home_face] @ centre - 1e-9
    )
    if len(faces) == 1:
        return (home_face,)
    origin = _project_to_face(home_face, centre)
    bearings = {
        int(face): cmath.phase(
            1 - _project_to_face(home_face, face_centres[face]) / origin
        )
        for face in faces
    }
    return tuple(sorted(bearings, key=lambda face: (bearings[face] + 0.1) % math.tau))


@cache
def pentagons() -> tuple[int, ...]:
    return tuple(
        base for base in range(len(HOME_FACES)) if len(_get_adjacent_faces(base)) == 5
    )


def _base_cell_origin(base: int, face: int) -> complex:
    i, j = lattice(_project_to_face(face, _compute_base_cell_centres()[base]))
    return i + j * OMEGA


def _nearest_digit(direction: complex) -> int:
    return max(DIGITS_ANTICLOCKWISE, key=lambda digit: (direction / step(digit)).real)


def base_cell_at(face: int, i: int, j: int) -> tuple[int, list[int]]:
    """Return the base cell at a face's lattice point, and the factors that rotate digits from face to cell axes.

    Rotating all digits of a cell is a multiplication modulo 7. For pentagons the factor depends on the leading
    non-zero digit, so one factor is returned per leading digit.
    """
    point = i + j * OMEGA
    base = int(
        np.argmax(_compute_base_cell_centres() @ _unproject_from_face(face, point))
    )
    faces = _get_adjacent_faces(base)
    if base in pentagons() and face in faces:
        inward_idx = DIGITS_ANTICLOCKWISE.index(_nearest_digit(-point))
        factors = [1] * 7
        for offset in (-1, 0, 1):
            digit = DIGITS_ANTICLOCKWISE[(inward_idx + offset) % 6]
            factors[digit] = (
                _PENTAGON_DIGITS[(faces.index(face) + offset) % 5]
                * pow(digit, -1, 7)
                % 7
            )
        return base, factors
    origin, shifted = (
        _project_to_face(faces[0], _unproject_from_face(face, point + eps * step(1)))
        for eps in (0, 0.01)
    )
    return base, [_nearest_digit(shifted - origin)] * 7


def get_face_frame(base: int, leading_digit: int) -> FaceFrame:
    """Return the frame for a base cell's descendants: its home face or, for a pentagon, the leading digit's face."""
    faces = _get_adjacent_faces(base)
    if base not in pentagons() or leading_digit not in _PENTAGON_DIGITS:
        return FaceFrame(faces[0], _base_cell_origin(base, faces[0]), 1 + 0j)
    face = faces[_PENTAGON_DIGITS.index(leading_digit)]
    origin = _base_cell_origin(base, face)
    return FaceFrame(face, origin, -origin / 2 / step(leading_digit))


def corner_directions(face: int, corner: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors to scale by a corner's barycentric weight: one for positive weights, one for negative.

    A negative weight means that the point lies beyond the opposite edge. The second vector folds the point across
    that edge onto the adjacent face.
    """
    vertex, *other_vertices = (
        _unproject_from_face(face, CORNERS[(corner + k) % 3]) for k in range(3)
    )
    normal = np.cross(*other_vertices)
    reflected = vertex - 2 * normal * (vertex @ normal) / (normal @ normal)
    return vertex, sum(other_vertices) - reflected
