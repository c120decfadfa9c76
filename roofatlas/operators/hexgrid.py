"""Convert between coordinates and H3 cells using native Spark projections, without UDFs, joins or extra packages.

A position is projected onto the nearest icosahedron face and snapped to the lattice of its resolution. The cell id
encodes the path from there up to a base cell (Sahr, White and Kimerling, "Geodesic discrete global grid systems",
2003). Each step replaces the previous step's temporary columns, which are prefixed with ``_h3_``.
"""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, posexplode

from roofatlas.functions import cells, icosahedron
from roofatlas.functions.cells import DEFAULT_RESOLUTION
from roofatlas.functions.icosahedron import (
    OMEGA,
    to_axial,
    lattice,
    resolution_scale_factor,
    step,
)
from roofatlas.functions.numbers import array_sql

_N_FACES = len(icosahedron.FACES)
_AXES = ("x", "y", "z")
# Base cells lie within two steps of a face's centre along either axis.
_OFFSET_RANGE = range(-2, 3)
_FACE_COLUMNS = ("valid", "face")
_MOVES_PER_STEP = 8


class _ProjectionChain:
    """Builder for chained projections that preserve the input columns. ``$name`` refers to a temporary column."""

    def __init__(self, df: DataFrame):
        self._df = df
        self._kept = [f"`{name}`" for name in df.columns]

    def _select(self, expressions: Iterable[str]) -> DataFrame:
        return self._df.selectExpr(
            *self._kept,
            *(expression.replace("$", "_h3_") for expression in expressions),
        )

    def step(self, *passthrough: str, **columns: str) -> None:
        self._df = self._select(
            [
                *(f"${name}" for name in passthrough),
                *(f"{v} AS ${k}" for k, v in columns.items()),
            ]
        )

    def fenced_step(self, *passthrough: str, **columns: str) -> None:
        """Add a step wrapped in a generator, keeping each generated Java method small enough for the JIT compiler."""
        fields = [
            *(f"${name}" for name in passthrough),
            *(f"{v} AS ${k}" for k, v in columns.items()),
        ]
        self._df = self._select([f"inline(array(struct({', '.join(fields)})))"])

    def finish(self, **columns: str) -> DataFrame:
        """Add or replace the output columns. The generator blocks predicate pushdown through the earlier steps."""
        self._kept = [name for name in self._kept if name.strip("`") not in columns]
        return self._select(
            [
                f"inline(array(struct({', '.join(f'{v} AS `{k}`' for k, v in columns.items())})))"
            ]
        )


def _lattice_multiply(i: str, j: str, p: str | float, q: str | float) -> dict[str, str]:
    """Return SQL expressions for the components of the product ``(i + j w)(p + q w)``."""
    return {"i": f"({i} * {p} - {j} * {q})", "j": f"({i} * {q} + {j} * ({p} - {q}))"}


def _project_to_nearest_face(
    chain: _ProjectionChain, latitude: str, longitude: str
) -> None:
    """Compute the nearest ``face`` and the position on it as ``i`` and ``j``, in base-cell units."""
    is_valid = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    # Replace invalid positions with (0, 0) so that later steps need no null checks.
    lat_radians, lon_radians = (
        f"radians(coalesce(if({is_valid}, {angle}, NULL), 0D))"
        for angle in (latitude, longitude)
    )
    chain.step(valid=is_valid, north=lat_radians, east=lon_radians)
    chain.fenced_step(
        "valid",
        x="cos($north) * cos($east)",
        y="cos($north) * sin($east)",
        z="sin($north)",
    )

    centres = [icosahedron.face_axes(face)[0].tolist() for face in range(_N_FACES)]
    opposite_faces = [icosahedron.opposite_face(face) for face in range(_N_FACES)]

    def face_score_sql(face: int) -> str:
        """Return SQL that scores proximity to a face or its opposite, with the face index packed into the low bits."""
        scaled_dot = " + ".join(
            f"${axis} * {component * 2.0**56!r}D"
            for axis, component in zip(_AXES, centres[face])
        )
        return f"shiftleft(floor(abs({scaled_dot})), 5) | {face}"

    def dot_product_sql(vectors: Sequence[Sequence[float]]) -> str:
        return " + ".join(
            f"${axis} * {array_sql(components, 'double')}[$face]"
            for axis, components in zip(_AXES, zip(*vectors))
        )

    face_pair_scores = ", ".join(
        face_score_sql(face)
        for face, opposite in enumerate(opposite_faces)
        if face < opposite
    )
    chain.fenced_step("valid", *_AXES, face=f"int(greatest({face_pair_scores}) & 31)")
    chain.step(
        "valid",
        *_AXES,
        face=f"if({dot_product_sql(centres)} > 0, $face, {array_sql(opposite_faces)}[$face])",
    )
    i_axes, j_axes = zip(
        *(to_axial(icosahedron.face_axes(face)[1]) for face in range(_N_FACES))
    )
    chain.step(
        "valid",
        "face",
        i=dot_product_sql(i_axes),
        j=dot_product_sql(j_axes),
        height=dot_product_sql(centres),
    )
    chain.fenced_step(
        "valid", "face", i="coalesce($i / $height, 0D)", j="coalesce($j / $height, 0D)"
    )


@cache
def _build_grandchild_tables() -> tuple[str, str, str]:
    """Build lookup arrays of each grandchild's ``i`` offset, ``j`` offset and digit pair, indexed by (i, j) modulo 7.

    A grandchild's coordinates are 7 times its grandparent's plus one of 49 offsets, all distinct modulo 7.
    """
    offsets = {}
    for first_digit, second_digit in product(range(7), repeat=2):
        i, j = lattice(
            step(first_digit) * resolution_scale_factor(2) / resolution_scale_factor(1)
            + step(second_digit)
        )
        offsets[i % 7, j % 7] = (i, j, first_digit << 3 | second_digit)
    return tuple(
        array_sql(column) for column in zip(*(offsets[key] for key in sorted(offsets)))
    )


@cache
def _build_base_cell_table() -> str:
    """Build a lookup array by face, ``i`` and ``j`` that packs the base cell above its seven 3-bit rotation factors."""
    entries = (
        icosahedron.base_cell_at(*key)
        for key in product(range(_N_FACES), _OFFSET_RANGE, _OFFSET_RANGE)
    )
    return array_sql(
        sum(value << 3 * n for n, value in enumerate([*factors, base_cell]))
        for base_cell, factors in entries
    )


def _snap_to_cell_centre(chain: _ProjectionChain, resolution: str, depth: int) -> None:
    """Snap ``i`` and ``j`` to the centre of their cell, then convert them to the lattice at resolution `depth`."""

    def scale_by(factors: Iterable[complex]) -> dict[str, str]:
        return _lattice_multiply(
            "$i",
            "$j",
            *(
                f"{array_sql(components)}[{resolution}]"
                for components in zip(*map(lattice, factors))
            ),
        )

    chain.step(
        *_FACE_COLUMNS,
        **scale_by(resolution_scale_factor(level) for level in range(depth + 1)),
    )
    # Three families of parallel lines divide the plane into triangles, six per hexagon.
    chain.step(
        *_FACE_COLUMNS,
        i="floor((floor(2 * $i - $j) + floor($i + $j) + 2) / 3)",
        j="floor((floor(2 * $j - $i) + floor($i + $j) + 2) / 3)",
    )
    chain.fenced_step(
        *_FACE_COLUMNS,
        **scale_by(
            resolution_scale_factor(depth) / resolution_scale_factor(level)
            for level in range(depth + 1)
        ),
    )


def _ascend_to_base_cell(chain: _ProjectionChain, depth: int) -> None:
    """Move up two resolutions at a time, accumulating ``digits``, until ``i`` and ``j`` identify a base cell."""
    offset_i, offset_j, digit_pair = (
        f"{table}[int(pmod($i, 7) * 7 + pmod($j, 7))]"
        for table in _build_grandchild_tables()
    )
    for n in range(depth // 2):
        digits = (
            f"{'$digits' if n else '0L'} | shiftleft(bigint({digit_pair}), {6 * n})"
        )
        add_step = chain.fenced_step if n % 3 == 2 else chain.step
        add_step(
            *_FACE_COLUMNS,
            digits=digits,
            i=f"($i - {offset_i}) div 7",
            j=f"($j - {offset_j}) div 7",
        )


def _encode_cell_id(chain: _ProjectionChain, resolution: str, depth: int) -> str:
    """Look up the base cell, rotate the digits to its axes, and return SQL that packs them into a cell id."""
    levels = range(1, min(depth, cells.MAX_RESOLUTION) + 1)
    digits = [f"(shiftright($digits, {3 * (depth - level)}) & 7)" for level in levels]
    table_index = f"int(($face * {len(_OFFSET_RANGE)} + $i - {_OFFSET_RANGE[0]}) * {len(_OFFSET_RANGE)} + $j - {_OFFSET_RANGE[0]})"
    chain.fenced_step(
        "valid",
        "digits",
        entry=f"{_build_base_cell_table()}[{table_index}]",
        leading=cells.leading_digit_sql(digits),
    )
    chain.step(
        "valid",
        "digits",
        base="shiftright($entry, 3 * 7)",
        turn="shiftright($entry, int(3 * $leading)) & 7",
    )
    bit_fields = [
        f"{cells.CELL_MODE}L",
        f"shiftleft(bigint({resolution}), {cells.RESOLUTION_SHIFT})",
        f"shiftleft(bigint($base), {cells.BASE_CELL_SHIFT})",
        *(
            f"shiftleft({digit} * $turn % 7, {cells.digit_shift(level)})"
            for level, digit in zip(levels, digits)
        ),
        f"(shiftleft(1L, 3 * ({cells.MAX_RESOLUTION} - {resolution})) - 1)",
    ]
    return f"if($valid, {' | '.join(bit_fields)}, NULL)"


def _with_cell_index(
    df: DataFrame,
    latitude: str,
    longitude: str,
    resolution: str,
    max_resolution: int,
    name: str,
) -> DataFrame:
    """Add the H3 cell id as column `name`. `resolution` is a SQL expression that must not exceed `max_resolution`.

    All rows ascend from the same even depth, which is at least as fine as `max_resolution`.
    """
    cells.validate_resolution(max_resolution)
    depth = max(max_resolution + max_resolution % 2, 2)
    chain = _ProjectionChain(df)
    _project_to_nearest_face(chain, latitude, longitude)
    _snap_to_cell_centre(chain, resolution, depth)
    _ascend_to_base_cell(chain, depth)
    cell = _encode_cell_id(chain, resolution, depth)
    return chain.finish(**{name: cell})


def with_cell(
    points: DataFrame,
    resolution: int = DEFAULT_RESOLUTION,
    latitude: str = "latitude",
    longitude: str = "longitude",
    name: str = "cell",
) -> DataFrame:
    """Add the H3 cell containing each row's position, or null if the position is invalid."""
    return _with_cell_index(
        points, f"`{latitude}`", f"`{longitude}`", str(resolution), resolution, name
    )


def with_cells(points: DataFrame, resolutions: Sequence[int]) -> DataFrame:
    """Return one row per input row and ``resolution``, with each ``cell`` computed directly from the position."""
    cells.validate_resolution(min(resolutions))
    exploded = points.withColumn("resolution", explode(lit(sorted(set(resolutions)))))
    return _with_cell_index(
        exploded, "latitude", "longitude", "resolution", max(resolutions), "cell"
    )


@cache
def _build_frame_tables() -> tuple[str, ...]:
    """Build lookup arrays of each frame's face, origin (i, j) and rotation (i, j), by base cell and leading digit."""
    frames = (
        icosahedron.get_face_frame(*key)
        for key in product(range(len(icosahedron.HOME_FACES)), range(7))
    )
    return tuple(
        map(
            array_sql,
            zip(
                *(
                    (face, *lattice(origin), *lattice(rotation))
                    for face, origin, rotation in frames
                )
            ),
        )
    )


@cache
def _build_corner_tables() -> tuple[str, ...]:
    """Build x, y and z lookup arrays of the vector that a corner's weight scales, by face, corner and weight sign."""
    pairs = (
        icosahedron.corner_directions(*key)
        for key in product(range(_N_FACES), range(3))
    )
    return tuple(
        array_sql(components, "double")
        for components in zip(*(vector for pair in pairs for vector in pair))
    )


def _with_offset_position(
    df: DataFrame,
    resolution: int,
    direction: str,
    multiplier: complex,
    prefix: str = "",
) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` offset from ``cell`` by `multiplier` times the `direction` digit step."""
    chain = _ProjectionChain(df)
    digits = cells.digits_sql("cell", resolution)
    scales = [
        *(1 / resolution_scale_factor(level) for level in range(1, resolution + 1)),
        multiplier / resolution_scale_factor(resolution),
    ]
    table_index = f"{cells.base_cell_sql('cell')} * 7 + {cells.leading_digit_sql([*digits, direction])}"
    chain.fenced_step(slot=table_index, i="0D", j="0D")
    offsets = [
        [
            f"{array_sql(components, 'double')}[{digit}]"
            for components in zip(*(to_axial(step(d) * scale) for d in range(7)))
        ]
        for digit, scale in zip([*digits, direction], scales)
    ]
    for start in range(0, len(offsets), _MOVES_PER_STEP):
        i_offsets, j_offsets = zip(*offsets[start : start + _MOVES_PER_STEP])
        chain.fenced_step(
            "slot", i=" + ".join(["$i", *i_offsets]), j=" + ".join(["$j", *j_offsets])
        )

    face, origin_i, origin_j, *rotation = (
        f"{table}[$slot]" for table in _build_frame_tables()
    )
    rotated = _lattice_multiply("$i", "$j", *rotation)
    chain.step(
        face=face, i=f"{origin_i} + {rotated['i']}", j=f"{origin_j} + {rotated['j']}"
    )
    chain.fenced_step(
        "face", w0="2 + 2 * $i - $j", w1="2 + 2 * $j - $i", w2="2 - $i - $j"
    )
    chain.step(
        **{
            axis: " + ".join(
                f"$w{k} * {table}[$face * 6 + {2 * k} + int($w{k} < 0)]"
                for k in range(3)
            )
            for axis, table in zip(_AXES, _build_corner_tables())
        }
    )
    angles = {"latitude": "atan2($z, hypot($x, $y))", "longitude": "atan2($y, $x)"}
    return chain.finish(
        **{prefix + name: f"degrees({angle})" for name, angle in angles.items()}
    )


def _explode_sides(df: DataFrame, resolution: int) -> DataFrame:
    """Return one row per side of each ``cell``, with its anticlockwise index ``side_no`` and its direction digit."""
    sides = df.select(
        "*",
        posexplode(lit(list(icosahedron.DIGITS_ANTICLOCKWISE))).alias(
            "side_no", "_towards"
        ),
    )
    leading_digit = cells.leading_digit_sql(
        [*cells.digits_sql("cell", resolution), "_towards"]
    )
    return sides.where(
        f"NOT {cells.in_deleted_subsequence_sql(cells.base_cell_sql('cell'), leading_digit)}"
    )


def with_centre(df: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of the centre of each ``cell``."""
    return _with_offset_position(df, resolution, "0", 0j)


def cell_outlines(df: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Return the boundary of each distinct ``cell`` as a closed anticlockwise ``ring`` of (longitude, latitude)."""
    vertices = _with_offset_position(
        _explode_sides(df.select("cell").distinct(), resolution),
        resolution,
        "_towards",
        (1 - OMEGA) / 3,
    )
    sorted_vertices = "array_sort(collect_list(struct(side_no, array(longitude, latitude) AS vertex))).vertex"
    rings = vertices.groupBy("cell").agg(expr(sorted_vertices).alias("ring"))
    return rings.selectExpr("cell", "array_append(ring, ring[0]) AS ring")


def with_neighbours(df: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Return one row per input row and ``neighbour`` sharing an edge with ``cell`` (six, or five for a pentagon)."""
    neighbour_centres = _with_offset_position(
        _explode_sides(df, resolution), resolution, "_towards", 1 + 0j, "_next_"
    )
    indexed = with_cell(
        neighbour_centres, resolution, "_next_latitude", "_next_longitude", "neighbour"
    )
    return indexed.select(*df.columns, "neighbour")


def with_parsed_cell(df: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Parse ``hex`` into a ``cell`` column, dropping rows that are not valid cells at this resolution."""
    parsed = df.select("*", explode(array(cells.from_hex())).alias("cell"))
    return parsed.where(cells.is_valid_cell(resolution))
