"""H3 cell ids. A ``cell`` is the 64-bit integer used in joins and shuffles; a ``hex`` is its string form for maps.

From the most significant bit, an id encodes the mode, the resolution, the base cell, and a 3-bit digit for each of
resolutions 1 to 15. Each digit selects a child cell, or is 7 for resolutions finer than the cell's own.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, expr, lit, lower, regexp_like, when

from roofatlas.functions import icosahedron

DEFAULT_RESOLUTION = 6
MAX_RESOLUTION = 15
CELL_MODE = 1 << 59
RESOLUTION_SHIFT = 52
BASE_CELL_SHIFT = 45


def validate_resolution(resolution: int) -> None:
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"H3 resolutions run from 0 to {MAX_RESOLUTION}, not {resolution}"
        )


def digit_shift(resolution: int) -> int:
    """Return the bit offset of a resolution's digit."""
    validate_resolution(resolution)
    return 3 * (MAX_RESOLUTION - resolution)


def _cell_template_bits(resolution: int) -> int:
    """Return the bits shared by all cell ids at a resolution."""
    return (
        CELL_MODE | resolution << RESOLUTION_SHIFT | (1 << digit_shift(resolution)) - 1
    )


def _path_mask(resolution: int) -> int:
    """Return the bitmask for the base cell and the digits up to and including a resolution."""
    return (1 << RESOLUTION_SHIFT) - (1 << digit_shift(resolution))


def base_cell_sql(cell: str) -> str:
    return f"int(shiftright({cell}, {BASE_CELL_SHIFT}) & 127)"


def digits_sql(cell: str, resolution: int) -> list[str]:
    """Build a SQL expression for each digit of a cell, coarsest first."""
    return [
        f"int(shiftright({cell}, {digit_shift(level)}) & 7)"
        for level in range(1, resolution + 1)
    ]


def leading_digit_sql(digits: list[str]) -> str:
    """Build SQL for the first non-zero digit, or 0 if there is none."""
    return (
        f"CASE {' '.join(f'WHEN {digit} != 0 THEN {digit}' for digit in digits)} ELSE 0 END"
        if digits
        else "0"
    )


def in_deleted_subsequence_sql(base_cell: str, leading_digit: str) -> str:
    """Build a SQL predicate for cells in a pentagon's deleted subsequence (descendants of its missing child)."""
    return f"({base_cell} IN {icosahedron.pentagons()} AND {leading_digit} = {icosahedron.PENTAGON_DELETED_DIGIT})"


def to_hex(cell: Column | str = "cell") -> Column:
    return lower(F.hex(cell))


def from_hex(text: Column | str = "hex") -> Column:
    """Parse a 15-character lowercase hex string as a bigint; null for any other input. See `is_valid_cell`."""
    return when(
        regexp_like(text, lit(r"\A[0-9a-f]{15}\z")), conv(text, 16, 10).cast("bigint")
    )


def is_valid_cell(resolution: int, cell: str = "cell") -> Column:
    """Check whether an integer is a valid H3 cell id at the given resolution."""
    base_cell = base_cell_sql(cell)
    digits = digits_sql(cell, resolution)
    conditions = [
        f"({cell} & {~_path_mask(resolution)}L) = {_cell_template_bits(resolution)}L",
        f"{base_cell} < {len(icosahedron.HOME_FACES)}",
        *(f"{digit} != 7" for digit in digits),
        f"NOT {in_deleted_subsequence_sql(base_cell, leading_digit_sql(digits))}",
    ]
    return expr(" AND ".join(conditions))


def cell_to_parent(resolution: int, cell: str = "cell") -> Column:
    """Return the cell's ancestor at a coarser resolution."""
    return expr(
        f"({cell} & {_path_mask(resolution)}L) | {_cell_template_bits(resolution)}L"
    )
