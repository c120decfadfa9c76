"""Planar geometry SQL expressions for joins and projections on tables with one edge (line segment) per row.

An edge is a struct with the fields ``x1``, ``y1``, ``x2`` and ``y2``; its endpoints may coincide. `side` is exact at
vertices, for axis-aligned edges and for coordinates on a binary lattice. Otherwise, a point can only be misclassified
if its distance from the edge is within about 1e-16 times the edge's length.
"""


def edge(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"named_struct('x1', {x1}, 'y1', {y1}, 'x2', {x2}, 'y2', {y2})"


def box(segment: str) -> list[str]:
    """Return aliased SQL expressions for the segment's bounding box."""
    return [
        f"least({segment}.x1, {segment}.x2) AS west",
        f"least({segment}.y1, {segment}.y2) AS south",
        f"greatest({segment}.x1, {segment}.x2) AS east",
        f"greatest({segment}.y1, {segment}.y2) AS north",
    ]


def length(segment: str) -> str:
    return f"hypot({segment}.x2 - {segment}.x1, {segment}.y2 - {segment}.y1)"


def side(segment: str, x: str, y: str) -> str:
    """Return SQL for the orientation test: positive if the point is left of the segment, negative if right, 0 if collinear."""
    return f"(({segment}.x2 - {segment}.x1) * ({y} - {segment}.y1) - ({segment}.y2 - {segment}.y1) * ({x} - {segment}.x1))"


def point_on_edge_sql(segment: str, x: str, y: str, tolerance: float = 0.0) -> str:
    """Return SQL that checks whether the point is strictly between the endpoints and within `tolerance` of the line."""
    is_between = f"({x} - {segment}.x1) * ({x} - {segment}.x2) + ({y} - {segment}.y1) * ({y} - {segment}.y2) < 0"
    return f"({is_between} AND abs({side(segment, x, y)}) <= {tolerance}D * {length(segment)})"


def _straddle_sign_sql(segment: str, other: str) -> str:
    """Return SQL that yields -1 if `other` straddles the line through `segment`, 0 if an endpoint is on it, else 1."""
    return f"signum({side(segment, f'{other}.x1', f'{other}.y1')}) * signum({side(segment, f'{other}.x2', f'{other}.y2')})"


def edges_cross_sql(segment: str, other: str) -> str:
    """Return SQL that checks whether two segments intersect at a single point that is not an endpoint of either."""
    return f"({_straddle_sign_sql(segment, other)} < 0 AND {_straddle_sign_sql(other, segment)} < 0)"


def distance(segment: str, x: str, y: str) -> str:
    """Return SQL for the shortest distance from the point to the segment."""
    dx = f"({segment}.x2 - {segment}.x1)"
    dy = f"({segment}.y2 - {segment}.y1)"
    px = f"({x} - {segment}.x1)"
    py = f"({y} - {segment}.y1)"
    fraction = f"least(1D, greatest(0D, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    offset_x = f"({px} - {fraction} * {dx})"
    offset_y = f"({py} - {fraction} * {dy})"
    return f"sqrt({offset_x} * {offset_x} + {offset_y} * {offset_y})"
