"""Compute the union of each group's polygons from a table of edges.

Edges shared by two polygons cancel out in an aggregation. The remaining edges are split at every intersection, and a
segment is kept if the polygons cover exactly one of its sides. Only the final boundary is collected into a single row.

Between steps, each ``edge`` is normalized to point east (or due north), and its ``weight`` is the number of polygons on
its left minus the number on its right.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count, expr, lit

from roofatlas.functions import segments
from roofatlas.functions.rings import link_edges
from roofatlas.operators.box_join import find_overlapping_pairs
from roofatlas.operators.computed import repartition_across_cores, with_computed_columns
from roofatlas.operators.lookup import Lookup, salted_join, with_group_aggregates
from roofatlas.operators.shapes import explode_edges
from roofatlas.scratch import materialize, materialize_with_count

# Snapping tolerance in degrees (about 0.1 micrometres). Rounding an intersection to a double shifts its edges slightly,
# so nearly parallel edges could keep intersecting forever. To prevent this, edges snap to any vertex within tolerance.
PRECISION = 1e-12
_FORWARD_EDGE = segments.edge("edge.x1", "edge.y1", "edge.x2", "edge.y2")
_REVERSED_EDGE = segments.edge("edge.x2", "edge.y2", "edge.x1", "edge.y1")


def _sum_edge_weights(edges: DataFrame, by: str) -> DataFrame:
    direction = (
        "int(signum(if(edge.x1 = edge.x2, edge.y2 - edge.y1, edge.x2 - edge.x1)))"
    )
    normalized = edges.selectExpr(
        by,
        f"if({direction} < 0, {_REVERSED_EDGE}, {_FORWARD_EDGE}) AS edge",
        f"weight * {direction} AS weight",
    )
    return materialize(
        normalized.groupBy(by, "edge")
        .agg(F.sum("weight").alias("weight"))
        .where("weight != 0")
    )


def _find_split_points(edges: DataFrame, by: str) -> DataFrame:
    """Return the interior points (``x``, ``y``) of each ``edge`` where another edge ends or crosses it."""
    pairs = find_overlapping_pairs(
        edges.selectExpr(by, "edge", *segments.box("edge")), [by]
    )
    start_side = segments.side("b.edge", "a.edge.x1", "a.edge.y1")
    end_side = segments.side("b.edge", "a.edge.x2", "a.edge.y2")
    fraction = f"if({segments.edges_cross_sql('a.edge', 'b.edge')}, {start_side} / ({start_side} - {end_side}), NULL)"
    # Clamp to both bounding boxes so that an intersection with an axis-aligned edge lies exactly on that edge.
    x = "least(a.east, b.east, greatest(a.west, b.west, a.edge.x1 + along * (a.edge.x2 - a.edge.x1)))"
    y = "least(a.north, b.north, greatest(a.south, b.south, a.edge.y1 + along * (a.edge.y2 - a.edge.y1)))"
    intersections = with_computed_columns(pairs, along=expr(fraction)).selectExpr(
        by,
        f"if(along IS NOT NULL, struct({x} AS x, {y} AS y), NULL) AS crossing",
        "stack(2, a.edge, b.edge, b.edge, a.edge) AS (edge, other)",
    )
    candidates_sql = "stack(3, other.x1, other.y1, false, other.x2, other.y2, false, crossing.x, crossing.y, true)"
    points = intersections.selectExpr(
        by, "edge", f"{candidates_sql} AS (x, y, is_crossing)"
    )
    is_endpoint = "(x = edge.x1 AND y = edge.y1) OR (x = edge.x2 AND y = edge.y2)"
    return points.where(
        f"if(is_crossing, NOT ({is_endpoint}), {segments.point_on_edge_sql('edge', 'x', 'y', PRECISION)})"
    )


def _split_edges(edges: DataFrame, split_points: DataFrame, by: str) -> DataFrame:
    sorted_points = split_points.groupBy(by, "edge").agg(
        expr(
            "array_sort(collect_set(struct(abs(x - edge.x1) + abs(y - edge.y1) AS way, x, y)))"
        ).alias("stops")
    )
    xs, ys = (
        f"concat(array(edge.{axis}1), coalesce(stops.{axis}, array()), array(edge.{axis}2))"
        for axis in "xy"
    )
    polylines = edges.join(sorted_points, [by, "edge"], "left").selectExpr(
        by, "weight", f"{xs} AS xs", f"{ys} AS ys"
    )
    exploded = polylines.selectExpr("*", "explode(sequence(1, size(xs) - 1)) AS n")
    return exploded.selectExpr(
        by,
        f"{segments.edge('xs[n - 1]', 'ys[n - 1]', 'xs[n]', 'ys[n]')} AS edge",
        "weight",
    )


def _split_at_intersections(edges: DataFrame, by: str) -> DataFrame:
    """Split edges until no split points remain. Groups that have converged are excluded from later iterations."""
    converged_dfs = []
    while True:
        edges = _sum_edge_weights(edges, by)
        split_points, n_split_points = materialize_with_count(
            _find_split_points(edges, by)
        )
        if not n_split_points:
            return reduce(DataFrame.union, converged_dfs, edges)
        # Split at existing vertices first, so that overlapping edges cancel before a rounded intersection shifts them.
        pending_groups = Lookup.of(
            split_points.groupBy(by).agg(F.min("is_crossing").alias("is_crossing"))
        )
        converged_dfs.append(pending_groups.join(edges, [by], "anti"))
        edges = _split_edges(
            pending_groups.join(edges, [by], "semi"),
            pending_groups.join(split_points, [by, "is_crossing"], "semi"),
            by,
        )


def _extract_boundary_edges(edges: DataFrame, by: str) -> DataFrame:
    """Return the edges that have polygons on only one side, oriented with the interior on the left."""
    edges_with_width = with_group_aggregates(
        edges, [by], width=avg(expr(segments.length("edge")))
    )
    first_strip = "floor(edge.x1 / width)"
    last_strip = "floor(edge.x2 / width)"
    edges_by_strip = edges_with_width.selectExpr(
        by,
        f"explode(sequence({first_strip}, {last_strip})) AS strip",
        "edge AS over",
        "weight AS over_weight",
    )
    # Every edge matches itself in its own strip, so the inner join drops none.
    pairs = salted_join(
        edges_with_width.selectExpr(
            "*", f"{first_strip} AS strip", "hash(edge) AS content"
        ),
        edges_by_strip,
        [by, "strip"],
    )
    start_side = segments.side("over", "edge.x1", "edge.y1")
    end_side = segments.side("over", "edge.x2", "edge.y2")
    is_above = f"over.x1 <= edge.x1 AND edge.x1 < over.x2 AND if({start_side} = 0, {end_side}, {start_side}) < 0"
    # Cast a ray north from just past each edge's start to count the polygons above it (east of it, if it is vertical).
    winding_numbers = pairs.groupBy(by, "edge", "weight").agg(
        expr(f"-sum(if({is_above}, over_weight, 0))").alias("n")
    )
    left_counts = winding_numbers.selectExpr(
        "*", "if(edge.x1 = edge.x2, n + weight, n) AS n_left"
    )
    return left_counts.where("n_left IN (0, weight)").selectExpr(
        by, f"if(n_left = 0, {_REVERSED_EDGE}, {_FORWARD_EDGE}) AS edge"
    )


def dissolve(polygons: DataFrame, by: str) -> DataFrame:
    """Union valid polygons by group, returning ``n_shapes``, ``area``, ``perimeter`` and ``coordinates``."""
    edges = _split_at_intersections(
        explode_edges(polygons, by).withColumn("weight", lit(1)), by
    )
    boundaries = (
        _extract_boundary_edges(edges, by)
        .groupBy(by)
        .agg(
            expr("sum((edge.x1 - edge.x2) * (edge.y1 + edge.y2)) / 2").alias("area"),
            F.sum(expr(segments.length("edge"))).alias("perimeter"),
            collect_list("edge").alias("edges"),
        )
    )
    groups = (
        polygons.groupBy(by)
        .agg(count("*").alias("n_shapes"))
        .join(boundaries, by, "left")
    )
    return (
        repartition_across_cores(groups)
        .fillna(0.0, ["area", "perimeter"])
        .withColumn("coordinates", link_edges("edges"))
        .drop("edges")
    )
