"""Find the nearest zone to each point by Euclidean distance in degrees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roofatlas.functions import segments
from roofatlas.operators.computed import repartition_across_cores
from roofatlas.operators.lookup import Lookup
from roofatlas.operators.shapes import explode_edges
from roofatlas.operators.spatial_join import ZoneIndex
from roofatlas.scratch import materialize

_GRID_CELLS_PER_BLOCK = 128
_POSITION_COLUMNS = ["longitude", "latitude"]
_GRID_CELL_KEY = ["square_x", "square_y"]
_BLOCK_KEY = ["block_x", "block_y"]


def _find_candidate_edges(
    grid_cells: DataFrame, zones: DataFrame, cell_size: float, tie_tolerance: float
) -> DataFrame:
    """For each grid cell, return the edges in the surrounding blocks that could be nearest to a point in the cell."""
    block_size = cell_size * _GRID_CELLS_PER_BLOCK
    edges = explode_edges(zones, "gid").selectExpr("*", *segments.box("edge"))
    for block_col, min_col, max_col in zip(
        _BLOCK_KEY, ("west", "south"), ("east", "north")
    ):
        edges = edges.selectExpr(
            "*",
            f"explode(sequence(floor({min_col} / {block_size}D), floor({max_col} / {block_size}D))) AS {block_col}",
        )
    edges_by_block = Lookup.of(edges.select(*_BLOCK_KEY, "gid", "edge"))

    def join_nearby_edges(df: DataFrame) -> DataFrame:
        df = repartition_across_cores(df)
        for block_col, cell_col in zip(_BLOCK_KEY, _GRID_CELL_KEY):
            block_index = f"floor({cell_col} / {_GRID_CELLS_PER_BLOCK})"
            df = df.selectExpr(
                "*",
                f"explode(sequence({block_index} - 1, {block_index} + 1)) AS {block_col}",
            )
        cell_centre = (
            f"(({cell_col} + 0.5D) * {cell_size}D)" for cell_col in _GRID_CELL_KEY
        )
        return edges_by_block.join(df, _BLOCK_KEY).selectExpr(
            "*", f"{segments.distance('edge', *cell_centre)} AS from_middle"
        )

    min_distances = (
        join_nearby_edges(grid_cells)
        .groupBy(*_GRID_CELL_KEY)
        .agg(F.min("from_middle").alias("least"))
    )
    # The distance from any point in the cell differs from the centre's by at most half the cell's diagonal.
    candidates = join_nearby_edges(min_distances).where(
        col("from_middle") <= col("least") + 1.5 * cell_size + tie_tolerance
    )
    return candidates.select(*_GRID_CELL_KEY, "gid", "edge")


def find_nearest_zones(
    points: DataFrame,
    zones: DataFrame,
    index: ZoneIndex,
    max_distance: float,
    tie_tolerance: float,
) -> DataFrame:
    """Return ``nearest_gid`` and ``distance`` for each distinct position that has a zone within `max_distance`.

    Positions are given by ``longitude`` and ``latitude``, and the distance is 0 inside a zone. Zones within
    `tie_tolerance` of the minimum distance are tied, and the lowest gid is chosen. Candidate edges are pruned once per
    occupied grid cell, so each point is compared with only a few.
    """
    cell_size = (max_distance + 2 * tie_tolerance) / _GRID_CELLS_PER_BLOCK
    cell_key_exprs = (
        f"floor({axis} / {cell_size}D) AS {name}"
        for axis, name in zip(_POSITION_COLUMNS, _GRID_CELL_KEY)
    )
    positions = materialize(
        points.select(*_POSITION_COLUMNS).distinct().selectExpr("*", *cell_key_exprs)
    )
    edges = Lookup.of(
        _find_candidate_edges(
            positions.select(*_GRID_CELL_KEY).distinct(),
            zones,
            cell_size,
            tie_tolerance,
        )
    )
    edge_distance = expr(segments.distance("edge", *_POSITION_COLUMNS))
    boundary_distances = (
        edges.join(positions, _GRID_CELL_KEY)
        .groupBy(*_POSITION_COLUMNS, "gid")
        .agg(F.min(edge_distance).alias("to_zone"))
    )
    containing_zones = index.join_points(positions).select(
        *_POSITION_COLUMNS, "gid", lit(0.0)
    )
    distances = boundary_distances.union(containing_zones).withColumn(
        "distance", F.min("to_zone").over(Window.partitionBy(*_POSITION_COLUMNS))
    )
    nearest_zones = distances.where(
        (col("distance") <= max_distance)
        & (col("to_zone") <= col("distance") + tie_tolerance)
    )
    return nearest_zones.groupBy(*_POSITION_COLUMNS).agg(
        F.min("gid").alias("nearest_gid"), F.min("distance").alias("distance")
    )
