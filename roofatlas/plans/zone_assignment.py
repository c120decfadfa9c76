"""Assign building footprints and H3 cells to ZIP zones."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, when

from roofatlas.functions.cells import DEFAULT_RESOLUTION, to_hex
from roofatlas.functions.overlap import share_inside
from roofatlas.operators.computed import repartition_across_cores, with_computed_columns
from roofatlas.operators.hexgrid import with_cell, with_centre
from roofatlas.operators.lookup import Lookup, with_group_aggregates
from roofatlas.operators.nearest_zone import find_nearest_zones
from roofatlas.operators.shapes import with_bbox_centre, filter_valid_polygons
from roofatlas.operators.spatial_join import ZoneIndex
from roofatlas.plans.zone_summary import read_zone_index
from roofatlas.scratch import materialize
from roofatlas.sources.tables import read_table

_SHARE_TIE_TOLERANCE = 1e-6
_DISTANCE_TOLERANCE_DEGREES = 1e-9

# Every H3 base cell contains a centred square this many degrees wide; cells shrink by sqrt(7) per resolution.
_SQUARE_IN_BASE_CELL = 8.5


def footprint_zone_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per intersecting footprint and ZIP zone, using an exact spatial join."""
    footprints = read_table(spark, source, "footprints").select("footprint_id", "geom")
    pairs = read_zone_index(spark, source).join_shapes(footprints).drop("geom")
    return pairs.withColumn(
        "n_zones", count("*").over(Window.partitionBy("footprint_id"))
    )


def footprint_overlap_shares(
    spark: SparkSession, source: str, min_share: float = 0.001
) -> DataFrame:
    """Apportion each footprint to ZIP zones by overlap area and flag its main zone, to avoid double counting.

    Points and self-intersecting polygons have no well-defined area and are excluded from both sides of the join.
    """
    index = ZoneIndex.build(
        filter_valid_polygons(read_table(spark, source, "zones")).select("gid", "geom")
    )
    pairs = filter_valid_polygons(
        index.candidates(
            read_table(spark, source, "footprints").select("footprint_id", "geom")
        )
    )
    shares = with_computed_columns(
        pairs, share=share_inside("geom.coordinates", "edges")
    ).where(col("share") >= min_share)
    shares = shares.select(
        "footprint_id", "gid", least("share", lit(1.0)).alias("share")
    )
    footprint_window = Window.partitionBy("footprint_id")
    flagged = shares.withColumn(
        "leads",
        col("share") >= F.max("share").over(footprint_window) - _SHARE_TIE_TOLERANCE,
    )
    main_zone = F.min(when(col("leads"), col("gid"))).over(footprint_window)
    return flagged.select(*shares.columns, (col("gid") == main_zone).alias("is_main"))


def unmatched_footprint_nearest_zone(
    spark: SparkSession, source: str, max_degrees: float = 0.5
) -> DataFrame:
    """Find the nearest ZIP zone for each footprint that intersects none and is therefore missing from the summary."""
    footprints = read_table(spark, source, "footprints").select("footprint_id", "geom")
    zones = read_table(spark, source, "zones").select("gid", "geom")
    index = ZoneIndex.build(zones)
    unmatched = with_bbox_centre(index.unmatched(footprints, "footprint_id")).select(
        "footprint_id", "longitude", "latitude"
    )
    unmatched = materialize(unmatched)
    nearest = Lookup.of(
        find_nearest_zones(
            unmatched, zones, index, max_degrees, _DISTANCE_TOLERANCE_DEGREES
        )
    )
    return nearest.join(unmatched, ["longitude", "latitude"], "left").select(
        *unmatched.columns, "nearest_gid", "distance"
    )


def polyfill_zones(index: ZoneIndex, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Return each zone's label columns with every H3 ``cell`` whose centre intersects the zone.

    Candidate cells are found by sampling the zones on a point grid finer than the smallest cell, so none are missed.
    """
    spacing = _SQUARE_IN_BASE_CELL / math.sqrt(7) ** resolution
    points = index.covering_boxes()
    for axis, low, high in (
        ("longitude", "west", "east"),
        ("latitude", "south", "north"),
    ):
        n_steps = f"greatest(ceil(({high} - {low}) / {spacing}D), 1)"
        points = points.selectExpr("*", f"explode(sequence(1, {n_steps})) AS {axis}")
        points = points.withColumn(
            axis, expr(f"{low} + ({high} - {low}) * ({axis} - 0.5D) / {n_steps}")
        )
    cells = (
        with_cell(points.select("latitude", "longitude"), resolution)
        .select("cell")
        .dropna()
        .distinct()
    )
    return index.join_points(
        with_centre(repartition_across_cores(cells), resolution)
    ).select(*index.labels, "cell")


def zone_hex_crosswalk(
    spark: SparkSession, source: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Build a crosswalk table between ZIP zones and H3 cells by polyfilling each zone."""
    cells = materialize(polyfill_zones(read_zone_index(spark, source), resolution))
    cells_with_counts = with_group_aggregates(cells, ["gid"], n_cells=count("*"))
    return cells_with_counts.select(
        "gid", to_hex().alias("hex"), "zcta5ce10", "n_cells"
    )
