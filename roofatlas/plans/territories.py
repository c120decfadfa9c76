"""Inspection territories: contiguous, compact groups of ZIP areas with about equal numbers of worst-band roofs.

Each landmass (connected component of zones) is allocated territories in proportion to its load. It is split into
north-south strips and each strip into equal-load blocks, which keeps them compact and balanced. A disconnected block
keeps its highest-load component, and the remaining zones join the adjacent territory with the lowest load. Border zones
are then reassigned to rebalance the loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    radians,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from roofatlas.operators.balance import balance_territories
from roofatlas.operators.components import with_component
from roofatlas.operators.lookup import with_group_aggregates
from roofatlas.operators.ordered import with_running_total
from roofatlas.operators.shapes import with_bbox_centre, filter_usable_shapes
from roofatlas.operators.spatial_join import ZoneIndex, find_neighbouring_zones
from roofatlas.plans.zone_neighbours import build_zone_score_stats
from roofatlas.scratch import materialize, materialize_with_metrics
from roofatlas.sources.tables import read_table

# A small base load, so that zones without a worst-band roof are also distributed evenly.
_EMPTY_ZONE_LOAD = 2.0**-10


def _compute_target_load(zones: DataFrame, n_territories: int) -> float:
    """Return the target load per territory, after giving each zone that exceeds it a territory of its own."""
    remaining_load = zones.agg(F.sum("load")).first()[0] or 1.0
    for (load,) in zones.select("load").orderBy(desc("load")).take(n_territories - 1):
        if load <= remaining_load / n_territories:
            break
        remaining_load = remaining_load - load
        n_territories = n_territories - 1
    return remaining_load / n_territories


def _with_block(zones: DataFrame, target_load: float) -> DataFrame:
    """Add ``block`` by splitting each landmass into strips by longitude, then each strip by latitude."""
    aspect_ratio = try_divide(
        stddev_pop("longitude") * cos(radians(avg("latitude"))), stddev_pop("latitude")
    )
    n_blocks = greatest(F.round(F.sum("load") / target_load), lit(1))
    n_strips = least(n_blocks, ceil(sqrt(n_blocks * aspect_ratio) - 0.5))
    zones = with_group_aggregates(
        zones, ["landmass"], n_blocks=n_blocks, n_strips=greatest(n_strips, lit(1))
    )

    def split_by_load(
        df: DataFrame, group_cols: list[str], axis: str, n_parts_sql: str
    ) -> DataFrame:
        cumulative = with_running_total(df, group_cols, [axis, "gid"], "load")
        part = expr(f"floor((before + load / 2) / total * {n_parts_sql})")
        return cumulative.withColumn("part", part).drop("before", "total")

    strip = expr("floor(part * n_strips / n_blocks)")
    strips = split_by_load(zones, ["landmass"], "longitude", "n_blocks").withColumn(
        "strip", strip
    )
    blocks_in_strip = (
        "(ceil((strip + 1) * n_blocks / n_strips) - ceil(strip * n_blocks / n_strips))"
    )
    blocks = split_by_load(strips, ["landmass", "strip"], "latitude", blocks_in_strip)
    return blocks.withColumn("block", array("landmass", "strip", "part"))


def _with_endpoint_values(edges: DataFrame, zones: DataFrame, column: str) -> DataFrame:
    """Join the zone's `column` onto each edge, along with the neighbour's value as ``across``."""
    neighbour_values = zones.select(
        col("gid").alias("neighbour"), col(column).alias("across")
    )
    return edges.join(zones.select("gid", column), "gid").join(
        neighbour_values, "neighbour"
    )


def _enforce_contiguity(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Derive a contiguous ``territory`` from each ``block``, reassigning disconnected zones to adjacent territories."""
    intra_block_edges = _with_endpoint_values(edges, zones, "block").where(
        "block = across AND gid < neighbour"
    )
    zones = with_component(
        zones, "gid", intra_block_edges.selectExpr("gid AS a", "neighbour AS b")
    )
    component_loads = zones.groupBy("block", "component").agg(
        F.sum("load").alias("load")
    )
    main_components = component_loads.groupBy("block").agg(
        F.max(struct("load", "component"))["component"].alias("component")
    )
    zones = zones.join(
        main_components.selectExpr("component", "component AS territory"),
        "component",
        "left",
    )
    while True:
        zones, metrics = materialize_with_metrics(
            zones, unplaced=count_if(col("territory").isNull())
        )
        if not metrics["unplaced"]:
            return zones
        loads = zones.groupBy(col("territory").alias("across")).agg(
            F.sum("load").alias("load")
        )
        candidates = (
            _with_endpoint_values(edges, zones, "territory")
            .where("territory IS NULL")
            .join(loads, "across")
        )
        least_loaded = candidates.groupBy("gid").agg(
            F.min(struct("load", "across"))["across"].alias("lightest")
        )
        joined = zones.join(least_loaded, "gid", "left")
        zones = joined.withColumn("territory", coalesce("territory", "lightest")).drop(
            "lightest"
        )


def _build_territory_report(zones: DataFrame, tolerance: float) -> DataFrame:
    territory_aggs = {
        "territory_id": F.min("gid"),
        "territory_zones": count("*"),
        "territory_worst_roofs": F.sum("score_1"),
    }
    zones = with_group_aggregates(
        materialize(zones),
        ["territory"],
        **territory_aggs,
        territory_load=F.sum("load"),
    )
    zones = with_group_aggregates(
        zones, ["landmass"], n_peers=count_distinct("territory"), all_load=F.sum("load")
    )
    imbalance = col("territory_load") / (col("all_load") / col("n_peers")) - 1
    balance = (
        when(col("is_heavy"), "heavy_zone")
        .when(col("n_peers") == 1, "island")
        .when(F.abs(imbalance) <= tolerance, "even")
        .otherwise("uneven")
    )
    worst_roofs = col("score_1").alias("worst_roofs")
    return zones.select(
        "gid",
        "zcta5ce10",
        worst_roofs,
        *territory_aggs,
        imbalance.alias("imbalance"),
        balance.alias("balance"),
    )


def inspection_territories(
    spark: SparkSession, source: str, n_territories: int = 12, tolerance: float = 0.1
) -> DataFrame:
    """Group the ZIP areas into contiguous, compact territories with about equal numbers of worst-band roofs.

    Returns one row per zone with a usable geometry. A territory's id is its minimum gid. Its ``imbalance`` is the
    relative deviation of its worst-band roof count from the mean of the territories on the same landmass. Its
    ``balance`` is 'even' if that is within `tolerance`, and 'uneven' where zones are too few or too large to allow it.

    Zones are never split and territories never span water, so there can be more than `n_territories`: a 'heavy_zone'
    exceeds the target load by itself, and an 'island' is isolated by water or a heavy zone, with too little load to split.
    """
    if n_territories < 1:
        raise ValueError("At least one territory is needed")
    shapes = read_table(spark, source, "zones")
    index = ZoneIndex.build(shapes)
    edges = materialize(find_neighbouring_zones(shapes, index))
    centres = with_bbox_centre(filter_usable_shapes(shapes)).select(
        "gid", "longitude", "latitude"
    )
    zones = build_zone_score_stats(
        read_table(spark, source, "footprints"), shapes, index
    ).join(centres, "gid")
    zones = materialize(zones.withColumn("load", col("score_1") + _EMPTY_ZONE_LOAD))

    target_load = _compute_target_load(zones, n_territories)
    zones = zones.withColumn("is_heavy", col("load") > target_load)
    edges = (
        _with_endpoint_values(edges, zones, "is_heavy")
        .where("NOT (is_heavy OR across)")
        .select("gid", "neighbour")
    )
    edges = materialize(edges)
    zones = with_component(
        zones, "gid", edges.toDF("a", "b").where("a < b")
    ).withColumnRenamed("component", "landmass")
    zones = _enforce_contiguity(
        materialize(_with_block(materialize(zones), target_load)), edges
    )
    return _build_territory_report(
        zones.drop("territory").join(
            balance_territories(zones, edges, tolerance), "gid"
        ),
        tolerance,
    )
