"""Spatial patterns of roof defects: hot spots, contiguous hexagon patches and density clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, try_divide, when

from roofatlas.functions.cells import DEFAULT_RESOLUTION, to_hex
from roofatlas.functions.positions import is_valid_position
from roofatlas.operators.components import with_component
from roofatlas.operators.density import cluster_dbscan
from roofatlas.operators.hexgrid import with_neighbours, with_parsed_cell
from roofatlas.operators.lookup import Lookup, with_group_aggregates
from roofatlas.operators.rates import with_ring_sums
from roofatlas.plans.annotations import Annotations
from roofatlas.plans.defect_maps import exact_rates, read_tallies
from roofatlas.scratch import materialize


def defect_hot_spots(
    spark: SparkSession,
    source: str,
    critical_z: float = 1.96,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Find hexagon neighbourhoods whose defect rate is significantly above or below the rest of the map.

    ``z`` is the Gi* statistic (Getis and Ord, 1992), computed over a cell and its neighbours that are on the map.
    """
    cells = with_parsed_cell(exact_rates(read_tallies(spark, source)), resolution)
    rates = materialize(cells.select("malady", "cell", "rate"))
    global_stats = rates.groupBy("malady").agg(
        count("*").alias("n"),
        avg("rate").alias("mean"),
        when(F.min("rate") < F.max("rate"), stddev_pop("rate")).alias("deviation"),
    )
    ring_stats = Lookup.of(global_stats).join(
        with_ring_sums(rates, ["rate"], ["malady"], resolution), ["malady"]
    )
    local_mean = col("ring_rate") / col("n_near")
    expected_stddev = expr("deviation * sqrt(try_divide(n_near * (n - n_near), n - 1))")
    z_score = try_divide(col("n_near") * (local_mean - col("mean")), expected_stddev)
    spot_type = (
        when(col("z") > critical_z, "hot")
        .when(col("z") < -critical_z, "cold")
        .otherwise("none")
    )
    scored = ring_stats.select(
        "malady",
        to_hex().alias("hex"),
        "rate",
        "n_near",
        local_mean.alias("near_mean"),
        z_score.alias("z"),
    )
    return scored.withColumn("spot", spot_type)


def defect_hex_patches(
    spark: SparkSession,
    source: str,
    high_rate: float = 0.25,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Group adjacent hexagons with a high defect rate into patches (connected components), such as a storm track."""
    rates = exact_rates(read_tallies(spark, source))
    high_rate_cells = materialize(
        with_parsed_cell(rates.where(col("rate") >= high_rate), resolution)
    )
    cells = high_rate_cells.select("malady", "cell")
    neighbour_pairs = (
        with_neighbours(cells, resolution)
        .where("cell < neighbour")
        .toDF("malady", "a", "b")
    )
    edges = neighbour_pairs.join(
        cells.withColumnRenamed("cell", "b"), ["malady", "b"], "left_semi"
    )
    patches = with_group_aggregates(
        with_component(high_rate_cells, "cell", edges, ["malady"]),
        ["malady", "component"],
        n_cells=count("*"),
        patch_count=F.sum("count"),
        patch_rate=F.sum("n_pos") / F.sum("count"),
    )
    return patches.select(
        "malady",
        "hex",
        to_hex("component").alias("patch"),
        "n_cells",
        "patch_count",
        "patch_rate",
    )


def defect_density_clusters(
    spark: SparkSession, source: str, metres: float = 1000.0, min_points: int = 5
) -> DataFrame:
    """Cluster locations that share a defect using DBSCAN, regardless of hexagon or ZIP boundaries."""
    annotations = Annotations.read(spark, source)
    affected_locations = (
        annotations.readings().where("area > 0").select("malady", "gtu_id").distinct()
    )
    points = affected_locations.join(
        annotations.locations.where(is_valid_position()), "gtu_id"
    )
    return cluster_dbscan(points, "gtu_id", metres, min_points, ["malady"])
