"""Adjacency analysis for ZIP zones: neighbour comparison, clustering and score imputation."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, nvl, try_divide, when

from roofatlas.functions.numbers import percentage
from roofatlas.functions.scores import total_band_count
from roofatlas.operators.components import with_component
from roofatlas.operators.lookup import with_group_aggregates
from roofatlas.operators.spatial_join import ZoneIndex, find_neighbouring_zones
from roofatlas.plans.zone_summary import summarize_zones
from roofatlas.scratch import materialize, materialize_with_metrics
from roofatlas.sources.tables import read_table


def build_zone_score_stats(
    footprints: DataFrame, zones: DataFrame, index: ZoneIndex
) -> DataFrame:
    """Return every zone with its mean score (``avg``), worst-band count (``score_1``) and band total (``n_banded``)."""
    summary = summarize_zones(footprints, index).select(
        "gid", "avg", "score_1", total_band_count().alias("n_banded")
    )
    return (
        zones.select("gid", "zcta5ce10")
        .join(summary, "gid", "left")
        .fillna(0, ["score_1", "n_banded"])
    )


def zone_neighbour_contrast(spark: SparkSession, source: str) -> DataFrame:
    """Compare each ZIP zone's share of worst-band roofs with the pooled share of its neighbours."""
    zones = read_table(spark, source, "zones")
    index = ZoneIndex.build(zones)
    zone_stats = materialize(
        build_zone_score_stats(read_table(spark, source, "footprints"), zones, index)
    )
    neighbours = find_neighbouring_zones(zones, index).join(
        zone_stats.withColumnRenamed("gid", "neighbour"), "neighbour"
    )
    neighbour_stats = neighbours.groupBy("gid").agg(
        F.count("*").alias("n_neighbours"),
        F.sum("n_banded").alias("neighbour_count"),
        percentage(F.sum("score_1"), F.sum("n_banded")).alias("neighbour_percentage_1"),
    )
    joined = zone_stats.join(neighbour_stats, "gid", "left").fillna(
        0, ["n_neighbours", "neighbour_count"]
    )
    zone_percentage = percentage(col("score_1"), col("n_banded")).alias("percentage_1")
    return joined.select(
        "gid",
        "zcta5ce10",
        "n_neighbours",
        zone_percentage,
        "neighbour_count",
        "neighbour_percentage_1",
    )


def low_score_zone_clusters(
    spark: SparkSession, source: str, poor_share: float = 0.2
) -> DataFrame:
    """Cluster adjacent ZIP zones with a worst-band share of at least `poor_share` into connected components."""
    zones = read_table(spark, source, "zones")
    index = ZoneIndex.build(zones)
    zone_stats = build_zone_score_stats(
        read_table(spark, source, "footprints"), zones, index
    )
    low_score_zones = materialize(
        zone_stats.where(try_divide("score_1", "n_banded") >= poor_share)
    )
    edges = find_neighbouring_zones(zones, index).toDF("a", "b").where("a < b")
    for endpoint in edges.columns:
        edges = edges.join(
            low_score_zones.select(col("gid").alias(endpoint)), endpoint, "left_semi"
        )
    clusters = with_group_aggregates(
        with_component(low_score_zones, "gid", edges).withColumnRenamed(
            "component", "cluster_id"
        ),
        ["cluster_id"],
        n_zones=F.count("*"),
        cluster_count=F.sum("n_banded"),
        cluster_percentage_1=percentage(F.sum("score_1"), F.sum("n_banded")),
    )
    return clusters.select(
        "gid",
        "zcta5ce10",
        "cluster_id",
        "n_zones",
        "cluster_count",
        "cluster_percentage_1",
    )


def propagate_estimates(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Impute null ``estimate`` values breadth-first, using the mean of the neighbours reached in the previous hop."""
    zones = materialize(zones.withColumn("hops", when(col("estimate").isNotNull(), 0)))
    for hops in count(1):
        frontier = zones.where(col("hops") == hops - 1).select(
            col("gid").alias("neighbour"), "estimate"
        )
        neighbour_means = (
            edges.join(frontier, "neighbour")
            .groupBy("gid")
            .agg(avg("estimate").alias("offer"))
        )
        imputed = zones.join(neighbour_means, "gid", "left").withColumns(
            {
                "hops": coalesce("hops", when(col("offer").isNotNull(), hops)),
                "estimate": nvl("estimate", "offer"),
            }
        )
        zones, metrics = materialize_with_metrics(
            imputed.drop("offer"),
            reached=count_if(col("hops") == hops),
            blank=count_if(col("hops").isNull()),
        )
        if not metrics["reached"] or not metrics["blank"]:
            return zones


def zone_score_gap_fill(spark: SparkSession, source: str) -> DataFrame:
    """Impute mean scores for unscored ZIP zones by propagating them from scored zones through the adjacency graph."""
    zones = read_table(spark, source, "zones")
    index = ZoneIndex.build(zones)
    zone_stats = build_zone_score_stats(
        read_table(spark, source, "footprints"), zones, index
    )
    initial_estimates = zone_stats.selectExpr("gid", "zcta5ce10", "avg AS estimate")
    imputed = propagate_estimates(
        initial_estimates, materialize(find_neighbouring_zones(zones, index))
    )
    return imputed.select("gid", "zcta5ce10", "hops", "estimate")
