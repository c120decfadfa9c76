"""Exact density-based clustering on the sphere (DBSCAN: Ester, Kriegel, Sander and Xu, 1996)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from roofatlas.operators.components import with_component
from roofatlas.operators.lookup import Lookup, with_group_aggregates
from roofatlas.operators.proximity import clique_cube_key, join_within_distance
from roofatlas.scratch import materialize


def cluster_dbscan(
    points: DataFrame, key: str, metres: float, min_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``role`` and ``cluster_id`` of each point. Points must have an integer `key` and valid coordinates.

    A point is 'core' if at least `min_points` points, including itself, lie within `metres`. Otherwise it is 'border'
    if a core point is within that distance, and 'noise' if not. A cluster's id is its smallest core key, and a border
    point joins the neighbouring cluster with the smallest id.

    Points with identical coordinates get the same result, so clustering runs on distinct locations. Core locations in
    the same small grid cube are all within range of each other and collapse into a single graph node, which bounds the
    number of edges regardless of point density.
    """
    location_cols = [*by, "latitude", "longitude"]
    points = materialize(points.select(*location_cols, key))
    locations = points.groupBy(*location_cols).agg(
        F.min(key).alias("least"), count("*").alias("n")
    )
    neighbours = join_within_distance(
        locations.drop("n"), locations, metres, {"n": F.sum}, by
    )
    flagged_df = materialize(
        neighbours.groupBy(*location_cols, "least").agg(
            (F.sum("n") >= min_points).alias("is_core")
        )
    )

    min_core_key = F.min(when(col("is_core"), col("least")))
    nodes = with_group_aggregates(
        flagged_df.withColumn("cube", clique_cube_key(metres)),
        [*by, "cube"],
        node=min_core_key,
    )
    nodes = nodes.selectExpr(*location_cols, "is_core", "if(is_core, node, least) AS a")
    edges = join_within_distance(
        nodes,
        nodes.where("is_core").withColumnRenamed("a", "b"),
        metres,
        {"b": F.min},
        by,
    )
    edges = materialize(edges.select(*by, "is_core", "a", "b").distinct())

    labelled_edges = with_component(edges, "b", edges.where("is_core AND a != b"), by)
    clusters = Lookup.of(
        labelled_edges.groupBy(*by, "a").agg(F.min("component").alias("cluster_id"))
    )
    role = (
        when(col("is_core"), "core")
        .when(col("cluster_id").isNotNull(), "border")
        .otherwise("noise")
    )
    assignments = clusters.join(nodes, [*by, "a"], "left").select(
        *location_cols, role.alias("role"), "cluster_id"
    )
    return (
        Lookup.of(assignments)
        .join(points, location_cols)
        .select(*by, key, "role", "cluster_id")
    )
