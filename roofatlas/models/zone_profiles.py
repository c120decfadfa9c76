"""Cluster ZIP areas by their roof score distributions."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit, xxhash64

from roofatlas.functions.scores import BAND_COLUMNS, total_band_count
from roofatlas.operators.rates import MIN_SUPPORT
from roofatlas.plans.zone_summary import read_zone_summary
from roofatlas.scratch import materialize, materialize_with_count

_SHARE_COLUMNS = tuple(name.replace("score", "share") for name in BAND_COLUMNS)
_PROFILES_PER_TASK = 50_000
_MAX_INIT_ATTEMPTS = 20


def _run_kmeans(profiles: DataFrame, n_profiles: int, k: int) -> DataFrame:
    """Add a k-means ``group`` to more than `k` distinct profiles, retrying with a new seed if a cluster is empty."""
    # Seeded initialization is only reproducible if the partitioning and row order are deterministic.
    sorted_df = profiles.repartition(
        math.ceil(n_profiles / _PROFILES_PER_TASK), *_SHARE_COLUMNS
    ).sortWithinPartitions(*_SHARE_COLUMNS)
    features_df = sorted_df.withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS))
    )
    for seed in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=300,
            tol=5e-4,
            weightCol="n",
            predictionCol="group",
        )
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left one of {k} groups empty in {_MAX_INIT_ATTEMPTS} starts"
    )


def cluster_profiles(zones: DataFrame, k: int) -> DataFrame:
    """Add a 1-based ``cluster`` based on ``share_1`` to ``share_5``, numbered by ascending centroid ``share_1``."""
    profiles, n_profiles = materialize_with_count(
        zones.groupBy(*_SHARE_COLUMNS).agg(count("*").alias("n"))
    )
    if n_profiles > k:
        clustered_df = _run_kmeans(profiles, n_profiles, k)
    else:
        clustered_df = profiles.withColumn("group", xxhash64(*_SHARE_COLUMNS))
    centroids = clustered_df.groupBy("group").agg(
        *(F.sum(col(share) * col("n")) / F.sum("n") for share in _SHARE_COLUMNS)
    )
    sorted_groups = [
        centroid[0]
        for centroid in sorted(centroids.collect(), key=lambda centroid: centroid[1:])
    ]
    cluster = array_position(
        lit(sorted_groups).cast("array<bigint>"), col("group").cast("bigint")
    )
    assignments = clustered_df.select(
        *_SHARE_COLUMNS, cluster.cast("int").alias("cluster")
    )
    return zones.join(assignments, list(_SHARE_COLUMNS)).select(
        *zones.columns, "cluster"
    )


def zone_profile_clusters(
    spark: SparkSession, source: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster the ZIP areas that have enough scored roofs, using k-means on the share of roofs in each score band."""
    zones = read_zone_summary(spark, source).where(total_band_count() > MIN_SUPPORT)
    shares = (
        (col(band) / total_band_count()).alias(share)
        for band, share in zip(BAND_COLUMNS, _SHARE_COLUMNS)
    )
    return cluster_profiles(
        materialize(zones.select("gid", "zcta5ce10", *shares)), n_clusters
    )
