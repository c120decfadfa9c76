"""Tests for estimation, sampling and ML jobs, validated against exact counts and holdout data."""

import json
import math
import random

import numpy as np
import pytest

from roofatlas.models.low_score import low_score_from_defects
from roofatlas.models.missing_scores import missing_score_estimates
from roofatlas.models.shrinkage import shrunk_defect_rates
from roofatlas.models.zone_profiles import cluster_profiles, zone_profile_clusters
from roofatlas.plans.carrier_points import thinned_score_points
from roofatlas.plans.footprints import approx_score_band_edges
from roofatlas.plans.property_defects import approx_properties_per_hex
from tests.brute import zones

DEFECT_TABLES = (
    "annotation",
    "gtu",
    "auto_ingest_predict",
    "annotation_type",
    "defect_keys",
)
ALTERNATE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("n_profiles", [1, 5, 6])
def test_no_empty_clusters_with_few_distinct_profiles(spark, n_profiles):
    rows = [(n / 8, 1 - n / 8, 0.0, 0.0, 0.0) for n in range(n_profiles)] * 2
    clustered_df = cluster_profiles(
        spark.createDataFrame(rows, [f"share_{n}" for n in range(1, 6)]), 5
    )
    clusters = [row.cluster for row in sorted(set(clustered_df.collect()))]
    assert (
        len(clusters) == n_profiles
        and clusters == sorted(clusters)
        and set(clusters) == set(range(1, min(5, n_profiles) + 1))
    )


def mean_log_likelihood(cell_counts, prior_mean, prior_strength):
    a = prior_strength * prior_mean
    b = prior_strength * (1 - prior_mean)
    log_gamma = math.lgamma
    weighted_sum = sum(
        count * (log_gamma(k + a) + log_gamma(n - k + b) - log_gamma(n + a + b))
        for (n, k), count in cell_counts.items()
    )
    return (
        weighted_sum / cell_counts.total()
        + log_gamma(a + b)
        - log_gamma(a)
        - log_gamma(b)
    )
