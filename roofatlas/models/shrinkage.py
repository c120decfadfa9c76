"""Empirical Bayes shrinkage of defect rates for hexagons with few observations, using a beta prior per defect."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from roofatlas.operators.computed import repartition_across_cores
from roofatlas.operators.lookup import Lookup
from roofatlas.plans.defect_maps import read_tallies
from roofatlas.scratch import materialize

_MEAN_RANGE = (0.000001, 0.999999)
_STRENGTH_RANGE = (0.01, 10_000.0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma up to a constant, using Stirling's series at ``x + 4`` where it is accurate to 1e-7."""
    z = x + 4
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (z - 0.5) * np.log(z) - z + series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _fit_prior(histograms: pd.DataFrame) -> pd.DataFrame:
    """Fit the prior mean and strength by beta-binomial maximum likelihood, iteratively refining a grid of strengths."""
    bins = {
        term: (rows["value"].to_numpy(), rows["n"].to_numpy())
        for term, rows in histograms.groupby("term")
    }

    def sum_log_rising_factorials(term: str, base: np.ndarray) -> np.ndarray:
        values, weights = bins[term]
        return (
            (_log_gamma(base[:, None] + values) - _log_gamma(base)[:, None]) * weights
        ).sum(axis=1)

    def mean_objective(log_odds: np.ndarray, strength: np.ndarray) -> np.ndarray:
        alpha = strength / (1 + np.exp(-log_odds))
        beta = strength / (1 + np.exp(log_odds))
        return sum_log_rising_factorials("positive", alpha) + sum_log_rising_factorials(
            "negative", beta
        )

    min_strength, max_strength = _STRENGTH_RANGE
    for _ in range(4):
        strength = np.geomspace(min_strength, max_strength, 17)
        # For a fixed strength the likelihood is unimodal in the mean, so bisection on its slope finds the maximum.
        low, high = (
            np.full(len(strength), np.log(mean / (1 - mean))) for mean in _MEAN_RANGE
        )
        for _ in range(22):
            mid, delta = (low + high) / 2, (high - low) / 1000
            is_increasing = mean_objective(mid + delta, strength) > mean_objective(
                mid - delta, strength
            )
            low = np.where(is_increasing, mid - delta, low)
            high = np.where(is_increasing, high, mid + delta)
        best = int(
            np.argmax(
                mean_objective(mid, strength)
                - sum_log_rising_factorials("all", strength)
            )
        )
        min_strength = strength[max(best - 1, 0)]
        max_strength = strength[min(best + 1, len(strength) - 1)]
    prior = {
        "prior_mean": 1 / (1 + np.exp(-mid[best])),
        "prior_strength": strength[best],
    }
    return histograms[["malady"]].head(1).assign(**prior)


def shrunk_defect_rates(spark: SparkSession, source: str) -> DataFrame:
    """Fit a prior per defect across hexagons, and shrink low-count cells toward its mean instead of suppressing them.

    The histograms of the cells' positive, negative and total counts are sufficient statistics for the likelihood.
    Spark aggregates the cells into those histograms, so each prior is fitted from one row per distinct count.
    """
    observed_df = read_tallies(spark, source).where("count > 0")
    cells = materialize(
        observed_df.withColumn("n_pos", expr("greatest(0, least(n_pos, count))"))
    )
    terms = cells.selectExpr(
        "malady",
        "stack(3, 'positive', n_pos, 'negative', count - n_pos, 'all', count) AS (term, value)",
    )
    histograms = terms.groupBy("malady", "term", "value").agg(count("*").alias("n"))
    priors = (
        repartition_across_cores(histograms, "malady")
        .groupBy("malady")
        .applyInPandas(
            _fit_prior, "malady string, prior_mean double, prior_strength double"
        )
    )
    shrunk_rate = expr(
        "(n_pos + prior_strength * prior_mean) / (count + prior_strength)"
    )
    return (
        Lookup.of(priors).join(cells, ["malady"]).withColumn("shrunk_rate", shrunk_rate)
    )
