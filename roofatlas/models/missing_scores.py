"""Impute roof scores from nearby buildings where the original prediction failed.

The estimate starts at the global mean and is corrected in turn by aerial survey, neighbourhood and property. Each
correction is the group's mean residual, shrunk towards 0 according to the estimated share of noise in the group
means.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from roofatlas import storage
from roofatlas.functions.numbers import clamp, deterministic_sum
from roofatlas.operators.lookup import Lookup, estimate_total_bytes
from roofatlas.operators.shapes import with_bbox_centre, filter_usable_shapes
from roofatlas.plans.footprints import with_score
from roofatlas.scratch import materialize_with_metrics, resolve_output_folder
from roofatlas.sources.tables import read_table

logger = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5
# Neighbourhoods are grid cells of 1/32 degree, about 3 km.
_NEIGHBOURHOOD_KEY_EXPR = "shiftleft(floor(longitude * 32), 32) + floor(latitude * 32)"
_GROUP_COLUMNS = ("survey_id", "neighbourhood", "property_id")


def _apply_group_correction(buildings: DataFrame, group_col: str) -> DataFrame:
    residual = col("known") - col("estimate")
    training_df = buildings.where(col("known").isNotNull() & col(group_col).isNotNull())
    group_stats = training_df.groupBy(group_col).agg(
        count("*").alias("n"),
        deterministic_sum(residual).alias("total"),
        deterministic_sum(residual * residual).alias("squares"),
    )
    # Residuals in a group share only the group effect, so their mean pairwise product estimates its variance.
    group_stats, metrics = materialize_with_metrics(
        group_stats,
        n_bytes=estimate_total_bytes(group_stats),
        between=try_divide(
            deterministic_sum(expr("(total * total - squares) / n")),
            F.sum(col("n") - 1),
        ),
        overall=try_divide(deterministic_sum(col("squares")), F.sum("n")),
    )
    if not metrics["between"] or metrics["between"] < 0:
        return buildings
    prior_weight = max(metrics["overall"] / metrics["between"] - 1, 0)
    joined_df = Lookup(group_stats, metrics["n_bytes"]).join(
        buildings, [group_col], "left"
    )
    correction = zeroifnull(col("total") / (col("n") + prior_weight))
    return joined_df.withColumn("estimate", col("estimate") + correction).select(
        *buildings.columns
    )


def missing_score_estimates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate scores for unscored buildings, and for a holdout set used to evaluate the estimates.

    Every fifth footprint id with a score is held out of training. Writes the holdout RMSE to
    ``{output}/quality.json``, along with the RMSE of a baseline that always predicts the training mean.
    """
    in_range = coalesce(col("score").between(0, 1), lit(False))
    is_held_out = in_range & (col("footprint_id") % _HOLDOUT_MODULUS == 0)
    buildings = with_bbox_centre(
        filter_usable_shapes(with_score(read_table(spark, source, "footprints")))
    ).withColumns(
        {
            "neighbourhood": expr(_NEIGHBOURHOOD_KEY_EXPR),
            "held_out": is_held_out,
            "known": when(in_range & ~is_held_out, col("score")),
        }
    )
    buildings, training_stats = materialize_with_metrics(
        buildings.select("footprint_id", *_GROUP_COLUMNS, "held_out", "score", "known"),
        mean=try_divide(deterministic_sum(col("known")), count("known")),
    )
    mean = lit(training_stats["mean"]).cast("double")
    buildings = buildings.withColumn("estimate", mean)
    for group_col in _GROUP_COLUMNS:
        buildings = _apply_group_correction(buildings, group_col)

    target_df = buildings.where("held_out OR score IS NULL")
    estimates, metrics = materialize_with_metrics(
        target_df.select(
            "footprint_id",
            "held_out",
            "score",
            clamp(col("estimate"), 0.0, 1.0).alias("estimate"),
        ),
        n_held_out=count("score"),
        error=sqrt(avg(F.pow(col("score") - col("estimate"), 2))),
        error_of_training_mean=sqrt(avg(F.pow(col("score") - mean, 2))),
    )
    logger.info("Held-out quality: %s", metrics)
    storage.write_json(f"{resolve_output_folder(spark, output)}/quality.json", metrics)
    return estimates
