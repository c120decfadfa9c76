"""Roof score trends and changes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, trunc, when

from roofatlas.functions.scores import (
    BAND_COLUMNS,
    score_statistics,
    worst_band_percentage,
)
from roofatlas.functions.times import to_utc_date
from roofatlas.plans.footprints import with_score
from roofatlas.plans.zone_summary import read_zone_index, join_scores_to_zones
from roofatlas.sources.tables import read_table


def zone_score_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute quarterly score statistics per ZIP area, with the change in the mean since its previous scored quarter."""
    footprints = read_table(spark, source, "footprints").where("scored_at IS NOT NULL")
    scores = join_scores_to_zones(
        footprints, read_zone_index(spark, source), "scored_at"
    ).where("score IS NOT NULL")
    by_quarter = scores.groupBy(
        "gid", "zcta5ce10", trunc(to_utc_date("scored_at"), "quarter").alias("quarter")
    )
    statistics = by_quarter.agg(count("*").alias("n_scores"), *score_statistics())
    change = col("avg") - lag("avg").over(Window.partitionBy("gid").orderBy("quarter"))
    return statistics.withColumns(
        {"percentage_1": worst_band_percentage(), "avg_change": change}
    ).drop(*BAND_COLUMNS)


def roof_score_changes(
    spark: SparkSession, source: str, min_change: float = 0.125
) -> DataFrame:
    """Find roofs that 'improved' or 'worsened' by at least `min_change` since last scored, e.g. after a repair or storm.

    A property's daily score is the minimum of that day's scores in [0, 1]. Aggregating by day first
    limits each window partition to one row per day, however many footprints the property has.
    """
    footprints = with_score(
        read_table(spark, source, "footprints").dropna(
            subset=["property_id", "scored_at"]
        )
    )
    by_day = footprints.where(col("score").between(0, 1)).groupBy(
        "property_id", to_utc_date("scored_at").alias("day")
    )
    window = Window.partitionBy("property_id").orderBy("day")
    lag_cols = {f"previous_{name}": lag(name).over(window) for name in ("day", "score")}
    change = col("score") - col("previous_score")
    changed = (
        by_day.agg(F.min("score").alias("score"))
        .withColumns(lag_cols)
        .where(F.abs(change) >= min_change)
    )
    return changed.withColumn(
        "direction", when(change > 0, "improved").otherwise("worsened")
    )
