"""Defect findings per property, and how they relate to each other and to roof scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sort_array,
    struct,
    when,
)

from roofatlas.functions.cells import DEFAULT_RESOLUTION, to_hex
from roofatlas.functions.scores import score_band
from roofatlas.plans.annotations import Annotations
from roofatlas.plans.footprints import with_score
from roofatlas.sources.tables import read_table

# 2^14 registers give a standard error below 1%; sketches of up to a few thousand ids are nearly exact.
_SKETCH_BITS = 14


def min_score_per_property(footprints: DataFrame) -> DataFrame:
    """Return the minimum ``score`` of each scored property."""
    scored = with_score(footprints.where("property_id IS NOT NULL")).where(
        "score IS NOT NULL"
    )
    return scored.groupBy("property_id").agg(F.min("score").alias("score"))


def property_defect_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each property's latest reading per defect in one row: defects checked, defects found and the largest."""
    latest_readings = Annotations.read(spark, source).current_readings()
    has_defect = col("area") > 0
    return latest_readings.groupBy("property_id").agg(
        count("*").cast("int").alias("n_checked"),
        count_if(has_defect).cast("int").alias("n_found"),
        F.sum(greatest("area", lit(0.0))).alias("total_area"),
        array_join(
            sort_array(collect_list(when(has_defect, col("malady")))), ","
        ).alias("maladies"),
        F.min(when(has_defect, struct(-col("area"), "malady")))["malady"].alias(
            "main_malady"
        ),
    )


def _count_finding_pairs(
    findings: DataFrame, entity_col: str, check_col: str, group_cols: list[str]
) -> DataFrame:
    """For each pair of checks ``a`` and ``b``, count the entities that had both, by which check ``found`` a defect.

    Entities with identical finding lists are pre-aggregated. Only the few distinct lists, each bounded by
    the number of defect types or classifiers, are exploded into pairs.
    """
    finding_lists = findings.groupBy(*group_cols, entity_col).agg(
        sort_array(collect_list(struct(check_col, "found"))).alias("findings")
    )
    pattern_counts = finding_lists.groupBy(*group_cols, "findings").agg(
        count("*").alias("n")
    )
    exploded = pattern_counts.selectExpr("*", "posexplode(findings) AS (place, first)")
    pairs = exploded.selectExpr(
        "*", "explode(slice(findings, place + 2, size(findings))) AS second"
    )

    def count_entities_if(condition: str) -> Column:
        return expr(f"sum(if({condition}, n, 0))")

    return pairs.groupBy(
        *group_cols,
        col(f"first.{check_col}").alias("a"),
        col(f"second.{check_col}").alias("b"),
    ).agg(
        F.sum("n").alias("n_common"),
        count_entities_if("first.found").alias("n_a"),
        count_entities_if("second.found").alias("n_b"),
        count_entities_if("first.found AND second.found").alias("n_both"),
    )


def defect_cooccurrence(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise defect co-occurrence. A ``lift`` above 1 means more often than expected under independence."""
    findings = (
        Annotations.read(spark, source)
        .per_property()
        .withColumn("found", col("n_pos") > 0)
    )
    return _count_finding_pairs(findings, "property_id", "malady", []).selectExpr(
        "a AS malady_a",
        "b AS malady_b",
        "n_common AS n_checked",
        "n_a",
        "n_b",
        "n_both",
        "try_divide(double(n_both) * n_common, double(n_a) * n_b) AS lift",
    )


def classifier_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compute observed and chance agreement for each pair of classifiers of a defect, over the locations both read."""
    annotations = Annotations.read(spark, source)
    measured = annotations.readings().where("area IS NOT NULL")
    findings = measured.groupBy("malady", "gtu_id", "vision_classifier_id").agg(
        (F.max("area") > 0).alias("found")
    )
    matched_findings = findings.join(annotations.locations, "gtu_id", "left_semi")
    rate_a = "(n_a / n_common)"
    rate_b = "(n_b / n_common)"
    return _count_finding_pairs(
        matched_findings, "gtu_id", "vision_classifier_id", ["malady"]
    ).selectExpr(
        "a AS classifier_a",
        "b AS classifier_b",
        "malady",
        "n_both",
        "n_a - n_both AS n_only_a",
        "n_b - n_both AS n_only_b",
        "n_common - n_a - n_b + n_both AS n_neither",
        "(n_common - n_a - n_b + 2 * n_both) / n_common AS agreement",
        f"{rate_a} * {rate_b} + (1 - {rate_a}) * (1 - {rate_b}) AS chance",
    )


def defect_rate_by_score_band(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of properties with each defect per score band, to check that scores and findings agree."""
    scores = min_score_per_property(read_table(spark, source, "footprints"))
    bands = scores.select("property_id", score_band(col("score")).alias("band")).where(
        "band IS NOT NULL"
    )
    checked_properties = (
        Annotations.read(spark, source).per_property().join(bands, "property_id")
    )
    has_defect = col("n_pos") > 0
    return checked_properties.groupBy("malady", "band").agg(
        count("*").alias("n_checked"),
        count_if(has_defect).alias("n_found"),
        (count_if(has_defect) / count("*")).alias("rate"),
        avg(when(has_defect, col("largest_area"))).alias("mean_area"),
    )


def approx_properties_per_hex(
    spark: SparkSession, source: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Estimate the number of distinct annotated properties for each defect, per hexagon and overall ('all').

    The nationwide figure merges the hexagons' HyperLogLog sketches, so the annotations are read only once.
    """
    locations = Annotations.read(spark, source).per_location_cell(
        ["malady"], resolution
    )
    cell_sketches = locations.groupBy("malady", "cell").agg(
        F.sum("count").alias("count"),
        hll_sketch_agg("property_id", _SKETCH_BITS).alias("n_properties"),
        hll_sketch_agg(when(col("n_pos") > 0, col("property_id")), _SKETCH_BITS).alias(
            "n_found"
        ),
    )

    def estimate_distinct(sketch_col: str) -> Column:
        # The self-union makes the estimate depend only on the registers, and not on the insertion order.
        merged = hll_union_agg(sketch_col)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(sketch_col)

    grouped = cell_sketches.withColumn(
        "hex", explode(array(to_hex(), lit("all")))
    ).groupBy("malady", "hex")
    return grouped.agg(
        F.sum("count").alias("n_annotations"),
        estimate_distinct("n_properties"),
        estimate_distinct("n_found"),
    )
