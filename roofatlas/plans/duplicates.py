"""Detect duplicate footprints of the same building.

Two footprints match if their bounding boxes are equal or have an intersection over union (IoU) of at least 0.5. A
building can have any number of duplicates, so an all-pairs comparison is avoided. Boxes that agree to within an
eighth of their size are guaranteed to match and share a bucket (the ``bundle`` column). Buckets are compared using one
representative each; their other members are compared only if a match could still merge two separate components.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct, when

from roofatlas.functions.geometry import BBOX_COLUMNS
from roofatlas.functions.scores import score_statistics
from roofatlas.operators.box_join import find_overlapping_pairs
from roofatlas.operators.components import with_component
from roofatlas.operators.lookup import Lookup, with_group_aggregates
from roofatlas.operators.shapes import filter_usable_shapes
from roofatlas.plans.zone_summary import read_zone_index, join_scores_to_zones
from roofatlas.scratch import materialize, materialize_with_count
from roofatlas.sources.tables import read_table


def _bbox_area(box: str) -> str:
    return f"(({box}.east - {box}.west) * ({box}.north - {box}.south))"


def _intersection_area(a: str, b: str) -> str:
    overlap_lengths = (
        f"greatest(least({a}.{high}, {b}.{high}) - greatest({a}.{low}, {b}.{low}), 0D)"
        for low, high in (("west", "east"), ("south", "north"))
    )
    return f"({' * '.join(overlap_lengths)})"


def _meets_iou_threshold(a: str, b: str) -> str:
    return f"({_intersection_area(a, b)} > 0 AND 2 * {_intersection_area(a, b)} >= {_bbox_area(a)} + {_bbox_area(b)} - {_intersection_area(a, b)})"


def _may_meet_iou_threshold(a: str, a_area: str, b: str, b_area: str) -> str:
    """Return a SQL predicate for whether boxes within `a` and `b`, of at least these areas, could match.

    Includes a tolerance for floating-point rounding errors.
    """
    return f"(3.000001D * {_intersection_area(a, b)} >= {a_area} + {b_area})"


def _bbox_bucket_key() -> Column:
    """Quantize the box in steps of at most an eighth of its width and height. Zero-area boxes use their exact bounds."""
    quantized_exprs = []
    for low, high in (("west", "east"), ("south", "north")):
        step = f"pow(2, floor(log2({high} - {low})) - 3)"
        quantized_exprs += [step, f"floor({low} / {step})", f"floor({high} / {step})"]
    exact_exprs = ("0", "0", *BBOX_COLUMNS)
    fields = (
        expr(f"if(east > west AND north > south, {quantized}, {exact})")
        for quantized, exact in zip(quantized_exprs, exact_exprs)
    )
    return struct(*(field.alias(f"k{i}") for i, field in enumerate(fields)))


def _find_linked_groups(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the component pairs (``a``, ``b``) for which a box in bucket ``one`` matches a box in bucket ``other``."""

    def get_candidate_boxes(side: str, opposite_side: str) -> DataFrame:
        bucket_pairs = pairs.selectExpr(
            f"{side}.bundle",
            "one.node AS one",
            "other.node AS other",
            "a",
            "b",
            f"{opposite_side} AS facing",
        )
        boxes = Lookup.of_stored(bucket_pairs).join(members, ["bundle"])
        boxes = boxes.where(
            _may_meet_iou_threshold(
                "box", _bbox_area("box"), "facing", "facing.least_area"
            )
        )
        return boxes.select(
            "one", "other", "a", "b", col("box").alias(f"{side}_box")
        ).distinct()

    box_pairs = Lookup.of(get_candidate_boxes("other", "one")).join(
        get_candidate_boxes("one", "other"), ["one", "other", "a", "b"]
    )
    return (
        box_pairs.where(_meets_iou_threshold("one_box", "other_box"))
        .select("a", "b")
        .distinct()
    )


def _with_bucket_components(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Add each bucket's connected component ID as ``component``."""
    positive_area_buckets = buckets.where("least_area > 0").select(
        "bundle", "node", "sample", "least_area", *BBOX_COLUMNS
    )
    candidate_pairs = find_overlapping_pairs(
        positive_area_buckets, size_ratio=2.5
    ).where(_may_meet_iou_threshold("a", "a.least_area", "b", "b.least_area"))
    candidate_pairs = materialize(
        candidate_pairs.selectExpr(
            "a AS one",
            "b AS other",
            f"{_meets_iou_threshold('a.sample', 'b.sample')} AS is_linked",
        )
    )
    components = with_component(
        buckets,
        "node",
        candidate_pairs.where("is_linked").selectExpr(
            "one.node AS a", "other.node AS b"
        ),
    )

    unresolved_pairs = candidate_pairs.where("NOT is_linked")
    for side, endpoint in (("one", "a"), ("other", "b")):
        node_components = components.select(
            col("node").alias(f"{endpoint}_node"), col("component").alias(endpoint)
        )
        unresolved_pairs = unresolved_pairs.join(
            node_components, col(f"{side}.node") == col(f"{endpoint}_node")
        )
    unresolved_pairs, n_unresolved = materialize_with_count(
        unresolved_pairs.where("a != b")
    )
    if n_unresolved == 0:
        return components
    return with_component(
        components.withColumnRenamed("component", "part"),
        "part",
        _find_linked_groups(unresolved_pairs, members),
    )


def duplicate_footprint_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group duplicate footprints of the same building, which inflate the ZIP counts, and flag the latest as current."""
    shapes = filter_usable_shapes(read_table(spark, source, "footprints"))
    members = materialize(
        shapes.select(
            "footprint_id",
            "scored_at",
            struct(*BBOX_COLUMNS).alias("box"),
            _bbox_bucket_key().alias("bundle"),
        )
    )
    buckets = members.groupBy("bundle").agg(
        F.min("footprint_id").alias("node"),
        min_by("box", "footprint_id").alias("sample"),
        F.min(expr(_bbox_area("box"))).alias("least_area"),
        *(
            agg_fn(f"box.{side}").alias(side)
            for agg_fn, side in zip((F.min, F.min, F.max, F.max), BBOX_COLUMNS)
        ),
        count("*").alias("n"),
        F.max(struct("scored_at", "footprint_id")).alias("latest"),
    )
    groups = with_group_aggregates(
        _with_bucket_components(materialize(buckets), members).withColumnRenamed(
            "component", "group_id"
        ),
        ["group_id"],
        group_size=F.sum("n"),
        current_id=F.max("latest")["footprint_id"],
    )
    # Most buildings have a single footprint and need no entry in the lookup.
    duplicate_groups = Lookup.of(
        groups.where("group_size > 1").select(
            "bundle", "group_id", "group_size", "current_id"
        )
    )
    return duplicate_groups.join(
        members.select("footprint_id", "bundle"), ["bundle"], "left"
    ).selectExpr(
        "footprint_id",
        "coalesce(group_id, footprint_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(footprint_id = current_id, true) AS is_current",
    )


def distinct_building_zone_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize zones using each building's latest footprint, alongside the footprint count before deduplication."""
    pairs = join_scores_to_zones(
        read_table(spark, source, "footprints"),
        read_zone_index(spark, source),
        "footprint_id",
    )
    flagged = pairs.join(
        duplicate_footprint_groups(spark, source).hint("merge"), "footprint_id"
    )
    by_zone = flagged.withColumn(
        "score", when(col("is_current"), col("score"))
    ).groupBy("gid", "zcta5ce10")
    count_aggs = [
        count("*").alias("n_tracings"),
        count_if("is_current").alias("n_buildings"),
    ]
    return by_zone.agg(*count_aggs, *score_statistics())
