"""Jobs that use only building footprints: scores, geometry validation and score distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    cos,
    count,
    inline,
    lit,
    percentile_approx,
    radians,
    struct,
    when,
)

from roofatlas.functions.cells import DEFAULT_RESOLUTION, to_hex
from roofatlas.functions.documents import to_json_text
from roofatlas.functions.geometry import USABLE_STATUSES, vertex_count
from roofatlas.functions.positions import METRES_PER_DEGREE
from roofatlas.functions.scores import extract_roof_score, score_band, score_statistics
from roofatlas.operators.computed import with_computed_columns
from roofatlas.operators.hexgrid import with_cell
from roofatlas.operators.lookup import Lookup
from roofatlas.operators.ordered import rank_distinct_values
from roofatlas.operators.shapes import (
    with_bbox_centre,
    with_validity_status,
    filter_usable_shapes,
)
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.tables import write_table
from roofatlas.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / accuracy within its scope.
_QUANTILE_ACCURACY = 2000


def with_score(footprints: DataFrame) -> DataFrame:
    """Replace the JSON ``predictions`` column with the ``score`` extracted from it."""
    score = extract_roof_score(to_json_text(footprints.schema, "predictions"))
    return with_computed_columns(footprints, score=score).drop("predictions")


def footprint_score_bands(spark: SparkSession, source: str) -> DataFrame:
    """Return each building's typed score and band, with a status flagging scores that the histograms exclude."""
    score = col("score")
    status = (
        when(score.isNull(), "missing")
        .when(score < 0, "below_zero")
        .when(score > 1, "above_one")
    )
    return with_score(read_table(spark, source, "footprints")).select(
        "footprint_id",
        "score",
        score_band(score).alias("band"),
        status.otherwise("ok").alias("status"),
    )


def footprint_geometry_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate footprint geometries before spatial processing, and compute the vertex count and area of valid ones.

    Footprints whose status is neither 'ok' nor 'point' are written in full, with that status, to ``{output}/quarantine``.
    """
    footprints = read_table(spark, source, "footprints")
    is_valid = col("status") == "ok"
    m2_per_square_degree = METRES_PER_DEGREE**2 * cos(radians("latitude"))
    audit_df = materialize(
        with_bbox_centre(with_validity_status(footprints)).select(
            "footprint_id",
            "status",
            when(is_valid, vertex_count("geom.coordinates")).alias("n_vertices"),
            when(is_valid, col("area") * m2_per_square_degree).alias("area_m2"),
            when(
                ~col("status").isin(*USABLE_STATUSES), struct(*footprints.columns)
            ).alias("rejected"),
        )
    )
    rejected = audit_df.where(col("rejected").isNotNull()).select(
        "rejected.*", "status"
    )
    write_table(rejected, f"{resolve_output_folder(spark, output)}/quarantine")
    return audit_df.drop("rejected")


def footprint_hex_summary(
    spark: SparkSession, source: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Compute the mean score and band counts per hexagon, a uniformly sized alternative to ZIP areas.

    Each building is assigned to the single cell that contains its bounding box centre.
    """
    buildings = with_bbox_centre(
        filter_usable_shapes(with_score(read_table(spark, source, "footprints")))
    )
    cells = with_cell(buildings.select("latitude", "longitude", "score"), resolution)
    summary = cells.groupBy("cell").agg(
        count("*").alias("n_footprints"), *score_statistics()
    )
    return summary.select(to_hex().alias("hex"), "*").drop("cell")


def survey_score_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Rank every roof within its aerial survey, so that scores from different imagery can be compared.

    Tied scores share their mid-rank percentile. Only distinct scores are sorted, in blocks,
    so a very large survey does not cause skew.
    """
    footprints = with_score(
        read_table(spark, source, "footprints").where("survey_id IS NOT NULL")
    )
    scores = materialize(
        footprints.where("score IS NOT NULL").select(
            "footprint_id", "survey_id", "score"
        )
    )
    percentiles = rank_distinct_values(scores, ["survey_id"], "score").selectExpr(
        "survey_id",
        "score",
        "total AS n_survey",
        "(before + n_equal / 2) / total * 100 AS percentile",
    )
    return (
        Lookup.of(percentiles)
        .join(scores, ["survey_id", "score"])
        .select(*scores.columns, "n_survey", "percentile")
    )


def approx_score_band_edges(
    spark: SparkSession, source: str, percents: Sequence[int] = (2, 20, 40, 60, 80, 98)
) -> DataFrame:
    """Estimate score quantiles per aerial survey and overall ('all'), for choosing band edges and colour bounds.

    Runs in a single pass with mergeable sketches: only the sketches are shuffled, never the scores.
    """
    scores = with_score(read_table(spark, source, "footprints")).where(
        "score IS NOT NULL"
    )
    scoped = scores.selectExpr(
        "score", "explode(array('all', string(survey_id))) AS scope"
    ).where("scope IS NOT NULL")
    edges = percentile_approx(
        "score", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantiles = scoped.groupBy("scope").agg(
        count("*").alias("n_scores"), edges.alias("edge")
    )
    exploded = quantiles.select(
        "scope",
        "n_scores",
        inline(arrays_zip(lit(list(percents)).alias("percent"), "edge")),
    )
    return exploded.select("scope", "percent", "n_scores", "edge")
