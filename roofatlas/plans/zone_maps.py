"""Build the ZIP map by joining zone statistics to their geometries and exporting them as GeoJSON."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    flatten,
    format_string,
    from_json,
    get_json_object,
    lit,
    regexp_extract,
    size,
    when,
    zeroifnull,
)

from roofatlas.functions.colors import Palette, channels
from roofatlas.functions.geojson import feature_json, parse_geometry, to_geojson
from roofatlas.functions.geometry import BBOX_COLUMNS, vertex_count
from roofatlas.functions.scores import (
    BAND_COLUMNS,
    BAND_SCHEMA,
    total_band_count,
    worst_band_percentage,
)
from roofatlas.functions.text import escape_file_name
from roofatlas.functions.zipcodes import REGIONS, pad_zip, zip_region
from roofatlas.operators.coloring import ColorScale
from roofatlas.operators.computed import with_struct_fields
from roofatlas.operators.rates import compute_supported_rates
from roofatlas.plans.zone_summary import (
    N_STAGES,
    RESULTS_SCHEMA,
    StagedRun,
    read_zone_summary,
)
from roofatlas.scratch import materialize, materialize_with_count, resolve_output_folder
from roofatlas.sinks.documents import (
    read_feature_collections,
    write_feature_collections,
)
from roofatlas.sinks.tables import rebalance_for_write, write_table
from roofatlas.sinks.versioned import VersionedTable
from roofatlas.sources.result_files import RESULT_COLUMNS, parse_zone_statistics
from roofatlas.sources.shape_files import parse_shapes
from roofatlas.sources.tables import read_table

logger = logging.getLogger(__name__)

REGION_FILE_TEMPLATE = "zipcode_region_%s.json"


def ingest_zone_shapes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw GeoJSON into typed geometries and return each shape's metadata or rejection reason.

    Writes the geometries to ``{output}/shapes`` and the rejected rows to ``{output}/quarantine``.
    """
    output = resolve_output_folder(spark, output)
    parsed = parse_shapes(read_table(spark, source, "zone_shapes"))
    is_ok = col("status") == "ok"
    parsed = materialize(
        parsed.withColumn("st_asgeojson", when(~is_ok, col("st_asgeojson")))
    )
    shapes = write_table(
        parsed.where(is_ok).select("gid", "geom", *BBOX_COLUMNS), f"{output}/shapes"
    )
    rejected = write_table(
        parsed.where(~is_ok).select("gid", "st_asgeojson", "status"),
        f"{output}/quarantine",
    )
    polygons = col("geom.coordinates")
    shape_metadata = shapes.select(
        "gid",
        lit("ok").alias("status"),
        col("geom.type").alias("geometry_type"),
        when(col("geom.type") == "Point", 0)
        .otherwise(size(polygons))
        .alias("n_polygons"),
        (size(flatten(polygons)) - size(polygons)).alias("n_holes"),
        vertex_count(polygons).alias("n_vertices"),
        *BBOX_COLUMNS,
    )
    return shape_metadata.unionByName(
        rejected.select("gid", "status"), allowMissingColumns=True
    )


def join_to_shapes(statistics: DataFrame, shapes: DataFrame) -> DataFrame:
    """Inner join statistics with a non-null ``avg`` to valid shapes on ``gid``."""
    valid_shapes = parse_shapes(shapes.where("gid IS NOT NULL")).where("status = 'ok'")
    geometries = valid_shapes.select(
        "gid",
        col("geom.type").alias("geometry_type"),
        vertex_count("geom.coordinates").alias("n_vertices"),
        "st_asgeojson",
    )
    return (
        statistics.where("avg IS NOT NULL")
        .select("region", *RESULT_COLUMNS)
        .join(geometries, "gid")
    )


def to_geojson_features(joined: DataFrame) -> DataFrame:
    """Serialize each row from `join_to_shapes` as a GeoJSON ``feature``, keeping its properties as columns."""
    enriched = joined.withColumns(
        {"zipcode": pad_zip(), "percentage_1": worst_band_percentage()}
    )
    properties = ("zipcode", *BAND_COLUMNS, "percentage_1")
    feature = feature_json(col("st_asgeojson"), *properties)
    return enriched.select(
        "region",
        "gid",
        *properties,
        "geometry_type",
        "n_vertices",
        feature.alias("feature"),
    )


def write_region_documents(features: DataFrame, folder: str) -> None:
    """Write one FeatureCollection per region (leading ZIP digit), including regions with no features."""
    all_regions = features.sparkSession.range(1).select(
        explode(lit(list(REGIONS))).alias("region")
    )
    rows = features.where(col("region").isin(*REGIONS)).unionByName(
        all_regions, allowMissingColumns=True
    )
    write_feature_collections(
        rows.withColumn("file_name", format_string(REGION_FILE_TEMPLATE, "region")),
        folder,
        ["gid"],
    )


def describe_region_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the documents written by `write_region_documents` and return summary statistics per region."""
    properties_schema = f"properties struct<{BAND_SCHEMA}, percentage_1 double>"
    parsed = with_struct_fields(
        read_feature_collections(spark, folder),
        from_json("feature", f"geometry string, {properties_schema}"),
    )
    geom = parse_geometry(col("geometry"), col("geometry_type"))
    features = parsed.withColumn(
        "geometry_type", get_json_object("geometry", "$.type")
    ).select(
        regexp_extract("file_name", REGION_FILE_TEMPLATE % "([0-9])", 1).alias(
            "region"
        ),
        "feature",
        vertex_count(geom["coordinates"]).alias("n_vertices"),
        "properties.*",
    )
    return features.groupBy("region").agg(
        count("feature").alias("n_features"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_vertices", *BAND_COLUMNS)
        ),
        avg("percentage_1").alias("mean_percentage_1"),
    )


def zone_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join the stored zone statistics to their shapes, and export one GeoJSON document per region.

    Writes the tables ``{output}/joined`` and ``{output}/features``, both partitioned by region, and
    ``{output}/documents/zipcode_region_{0..9}.json``.
    """
    output = resolve_output_folder(spark, output)
    statistics = parse_zone_statistics(read_table(spark, source, "zone_files"))
    joined = join_to_shapes(statistics, read_table(spark, source, "zone_shapes"))
    joined = write_table(
        rebalance_for_write(joined, "region"), f"{output}/joined", "region"
    )
    features = write_table(to_geojson_features(joined), f"{output}/features", "region")
    write_region_documents(features, f"{output}/documents")
    return features


def zip_map_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_stages: int = N_STAGES,
    store: str | None = None,
) -> DataFrame:
    """Build the ZIP map end to end from raw footprints and return a summary of the ten region documents.

    Completed zones, including empty ones, are checkpointed to ``{output}/statistics`` after each stage, so a restarted
    job computes only the pending zones. See `zone_score_summary` for `n_stages` and `store`. Documents are written to
    ``{output}/documents``.
    """
    output = resolve_output_folder(spark, output)
    staged_run = StagedRun(spark, source, n_stages, store)
    zones, shapes = (
        read_table(spark, source, name) for name in ("zones", "zone_shapes")
    )
    checkpoint = VersionedTable(
        spark, f"{output}/statistics", f"{RESULTS_SCHEMA}, region string", "region"
    )
    pending, n_pending = materialize_with_count(
        zones.join(checkpoint.read(), "gid", "left_anti")
    )
    logger.info("%d zones pending", n_pending)
    for results in staged_run.results(pending):
        checkpoint.merge(
            rebalance_for_write(results.withColumn("region", zip_region()), "region"),
            DataFrame.unionByName,
        )
    write_region_documents(
        to_geojson_features(join_to_shapes(checkpoint.read(), shapes)),
        f"{output}/documents",
    )
    return describe_region_documents(spark, f"{output}/documents")


def zone_choropleth_layer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    palette: Palette = "RdYlGn_r",
    vmin: float | None = None,
    vmax: float | None = None,
) -> DataFrame:
    """Build a choropleth of each ZIP zone's share of worst-band roofs, using a single national colour scale.

    Writes each zone's geometry and ``fill_color`` to ``{output}/documents``, as one GeoJSON document per region.
    """
    scale = ColorScale(palette, vmin, vmax)
    counts = read_zone_summary(spark, source).withColumn("count", total_band_count())
    layer = scale.apply(compute_supported_rates(counts, "score_1", "pct"), "pct")
    feature = feature_json(
        to_geojson(col("geom")), "gid", "zcta5ce10", "count", "pct", "fill_color"
    )
    file_name = escape_file_name(format_string(REGION_FILE_TEMPLATE, zip_region()))
    layer_with_geom = (
        read_table(spark, source, "zones").select("gid", "geom").join(layer, "gid")
    )
    features = layer_with_geom.select(
        "gid", file_name.alias("file_name"), feature.alias("feature")
    )
    write_feature_collections(
        features, f"{resolve_output_folder(spark, output)}/documents", ["gid"]
    )
    return layer.select(
        "gid", "zcta5ce10", "count", "pct", "pct_scaled", "color_index", *channels()
    )
