"""Simplify, dissolve and tile ZIP zone geometries for fast-loading maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    format_string,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from roofatlas import storage
from roofatlas.functions.geojson import geometry_json, to_geojson
from roofatlas.functions.geometry import vertex_count
from roofatlas.functions.numbers import clamp
from roofatlas.functions.positions import (
    MERCATOR_LATITUDE_LIMIT,
    mercator_x,
    mercator_y,
    tile_index,
)
from roofatlas.functions.scores import BAND_COLUMNS, worst_band_percentage
from roofatlas.functions.simplify import simplify
from roofatlas.functions.vector_tiles import BUFFER, EXTENT, drawn_rings, encode_tile
from roofatlas.functions.zipcodes import pad_zip, zip_prefix
from roofatlas.operators.computed import with_computed_columns, with_struct_fields
from roofatlas.operators.dissolve import dissolve
from roofatlas.operators.shapes import filter_valid_polygons, filter_usable_shapes
from roofatlas.plans.zone_summary import read_zone_summary
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.documents import write_files
from roofatlas.sources.tables import read_table

TILE_LAYER = "zones"


def _read_zone_polygons(spark: SparkSession, source: str) -> DataFrame:
    return filter_usable_shapes(
        read_table(spark, source, "zones").where("geom.type != 'Point'")
    ).select("gid", "geom")


def simplified_zone_shapes(
    spark: SparkSession, source: str, tolerance: float = 0.002
) -> DataFrame:
    """Simplify ZIP zone polygons for display, dropping only vertices within `tolerance` degrees of the result."""
    zones = with_struct_fields(
        _read_zone_polygons(spark, source),
        simplify("geom.coordinates", lit(float(tolerance))),
    )
    return zones.select(
        "gid",
        vertex_count("geom.coordinates").alias("n_before"),
        vertex_count("coordinates").alias("n_after"),
        "max_error",
        to_geojson(struct("geom.type", "coordinates")).alias("geojson"),
    )


def zip_prefix_outlines(spark: SparkSession, source: str, digits: int = 3) -> DataFrame:
    """Dissolve ZIP zones into one geometry per prefix for national-scale maps. Area and perimeter use degree units."""
    zones = filter_valid_polygons(read_table(spark, source, "zones")).select(
        zip_prefix(digits).alias("prefix"), "geom"
    )
    geojson = geometry_json("MultiPolygon", col("coordinates"))
    return dissolve(materialize(zones), "prefix").select(
        "prefix",
        col("n_shapes").alias("n_zones"),
        "area",
        "perimeter",
        geojson.alias("geojson"),
    )


def _explode_to_tiles(zones: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Explode zones to one row per polygon and tile, for each buffered tile the polygon's bounding box intersects."""
    polygons = zones.selectExpr("gid", "explode(geom.coordinates) AS rings")
    with_bbox = filter_usable_shapes(
        polygons.selectExpr(
            "gid", "struct('Polygon' AS type, array(rings) AS coordinates) AS geom"
        )
    )
    polygon_tiles = with_bbox.withColumn(
        "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
    )
    top, bottom = (
        clamp(col(side), -MERCATOR_LATITUDE_LIMIT, MERCATOR_LATITUDE_LIMIT)
        for side in ("north", "south")
    )
    bounds = {
        "tile_x": map(mercator_x, (col("west"), col("east"))),
        "tile_y": map(mercator_y, (top, bottom)),
    }
    zoom = col("zoom")
    buffer = BUFFER / EXTENT / F.pow(2, zoom)
    for name, (low, high) in bounds.items():
        polygon_tiles = polygon_tiles.withColumn(
            name,
            explode(
                sequence(
                    tile_index(low - buffer, zoom), tile_index(high + buffer, zoom)
                )
            ),
        )
    return polygon_tiles


def zone_vector_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_zoom: int = 4,
    max_zoom: int = 8,
) -> DataFrame:
    """Export scored ZIP zones as vector tiles, an alternative to GeoJSON documents too large for a browser.

    Writes ``{output}/{zoom}/{x}/{y}.mvt`` and the TileJSON metadata ``{output}/tiles.json``, and returns one row
    per tile. Polygons are simplified to about half a screen pixel and clipped before being grouped by tile.
    """
    output = resolve_output_folder(spark, output)
    tile_keys = ["zoom", "tile_x", "tile_y"]
    metrics = {"avg": F.round("avg", 4), **{band: col(band) for band in BAND_COLUMNS}}
    metrics["percentage_1"] = F.round(worst_band_percentage(), 2)
    properties = struct(
        pad_zip().alias("zipcode"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    scored_zones = (
        read_zone_summary(spark, source)
        .where("avg IS NOT NULL")
        .select("gid", properties.alias("properties"))
    )

    polygon_tiles = _explode_to_tiles(
        _read_zone_polygons(spark, source), min_zoom, max_zoom
    )
    clipped = with_computed_columns(
        polygon_tiles, rings=drawn_rings("geom.coordinates", *tile_keys)
    ).where("size(rings) > 0")
    features = clipped.groupBy(*tile_keys, "gid").agg(
        flatten(sort_array(collect_list("rings"))).alias("rings")
    )
    sorted_features = sort_array(
        collect_list(struct(col("gid").alias("id"), "rings", "properties"))
    )
    tiles = (
        features.join(scored_zones, "gid")
        .groupBy(*tile_keys)
        .agg(sorted_features.alias("features"))
    )
    files = materialize(
        tiles.select(
            *tile_keys,
            size("features").alias("n_zones"),
            expr("size(flatten(flatten(features.rings))) div 2").alias("n_vertices"),
            format_string("%s/%s/%s.mvt", *tile_keys).alias("file_name"),
            encode_tile(lit(TILE_LAYER), "features").alias("file_text"),
        )
    )
    write_files(files, output)
    layer = {
        "id": TILE_LAYER,
        "fields": {"zipcode": "String", **dict.fromkeys(metrics, "Number")},
    }
    tileset = {
        "tiles": ["{z}/{x}/{y}.mvt"],
        "minzoom": min_zoom,
        "maxzoom": max_zoom,
        "vector_layers": [layer],
    }
    storage.write_json(f"{output}/tiles.json", {"tilejson": "3.0.0", **tileset})
    return files.withColumn("n_bytes", length("file_text")).drop("file_text")
