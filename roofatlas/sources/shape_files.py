"""Readers for downloaded zone boundaries: CSV files with a ``gid`` and GeoJSON text in ``st_asgeojson``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from roofatlas import storage
from roofatlas.functions.geojson import NESTING, geojson_header, parse_geometry
from roofatlas.functions.geometry import USABLE_STATUSES
from roofatlas.operators.computed import repartition_across_cores, with_computed_columns
from roofatlas.operators.shapes import with_structural_status
from roofatlas.sources.headed_csv import read_csv_with_headers
from roofatlas.sources.schemas import SCHEMAS


def read_shape_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files in `folder` as the ``zone_shapes`` table."""
    folder = storage.qualify_path(spark, folder)
    paths = [
        f"{folder}/{name}"
        for name in storage.file_names(folder)
        if name.endswith(".csv")
    ]
    return read_csv_with_headers(
        spark, paths, SCHEMAS["zone_shapes"], multi_line=True
    ).drop("file_name", "unreadable")


def parse_shapes(shapes: DataFrame) -> DataFrame:
    """Add ``geom``, its bounding box and a ``status``: 'missing', 'malformed', 'unsupported', 'unusable' or 'ok'."""
    geojson = col("st_asgeojson")
    header = col("_header")
    header_df = with_computed_columns(
        repartition_across_cores(shapes), _header=geojson_header(geojson)
    )
    parsed_df = with_computed_columns(
        header_df, geom=parse_geometry(geojson, header["type"])
    )
    status = (
        when(geojson.isNull() | (trim(geojson) == ""), "missing")
        .when(header.isNull(), "malformed")
        .when(header["type"].isNull() | ~header["type"].isin(*NESTING), "unsupported")
        .when(col("status").isin(*USABLE_STATUSES), "ok")
        .otherwise("unusable")
    )
    return (
        with_structural_status(parsed_df).withColumn("status", status).drop("_header")
    )
