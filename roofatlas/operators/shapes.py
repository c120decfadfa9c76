"""Derive bounding boxes, centre points and edges from DataFrames with a ``geom`` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    flatten,
    get,
    transform,
)

from roofatlas.functions.geometry import (
    USABLE_STATUSES,
    audit_geometry,
    edge_list,
    inspect_geometry,
)
from roofatlas.operators.computed import with_computed_columns, with_struct_fields


def with_bounding_box(df: DataFrame) -> DataFrame:
    """Add the bounding box of ``geom`` in the JVM. Keeps all usable geometries, and possibly some unusable ones."""
    vertices = flatten(flatten("geom.coordinates"))
    xs = transform(vertices, lambda xy: get(xy, 0))
    ys = transform(vertices, lambda xy: get(xy, 1))
    coords_df = with_computed_columns(df, _xs=xs, _ys=ys)
    bbox = {"west": array_min("_xs"), "south": array_min("_ys")}
    bbox |= {"east": array_max("_xs"), "north": array_max("_ys")}
    in_bounds = "-180 <= west AND east <= 180 AND -90 <= south AND north <= 90"
    return with_computed_columns(coords_df, **bbox).drop("_xs", "_ys").where(in_bounds)


def with_structural_status(df: DataFrame) -> DataFrame:
    """Add the structural ``status`` of ``geom`` and its bounding box (``west``, ``south``, ``east``, ``north``)."""
    return with_struct_fields(df, inspect_geometry("geom"))


def filter_usable_shapes(df: DataFrame) -> DataFrame:
    """Keep rows with a usable geometry, including self-intersecting ones, and add their bounding boxes."""
    return (
        with_structural_status(df)
        .where(col("status").isin(*USABLE_STATUSES))
        .drop("status")
    )


def with_validity_status(df: DataFrame) -> DataFrame:
    """Like `with_structural_status`, but distinguish 'self_crossing' from 'ok' and add ``area`` for 'ok' rows."""
    return with_struct_fields(df, audit_geometry("geom"))


def filter_valid_polygons(df: DataFrame) -> DataFrame:
    """Keep usable polygons that do not self-intersect, and add their bounding boxes and well-defined ``area``."""
    return with_validity_status(df).where(col("status") == "ok").drop("status")


def with_bbox_centre(shapes: DataFrame) -> DataFrame:
    """Add the centre of each row's bounding box as ``longitude`` and ``latitude``."""
    return shapes.selectExpr(
        "*", "(west + east) / 2 AS longitude", "(south + north) / 2 AS latitude"
    )


def explode_edges(shapes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``edge`` of the usable shapes, oriented with the interior on its left."""
    return shapes.select(*keep_cols, explode(edge_list("geom")).alias("edge"))
