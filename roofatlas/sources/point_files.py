"""Readers for CSV exports of property points, ``{export}/{number}.csv``, each with its own column order.

Files are read as numbered lines and parsed against their own header, so that a malformed line can be quarantined with
its text and line number, and any number of column layouts can be handled in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

from roofatlas import storage
from roofatlas.functions.numbers import parse_decimal, parse_integer
from roofatlas.functions.positions import is_valid_position
from roofatlas.functions.text import split_csv_line, csv_value, source_file_path
from roofatlas.operators.computed import with_computed_columns
from roofatlas.operators.lookup import Lookup
from roofatlas.scratch import materialize

REQUIRED_COLUMNS = ("property_id", "latitude", "longitude")
POINT_COLUMNS = (*REQUIRED_COLUMNS, "area_malady")
REJECT_COLUMNS = ("file_name", "line_no", "line_text", "status")
SCAN_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

EXPORT_NAME_EXPR = "substring_index(file_name, '/', 1) AS export_name"


def with_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Return each scanned line with its file path relative to `folder` and the start offset of its input split."""
    relative_path = substr(
        regexp_replace(source_file_path(), storage.SCHEME_AUTHORITY_PATTERN, ""),
        lit(len(storage.strip_scheme_and_host(folder)) + 2),
    )
    return text_df.select(
        relative_path.alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines of each file without sorting them, producing the ``point_lines`` table.

    `lines` must come from `with_file_metadata` and still be in scan order.
    """
    lines = materialize(lines.withColumn("place", monotonically_increasing_id()))
    splits = lines.groupBy("file_name", "split").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    preceding_line_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("n")
    offset_lookup = Lookup.of(
        splits.select(
            "file_name",
            "split",
            (preceding_line_count + 1 - col("first")).alias("shift"),
        )
    )
    return offset_lookup.join(lines, ["file_name", "split"]).selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    )


def read_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all CSV files under `folder` as the ``point_lines`` table."""
    folder = storage.qualify_path(spark, folder)
    return with_line_numbers(
        with_file_metadata(
            spark.read.options(**SCAN_OPTIONS).text(storage.escape_glob(folder)), folder
        )
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines like `read_point_lines`, from either a folder or a single file with any name."""
    folder, _, name = storage.qualify_path(spark, path).rpartition("/")
    if name not in storage.file_names(folder):
        return read_point_lines(spark, path)
    return with_line_numbers(
        with_file_metadata(
            spark.read.text(storage.escape_glob(f"{folder}/{name}")), folder
        )
    )


def export_names(lines: DataFrame) -> DataFrame:
    """Return the ``export_name`` of each file, including files that contain no points."""
    return lines.where("line_no = 1").selectExpr(EXPORT_NAME_EXPR)


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each valid header's column ``names`` and the 1-based position of each point column (0 if absent)."""
    headers = with_computed_columns(
        lines.where("line_no = 1"),
        names=transform(split_csv_line(col("line_text")), csv_value),
    )
    for name in columns[: len(REQUIRED_COLUMNS)]:
        headers = headers.where(size("names") - size(array_remove("names", name)) == 1)
    positions = {
        f"{canonical_name}_at": array_position("names", name).cast("int")
        for canonical_name, name in zip(POINT_COLUMNS, columns)
    }
    return headers.select("file_name", "names").withColumns(positions)


def _line_status() -> Column:
    return (
        when(col("names").isNull(), "bad_header")
        .when(~array_size("fields").eqNullSafe(array_size("names")), "bad_fields")
        .when(~is_valid_position(), "bad_position")
        .when(col("property_id").isNull() & (col("property_id_text") != ""), "bad_id")
        .otherwise("ok")
    )


def split_lines(
    lines: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return each non-empty data line with its ``fields``, header ``names``, `POINT_COLUMNS` and ``status``.

    `required_columns` gives the header names of the ID, latitude and longitude columns.
    """
    header_lookup = Lookup.of(
        _parse_headers(
            lines, [*required_columns, *POINT_COLUMNS[len(required_columns) :]]
        )
    )
    data_lines = header_lookup.join(
        lines.where("line_no != 1 AND line_text != ''"), ["file_name"], "left"
    )
    fields_df = with_computed_columns(
        data_lines, fields=split_csv_line(col("line_text"))
    )
    raw_values_df = fields_df.withColumns(
        {
            f"{name}_text": csv_value(expr(f"get(fields, {name}_at - 1)"))
            for name in POINT_COLUMNS
        }
    )
    typed_df = with_computed_columns(
        raw_values_df,
        property_id=parse_integer(col("property_id_text")),
        **{name: parse_decimal(col(f"{name}_text")) for name in POINT_COLUMNS[1:]},
    )
    return typed_df.withColumn("status", _line_status())


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into its ``export_name``, ``status`` and values (null unless status is 'ok')."""
    value_exprs = (
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in POINT_COLUMNS
    )
    return split_lines(lines).selectExpr(
        "file_name", "line_no", "line_text", EXPORT_NAME_EXPR, "status", *value_exprs
    )
