"""Ingest CSV exports of property points, count them per hexagon, and map defect rates from the counts."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    expr,
    lit,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
)

from roofatlas.functions.cells import DEFAULT_RESOLUTION, to_hex
from roofatlas.functions.text import csv_value, escape_file_name
from roofatlas.operators.coloring import ColorScale
from roofatlas.operators.hexgrid import with_cell
from roofatlas.plans.defect_maps import (
    DEFECT_PALETTE,
    defect_layer,
    export_defect_layers,
    paired_tallies,
)
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.documents import write_count_arrays
from roofatlas.sinks.tables import write_table
from roofatlas.sinks.versioned import VersionedTable
from roofatlas.sources.count_files import count_file_name, read_count_files
from roofatlas.sources.point_files import (
    POINT_COLUMNS,
    REJECT_COLUMNS,
    export_names,
    parse_point_lines,
    read_csv_lines,
    split_lines,
)
from roofatlas.sources.tables import read_table

# The "{malady}_area" export lists properties with the defect; "all_{malady}_area" lists all properties checked for it.
_DEFECT_EXPORT_PATTERN = r"(?s)\A(.*)_area\z"


def count_points(
    lines: DataFrame, resolution: int = DEFAULT_RESOLUTION
) -> tuple[DataFrame, DataFrame]:
    """Return the counts per ``export_name`` and ``hex``, and the rejected lines, parsing each line only once.

    ``count`` is the number of points with a property id; ``n_files`` is the number of files with any point in the cell.
    """
    points = with_cell(parse_point_lines(lines), resolution)
    # Valid lines aggregate to one row per file and cell, while each rejected line forms its own group.
    reject_keys = (
        when(col("status") != "ok", col(name)).alias(name)
        for name in ("line_no", "line_text")
    )
    grouped = points.groupBy("export_name", "file_name", "cell", "status", *reject_keys)
    file_counts = materialize(grouped.agg(count("property_id").alias("count")))
    by_cell = file_counts.where("status = 'ok'").groupBy(
        "export_name", to_hex().alias("hex")
    )
    counts = by_cell.agg(F.sum("count").alias("count"), count("*").alias("n_files"))
    return counts, file_counts.where("status != 'ok'").select(*REJECT_COLUMNS)


def _count_exports(lines: DataFrame, output: str, resolution: int) -> DataFrame:
    counts, rejected = count_points(lines, resolution)
    write_table(rejected, f"{output}/quarantine")
    return counts.drop("n_files")


def _write_counts(
    counts: DataFrame, lines: DataFrame, file_name: Column, output: str
) -> None:
    """Write one count array per export with a non-null `file_name`. An export with no points gets an empty array."""
    records = counts.unionByName(
        export_names(lines), allowMissingColumns=True
    ).withColumn("file_name", file_name)
    write_count_arrays(records.where("file_name IS NOT NULL"), f"{output}/counts")


def ingest_point_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load point exports with differing column orders into one typed table, assigning a status to every line.

    Writes valid rows to ``{output}/points``, partitioned by export, and rejected rows to ``{output}/quarantine``.
    """
    output = resolve_output_folder(spark, output)
    is_ok = col("status") == "ok"
    parsed = parse_point_lines(read_table(spark, source, "point_lines"))
    parsed = materialize(parsed.withColumn("line_text", when(~is_ok, col("line_text"))))
    accepted = parsed.where(is_ok).select(
        "export_name", "file_name", "line_no", *POINT_COLUMNS
    )
    write_table(accepted, f"{output}/points", "export_name")
    write_table(parsed.where(~is_ok).select(*REJECT_COLUMNS), f"{output}/quarantine")
    return parsed.drop("line_text")


def hex_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Count the points of each export per hexagon.

    Writes the map-ready arrays to ``{output}/counts/{export}.json`` and the rejected lines to ``{output}/quarantine``.
    """
    output = resolve_output_folder(spark, output)
    lines = read_table(spark, source, "point_lines")
    counts = _count_exports(lines, output, resolution)
    _write_counts(
        counts, lines, escape_file_name(concat("export_name", lit(".json"))), output
    )
    return counts


def count_columns(
    lines: DataFrame,
    required_cols: Sequence[str],
    output: str,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Compute `hex_column_counts` for numbered CSV lines with a ``source`` column. `required_cols` is as in `split_lines`."""
    points = with_cell(split_lines(lines, required_cols), resolution)
    is_accepted = col("status").isin("ok", "bad_id")
    filled_flags = transform("fields", lambda field: ~csv_value(field).isin("", "NaN"))
    # Accepted lines with the same populated columns are aggregated, while each rejected line forms its own group.
    accepted_key = when(
        is_accepted, struct("cell", "names", filled_flags.alias("filled"))
    ).alias("kept")
    rejected_key = when(~is_accepted, struct(*REJECT_COLUMNS)).alias("rejected")
    line_counts = materialize(
        points.groupBy("source", accepted_key, rejected_key).count()
    )

    exploded = line_counts.select(
        "source",
        "count",
        "kept.*",
        posexplode("kept.names").alias("place", "column_name"),
    )
    is_first_occurrence = (
        array_position("names", col("column_name")) == col("place") + 1
    )
    countable = exploded.where(
        is_first_occurrence & ~col("column_name").isin("", *required_cols[1:])
    )
    counts = countable.groupBy("source", to_hex().alias("hex"), "column_name").agg(
        F.sum("count").alias("n_lines"),
        expr("sum(if(filled[place], count, 0))").alias("n_filled"),
    )

    sources = materialize(lines.select("source").distinct())
    rejected = line_counts.where("rejected IS NOT NULL").select("source", "rejected.*")
    quarantine = VersionedTable.like(rejected, f"{output}/quarantine", "source")
    quarantine.replace_partitions(
        rejected, emptied=[source for (source,) in sources.collect()]
    )
    id_counts = counts.where(col("column_name") == required_cols[0]).selectExpr(
        "source", "hex", "n_filled AS count"
    )
    file_name = escape_file_name(concat("source", lit(".json")))
    records = id_counts.unionByName(sources, allowMissingColumns=True).withColumn(
        "file_name", file_name
    )
    write_count_arrays(records, f"{output}/counts")
    return counts


def hex_column_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    id_column: str = "property_id",
    latitude_column: str = "latitude",
    longitude_column: str = "longitude",
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Index any CSV file or folder with a header row by hexagon, and count each column's non-empty values per cell.

    `source` is the file or folder path. Writes the id column's counts to ``{output}/counts/{source name}.json`` and the
    rejected lines to ``{output}/quarantine``. Rerunning overwrites the previous output for the same source name.
    """
    source_name = PurePosixPath(source).name.removesuffix(".csv")
    lines = read_csv_lines(spark, source).withColumn("source", lit(source_name))
    required_cols = [id_column, latitude_column, longitude_column]
    return count_columns(
        lines, required_cols, resolve_output_folder(spark, output), resolution
    )


def defect_hexes_from_point_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    vmin: float | None = None,
    vmax: float | None = None,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Build a coloured rate layer for each defect from its two point exports, via intermediate hexagon count files.

    Writes ``{output}/counts``, ``{output}/layers`` and ``{output}/quarantine``.
    """
    scale = ColorScale(DEFECT_PALETTE, vmin, vmax)
    output = resolve_output_folder(spark, output)
    lines = read_table(spark, source, "point_lines")
    stem = when(
        col("export_name").rlike(_DEFECT_EXPORT_PATTERN),
        regexp_extract("export_name", _DEFECT_EXPORT_PATTERN, 1),
    )
    _write_counts(
        _count_exports(lines, output, resolution), lines, count_file_name(stem), output
    )
    paired_counts = paired_tallies(read_count_files(spark, f"{output}/counts"))
    return export_defect_layers(
        defect_layer(paired_counts, "malady", scale), "malady", output, None
    )
