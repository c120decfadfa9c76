"""Shared readers and transformations for insured units, the rows of insurers' (carriers') score files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from roofatlas.functions.cells import DEFAULT_RESOLUTION
from roofatlas.functions.positions import is_valid_position
from roofatlas.functions.scores import LOW_BIN_THRESHOLD, is_low_bin
from roofatlas.operators.hexgrid import with_cell
from roofatlas.sources.score_files import carriers_with_files
from roofatlas.sources.tables import get_raw_folder, read_table

POSITION_RENAMES = {"unit_latitude": "latitude", "unit_longitude": "longitude"}


def read_units(
    spark: SparkSession, source: str, carrier: str | None = None
) -> DataFrame:
    """Read the unit scores of `carrier`, or of all carriers if it is None."""
    units = read_table(spark, source, "unit_scores")
    return units if carrier is None else units.where(col("carrier") == carrier)


def list_carriers(
    spark: SparkSession, source: str, carrier: str | None = None
) -> list[str]:
    """List the carriers that `read_units` reads, including those whose file has no rows."""
    folder = get_raw_folder(spark, source, "unit_scores")
    carriers = (
        carriers_with_files(spark, folder)
        if folder
        else read_units(spark, source, carrier).select("carrier")
    )
    return [
        name for (name,) in carriers.distinct().collect() if carrier in (None, name)
    ]


def filter_geolocated_units(units: DataFrame) -> DataFrame:
    """Keep rows with a valid position, renaming the coordinate columns to ``latitude`` and ``longitude``."""
    return units.withColumnsRenamed(POSITION_RENAMES).where(is_valid_position())


def filter_countable_units(units: DataFrame) -> DataFrame:
    """Keep geolocated units with a non-null id. Only these count towards a rate; duplicate rows are each counted."""
    return filter_geolocated_units(units).where(col("unit_id").isNotNull())


def unit_count_aggregates(highest_low_bin: int = LOW_BIN_THRESHOLD) -> list[Column]:
    """Return the ``count`` and ``n_low`` aggregate expressions, so that both are computed in a single pass."""
    return [
        count("*").alias("count"),
        count_if(is_low_bin(highest_low_bin)).alias("n_low"),
    ]


def count_units_per_cell(
    units: DataFrame,
    group_cols: Sequence[str],
    resolution: int = DEFAULT_RESOLUTION,
    highest_low_bin: int = LOW_BIN_THRESHOLD,
) -> DataFrame:
    """Compute `unit_count_aggregates` for each group and ``cell``."""
    return (
        with_cell(filter_countable_units(units), resolution)
        .groupBy(*group_cols, "cell")
        .agg(*unit_count_aggregates(highest_low_bin))
    )
