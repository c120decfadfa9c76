"""Persisted tables of carriers' scores: all delivered rows, and the latest row for each unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from roofatlas.functions.numbers import finite_or_null
from roofatlas.functions.positions import is_valid_position
from roofatlas.functions.scores import is_low_bin
from roofatlas.plans.units import POSITION_RENAMES, list_carriers, read_units
from roofatlas.scratch import resolve_output_folder
from roofatlas.sinks.change_log import ChangeLog, key_bucket
from roofatlas.sinks.versioned import VersionedTable
from roofatlas.sources.schemas import SCHEMAS, empty_table
from roofatlas.sources.score_files import read_malformed_score_lines
from roofatlas.sources.tables import get_raw_folder

UNIT_KEY = ["carrier", "unit_id"]
# A unit's current row is the maximum by these columns, with nulls sorting first.
_RECENCY_ORDER = ["scored_at", "score_binned", "unit_latitude", "unit_longitude"]

_LOADED_SCHEMA = "unit_id bigint, carrier string, latitude double, longitude double, score_binned int, scored_at timestamp"
_UNREADABLE_SCHEMA = f"{SCHEMAS['unit_scores']}, reason string"
_CURRENT_SCHEMA = "carrier string, unit_id bigint, unit_latitude double, unit_longitude double, score_binned int, scored_at timestamp"


def loaded_units_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table that `ingest_carrier_files` maintains in the fully qualified `output` folder."""
    return VersionedTable(spark, f"{output}/units", _LOADED_SCHEMA, "carrier")


def ingest_carrier_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    carrier: str | None = None,
) -> DataFrame:
    """Load carriers' score files into ``{output}/units`` and return data quality metrics for each carrier in the table.

    Reloading a carrier overwrites only that carrier's partition, even if its file is now empty. Lines with an
    unparseable value are written to ``{output}/quarantine`` with the reason, and are excluded from the metrics.
    """
    output = resolve_output_folder(spark, output)
    carriers = list_carriers(spark, source, carrier)
    raw_folder = get_raw_folder(spark, source, "unit_scores")
    malformed = (
        read_malformed_score_lines(spark, raw_folder)
        if raw_folder
        else empty_table(spark, _UNREADABLE_SCHEMA)
    )
    quarantine = VersionedTable(
        spark, f"{output}/quarantine", _UNREADABLE_SCHEMA, "carrier"
    )
    quarantine.replace_partitions(
        malformed.where(col("carrier").isin(carriers)), emptied=carriers
    )
    table = loaded_units_table(spark, output)
    table.replace_partitions(
        read_units(spark, source, carrier).withColumnsRenamed(POSITION_RENAMES),
        emptied=carriers,
    )
    by_carrier = table.read().groupBy("carrier")
    return by_carrier.agg(
        count("*").alias("n_rows"),
        count_distinct("unit_id").alias("n_units"),
        count_if(col("unit_id").isNull()).alias("n_no_id"),
        count_if(~is_valid_position()).alias("n_bad_position"),
        count_if(col("score_binned").isNull()).alias("n_no_bin"),
        count_if(is_low_bin()).alias("n_low"),
        F.min("score_binned").alias("min_bin"),
        F.max("score_binned").alias("max_bin"),
    )


def current_rows(units: DataFrame) -> DataFrame:
    """Return the latest row for each unit. Uses a max aggregate, so row order and duplicates do not affect it."""
    identified_units = units.where(col("unit_id").isNotNull()).withColumns(
        {name: finite_or_null(col(name)) for name in POSITION_RENAMES}
    )
    latest = (
        identified_units.groupBy(*UNIT_KEY)
        .agg(F.max(struct(*_RECENCY_ORDER)).alias("row"))
        .select(*UNIT_KEY, "row.*")
    )
    return latest.select(*UNIT_KEY, *POSITION_RENAMES, "score_binned", "scored_at")


def current_units_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the table of each unit's current row in the fully qualified `output` folder."""
    return ChangeLog(
        spark,
        f"{output}/current_units",
        _CURRENT_SCHEMA,
        key_bucket(*UNIT_KEY),
        current_rows,
    )


def unidentified_units_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the table of deduplicated rows with a null ``unit_id`` in the fully qualified `output` folder."""
    return ChangeLog(
        spark,
        f"{output}/quarantine",
        SCHEMAS["unit_scores"],
        key_bucket("carrier"),
        DataFrame.distinct,
    )


def merge_unit_scores(updates: DataFrame, output: str) -> DataFrame:
    """Upsert `updates` into ``{output}/current_units`` and return that table. Only the incoming rows are written.

    Rows with a null ``unit_id`` go to ``{output}/quarantine``, deduplicated within and across deliveries.
    """
    spark = updates.sparkSession
    output = resolve_output_folder(spark, output)
    unidentified_units_table(spark, output).append(
        updates.where("unit_id IS NULL").distinct()
    )
    table = current_units_table(spark, output)
    table.append(current_rows(updates))
    return table.read()


def unit_score_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the score files in `source`, as a single batch, into the table of current unit scores in `output`."""
    return merge_unit_scores(
        read_units(spark, source), resolve_output_folder(spark, output)
    )
