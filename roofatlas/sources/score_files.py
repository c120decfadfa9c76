"""Readers for carrier score files, one ``scores_{carrier}.csv`` each. The carrier appears only in the file name."""

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, regexp_extract
from pyspark.sql.types import StructType

from roofatlas import storage
from roofatlas.functions.text import unescape_file_name
from roofatlas.sources.headed_csv import read_csv_with_headers
from roofatlas.sources.schemas import SCHEMAS

_CSV_SCHEMA = "unit_id bigint, unit_latitude double, unit_longitude double, score_binned int, scored_at timestamp"


def _list_score_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in storage.file_names(storage.qualify_path(spark, folder))
        if fnmatchcase(name, "scores_*.csv")
    ]


def _carrier_from_file_name() -> Column:
    return unescape_file_name(
        regexp_extract("file_name", r"(?s)\Ascores_(.*)\.csv\z", 1)
    ).alias("carrier")


def carriers_with_files(spark: SparkSession, folder: str) -> DataFrame:
    file_names = lit(_list_score_files(spark, folder)).cast("array<string>")
    return (
        spark.range(1)
        .select(explode(file_names).alias("file_name"))
        .select(_carrier_from_file_name())
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    paths = [f"{folder}/{name}" for name in _list_score_files(spark, folder)]
    scores_df = read_csv_with_headers(
        spark, paths, _CSV_SCHEMA, optional=["scored_at"]
    ).withColumn("carrier", _carrier_from_file_name())
    return scores_df.select(
        *StructType.fromDDL(SCHEMAS["unit_scores"]).names, "unreadable"
    )


def read_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all score files in `folder` as the ``unit_scores`` table, dropping malformed lines.

    ``scored_at`` is the only optional column. Use `read_malformed_score_lines` to get the dropped lines.
    """
    return _read_lines(spark, folder).where("unreadable IS NULL").drop("unreadable")


def read_malformed_score_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines with a value that does not match its column type, partially parsed and with a ``reason``."""
    return (
        _read_lines(spark, folder)
        .where("unreadable IS NOT NULL")
        .withColumnRenamed("unreadable", "reason")
    )
