"""Hexagon count files: JSON arrays of ``{hex, count}``, two per defect.

``{malady}_areas.json`` counts the properties with the defect; ``all_{malady}_areas.json`` counts all those checked.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    substr,
    when,
)

from roofatlas import storage
from roofatlas.functions.text import (
    unescape_file_name,
    source_file_name,
    escape_file_name,
)
from roofatlas.operators.computed import with_computed_columns
from roofatlas.sources.schemas import SCHEMAS, empty_table

TOTALS_PREFIX = "all_"
_SUFFIX = "_areas.json"


def count_file_name(stem: Column) -> Column:
    """Build the file name for the stem ``{malady}`` or ``all_{malady}``."""
    return escape_file_name(concat(stem, lit(_SUFFIX)))


def read_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all count files in `folder` as the ``hex_tallies`` table.

    If a defect's name itself starts with ``all_``, its positive counts are also read as totals for the unprefixed name.
    """
    folder = storage.qualify_path(spark, folder)
    file_names = {name for name in storage.file_names(folder) if name.endswith(_SUFFIX)}
    if not file_names:
        return empty_table(spark, SCHEMAS["hex_tallies"])
    records = spark.read.json(
        storage.escape_glob(folder),
        schema="hex string, count bigint",
        multiLine=True,
        mode="FAILFAST",
        pathGlobFilter=f"*{_SUFFIX}",
    )
    stem = col("stem")
    with_stem = with_computed_columns(
        records,
        stem=regexp_extract(source_file_name(), rf"(?s)(.*){re.escape(_SUFFIX)}", 1),
    )
    has_totals = stem.isin(
        [
            name.removesuffix(_SUFFIX)
            for name in file_names
            if TOTALS_PREFIX + name in file_names
        ]
    )
    is_total_flags = when(~stem.startswith(TOTALS_PREFIX), lit([False])).when(
        has_totals, lit([False, True])
    )
    counts = with_stem.withColumn(
        "is_total", explode(is_total_flags.otherwise(lit([True])))
    )
    defect = substr(
        unescape_file_name(stem),
        when(col("is_total"), len(TOTALS_PREFIX) + 1).otherwise(1),
    )
    return counts.select("hex", defect.alias("malady"), "is_total", "count")
