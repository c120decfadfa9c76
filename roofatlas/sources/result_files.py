"""Zone summary result files: one ``{gid}_{zip}.csv`` per zone, with a header and at most one data line."""

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from roofatlas import storage
from roofatlas.functions.numbers import DECIMAL_PATTERN, finite_or_null
from roofatlas.functions.scores import BAND_COLUMNS
from roofatlas.functions.text import escape_file_name
from roofatlas.functions.zipcodes import pad_zip, zip_region
from roofatlas.operators.computed import with_computed_columns
from roofatlas.sources.schemas import SCHEMAS, empty_table

RESULT_COLUMNS = ("gid", "zcta5ce10", "avg", *BAND_COLUMNS)
# Subfolder of the results folder that stores run metadata.
METADATA_FOLDER = ".runs"

_RESULT_NAME_PATTERN = r"\A([0-9]{1,18})_([0-9]{1,18})\.csv\z"
_RESULT_LINE_PATTERN = (
    rf"\A[0-9]+,[0-9]+,(?:{DECIMAL_PATTERN})?(?:,[0-9]+){{{len(BAND_COLUMNS)}}}\z"
)


def _read_superseded(folder: str) -> set[str]:
    location = f"{folder}/{METADATA_FOLDER}/superseded.json"
    return (
        set(json.loads(storage.read_text(location)))
        if storage.exists(location)
        else set()
    )


def mark_superseded(
    folder: str, outdated_names: Iterable[str], current_names: Iterable[str]
) -> None:
    """Record result files that were replaced by a file with a different name, so that `read_folder` skips them.

    Files from earlier runs are never deleted; ``{folder}/.runs/superseded.json`` lists those that are safe to delete.
    """
    superseded_names = (_read_superseded(folder) | set(outdated_names)) - set(
        current_names
    )
    if superseded_names != _read_superseded(folder):
        storage.write_json(
            f"{folder}/{METADATA_FOLDER}/superseded.json", sorted(superseded_names)
        )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every non-superseded file in `folder` as the ``zone_files`` table.

    Spark's built-in readers are not used because they skip empty and hidden files.
    """
    folder = storage.qualify_path(spark, folder)
    names = sorted(set(storage.file_names(folder)) - _read_superseded(folder))
    if not names:
        return empty_table(spark, SCHEMAS["zone_files"])

    def read_file_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [
                storage.read_text(f"{folder}/{name}")
                for name in batch["file_name"].to_pylist()
            ]
            yield batch.append_column(
                "file_text", pa.array(contents, batch["file_name"].type)
            )

    return spark.createDataFrame(pa.table({"file_name": names})).mapInArrow(
        read_file_contents, SCHEMAS["zone_files"]
    )


def with_result_metadata(files: DataFrame) -> DataFrame:
    """Add ``n_lines``, plus the ``gid`` and zero-padded ``zipcode`` from the file name (null for non-result files)."""
    text = col("file_text")
    gid, zipcode = (
        nullif(regexp_extract("file_name", _RESULT_NAME_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    has_unterminated_line = (text != "") & ~text.endswith("\n")
    n_lines = regexp_count(text, lit("\n")) + has_unterminated_line.cast("bigint")
    return with_computed_columns(
        files, gid=gid.cast("bigint"), zipcode=pad_zip(zipcode), n_lines=n_lines
    )


def filter_result_files(files: DataFrame) -> DataFrame:
    """Apply `with_result_metadata` and keep only result files; ``is_empty`` flags those with no data line."""
    return (
        with_result_metadata(files)
        .where(col("gid").isNotNull())
        .withColumn("is_empty", col("n_lines") < 2)
    )


def parse_data_lines(files: DataFrame) -> DataFrame:
    """Parse the data lines of all result files into typed columns; ``is_sound`` flags the well-formed lines."""
    line_array = split(regexp_replace("file_text", r"\r?\n\z", ""), r"\r?\n")
    lines = files.where(col("file_name").rlike(_RESULT_NAME_PATTERN)).select(
        "file_name", posexplode(line_array).alias("n", "line")
    )
    fields = split("line", ",")
    gid, zipcode, mean, *counts = (
        get(fields, position) for position in range(len(RESULT_COLUMNS))
    )
    typed_df = with_computed_columns(
        lines.where("n > 0"),
        gid=gid.try_cast("bigint"),
        zcta5ce10=pad_zip(zipcode),
        avg=finite_or_null(mean.try_cast("double")),
        no_avg=mean == "",
        **{name: count.try_cast("bigint") for name, count in zip(BAND_COLUMNS, counts)},
    )
    in_range_expr = " AND ".join(
        [
            "(no_avg OR avg IS NOT NULL)",
            *(f"{name} IS NOT NULL" for name in ("gid", *BAND_COLUMNS)),
        ]
    )
    return typed_df.select(
        "file_name",
        (col("n") + 1).cast("bigint").alias("line_no"),
        zip_region().alias("region"),
        *RESULT_COLUMNS,
        col("line").alias("line_text"),
        (col("line").rlike(_RESULT_LINE_PATTERN) & expr(in_range_expr)).alias(
            "is_sound"
        ),
    )


def parse_zone_statistics(files: DataFrame) -> DataFrame:
    """Return the well-formed rows of `parse_data_lines`. Values come from the line, not the file name."""
    return parse_data_lines(files).where("is_sound").drop("line_text", "is_sound")


def to_result_files(results: DataFrame) -> DataFrame:
    """Format each zone result as a file name and CSV text; a zone with ``n_rows`` of 0 gets a header-only file."""
    values = (coalesce(col(name).cast("string"), lit("")) for name in RESULT_COLUMNS)
    line = when(
        col("n_rows") > 0, concat(concat_ws(",", *values), lit("\n"))
    ).otherwise("")
    return results.select(
        "gid",
        escape_file_name(format_string("%s_%s.csv", "gid", "zcta5ce10")).alias(
            "file_name"
        ),
        concat(lit(",".join(RESULT_COLUMNS) + "\n"), line).alias("file_text"),
    )
