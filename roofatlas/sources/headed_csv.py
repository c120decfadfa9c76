"""CSV reader that resolves columns by header name.

Given a schema, Spark binds CSV columns by position, and would silently swap latitude and longitude in a file that
lists them in the other order.
"""

import csv
from collections import defaultdict
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from roofatlas import storage
from roofatlas.functions.text import source_file_name
from roofatlas.sources.schemas import empty_table

_MAX_CONCURRENT_HEADER_READS = 32


def _text(field: StructField, header: tuple[str, ...]) -> Column:
    return (
        col(f"_c{header.index(field.name)}")
        if field.name in header
        else lit(None).cast("string")
    )


def _cast_field(field: StructField, header: tuple[str, ...]) -> Column:
    text = _text(field, header)
    if isinstance(field.dataType, IntegralType):
        # DataFrame libraries write 3 as 3.0 in integer columns that contain nulls.
        text = regexp_replace(text, r"\.0*\s*\z", "")
    return text.try_cast(field.dataType).alias(field.name)


def _cast_error_reason(
    fields: Iterable[StructField], header: tuple[str, ...]
) -> Column:
    def describe_cast_error(field: StructField) -> Column:
        text = _text(field, header)
        reason = concat(
            lit(f"{field.name} is no {field.dataType.simpleString()}: "), text
        )
        return when(
            _cast_field(field, header).isNull() & ~trim(text).isin("", "NaN"), reason
        )

    return nullif(concat_ws("; ", *map(describe_cast_error, fields)), lit("")).alias(
        "unreadable"
    )


def _read_headers(files: list[str]) -> list[tuple[str, ...]]:
    """Read the column names of each file. Reads run concurrently because object store latency dominates."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        lines = list(pool.map(storage.read_first_line, files))
    return [tuple(name.strip() for name in next(csv.reader([line]))) for line in lines]


def read_csv_with_headers(
    spark: SparkSession,
    files: Iterable[str],
    schema: str,
    optional: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read the `schema` columns, plus ``file_name``, from CSV files whose column order may differ.

    Extra columns are ignored. A value that fails to cast becomes null and is reported in ``unreadable``. Raises
    `ValueError` before reading any rows if a file lacks a column that is not in `optional`. With `multi_line`, quoted
    values may contain line breaks, but each file is then read by a single task.
    """
    fields = StructType.fromDDL(schema).fields
    files, paths_by_header = [
        storage.qualify_path(spark, file) for file in files
    ], defaultdict(list)
    for file, header in zip(files, _read_headers(files)):
        missing = [
            field.name
            for field in fields
            if field.name not in header and field.name not in optional
        ]
        if missing:
            raise ValueError(
                f"{file} lacks the required column(s) {', '.join(missing)}"
            )
        paths_by_header[header].append(storage.escape_glob(file))

    dfs = []
    for header, paths in paths_by_header.items():
        raw_schema = ", ".join(
            f"_c{position} string" for position in range(len(header))
        )
        raw_df = spark.read.csv(
            paths, schema=raw_schema, header=True, escape='"', multiLine=multi_line
        )
        typed_columns = (_cast_field(field, header) for field in fields)
        dfs.append(
            raw_df.select(
                *typed_columns,
                source_file_name().alias("file_name"),
                _cast_error_reason(fields, header),
            )
        )
    return reduce(
        DataFrame.union,
        dfs,
        empty_table(spark, f"{schema}, file_name string, unreadable string"),
    )
