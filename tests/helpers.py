"""Test helpers for building input tables and comparing results regardless of row order."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roofatlas import storage
from roofatlas.sources.schemas import SCHEMAS


def write_rows(path, table_name, rows):
    """Write tuples as a Parquet file with the schema of the input table `table_name`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder, **tables):
    """Write the given tables to a source folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            f"{folder}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_point_files(folder, lines):
    for line in sorted(lines, key=lambda line: line.line_no):
        (folder / line.file_name).parent.mkdir(parents=True, exist_ok=True)
        with (folder / line.file_name).open("a", encoding="utf-8") as file:
            print(line.line_text, file=file)


def as_tuples(rows):
    return [tuple(vars(row).values()) for row in rows]


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _parse_features(row):
    return tuple(
        (
            json.loads(value)
            if isinstance(value, str) and value.startswith('{"type":"Feature"')
            else value
        )
        for value in row
    )


def _sort_key(row):
    non_float_values = [
        json.dumps(v, sort_keys=True) if isinstance(v, dict) else str(v)
        for v in row
        if not isinstance(v, float)
    ]
    return non_float_values, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual, expected = (
        sorted(map(_parse_features, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"of {len(actual)} rows, got {str(actual_row)[:400]}; of {len(expected)}, expected {str(expected_row)[:400]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def read_json_lines(folder):
    return [
        json.loads(line)
        for file in sorted(Path(folder).glob("*.json"))
        for line in file.read_text().splitlines()
    ]


def read_published_layers(folder):
    """Return the records of each published layer, resolving locations through index.json as a viewer would."""
    index = json.loads(Path(folder, "index.json").read_text())
    return {
        name: read_json_lines(Path(folder, location))
        for name, location in index.items()
    }


def count_stored_rows(folder):
    """Count the rows in all Parquet files under a folder, including files that are no longer referenced."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def as_cluster(spark, folder):
    """Mock a YARN cluster session whose checkpoint directory is `folder`, given without a URI scheme."""
    original_get = spark.conf.get

    def mock_get(name, *default):
        return (
            str(folder)
            if name == "spark.checkpoint.dir"
            else original_get(name, *default)
        )

    with mock.patch.object(spark.sparkContext, "master", "yarn"), mock.patch.object(
        spark.conf, "get", mock_get
    ):
        yield


def spark_only_uri(spark, path):
    """Return a ViewFS URI for the local `path`, which Spark can open but PyArrow cannot."""
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./disk", "file:///"
    )
    return f"viewfs://store/disk{path}"


def physical_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(location, after_writing=False):
    """Raise `SimulatedCrash` just before (or after) a job writes a JSON file whose path contains `location`."""
    write_json = storage.write_json

    def crashing_write_json(path, value):
        if location not in path or after_writing:
            write_json(path, value)
        if location in path:
            raise SimulatedCrash

    with mock.patch(
        "roofatlas.sinks.versioned.storage",
        wraps=storage,
        write_json=crashing_write_json,
    ):
        yield
