"""Read input tables by name.

A source folder stores each table as ``{name}.parquet``. Tables that are delivered as raw files may instead be stored
as a ``{name}`` folder of those files, so every job can run on either format.
"""

from pyspark.sql import DataFrame, SparkSession

from roofatlas import hadoop_files, storage
from roofatlas.sources.count_files import read_count_files
from roofatlas.sources.point_files import read_point_lines
from roofatlas.sources.result_files import read_folder
from roofatlas.sources.schemas import SCHEMAS
from roofatlas.sources.score_files import read_score_files
from roofatlas.sources.shape_files import read_shape_files

_FILE_READERS = {
    "hex_tallies": read_count_files,
    "point_lines": read_point_lines,
    "unit_scores": read_score_files,
    "zone_files": read_folder,
    "zone_shapes": read_shape_files,
}


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether `source` contains the table, either as Parquet or as raw files."""
    folder = f"{storage.qualify_path(spark, source)}/{name}"
    return hadoop_files.exists(f"{folder}.parquet") or (
        name in _FILE_READERS and hadoop_files.exists(folder)
    )


def get_raw_folder(spark: SparkSession, source: str, name: str) -> str | None:
    """Return the folder containing the table's raw files, or None if the table is stored as Parquet."""
    if not has_table(spark, source, name):
        raise FileNotFoundError(f"{source} holds no table {name!r}")
    folder = f"{storage.qualify_path(spark, source)}/{name}"
    return None if hadoop_files.exists(f"{folder}.parquet") else folder


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from `source` using its declared schema."""
    if folder := get_raw_folder(spark, source, name):
        return _FILE_READERS[name](spark, folder)
    location = f"{storage.qualify_path(spark, source)}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(storage.escape_glob(location))


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a file stream, including files that are added later."""
    folder = storage.qualify_path(spark, source)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the table can be either a single file or a folder.
    return reader.parquet(f"{storage.escape_glob(folder)}/{{{name}.parquet}}")
