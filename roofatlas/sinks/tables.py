"""Parquet tables that are fully overwritten on each write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roofatlas.sinks.versioned import VersionedTable

# Placeholder partition column for unpartitioned tables.
_DEFAULT_PARTITION = "all_rows"


def write_table(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Atomically overwrite the table in `folder` and return the stored rows.

    The `partition_by` column must not be null. It is read back with its declared type, so '0' stays a string.
    """
    output_df = df if partition_by else df.withColumn(_DEFAULT_PARTITION, lit(True))
    table = VersionedTable.like(output_df, folder, partition_by or _DEFAULT_PARTITION)
    table.replace_partitions(output_df, emptied=table.partitions())
    return table.read().drop(_DEFAULT_PARTITION)


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of a table or of the layers written by a job."""
    return VersionedTable.open(spark, folder).read().drop(_DEFAULT_PARTITION)


def rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance rows so that a small partition becomes one file, while a large one is still written by many tasks."""
    return df.hint("rebalance", partition_by)
