"""Helpers for columns and rows that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row.

    With ``withColumn``, the optimizer inlines the expression into every downstream filter and join condition on the
    column. Using a generator prevents that predicate pushdown.
    """
    return df.select("*", inline(array(struct)))


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add named columns, evaluating each once per row. See `with_struct_fields`."""
    return with_struct_fields(
        df, F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def repartition_across_cores(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores.

    Spark sizes partitions by bytes, so it would otherwise process all the rows in a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *by)
