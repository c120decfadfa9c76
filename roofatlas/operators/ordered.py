"""Running totals and lags over groups that are too large for a single task.

A regular window shuffles each group to one task. These functions range-partition the rows into blocks, run the window
within each block, and carry state between blocks using one summary row per block. Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, spark_partition_id, struct

from roofatlas.operators.lookup import Lookup
from roofatlas.scratch import materialize


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries come from sampling, so materialize the blocks before anything depends on them.
    return materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_block", spark_partition_id())
    )


def with_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add the sum of `weight_col` over the group's preceding rows as ``before``, and over the whole group as ``total``.

    `order_by` must be unique within a group.
    """
    blocks = _range_partition(df, by, order_by)
    block_sums = blocks.groupBy(*by, "_block").agg(F.sum(weight_col).alias("_sum"))
    group_window = Window.partitionBy(*by)
    preceding_sum = F.sum("_sum").over(group_window.orderBy("_block")) - col("_sum")
    block_offsets = block_sums.select(
        *by,
        "_block",
        preceding_sum.alias("before"),
        F.sum("_sum").over(group_window).alias("total")
    )
    block_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = Lookup.of(block_offsets).join(blocks, [*by, "_block"])
    return joined.withColumn(
        "before", col("before") + F.sum(weight_col).over(block_window) - col(weight_col)
    ).drop("_block")


def rank_distinct_values(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct value of `column`.

    ``n_equal`` counts the group's rows with that value, ``before`` those with a lower value, and ``total`` all of them.
    """
    counts = df.groupBy(*by, column).agg(count("*").alias("n_equal"))
    return with_running_total(counts, by, [column], "n_equal")


def with_previous_row(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the preceding row's `order_by` and `columns` as the struct ``previous``, or null for a group's first row."""
    blocks = _range_partition(df, by, order_by)
    row_struct = struct(*order_by, *columns)
    last_rows = blocks.groupBy(*by, "_block").agg(F.max(row_struct).alias("_last"))
    lag_across_blocks = lag("_last").over(Window.partitionBy(*by).orderBy("_block"))
    previous_block_rows = last_rows.select(
        *by, "_block", lag_across_blocks.alias("previous")
    )
    lag_within_block = lag(row_struct).over(
        Window.partitionBy(*by, "_block").orderBy(*order_by)
    )
    joined = Lookup.of(previous_block_rows).join(blocks, [*by, "_block"])
    return joined.withColumn("previous", coalesce(lag_within_block, "previous")).drop(
        "_block"
    )
