"""Compute rates for mapping from per-location counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from roofatlas.functions.cells import DEFAULT_RESOLUTION
from roofatlas.functions.numbers import round_to_hundredths
from roofatlas.operators.hexgrid import with_neighbours
from roofatlas.scratch import materialize

# A location is shown only if its rate is based on more than this many observations.
MIN_SUPPORT = 10


def compute_supported_rates(
    counts: DataFrame, positives_col: str, rate_col: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Keep rows whose ``count`` exceeds `min_support` and add `rate_col`: `positives_col` / ``count``, to two decimals.

    The result is materialized because the downstream colour scale reads it twice.
    """
    supported = counts.where(col("count") > min_support)
    return materialize(
        supported.withColumn(
            rate_col, round_to_hundredths(try_divide(positives_col, "count"))
        )
    )


def with_ring_sums(
    cells: DataFrame,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Sum `value_cols` over each cell and its neighbours, given one row per group and ``cell``.

    The output has the original values, their sums as ``ring_{column}``, and the number of rows summed as ``n_near``.
    Each row is exploded to its neighbours, so a single aggregation replaces a self-join. `cells` is read twice.
    """
    centre_rows = cells.select(*by, "cell", *value_cols, lit(True).alias("_own"))
    neighbour_rows = with_neighbours(cells, resolution).select(
        *by, "neighbour", *value_cols, lit(False)
    )
    aggregated = (
        centre_rows.union(neighbour_rows)
        .groupBy(*by, "cell")
        .agg(
            F.max("_own").alias("_own"),
            count("*").cast("int").alias("n_near"),
            *(
                F.max(when(col("_own"), col(column))).alias(column)
                for column in value_cols
            ),
            *(F.sum(column).alias(f"ring_{column}") for column in value_cols),
        )
    )
    return aggregated.where("_own").drop("_own")
