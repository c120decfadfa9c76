"""Deterministically partition documents into contiguous shards of roughly equal size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    shiftleft,
    spark_partition_id,
)

from roofatlas.llm.arrays import ROW_OVERHEAD_BYTES
from roofatlas.operators.ordered import with_running_total

_MAX_INT64 = 2**63 - 1


def _build_sort_keys(ranks: pa.Array, tiebreakers: pa.Array) -> np.ndarray:
    return np.rec.fromarrays(
        [ranks.to_numpy(), tiebreakers.to_numpy()],
        dtype=[("rank", "i8"), ("tie", "i8")],
    )


def partition_into_ordered_shards(
    docs: DataFrame, content_col: str, shard_bytes: int
) -> DataFrame:
    """Return ``shard``, ``doc_id`` and `content_col`, with one partition per shard, sorted by ascending id.

    Null ids sort last, and ties are broken by a content hash. Unlike range partitioning, the boundaries are computed
    from exact sizes rather than a sample. Only the boundaries are collected to the driver: 16 bytes per shard.
    """
    doc_id = col("doc_id").cast("long")
    # Including the input partition id lets a large number of identical rows be split across shards.
    tiebreaker = (
        shiftleft(shiftleft(doc_id.isNull().cast("long"), 32) + F.hash(content_col), 30)
        + spark_partition_id()
    )
    keyed_df = docs.select(
        doc_id,
        content_col,
        coalesce(doc_id, lit(_MAX_INT64)).alias("rank"),
        tiebreaker.alias("tie"),
    )
    n_bytes = F.sum(
        coalesce(octet_length(content_col), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    ).alias("n_bytes")
    offsets_df = with_running_total(
        keyed_df.groupBy("rank", "tie").agg(n_bytes), [], ["rank", "tie"], "n_bytes"
    )
    end_offset = col("before") + col("n_bytes")
    is_boundary = (col("before") % shard_bytes + col("n_bytes") >= shard_bytes) & (
        end_offset < col("total")
    )
    bounds = np.sort(
        _build_sort_keys(
            *offsets_df.where(is_boundary).select("rank", "tie").toArrow().columns
        )
    )
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(bounds)

    @arrow_udf("int")
    def assign_shard(ranks: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                broadcast_bounds.value, _build_sort_keys(ranks, tiebreakers)
            ),
            pa.int32(),
        )

    sharded_df = keyed_df.withColumn(
        "shard", assign_shard("rank", "tie")
    ).repartitionById(len(bounds) + 1, "shard")
    return sharded_df.sortWithinPartitions("rank", "tie").select(
        "shard", "doc_id", content_col
    )
