"""Spatially partition footprints into balanced blocks, so that queries on a few zones read only a few blocks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roofatlas import storage
from roofatlas.functions.documents import to_json_text
from roofatlas.functions.geometry import BBOX_COLUMNS, USABLE_STATUSES
from roofatlas.functions.numbers import array_sql
from roofatlas.functions.scores import extract_roof_score
from roofatlas.operators.computed import with_computed_columns
from roofatlas.operators.lookup import Lookup
from roofatlas.operators.shapes import (
    with_bbox_centre,
    with_structural_status,
    filter_usable_shapes,
)
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.tables import rebalance_for_write, read_output, write_table
from roofatlas.sources.tables import read_table

# Partition for footprints without a usable geometry. Regular blocks are numbered from 1.
_NO_BLOCK = 0
# At this sample size per block, no block has been observed to reach twice its target size.
_SAMPLES_PER_BLOCK = 256
_AXES = ("longitude", "latitude")


def _build_kd_splits(sample: np.ndarray, ids: np.ndarray, n_blocks: int) -> list[dict]:
    """Build a balanced k-d tree over the sample. Element ``n`` is the split between blocks ``n`` and ``n + 1``.

    Ties are broken by id, so even buildings with identical coordinates can be split.
    """
    splits = [{"by_latitude": False, "at": 0.0, "id": 0} for _ in range(n_blocks)]
    stack = [(0, n_blocks, np.arange(len(ids)))]
    while stack:
        low, high, indices = stack.pop()
        if high - low > 1 and len(indices):
            axis = int(
                np.argmax(
                    np.ptp(np.quantile(sample[indices], [0.1, 0.9], axis=0), axis=0)
                )
            )
            indices = indices[np.lexsort((ids[indices], sample[indices, axis]))]
            mid = (low + high) // 2
            n_left = -(-len(indices) * (mid - low) // (high - low))
            pivot = indices[n_left - 1]
            splits[mid] = {
                "by_latitude": bool(axis),
                "at": float(sample[pivot, axis]),
                "id": int(ids[pivot]),
            }
            stack += [(low, mid, indices[:n_left]), (mid, high, indices[n_left:])]
    return splits


def _with_block(footprints: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``block``. Splits come from a fixed-size sample, as in range partitioning, but this one is deterministic."""
    df = with_bbox_centre(footprints)
    hash_ordered = (
        df.where("west IS NOT NULL")
        .select("footprint_id", *_AXES)
        .orderBy(xxhash64("footprint_id"))
    )
    ids, *coords = (
        column.to_numpy()
        for column in hash_ordered.limit(n_blocks * _SAMPLES_PER_BLOCK)
        .toArrow()
        .columns
    )
    splits_sql = array_sql(
        _build_kd_splits(np.column_stack(coords), ids, n_blocks),
        "struct<by_latitude: boolean, at: double, id: long>",
    )

    df = df.withColumn(
        "_range", struct(lit(0).alias("low"), lit(n_blocks).alias("high"))
    )
    low = col("_range.low")
    high = col("_range.high")
    mid = expr("int((_range.low + _range.high) div 2)")
    split = expr(splits_sql)[mid]
    coord = when(split["by_latitude"], col("latitude")).otherwise(col("longitude"))
    is_right = (
        (mid == low)
        | (coord > split["at"])
        | ((coord == split["at"]) & (col("footprint_id") > split["id"]))
    )
    next_range = when(is_right, mid).otherwise(low).alias("low"), when(
        is_right, high
    ).otherwise(mid).alias("high")
    for _ in range((n_blocks - 1).bit_length()):
        df = (
            with_computed_columns(df, _next=struct(*next_range))
            .drop("_range")
            .withColumnRenamed("_next", "_range")
        )
    return df.select(
        *footprints.columns,
        when(col("west").isNull(), _NO_BLOCK).otherwise(high).alias("block"),
    )


def _map_blocks_to_zones(blocks: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``gid``/``block`` pairs whose bounding boxes intersect. Collects at most ``n_blocks`` rows to the driver."""
    bboxes = [row.asDict() for row in blocks.select("block", *BBOX_COLUMNS).collect()]
    bboxes_sql = array_sql(
        bboxes,
        f"struct<block: int, {', '.join(f'{side}: double' for side in BBOX_COLUMNS)}>",
    )
    intersects = "box.west <= east AND west <= box.east AND box.south <= north AND south <= box.north"
    return filter_usable_shapes(zones).selectExpr(
        "gid", f"explode(filter({bboxes_sql}, box -> {intersects}).block) AS block"
    )


@dataclass(frozen=True)
class FootprintStore:
    """The output of `footprint_spatial_store`: footprint ``rows`` partitioned by block, and the block ``index``."""

    rows: DataFrame
    index: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "FootprintStore":
        folder = storage.qualify_path(spark, folder)
        rows, index = (
            read_output(spark, f"{folder}/{name}") for name in ("footprints", "index")
        )
        return cls(rows, index)

    def near(self, zones: DataFrame) -> DataFrame:
        """Return all footprints that may intersect any of `zones`. Partition pruning skips the other blocks."""
        block_ids = [
            block
            for (block,) in _map_blocks_to_zones(self.index, zones)
            .select("block")
            .distinct()
            .collect()
        ]
        return self.rows.where(col("block").isin(block_ids)).drop(
            "block", "score", *BBOX_COLUMNS
        )


def footprint_spatial_store(
    spark: SparkSession, source: str, output: str | None = None, n_blocks: int = 256
) -> DataFrame:
    """Write all footprints in balanced spatial blocks, for use with the `store` option of the zone summaries.

    Writes ``{output}/footprints``, partitioned by block, with each footprint's bounds and score added; block 0 holds
    those without a usable geometry. ``{output}/index`` has each block's bounding box, row count and zones.
    """
    if n_blocks < 1:
        raise ValueError("At least one block is needed")
    output = resolve_output_folder(spark, output)
    footprints = read_table(spark, source, "footprints")
    if storage.exists(f"{output}/index/versions"):
        raise FileExistsError(
            f"{output} holds a finished store; its blocks cannot change under its index"
        )
    bounds = {
        side: when(col("status").isin(*USABLE_STATUSES), col(side))
        for side in BBOX_COLUMNS
    }
    scored = with_computed_columns(
        footprints,
        score=extract_roof_score(to_json_text(footprints.schema, "predictions")),
    )
    bbox_df = materialize(
        with_structural_status(scored).withColumns(bounds).drop("status")
    )
    stored = write_table(
        rebalance_for_write(_with_block(bbox_df, n_blocks), "block"),
        f"{output}/footprints",
        "block",
    )

    extent_aggs = (
        agg_fn(side).alias(side)
        for agg_fn, side in zip((F.min, F.min, F.max, F.max), BBOX_COLUMNS)
    )
    blocks = (
        stored.where(col("block") != _NO_BLOCK)
        .groupBy("block")
        .agg(*extent_aggs, count("*").alias("n_rows"))
    )
    blocks = materialize(blocks)
    zones_by_block = _map_blocks_to_zones(
        blocks, read_table(spark, source, "zones")
    ).groupBy("block")
    index_rows = blocks.join(
        zones_by_block.agg(sort_array(collect_list("gid")).alias("gids")),
        "block",
        "left",
    )
    index = write_table(
        index_rows.withColumn("gids", coalesce("gids", array())), f"{output}/index"
    )

    zone_counts = Lookup.of_stored(
        index.select("block", size("gids").cast("bigint").alias("block_zones"))
    )
    block = nullif("block", lit(_NO_BLOCK)).alias("block")
    return zone_counts.join(stored, ["block"], "left").select(
        "footprint_id", "score", *BBOX_COLUMNS, block, "block_zones"
    )
