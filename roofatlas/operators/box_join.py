"""Self-join of bounding boxes of widely varying sizes (Koudas and Sevcik, "Size separation spatial join", 1997)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct, xxhash64

from roofatlas.functions.numbers import array_sql
from roofatlas.operators.lookup import salted_join
from roofatlas.scratch import materialize_with_metrics

_MIN_EXTENT = 2.0**-30


def _level(scale: float = 1) -> str:
    return f"int(ceil(log2({scale} * greatest(east - west, north - south, {_MIN_EXTENT}D)) / 2))"


def _grid_index_expr(coordinate: str) -> str:
    return f"floor({coordinate} / _size)"


def _explode_to_grid_cells(
    boxes: DataFrame, name: str, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Explode each box into one row per cell it intersects at grid level ``_grid`` (at most four)."""
    return (
        boxes.selectExpr("*", "2 * pow(4, _grid) AS _size")
        .selectExpr(
            "*",
            f"explode(sequence({_grid_index_expr('west')}, {_grid_index_expr('east')})) AS _x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_grid_index_expr('south')}, {_grid_index_expr('north')})) AS _y",
        )
        .select(
            *by,
            "_grid",
            "_x",
            "_y",
            struct(*columns).alias(name),
            expr(
                f"struct(_level AS level, _x = {_grid_index_expr('west')} AS x, _y = {_grid_index_expr('south')} AS y) AS _{name}"
            ),
        )
    )


def find_overlapping_pairs(
    boxes: DataFrame, by: Sequence[str] = (), size_ratio: float | None = None
) -> DataFrame:
    """Return each pair of distinct rows in a group whose boxes overlap or touch, once, as the structs ``a`` and ``b``.

    Each box is indexed at the grid level whose cells are just larger than the box, and probes that level and all
    coarser levels in use. If `size_ratio` is set, pairs whose longer sides differ by a larger factor may be omitted.
    """
    columns = [name for name in boxes.columns if name not in by]
    levels_df, metrics = materialize_with_metrics(
        boxes.withColumn("_level", expr(_level())), levels=collect_set("_level")
    )
    probe_df = levels_df.selectExpr(
        "*", f"explode({array_sql(sorted(metrics['levels']))}) AS _grid"
    ).where("_grid >= _level")
    if size_ratio is not None:
        probe_df = probe_df.where(f"_grid <= {_level(size_ratio * 1.001)}")
    index_df = _explode_to_grid_cells(
        levels_df.withColumn("_grid", col("_level")), "b", columns, by
    )
    # The hash distinguishes boxes within a skewed cell, so that salting can spread them across several tasks.
    probe_df = _explode_to_grid_cells(probe_df, "a", columns, by).withColumn(
        "_content", xxhash64("a")
    )
    pairs = salted_join(probe_df, index_df, [*by, "_grid", "_x", "_y"])
    # Two boxes can share up to four cells. Deduplicate by keeping only the cell where their intersection starts,
    # which is the one where at least one of the boxes starts along each axis.
    is_reference_cell = "(_a.x OR _b.x) AND (_a.y OR _b.y)"
    intersects = "a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north"
    return pairs.where(
        f"{is_reference_cell} AND {intersects} AND (_a.level < _b.level OR a < b)"
    ).select(*by, "a", "b")
