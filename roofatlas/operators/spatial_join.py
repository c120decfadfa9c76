"""Exact spatial join of shapes or points to zones. Boundaries match; the interiors of holes do not.

The join is an equi-join on grid tiles, followed by a bounding-box filter and an exact intersection test. Each zone
is split into tiles sized to its complexity, so testing a building costs about the same in a zone of ten vertices
as in one of ten thousand.

Tiles overlap by a margin. A shape no larger than the margin is contained in the tile of its south-west corner, so it
matches each zone at most once and needs no deduplication. The rare larger shapes are joined to unsplit zones on
a coarse grid, and each pair is kept only in the tile that contains the south-west corner of the intersection of
their bounding boxes (the reference point method of Dittrich and Seeger, ICDE 2000).

Bounding boxes are computed in the JVM, so only candidate pairs are sent to Python, and only once. If the tiles are
small enough to broadcast, the shapes are never shuffled. Otherwise, skewed tile keys are detected by sampling the
source scan directly.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, inline

from roofatlas.functions.geometry import BBOX_COLUMNS
from roofatlas.functions.overlap import point_meets, shape_meets
from roofatlas.functions.tiling import SPLIT_LEVELS, MARGIN, UNSPLIT_LEVEL, tile_list
from roofatlas.operators.computed import repartition_across_cores, with_computed_columns
from roofatlas.operators.lookup import Lookup, estimate_total_bytes
from roofatlas.operators.shapes import with_bounding_box
from roofatlas.scratch import materialize_with_metrics


def _grid_index_expr(coordinate: str, level: int) -> str:
    """Return a SQL expression for the grid column or row that contains the coordinate."""
    return f"shiftright(floor({coordinate} / {MARGIN}D), {2 * level})"


def _key(level: str | int, column: str, row: str) -> str:
    return f"(shiftleft({column}, 24) + shiftleft({row}, 4) + {level})"


def _tile_key_at(level: int, x: str, y: str) -> str:
    return _key(level, _grid_index_expr(x, level), _grid_index_expr(y, level))


def _overlaps_tile(west: str, south: str, east: str, north: str) -> str:
    return f"{west} <= tile_east AND tile_west <= {east} AND {south} <= tile_north AND tile_south <= {north}"


_OVERLAP_ORIGIN_TILE = _tile_key_at(
    UNSPLIT_LEVEL, "greatest(west, tile_west)", "greatest(south, tile_south)"
)
_IS_CANDIDATE = (
    f"{_overlaps_tile(*BBOX_COLUMNS)} AND (_small OR tile = {_OVERLAP_ORIGIN_TILE})"
)


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of zones split into tiles. Build it once and reuse it across joins."""

    tiles: Lookup
    labels: tuple[str, ...]
    levels: tuple[int, ...]

    @classmethod
    def build(cls, zones: DataFrame) -> "ZoneIndex":
        """Index the usable ``geom`` values of `zones`. The other columns become labels added to each match."""
        labels = tuple(name for name in zones.columns if name != "geom")
        tiled_zones = repartition_across_cores(zones).select(
            *labels, inline(tile_list("geom"))
        )
        tile_size = f"pow(4, level) * {MARGIN}D"
        is_split = f"level != {UNSPLIT_LEVEL}"
        tiles = tiled_zones.selectExpr(
            f"{_key('level', 'tile_x', 'tile_y')} AS tile",
            "level AS tile_level",
            f"greatest(west, if({is_split}, tile_x * {tile_size}, NULL)) AS tile_west",
            f"greatest(south, if({is_split}, tile_y * {tile_size}, NULL)) AS tile_south",
            f"least(east, if({is_split}, (tile_x + 1) * {tile_size} + {MARGIN}D, NULL)) AS tile_east",
            f"least(north, if({is_split}, (tile_y + 1) * {tile_size} + {MARGIN}D, NULL)) AS tile_north",
            "edges",
            *labels,
        )
        tiles, metrics = materialize_with_metrics(
            tiles, n_bytes=estimate_total_bytes(tiles), levels=collect_set("tile_level")
        )
        levels = [
            level for level in SPLIT_LEVELS if level in metrics["levels"]
        ] or SPLIT_LEVELS[:1]
        return cls(Lookup(tiles, metrics["n_bytes"]), labels, tuple(levels))

    def only(self, condition: Column) -> "ZoneIndex":
        """Return the index filtered to the zones whose labels satisfy `condition`."""
        return replace(self, tiles=self.tiles.where(condition))

    def _keys_at(self, x: str, y: str) -> str:
        return f"array({', '.join(_tile_key_at(level, x, y) for level in self.levels)})"

    def _point_probes(self, points: DataFrame) -> DataFrame:
        return points.selectExpr(
            "*", f"explode({self._keys_at('longitude', 'latitude')}) AS tile"
        )

    def _box_probes(self, boxes: DataFrame) -> DataFrame:
        west, south, east, north = (_grid_index_expr(side, 0) for side in BBOX_COLUMNS)
        is_small = f"{east} - {west} <= 1 AND {north} - {south} <= 1"
        west, south, east, north = (
            _grid_index_expr(side, UNSPLIT_LEVEL) for side in BBOX_COLUMNS
        )
        coarse_keys = f"sequence({_key(UNSPLIT_LEVEL, '_x', south)}, {_key(UNSPLIT_LEVEL, '_x', north)}, {_key(0, '0L', '1L')})"
        # Small and large shapes share the same two explodes, so the input is scanned only once.
        return (
            boxes.selectExpr("*", f"{is_small} AS _small")
            .selectExpr(
                "*", f"explode(if(_small, array(0L), sequence({west}, {east}))) AS _x"
            )
            .selectExpr(
                "*",
                f"explode(if(_small, {self._keys_at('west', 'south')}, {coarse_keys})) AS tile",
            )
        )

    def _shape_probes(self, shapes: DataFrame) -> DataFrame:
        return self._box_probes(with_bounding_box(shapes))

    def _with_tiles(
        self,
        df: DataFrame,
        build_probes: Callable[[DataFrame], DataFrame],
        scan: DataFrame | None,
        how: str = "inner",
    ) -> DataFrame:
        probes, scan = build_probes(df), df if scan is None else scan
        if how == "inner" and not self.tiles.is_small:
            # Most probe keys are for a level that no zone uses at that location, so drop them before the shuffle.
            tile_keys = Lookup.of_stored(self.tiles.rows.select("tile"))
            if tile_keys.is_small:
                probes = tile_keys.join(probes, ["tile"], "left_semi")
        return self.tiles.join(
            probes,
            ["tile"],
            how,
            lambda fraction: build_probes(scan.sample(fraction, seed=0)),
        )

    def covering_boxes(self) -> DataFrame:
        """Return small bounding boxes (``west``, ``south``, ``east``, ``north``) that together cover all zones."""
        split_tiles = self.tiles.rows.where(col("tile_level") != UNSPLIT_LEVEL)
        return split_tiles.selectExpr(
            *(f"tile_{side} AS {side}" for side in BBOX_COLUMNS)
        )

    def candidates(self, shapes: DataFrame, scan: DataFrame | None = None) -> DataFrame:
        """Pair each row once with each zone that its ``geom`` may intersect, adding the zone's labels and ``edges``.

        Within the row's bounding box, those edges enclose exactly the same region as the zone. If `shapes` is expensive
        to compute, pass its underlying table `scan` to be sampled for skew detection instead.
        """
        pairs = self._with_tiles(shapes, self._shape_probes, scan).where(_IS_CANDIDATE)
        return pairs.select(*shapes.columns, *self.labels, "edges")

    def join_shapes(
        self, shapes: DataFrame, scan: DataFrame | None = None
    ) -> DataFrame:
        """Join each row of `shapes` to every zone that its ``geom`` intersects, adding the zone's labels."""
        return (
            self.candidates(shapes, scan)
            .where(shape_meets("geom", "edges"))
            .drop("edges")
        )

    def unmatched(self, shapes: DataFrame, key: str) -> DataFrame:
        """Return the unique `key` and bounding box of usable shapes that intersect no zone, grouping on only those."""
        probes = self._with_tiles(shapes, self._shape_probes, None, "left")
        corner_keys = (
            _tile_key_at(level, "west", "south")
            for level in (self.levels[0], UNSPLIT_LEVEL)
        )
        filtered_probes = probes.where(
            f"({_IS_CANDIDATE}) OR tile IN ({', '.join(corner_keys)})"
        )
        flagged = with_computed_columns(
            filtered_probes,
            meets=shape_meets("geom", expr(f"if({_IS_CANDIDATE}, edges, X'')")),
        )
        return (
            flagged.groupBy(key, *BBOX_COLUMNS)
            .agg(F.max("meets").alias("meets"))
            .where("NOT meets")
            .drop("meets")
        )

    def join_points(self, points: DataFrame) -> DataFrame:
        """Like `join_shapes`, but for rows with a valid ``latitude`` and ``longitude``."""
        coord_cols = ("longitude", "latitude")
        pairs = self._with_tiles(points, self._point_probes, None).where(
            _overlaps_tile(*coord_cols, *coord_cols)
        )
        return pairs.where(point_meets(*coord_cols, "edges")).select(
            *points.columns, *self.labels
        )


def find_neighbouring_zones(zones: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return (``gid``, ``neighbour``) pairs, in both directions, for zones that intersect, even if only at a corner."""
    pairs = index.join_shapes(
        repartition_across_cores(zones).selectExpr("gid AS neighbour", "geom")
    ).where("gid < neighbour")
    return pairs.selectExpr(
        "stack(2, gid, neighbour, neighbour, gid) AS (gid, neighbour)"
    )
