"""Exact great-circle radius searches that avoid enumerating every pair in dense areas.

Positions are converted to 3D Cartesian points and indexed in a grid of cubes, so the poles and the antimeridian need no
special handling. Sites at the same position are aggregated first. Cubes that are still dense are subdivided into
bounding boxes with pre-aggregated values. A box fully inside a probe's radius yields one row for all its sites, a box
fully outside is pruned, and only boxes on the boundary are expanded. In a cluster of n sites, a probe therefore joins
about sqrt(n) rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    expr,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from roofatlas.functions.positions import EARTH_RADIUS_METRES, unit_vector
from roofatlas.operators.computed import repartition_across_cores
from roofatlas.operators.lookup import Lookup, get_rows_per_task, salted_join
from roofatlas.scratch import materialize

SITES_PER_CUBE_SETTING = "spark.roofatlas.sitesPerCube"
_DEFAULT_SITES_PER_CUBE = 1024
# Inner cubes are expanded only on the search boundary, where about half of their sites turn out to be out of range.
_INNER_SITES_PER_CUBE = 16
_MIN_CUBE_METRES = 1e-6
# Ratio of the density threshold to the average number of sites per hash bucket.
_HASH_BUCKET_FACTOR = 8
# A block is 2^3 top-level cubes wide, so few probes span multiple blocks and its sparse sites still fit in one task.
_BLOCK_BITS = 3
_MAX_CUBES_PER_PROBE = 8

_AXES = ("x", "y", "z")
_PROBE, _SITE, _CUBE, _INNER = (
    [f"_{role}_{axis}" for axis in _AXES] for role in ("probe", "site", "cube", "inner")
)
_BLOCK_KEY = [f"_block_{axis}" for axis in _AXES]


def _cartesian_columns(names: Sequence[str]) -> dict[str, Column]:
    return {
        name: component * EARTH_RADIUS_METRES
        for name, component in zip(names, unit_vector())
    }


def _with_cube(sites: DataFrame, names: Sequence[str], cube_size: float) -> DataFrame:
    return sites.selectExpr(
        "*",
        *(
            f"floor({site} / {cube_size}D) AS {name}"
            for site, name in zip(_SITE, names)
        ),
    )


def _explode_ranges(
    df: DataFrame, names: Sequence[str], ranges: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode each row into one row per combination of integers in the inclusive `ranges`."""
    for name, (first, last) in zip(names, ranges):
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
    return df


def _euclidean_norm(components: Sequence[str]) -> Column:
    return expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def _descend_level(df: DataFrame) -> DataFrame:
    return df.drop(*_CUBE).withColumnsRenamed(dict(zip(_INNER, _CUBE)))


def _chord_length(arc_metres: float) -> float:
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(arc_metres / (2 * EARTH_RADIUS_METRES), math.pi / 2))
    )


def _find_dense_groups(
    sites: DataFrame, group_key: Sequence[str], density_threshold: int
) -> Lookup:
    return Lookup.of(
        sites.groupBy(*group_key)
        .agg(count("*").alias("_n"))
        .where(col("_n") > density_threshold)
        .drop("_n")
    )


def _filter_dense_buckets(
    sites: DataFrame, cube_key: Sequence[str], density_threshold: int
) -> DataFrame:
    """Return all sites in dense cubes, plus a few false positives.

    Counting by cube can shuffle up to one row per site. Instead, cubes are hashed into buckets and sites are counted
    per bucket, since only a dense bucket can contain a dense cube.
    """
    n_buckets = sites.count() * _HASH_BUCKET_FACTOR // (density_threshold + 1) + 1
    bucketed = sites.withColumn("_pool", pmod(xxhash64(*cube_key), lit(n_buckets)))
    return _find_dense_groups(bucketed, ["_pool"], density_threshold).join(
        bucketed, ["_pool"], "left_semi"
    )


class _GridLevel(NamedTuple):
    """One level of the grid index.

    `loose` holds the sites in sparse cubes, `crowds` the keys of dense cubes, and `boxes` the bounding boxes of the
    dense cubes' inner cubes.
    """

    loose: Lookup
    crowds: Lookup | None = None
    boxes: Lookup | None = None


@dataclass(frozen=True)
class _SiteIndex:
    """A spatial index of sites for searches up to a radius of `reach`. Distances are chord lengths."""

    reach: float
    values: list[str]
    cube: list[str]
    levels: list[_GridLevel]

    @classmethod
    def build(
        cls,
        sites: DataFrame,
        radius_metres: float,
        aggregations: Mapping[str, Callable[[str], Column]],
        by: Sequence[str],
        are_merged: bool = False,
    ) -> "_SiteIndex":
        if radius_metres <= 0:
            raise ValueError(f"The distance must be above 0, not {radius_metres}")
        radius = _chord_length(radius_metres)
        cube_key = [*by, *_CUBE]
        levels = []
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        ]
        bounds = [
            expr(f"{agg_name}({site}) AS {site}_{agg_name}")
            for site in _SITE
            for agg_name in ("min", "max")
        ]
        density_threshold = int(
            sites.sparkSession.conf.get(
                SITES_PER_CUBE_SETTING, str(_DEFAULT_SITES_PER_CUBE)
            )
        )
        inner_size = radius / 2
        sites = sites.withColumns(_cartesian_columns(_SITE))
        sites = (
            sites.select(*by, *_SITE, *aggregations)
            if are_merged
            else sites.groupBy(*by, *_SITE).agg(*agg_exprs)
        )
        sites = _with_cube(sites, _CUBE, 4 * radius)
        while True:
            level_sites = Lookup.of(sites)
            # The sites of an inner cube are co-located, so partial aggregation counts them before the shuffle.
            dense_cubes = _find_dense_groups(
                (
                    level_sites.rows
                    if levels
                    else _filter_dense_buckets(
                        level_sites.rows, cube_key, density_threshold
                    )
                ),
                cube_key,
                density_threshold,
            )
            if dense_cubes.is_empty or inner_size < _MIN_CUBE_METRES:
                return cls(
                    radius,
                    list(aggregations),
                    cube_key,
                    [*levels, _GridLevel(level_sites)],
                )
            sparse_sites = Lookup.of(
                dense_cubes.join(
                    level_sites.rows, cube_key, "left_anti"
                ).sortWithinPartitions(*cube_key)
            )
            sites = _with_cube(
                dense_cubes.join(level_sites.rows, cube_key, "left_semi"),
                _INNER,
                inner_size,
            )
            levels.append(
                _GridLevel(
                    sparse_sites,
                    dense_cubes,
                    Lookup.of(
                        sites.groupBy(*cube_key, *_INNER).agg(*bounds, *agg_exprs)
                    ),
                )
            )
            sites = (
                _descend_level(sites)
                .repartition(*cube_key)
                .sortWithinPartitions(*cube_key)
            )
            density_threshold = min(density_threshold, _INNER_SITES_PER_CUBE)
            inner_size = inner_size / 4

    @property
    def _spans(self) -> list[list[str]]:
        """SQL expressions for the first and last top-level cube within a probe's radius, per axis."""
        return [
            [f"floor(({probe} {sign} _reach) / {4 * self.reach}D)" for sign in "-+"]
            for probe in _PROBE
        ]

    def _join_by_block(
        self, probes: DataFrame, probe_exprs: dict[str, Column], sites: DataFrame
    ) -> DataFrame:
        """Join probes to the `sites` in the top-level cubes within their radius, without broadcasting either side.

        A probe overlaps several cubes but usually only one block. Probes are therefore shuffled by block, and only
        then given the `probe_exprs` columns and exploded by cube.
        """
        by, bits = self.cube[: -len(_CUBE)], _BLOCK_BITS
        n_tasks = sites.count() * _MAX_CUBES_PER_PROBE // get_rows_per_task(sites) + 1
        n_tasks = max(
            n_tasks, int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        block_ranges = [
            [f"{bound} >> {bits}" for bound in span] for span in self._spans
        ]
        cube_ranges = [
            (
                f"greatest({first}, {block} << {bits})",
                f"least({last}, (({block} + 1) << {bits}) - 1)",
            )
            for block, (first, last) in zip(_BLOCK_KEY, self._spans)
        ]

        def explode_cubes(df: DataFrame) -> DataFrame:
            return _explode_ranges(df.withColumns(probe_exprs), _CUBE, cube_ranges)

        def join_copartitioned(
            left: DataFrame, right: DataFrame, keys: list[str]
        ) -> DataFrame:
            # Partitioning by id lets the join run in place. Hash partitioning would trigger another shuffle by cube.
            partition_id = pmod(F.hash(*keys), lit(n_tasks))
            left, right = (
                side.withColumn("_task", partition_id).repartitionById(n_tasks, "_task")
                for side in (left, right)
            )
            join_keys = [
                *_CUBE,
                "_task",
                *(key for key in keys if key not in _BLOCK_KEY),
            ]
            return explode_cubes(left).join(
                right.drop(*_BLOCK_KEY).hint("merge"), join_keys
            )

        probes_by_block = _explode_ranges(
            probes.withColumns(probe_exprs), _BLOCK_KEY, block_ranges
        ).drop(*probe_exprs)
        sites_by_block = sites.withColumns(
            {block: shiftright(cube, bits) for block, cube in zip(_BLOCK_KEY, _CUBE)}
        )
        return salted_join(
            probes_by_block,
            sites_by_block,
            [*by, *_BLOCK_KEY],
            sample_keys=lambda fraction: explode_cubes(
                probes_by_block.sample(fraction, seed=0)
            ),
            join=join_copartitioned,
        )

    def search(
        self, probes: DataFrame, radius: Column, opens_all: bool = False
    ) -> DataFrame:
        """Return the sites and fully contained boxes within each probe's `radius`.

        A box's ``distance`` is that of its farthest corner. Set `opens_all` to expand every box into its sites.
        """
        columns = probes.columns
        axes = list(zip(_PROBE, _SITE))
        matches = []
        input_probes = probes
        probe_exprs = {**_cartesian_columns(_PROBE), "_reach": radius}
        probes = _explode_ranges(
            input_probes.withColumns(probe_exprs), _CUBE, self._spans
        )

        site_distance = _euclidean_norm([f"({probe} - {site})" for probe, site in axes])
        min_box_distance = _euclidean_norm(
            [
                f"greatest({site}_min - {probe}, {probe} - {site}_max, 0D)"
                for probe, site in axes
            ]
        )
        max_box_distance = _euclidean_norm(
            [
                f"greatest({site}_max - {probe}, {probe} - {site}_min)"
                for probe, site in axes
            ]
        )
        is_full_match = lit(not opens_all) & (max_box_distance <= col("_reach"))
        for level in self.levels:
            if level is self.levels[0] and not level.loose.is_small:
                site_pairs = self._join_by_block(
                    input_probes, probe_exprs, level.loose.rows
                )
            else:
                site_pairs = level.loose.join(probes, self.cube)
            site_pairs = site_pairs.where(site_distance <= col("_reach"))
            matches.append(
                site_pairs.select(
                    *columns, *self.values, site_distance.alias("distance")
                )
            )
            if level.crowds:
                # Repartition because the probes near dense cubes are few but expensive, and may all be in one file.
                box_pairs = level.boxes.join(
                    repartition_across_cores(
                        level.crowds.join(probes, self.cube, "left_semi"), *columns
                    ),
                    self.cube,
                )
                matches.append(
                    box_pairs.where(is_full_match).select(
                        *columns, *self.values, max_box_distance
                    )
                )
                pairs_to_expand = _descend_level(
                    box_pairs.where(
                        ~is_full_match & (min_box_distance <= col("_reach"))
                    )
                )
                probes = materialize(
                    pairs_to_expand.select(*columns, *_PROBE, "_reach", *_CUBE)
                )
        return reduce(DataFrame.union, matches)


def clique_cube_key(radius_metres: float) -> Column:
    """Return a grid key such that any two positions sharing it are within `radius_metres` of each other."""
    return struct(
        *(
            floor(coordinate / (radius_metres / 2)).alias(name)
            for name, coordinate in _cartesian_columns(_AXES).items()
        )
    )


def join_within_distance(
    probes: DataFrame,
    sites: DataFrame,
    radius_metres: float,
    aggregations: Mapping[str, Callable[[str], Column]],
    by: Sequence[str] = (),
    are_merged: bool = False,
) -> DataFrame:
    """Join each probe to partial aggregates that cover every site of its `by` group within `radius_metres` once.

    Both tables need a valid ``latitude`` and ``longitude``. Each output row has the probe's columns and the
    `aggregations` columns of one or more sites, combined by the given functions (such as ``F.sum`` or ``F.min``).
    Sites combined into one row are also within `radius_metres` of each other. Set `are_merged` to skip a shuffle if
    `sites` already has one row per group and position.
    """
    index = _SiteIndex.build(sites, radius_metres, aggregations, by, are_merged)
    return index.search(probes, lit(index.reach)).drop("distance")


def find_nearest_sites(
    probes: DataFrame, sites: DataFrame, radius_metres: float, tie_tolerance: float
) -> DataFrame:
    """Return the nearest ``site`` and the count ``n_sites`` for each probe with a site within `radius_metres`.

    Probes must be distinct. Sites within `tie_tolerance` of the minimum distance are tied, and the lowest ``site`` is
    chosen. The first search counts the sites and finds an upper bound on the minimum distance, aggregating both before
    any shuffle. The second searches only up to that bound to find the few candidates.
    """
    index = _SiteIndex.build(
        sites.withColumn("n", lit(1).cast("bigint")),
        radius_metres,
        {"n": F.sum, "site": F.min},
        [],
    )
    matches_by_probe = index.search(probes, lit(index.reach)).groupBy(*probes.columns)
    probe_bounds = materialize(
        matches_by_probe.agg(
            F.sum("n").alias("n_sites"), F.min("distance").alias("bound")
        )
    )
    candidates = index.search(
        probe_bounds,
        least(col("bound") + tie_tolerance, lit(index.reach)),
        opens_all=True,
    )
    candidates_by_probe = candidates.groupBy(*probes.columns, "n_sites").agg(
        F.min("distance").alias("least"),
        collect_list(struct("site", "distance")).alias("found"),
    )
    nearest_sites = F.filter(
        "found", lambda candidate: candidate["distance"] <= col("least") + tie_tolerance
    )
    return candidates_by_probe.select(
        *probes.columns, array_min(nearest_sites["site"]).alias("site"), "n_sites"
    )
