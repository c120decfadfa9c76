"""Mean roof score and five-band histogram per ZIP area (zone), with jobs to resume or repair a run.

A run's output folder holds one CSV file per completed zone. Files are written atomically, so the folder doubles as a
checkpoint. Zones are computed in stages of neighbouring ZIP codes, and each stage is saved before the next begins.
A stage scans all footprints but only tests and parses those in its zones. Given a `store` from
`footprint_spatial_store`, the scan is pruned as well, so many stages cost little more than one.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from roofatlas import storage
from roofatlas.functions.scores import (
    BAND_COLUMNS,
    BAND_EDGES,
    BAND_SCHEMA,
    score_statistics,
)
from roofatlas.functions.zipcodes import has_zip_prefix, zip_prefix
from roofatlas.operators.spatial_join import ZoneIndex
from roofatlas.plans.footprint_store import FootprintStore
from roofatlas.plans.footprints import with_score
from roofatlas.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    resolve_output_folder,
)
from roofatlas.sinks.documents import write_files
from roofatlas.sources.headed_csv import read_csv_with_headers
from roofatlas.sources.result_files import (
    METADATA_FOLDER,
    to_result_files,
    read_folder,
    filter_result_files,
    parse_zone_statistics,
    mark_superseded,
)
from roofatlas.sources.schemas import empty_table
from roofatlas.sources.tables import has_table, read_table

logger = logging.getLogger(__name__)

# Default two-digit ZIP prefixes for a repair run.
REPAIR_PREFIXES = ("37", "38", "40", "41", "42", "63", "64", "65", "73", "74")
N_STAGES = 3
RESULTS_SCHEMA = f"gid bigint, zcta5ce10 string, n_rows int, avg double, {BAND_SCHEMA}"


def join_scores_to_zones(
    footprints: DataFrame, index: ZoneIndex, *extra_columns: str
) -> DataFrame:
    """Return one row per intersecting footprint and zone, with `extra_columns`, ``score`` and the zone's labels."""
    footprints = footprints.select(*extra_columns, "predictions", "geom")
    if index.tiles.is_small:
        # Parse predictions only for matched rows, which saves most of the work when there are few zones.
        return with_score(index.join_shapes(footprints).drop("geom"))
    # Parse first: this join shuffles, and a score is far smaller than its predictions document.
    return index.join_shapes(with_score(footprints), footprints).drop("geom")


def summarize_zones(
    footprints: DataFrame, index: ZoneIndex, band_edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Compute ``avg`` and band counts per matched zone. A footprint counts in every zone it intersects."""
    return (
        join_scores_to_zones(footprints, index)
        .groupBy(*index.labels)
        .agg(*score_statistics(band_edges))
    )


def read_zone_index(spark: SparkSession, source: str) -> ZoneIndex:
    """Build a spatial index of the source's zones, labelled with ``gid`` and ``zcta5ce10``."""
    return ZoneIndex.build(read_table(spark, source, "zones"))


def read_zone_summary(spark: SparkSession, source: str) -> DataFrame:
    """Run `summarize_zones` over the whole source without writing result files."""
    return summarize_zones(
        read_table(spark, source, "footprints"), read_zone_index(spark, source)
    )


def zone_results(
    footprints: DataFrame,
    zones: DataFrame,
    index: ZoneIndex,
    band_edges: Sequence[float] = BAND_EDGES,
) -> DataFrame:
    """Return one row per zone: its summary with ``n_rows`` 1, or nulls with ``n_rows`` 0 if no footprint matches."""
    results = zones.select("gid", "zcta5ce10").join(
        summarize_zones(footprints, index, band_edges), "gid", "left"
    )
    n_rows = col(BAND_COLUMNS[0]).isNotNull().cast("int")
    return results.select(
        "gid", "zcta5ce10", n_rows.alias("n_rows"), "avg", *BAND_COLUMNS
    )


@dataclass(frozen=True)
class StagedRun:
    """Computes zone results in stages, sized so that processing every zone in the source would take `n_stages`."""

    spark: SparkSession
    source: str
    n_stages: int = N_STAGES
    store: str | None = None
    band_edges: Sequence[float] = BAND_EDGES

    def _stages(self, zones: DataFrame) -> list[list[str]]:
        """Group the three-digit ZIP prefixes of `zones` into stages."""
        if self.n_stages < 1:
            raise ValueError("At least one stage is needed")
        n_total = max(read_table(self.spark, self.source, "zones").count(), 1)
        n_assigned = 0
        stages = {}
        for prefix, n_zones in sorted(zones.groupBy(zip_prefix(3)).count().collect()):
            stages.setdefault(n_assigned * self.n_stages // n_total, []).append(prefix)
            n_assigned += n_zones
        return list(stages.values())

    def results(self, zones: DataFrame) -> Iterator[DataFrame]:
        """Yield the materialized `zone_results` of each stage. Footprints are not read if `zones` is empty."""
        index = ZoneIndex.build(
            zones.select("gid", zip_prefix(3).alias("prefix"), "geom")
        )
        store = FootprintStore.open(self.spark, self.store) if self.store else None
        for prefixes in self._stages(zones):
            logger.info(
                "Computing the ZIP prefixes %s to %s", prefixes[0], prefixes[-1]
            )
            stage_zones = zones.where(zip_prefix(3).between(prefixes[0], prefixes[-1]))
            stage_index = index.only(col("prefix").between(prefixes[0], prefixes[-1]))
            footprints = (
                store.near(stage_zones)
                if store
                else read_table(self.spark, self.source, "footprints")
            )
            yield materialize(
                zone_results(footprints, stage_zones, stage_index, self.band_edges)
            )

    def run(self, zones: DataFrame, save: Callable[[DataFrame], None]) -> DataFrame:
        """Call `save` on each stage's results as it completes, and return the union of all stages."""
        stage_dfs = [empty_table(self.spark, RESULTS_SCHEMA)]
        for stage_df in self.results(zones):
            save(stage_df)
            stage_dfs.append(stage_df)
        return reduce(DataFrame.union, stage_dfs)


def zone_score_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    band_edges: Sequence[float] = BAND_EDGES,
    n_stages: int = N_STAGES,
    store: str | None = None,
) -> DataFrame:
    """Compute the mean roof score and band counts of the buildings in each ZIP area.

    Writes ``{output}/{gid}_{zip}.csv`` for every zone, in `n_stages` stages, so that `resume_zone_summary` can continue
    an interrupted run. A zone with no buildings gets a header-only file, which marks it as complete, and has no row in
    the result. If `store` is given, footprints are read from that output of `footprint_spatial_store`.
    """
    output, runner = resolve_output_folder(spark, output), StagedRun(
        spark, source, n_stages, store, band_edges
    )
    results = runner.run(
        read_table(spark, source, "zones"),
        lambda df: write_files(to_result_files(df), output),
    )
    return results.where("n_rows = 1").drop("n_rows")


def _load_existing_results(
    spark: SparkSession, source: str, output: str, redone: DataFrame | None = None
) -> DataFrame:
    """Return the result files in `output`, after copying in any that exist only in the source's ``zone_files``.

    Files for the zones in `redone`, which are being recomputed, are not copied.
    """
    existing = filter_result_files(read_folder(spark, output))
    if not has_table(spark, source, "zone_files"):
        return existing
    to_copy = filter_result_files(read_table(spark, source, "zone_files")).join(
        existing, "file_name", "left_anti"
    )
    to_copy = to_copy if redone is None else to_copy.join(redone, "gid", "left_anti")
    write_files(to_copy, output)
    return existing.unionByName(to_copy)


def resume_zone_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_stages: int = N_STAGES,
    store: str | None = None,
) -> DataFrame:
    """Resume an interrupted zone summary: compute, write and return only the zones without a result file.

    `output` is the interrupted run's folder. If the source provides that run as ``zone_files``, it may also be a new
    folder, which then receives all results. Any result file marks its zone as complete, even an empty or corrupt one.
    """
    output, runner = resolve_output_folder(spark, output), StagedRun(
        spark, source, n_stages, store
    )
    zones = read_table(spark, source, "zones")
    pending, n_pending = materialize_with_count(
        zones.join(_load_existing_results(spark, source, output), "gid", "left_anti")
    )
    logger.info("%d zones in all, %d pending", zones.count(), n_pending)
    return runner.run(pending, lambda df: write_files(to_result_files(df), output))


def repair_zone_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    prefixes: Sequence[str] = REPAIR_PREFIXES,
    n_stages: int = N_STAGES,
    store: str | None = None,
) -> DataFrame:
    """Recompute the zones with empty results under the given ZIP `prefixes`, and return their new results.

    See `resume_zone_summary` for `output`. Each empty file is replaced atomically under its existing name; no other
    file is modified. Zones that are still empty are retried by the next repair.
    """
    output, runner = resolve_output_folder(spark, output), StagedRun(
        spark, source, n_stages, store
    )
    needs_repair = col("is_empty") & has_zip_prefix(prefixes, "zipcode")
    empty_files = materialize(
        _load_existing_results(spark, source, output)
        .where(needs_repair)
        .select("gid", "file_name")
    )
    pending, n_pending = materialize_with_count(
        read_table(spark, source, "zones").join(empty_files, "gid", "left_semi")
    )
    logger.info("%d zones to rerun", n_pending)

    def replace_empty_files(stage_df: DataFrame) -> None:
        write_files(
            to_result_files(stage_df).drop("file_name").join(empty_files, "gid"), output
        )

    return runner.run(pending, replace_empty_files)


def _describe_listed_zones(
    listed_gids: DataFrame, zones: DataFrame, files: DataFrame
) -> DataFrame:
    """Derive a status from the result files for every gid that is listed or has a result."""
    file_counts = (
        filter_result_files(files).groupBy("gid").agg(count("*").alias("n_files"))
    )
    listed_files = filter_result_files(files).join(
        listed_gids.join(zones, "gid", "left_semi"), "gid", "left_semi"
    )
    stats = parse_zone_statistics(listed_files).select("gid", "avg", *BAND_COLUMNS)
    gids = (
        listed_gids.withColumn("is_listed", lit(True))
        .join(file_counts, "gid", "full")
        .fillna(0, ["n_files"])
    )
    status = (
        when(col("is_listed").isNull(), "unlisted")
        .when(col("zcta5ce10").isNull(), "unknown")
        .when(col(BAND_COLUMNS[0]).isNull(), "empty")
        .otherwise("computed")
    )
    report = gids.join(zones.select("gid", "zcta5ce10"), "gid", "left").join(
        stats, "gid", "left"
    )
    return report.select(
        "gid", "zcta5ce10", status.alias("status"), "avg", *BAND_COLUMNS, "n_files"
    )


def listed_zone_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    gids: Sequence[int] = (),
    zone_list: str | None = None,
    n_stages: int = N_STAGES,
    store: str | None = None,
) -> DataFrame:
    """Recompute the zones in `gids` and in the ``gid`` column of the CSV file `zone_list`, and return a status report.

    See `resume_zone_summary` for `output`. A zone's new file supersedes all its previous files, regardless of the ZIP
    code in their names. Progress is checkpointed after each stage, so rerunning the same list after an interruption
    computes only the remaining zones. Rerunning it after a successful run recomputes them all.
    """
    output, zones = resolve_output_folder(spark, output), read_table(
        spark, source, "zones"
    )
    requested = spark.range(1).select(
        explode(lit(list(gids)).cast("array<bigint>")).alias("gid")
    )
    requested = requested.union(
        read_csv_with_headers(spark, filter(None, [zone_list]), "gid bigint").select(
            "gid"
        )
    )
    listed_gids, metrics = materialize_with_metrics(
        requested.dropna().distinct(), digest=F.hex(bit_xor(xxhash64("gid")))
    )
    checkpoint_path = f"{output}/{METADATA_FOLDER}/list-{metrics['digest']}.json"
    completed_prefixes = (
        json.loads(storage.read_text(checkpoint_path))
        if storage.exists(checkpoint_path)
        else []
    )

    redone = zones.join(listed_gids, "gid", "left_semi")
    previous_files = materialize(
        _load_existing_results(spark, source, output, redone).selectExpr(
            "gid", "file_name AS earlier"
        )
    )
    pending, n_pending = materialize_with_count(
        redone.where(~zip_prefix(3).isin(completed_prefixes))
    )
    logger.info("%d zones to run", n_pending)

    def save_stage(stage_df: DataFrame) -> None:
        write_files(to_result_files(stage_df), output)
        files = to_result_files(stage_df).join(previous_files, "gid", "left")
        mark_superseded(
            output, *files.agg(collect_set("earlier"), collect_set("file_name")).first()
        )
        completed_prefixes.extend(stage_df.agg(collect_set(zip_prefix(3))).first()[0])
        storage.write_json(checkpoint_path, completed_prefixes)

    StagedRun(spark, source, n_stages, store).run(pending, save_stage)
    storage.write_json(checkpoint_path, [])
    return _describe_listed_zones(
        listed_gids, zones, materialize(read_folder(spark, output))
    )
