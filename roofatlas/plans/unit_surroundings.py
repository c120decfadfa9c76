"""Position audits and proximity joins for insured units, independent of hexagon and ZIP boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from roofatlas.functions.numbers import finite_or_null
from roofatlas.functions.positions import is_valid_position
from roofatlas.functions.scores import LOW_BIN_THRESHOLD, score_statistics
from roofatlas.operators.lookup import Lookup, with_group_aggregates
from roofatlas.operators.proximity import find_nearest_sites, join_within_distance
from roofatlas.operators.shapes import with_bbox_centre, filter_usable_shapes
from roofatlas.plans.annotations import Annotations
from roofatlas.plans.carrier_tables import current_rows
from roofatlas.plans.footprints import with_score
from roofatlas.plans.units import (
    POSITION_RENAMES,
    filter_countable_units,
    filter_geolocated_units,
    read_units,
    unit_count_aggregates,
)
from roofatlas.plans.zone_summary import read_zone_index
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.tables import rebalance_for_write, write_table
from roofatlas.sources.tables import read_table

_POSITION_COLUMNS = ["latitude", "longitude"]
_DISTANCE_TIE_METRES = 0.001


def stacked_positions(
    spark: SparkSession, source: str, one_in: int = 1000
) -> DataFrame:
    """Find fallback coordinates that cause false hot spots: those shared by at least 1 / `one_in` of geolocated units.

    A frequent-items pass finds the few candidate positions, and only those are counted exactly. `one_in` must be below
    10,000.
    """
    units = filter_geolocated_units(read_units(spark, source)).select(
        *_POSITION_COLUMNS, xxhash64(*_POSITION_COLUMNS).alias("key")
    )
    (candidates,) = units.freqItems(["key"], 1 / (one_in + 1)).first()
    group_keys = (
        when(col("key").isin(candidates), col(name)).alias(name)
        for name in _POSITION_COLUMNS
    )
    counts = units.groupBy(*group_keys).agg(count("*").alias("n_rows"))
    counts = with_group_aggregates(materialize(counts), [], n_valid=F.sum("n_rows"))
    return counts.where(
        col("latitude").isNotNull() & (col("n_rows") * one_in >= col("n_valid"))
    )


def unit_position_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each carrier's rows by position status, to show why rows are not on the maps and how many are recoverable.

    The ``status`` is 'in_zone'; else 'swapped' if swapping latitude and longitude puts the row in a zone; else
    'missing', 'out_of_range', 'at_origin' or 'outside_zones'.
    """
    units = read_units(spark, source).select(
        "carrier",
        *(finite_or_null(col(old)).alias(new) for old, new in POSITION_RENAMES.items()),
    )
    position_counts = materialize(
        units.groupBy("carrier", struct(*_POSITION_COLUMNS).alias("given")).agg(
            count("*").alias("n")
        )
    )
    stack_sql = "stack(2, false, given.latitude, given.longitude, true, given.longitude, given.latitude)"
    candidates = position_counts.selectExpr(
        "carrier", "given", f"{stack_sql} AS (swapped, latitude, longitude)"
    )
    zone_matches = read_zone_index(spark, source).join_points(
        candidates.where(is_valid_position())
    )
    best_matches = zone_matches.groupBy("carrier", "given").agg(
        F.min("swapped").alias("swapped")
    )
    status = (
        when(~col("swapped"), "in_zone")
        .when(col("swapped"), "swapped")
        .when(expr("given.latitude IS NULL OR given.longitude IS NULL"), "missing")
        .when(~is_valid_position("given.latitude", "given.longitude"), "out_of_range")
        .when(expr("given.latitude = 0 AND given.longitude = 0"), "at_origin")
        .otherwise("outside_zones")
    )
    joined = position_counts.join(best_matches, ["carrier", "given"], "left")
    return joined.groupBy("carrier", status.alias("status")).agg(
        F.sum("n").alias("n_rows")
    )


def unit_accumulation(
    spark: SparkSession, source: str, metres: float = 200.0
) -> DataFrame:
    """For each insured position, count the same carrier's units and low-scoring roofs within `metres`."""
    position_counts = materialize(
        filter_countable_units(read_units(spark, source))
        .groupBy("carrier", *_POSITION_COLUMNS)
        .agg(*unit_count_aggregates())
    )
    probes = position_counts.select(
        "carrier", *_POSITION_COLUMNS, col("count").alias("n_here")
    )
    nearby = join_within_distance(
        probes,
        position_counts,
        metres,
        {"count": F.sum, "n_low": F.sum},
        by=["carrier"],
        are_merged=True,
    )
    return nearby.groupBy(*probes.columns).agg(
        F.sum("count").alias("n_near"), F.sum("n_low").alias("n_low_near")
    )


def find_nearest_buildings(
    positions: DataFrame, footprints: DataFrame, metres: float
) -> DataFrame:
    """Return the nearest building, its score and ``n_candidates`` for distinct `positions` with one within `metres`."""
    site = struct("footprint_id", "score").alias("site")
    buildings = with_bbox_centre(filter_usable_shapes(with_score(footprints))).select(
        *_POSITION_COLUMNS, site
    )
    nearest = find_nearest_sites(positions, buildings, metres, _DISTANCE_TIE_METRES)
    return nearest.select(
        *_POSITION_COLUMNS, "site.*", col("n_sites").alias("n_candidates")
    )


def unit_building_match(
    spark: SparkSession, source: str, metres: float = 50.0
) -> DataFrame:
    """Match each insured unit to the nearest footprint, to compare the carrier's bin with the building's score."""
    units = filter_geolocated_units(read_units(spark, source)).select(
        "carrier", "unit_id", *_POSITION_COLUMNS, "score_binned"
    )
    nearest = find_nearest_buildings(
        units.select(*_POSITION_COLUMNS).distinct(),
        read_table(spark, source, "footprints"),
        metres,
    )
    matched = (
        Lookup.of(nearest)
        .join(units, _POSITION_COLUMNS, "left")
        .fillna(0, ["n_candidates"])
    )
    return matched.select(*units.columns, "footprint_id", "score", "n_candidates")


def carrier_bin_calibration(
    spark: SparkSession, source: str, metres: float = 50.0
) -> DataFrame:
    """Compute score statistics and band counts of the matched buildings for each carrier and score bin."""
    by_bin = unit_building_match(spark, source, metres).groupBy(
        "carrier", "score_binned"
    )
    return by_bin.agg(
        count("*").alias("n_units"),
        count("score").alias("n_scored"),
        *score_statistics(),
    )


def carrier_defect_exposure(
    spark: SparkSession, source: str, output: str | None = None, metres: float = 50.0
) -> DataFrame:
    """Summarise roof defects on each carrier's units, including how many are not flagged by a low score bin.

    Each unit is counted once, using its current row, and joined to the current readings of the property at the nearest
    annotated location. Writes the units with a finding to ``{output}/findings``, partitioned by carrier.
    """
    annotations = Annotations.read(spark, source)
    units = materialize(current_rows(read_units(spark, source)))
    locations = annotations.mapped_locations().select(
        *_POSITION_COLUMNS, struct("gtu_id", "property_id").alias("site")
    )
    nearest = find_nearest_sites(
        filter_geolocated_units(units).select(*_POSITION_COLUMNS).distinct(),
        locations,
        metres,
        _DISTANCE_TIE_METRES,
    )
    matched = Lookup.of(nearest.select(*_POSITION_COLUMNS, "site.property_id")).join(
        filter_geolocated_units(units), _POSITION_COLUMNS
    )
    unit_readings = Lookup.of(annotations.current_readings()).join(
        matched, ["property_id"]
    )
    unit_readings = materialize(
        unit_readings.select(
            "carrier", "unit_id", "property_id", "malady", "area", "score_binned"
        )
    )

    has_defect = col("area") > 0
    write_table(
        rebalance_for_write(unit_readings.where(has_defect), "carrier"),
        f"{resolve_output_folder(spark, output)}/findings",
        "carrier",
    )
    exposure = unit_readings.groupBy("carrier", "malady").agg(
        count("*").alias("n_checked"),
        count_if(has_defect).alias("n_found"),
        (count_if(has_defect) / count("*")).alias("rate"),
        F.sum(greatest("area", lit(0.0))).alias("total_area"),
        count_if(has_defect & (col("score_binned") > LOW_BIN_THRESHOLD)).alias(
            "n_unwarned"
        ),
    )
    exposure_with_totals = exposure.join(
        units.groupBy("carrier").agg(count("*").alias("n_units")), "carrier"
    )
    return exposure_with_totals.select(
        "carrier", "malady", "n_units", *exposure.columns[2:]
    )
