"""ZIP zone reports: rollups, quantiles, rankings, density, carrier exposure and defect rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from roofatlas.functions.geometry import sphere_area
from roofatlas.functions.numbers import percentage
from roofatlas.functions.positions import EARTH_RADIUS_METRES
from roofatlas.functions.scores import (
    BAND_COLUMNS,
    band_counts,
    total_band_count,
    worst_band_percentage,
)
from roofatlas.functions.zipcodes import zip_prefix, zip_region
from roofatlas.operators.hexgrid import with_centre, with_parsed_cell
from roofatlas.operators.lookup import Lookup, with_group_aggregates
from roofatlas.operators.ordered import rank_distinct_values
from roofatlas.operators.rates import MIN_SUPPORT
from roofatlas.plans.annotations import Annotations, reading_count_aggregates
from roofatlas.plans.defect_maps import exact_rates, read_tallies
from roofatlas.plans.units import filter_countable_units, unit_count_aggregates
from roofatlas.plans.zone_summary import (
    read_zone_index,
    read_zone_summary,
    join_scores_to_zones,
)
from roofatlas.scratch import materialize
from roofatlas.sources.tables import read_table

_QUANTILES = {"p10": 0.1, "median": 0.5, "p90": 0.9}


def _read_zone_scores(
    spark: SparkSession, source: str, *extra_columns: str
) -> DataFrame:
    return join_scores_to_zones(
        read_table(spark, source, "footprints"),
        read_zone_index(spark, source),
        *extra_columns,
    )


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: list[Column], n_places: int
) -> DataFrame:
    """Return the top `n_places` rows per group, ranked in ``place``. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(col("place") <= n_places)


def zip_prefix_rollup(
    spark: SparkSession, source: str, max_digits: int = 3
) -> DataFrame:
    """Roll up score statistics nationally and by ZIP prefix, counting a footprint once per prefix it intersects.

    Footprints are pre-aggregated by the set of zones they intersect, so the rollup processes only those few sets.
    """
    zone = struct("gid", zip_prefix(max_digits).alias("zip"))
    by_footprint = _read_zone_scores(spark, source, "footprint_id").groupBy(
        "footprint_id", "score"
    )
    footprint_zones = by_footprint.agg(sort_array(collect_list(zone)).alias("zones"))
    aggregates = [
        count("*").alias("n_footprints"),
        count("score").alias("n_scores"),
        F.sum("score").alias("score_sum"),
    ]
    zone_set_totals = materialize(
        footprint_zones.groupBy("zones").agg(*aggregates, *band_counts())
    )
    zone_set_totals = zone_set_totals.withColumn(
        "digits", explode(lit(list(range(max_digits + 1))))
    )

    prefixes = zone_set_totals.selectExpr(
        "*",
        "explode(array_distinct(transform(zones.zip, z -> left(z, digits)))) AS prefix",
    )
    statistics = prefixes.groupBy("digits", "prefix").agg(
        F.sum("n_footprints").alias("n_footprints"),
        try_divide(F.sum("score_sum"), F.sum("n_scores")).alias("avg"),
        *(F.sum(band).alias(band) for band in BAND_COLUMNS),
    )
    zones = zone_set_totals.selectExpr("digits", "inline(zones)").selectExpr(
        "digits", "left(zip, digits) AS prefix", "gid"
    )
    zone_counts = zones.groupBy("digits", "prefix").agg(
        count_distinct("gid").alias("n_zones")
    )
    return zone_counts.join(statistics, ["digits", "prefix"]).withColumn(
        "percentage_1", worst_band_percentage()
    )


def zone_score_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact min, p10, median, p90 and max roof score per ZIP zone.

    Unlike ``percentile``, this never collects all of a zone's scores into a single aggregation buffer.
    """

    def quantile(probability: float) -> Column:
        position = probability * (col("total") - 1)
        lower, upper = (
            F.max(when(col("before") <= round_fn(position), col("score")))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    ranks = rank_distinct_values(
        _read_zone_scores(spark, source).where("score IS NOT NULL"),
        ["gid", "zcta5ce10"],
        "score",
    )
    quantiles = ranks.groupBy("gid", "zcta5ce10", "total").agg(
        F.min("score").alias("min_score"),
        *(
            quantile(probability).alias(name)
            for name, probability in _QUANTILES.items()
        ),
        F.max("score").alias("max_score"),
    )
    return quantiles.withColumnRenamed("total", "n_scores")


def worst_zones_per_region(
    spark: SparkSession, source: str, n_places: int = 10
) -> DataFrame:
    """Return the ZIP zones with the highest share of worst-band roofs in each region, along with the regional share."""
    zones = read_zone_summary(spark, source).withColumns(
        {
            "region": zip_region(),
            "n_banded": total_band_count(),
            "percentage_1": worst_band_percentage(),
        }
    )
    eligible_zones = with_group_aggregates(
        materialize(zones.where(col("n_banded") > MIN_SUPPORT)),
        ["region"],
        region_percentage_1=percentage(F.sum("score_1"), F.sum("n_banded")),
    )
    worst = _top_n_per_group(
        eligible_zones,
        "region",
        [desc("percentage_1"), desc("n_banded"), asc("gid")],
        n_places,
    )
    return worst.select(
        "region",
        "place",
        "gid",
        "zcta5ce10",
        "n_banded",
        "percentage_1",
        "region_percentage_1",
    )


def worst_roofs_per_zone(
    spark: SparkSession, source: str, n_places: int = 5
) -> DataFrame:
    """Return the lowest-scoring footprints in each ZIP zone for inspection, along with the zone's mean score."""
    scores = _read_zone_scores(spark, source, "footprint_id", "property_id")
    scores = materialize(scores.where("score IS NOT NULL").drop("zcta5ce10"))
    worst = _top_n_per_group(
        scores, "gid", [asc("score"), asc("footprint_id")], n_places
    )
    means = scores.groupBy("gid").agg(avg("score").alias("zone_avg"))
    return worst.join(means, "gid").select(
        "gid", "place", "footprint_id", "property_id", "score", "zone_avg"
    )


def zone_footprint_density(spark: SparkSession, source: str) -> DataFrame:
    """Compute area, footprints per square kilometre and scoring coverage for every ZIP zone, including empty ones."""
    area = sphere_area("geom") * (EARTH_RADIUS_METRES / 1000) ** 2
    zones = read_table(spark, source, "zones").withColumn("area_km2", area)
    scores = _read_zone_scores(spark, source)
    counts = scores.groupBy("gid").agg(
        count("*").alias("n_footprints"), count("score").alias("n_scored")
    )
    zones_with_counts = zones.select("gid", "zcta5ce10", "area_km2").join(
        counts, "gid", "left"
    )
    return zones_with_counts.fillna(0, ["n_footprints", "n_scored"]).selectExpr(
        "*",
        "try_divide(n_scored, n_footprints) AS scored_share",
        "if(area_km2 > 0, n_footprints / area_km2, NULL) AS per_km2",
    )


def carrier_zone_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Compute the unit count, low-score count and share, and market share per carrier and ZIP zone."""
    units = filter_countable_units(read_table(spark, source, "unit_scores"))
    unit_zones = read_zone_index(spark, source).join_points(units)
    counts = materialize(
        unit_zones.groupBy("carrier", "gid", "zcta5ce10").agg(*unit_count_aggregates())
    )
    return with_group_aggregates(counts, ["gid"], market=F.sum("count")).selectExpr(
        *counts.columns, "n_low / count AS low_share", "count / market AS market_share"
    )


def zone_defect_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the rate and total area of each roof defect per ZIP zone rather than per H3 cell.

    Annotations are pre-aggregated by location, and each location is spatially joined to its zones only once.
    """
    annotations = Annotations.read(spark, source)
    positive_area = F.sum(greatest("area", lit(0.0))).alias("total_area")
    location_totals = (
        annotations.readings()
        .groupBy("gtu_id", "malady")
        .agg(*reading_count_aggregates(), positive_area)
    )
    zone_lookup = Lookup.of(
        read_zone_index(spark, source).join_points(annotations.mapped_locations())
    )
    totals = (
        zone_lookup.join(location_totals, ["gtu_id"])
        .groupBy("gid", "malady", "zcta5ce10")
        .agg(
            *(F.sum(name).alias(name) for name in ("count", "n_pos")),
            (F.sum("n_pos") / F.sum("count")).alias("rate"),
            F.sum("total_area").alias("total_area"),
            count_distinct("property_id").alias("n_properties"),
        )
    )
    return totals.where(col("count") > MIN_SUPPORT)


def zone_rates_from_tallies(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate H3 cell tallies into ZIP zone rates, assigning each cell to the zone that contains its centre."""
    cells = with_centre(with_parsed_cell(read_tallies(spark, source)))
    grouped = (
        read_zone_index(spark, source)
        .join_points(cells)
        .groupBy("gid", "malady", "zcta5ce10")
    )
    sums = (F.sum(name).alias(name) for name in ("count", "n_pos"))
    return exact_rates(grouped.agg(count("*").alias("n_cells"), *sums))
