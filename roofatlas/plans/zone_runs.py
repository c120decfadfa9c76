"""Maintenance jobs for zone summary output: file audit, compaction, progress, export gaps and drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    nullifzero,
    struct,
    try_divide,
    when,
)

from roofatlas.functions.scores import BAND_COLUMNS, total_band_count
from roofatlas.functions.zipcodes import zip_prefix
from roofatlas.operators.lookup import with_group_aggregates
from roofatlas.plans.zone_summary import read_zone_summary
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.tables import rebalance_for_write, write_table
from roofatlas.sources.result_files import (
    with_result_metadata,
    parse_data_lines,
    filter_result_files,
    parse_zone_statistics,
)
from roofatlas.sources.shape_files import parse_shapes
from roofatlas.sources.tables import read_table


def zone_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Classify each file in a run's folder as ``stray``, ``unknown_zone``, ``empty``, ``damaged`` or ``ok``."""
    files = read_table(spark, source, "zone_files")
    known_zones = read_table(spark, source, "zones").select(
        "gid", lit(True).alias("is_known")
    )
    readable_files = (
        parse_zone_statistics(files)
        .select("file_name", lit(True).alias("is_readable"))
        .distinct()
    )
    file_metadata = with_group_aggregates(
        with_result_metadata(files), ["gid"], files_for_gid=nullifzero(F.count("gid"))
    )
    status = (
        when(col("gid").isNull(), "stray")
        .when(col("is_known").isNull(), "unknown_zone")
        .when(col("n_lines") < 2, "empty")
        .when(col("is_readable").isNull(), "damaged")
        .otherwise("ok")
    )
    joined = file_metadata.join(known_zones, "gid", "left").join(
        readable_files, "file_name", "left"
    )
    return joined.select(
        "file_name",
        "gid",
        "zipcode",
        "n_lines",
        status.alias("status"),
        "files_for_gid",
    )


def compact_zone_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compact thousands of single-row result files into one typed table.

    Writes ``{output}/statistics``, partitioned by region, and the malformed lines to ``{output}/quarantine``.
    """
    output = resolve_output_folder(spark, output)
    lines = materialize(parse_data_lines(read_table(spark, source, "zone_files")))
    write_table(
        lines.where("NOT is_sound").select("file_name", "line_no", "line_text"),
        f"{output}/quarantine",
    )
    valid_lines = lines.where("is_sound").drop("line_text", "is_sound")
    return write_table(
        rebalance_for_write(valid_lines, "region"), f"{output}/statistics", "region"
    )


def zone_run_progress(spark: SparkSession, source: str, digits: int = 2) -> DataFrame:
    """Count the zones per ZIP prefix that are completed, pending, or completed with an empty result."""
    completed = (
        filter_result_files(read_table(spark, source, "zone_files"))
        .groupBy("gid")
        .agg(F.max("is_empty").alias("rerun"))
    )
    zones = read_table(spark, source, "zones").select(
        "gid", zip_prefix(digits).alias("prefix")
    )
    return (
        zones.join(completed, "gid", "left")
        .groupBy("prefix")
        .agg(
            F.count("*").alias("n_zones"),
            F.count("rerun").alias("n_done"),
            count_if(col("rerun").isNull()).alias("n_pending"),
            count_if("rerun").alias("n_rerun"),
        )
    )


def zone_export_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return every zone missing from the GeoJSON export, with the reason it is excluded."""
    files = read_table(spark, source, "zone_files")
    file_flags = (
        filter_result_files(files).select("gid", lit(True).alias("has_file")).distinct()
    )
    score_flags = (
        parse_zone_statistics(files)
        .groupBy("gid")
        .agg((F.count("avg") > 0).alias("is_scored"))
    )
    shapes = parse_shapes(read_table(spark, source, "zone_shapes"))
    shape_flags = shapes.groupBy("gid").agg(
        F.max(col("status") == "ok").alias("is_drawable")
    )
    reason = (
        when(
            col("is_scored").isNull(),
            when(col("has_file"), "no_statistics").otherwise("not_run"),
        )
        .when(~col("is_scored"), "unscored")
        .when(col("is_drawable").isNull(), "no_shape")
        .when(~col("is_drawable"), "bad_shape")
    )
    zones = read_table(spark, source, "zones")
    for flags in (file_flags, score_flags, shape_flags):
        zones = zones.join(flags, "gid", "left")
    return zones.select("gid", "zcta5ce10", reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def zone_score_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare a recomputed zone summary with the stored results before they are overwritten.

    ``band_shift`` is the total variation distance between the two histograms: the share of roofs that would have to
    change band for them to match.
    """

    def to_stats_struct(statistics: DataFrame, name: str) -> DataFrame:
        shares = array(
            *(try_divide(band, total_band_count("double")) for band in BAND_COLUMNS)
        )
        count = total_band_count("decimal(20)").try_cast("bigint")
        return statistics.select(
            "gid",
            struct("avg", count.alias("count"), shares.alias("shares")).alias(name),
        )

    stored = parse_zone_statistics(read_table(spark, source, "zone_files"))
    deduplicated = stored.groupBy("gid").agg(
        F.min(struct("file_name", "line_no", "avg", *BAND_COLUMNS)).alias("line")
    )
    joined = to_stats_struct(deduplicated.select("gid", "line.*"), "old").join(
        to_stats_struct(read_zone_summary(spark, source), "new"), "gid", "full"
    )
    l1_distance_sql = " + ".join(
        f"abs(old.shares[{i}] - new.shares[{i}])" for i in range(len(BAND_COLUMNS))
    )
    return joined.selectExpr(
        "gid",
        "CASE WHEN new IS NULL THEN 'old_only' WHEN old IS NULL THEN 'new_only' ELSE 'both' END AS status",
        "old.avg AS old_avg",
        "new.avg AS new_avg",
        "old.count AS old_count",
        "new.count AS new_count",
        f"({l1_distance_sql}) / 2 AS band_shift",
    )
