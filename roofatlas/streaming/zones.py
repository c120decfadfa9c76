"""Streaming zone statistics from building predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from roofatlas.functions.scores import BAND_COLUMNS, BAND_SCHEMA, band_counts
from roofatlas.functions.times import to_utc_date
from roofatlas.functions.zipcodes import zip_region
from roofatlas.plans.zone_summary import read_zone_index, join_scores_to_zones
from roofatlas.scratch import resolve_output_folder
from roofatlas.sinks.versioned import TransactionId, VersionedTable
from roofatlas.sources.tables import stream_table
from roofatlas.streaming.batches import run_stream

_ZONE_KEY = ("gid", "zcta5ce10", "region")
# The mean is stored as a sum and a count so that it can be updated incrementally.
_ADDITIVE_COLUMNS = ("n_footprints", "n_scores", "score_sum", *BAND_COLUMNS)
_SCHEMA = (
    "gid bigint, zcta5ce10 string, region string, n_footprints bigint, n_scores bigint, score_sum double, "
    f"{BAND_SCHEMA}, last_day date"
)


def _combine(stored: DataFrame, changes: DataFrame) -> DataFrame:
    by_zone = stored.unionByName(changes).groupBy(*_ZONE_KEY)
    return by_zone.agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.max("last_day").alias("last_day"),
    )


def stream_zone_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the ZIP statistics in ``{output}/summary`` as footprints arrive, avoiding a full recompute.

    The zone index is built once per run. Late footprints are never dropped.
    """
    output = resolve_output_folder(spark, output)
    zone_index = read_zone_index(spark, source)
    summary_table = VersionedTable(spark, f"{output}/summary", _SCHEMA, "region")

    def apply_batch(footprints: DataFrame, txn_id: TransactionId) -> None:
        by_zone = join_scores_to_zones(footprints, zone_index, "scored_at").groupBy(
            "gid", "zcta5ce10"
        )
        changes = by_zone.agg(
            count("*").alias("n_footprints"),
            count("score").alias("n_scores"),
            F.sum("score").alias("score_sum"),
            *band_counts(),
            to_utc_date(F.max("scored_at")).alias("last_day"),
        )
        summary_table.merge(
            changes.withColumn("region", zip_region()), _combine, txn_id
        )

    run_stream(
        stream_table(spark, source, "footprints", files_per_batch),
        apply_batch,
        output,
        follow,
    )
    mean = try_divide("score_sum", "n_scores").alias("avg")
    return summary_table.read().select(
        "gid", "zcta5ce10", "n_footprints", mean, *BAND_COLUMNS, "last_day"
    )
