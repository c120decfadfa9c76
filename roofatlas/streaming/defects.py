"""Streaming defect rates and alerts from annotations. No watermark is set, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex, unix_date

from roofatlas.functions.times import to_utc_date, utc_week_start
from roofatlas.operators.lookup import Lookup
from roofatlas.operators.ordered import with_previous_row
from roofatlas.plans.annotations import Annotations
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.change_log import ChangeLog, key_bucket, make_count_combiner
from roofatlas.sinks.versioned import TransactionId
from roofatlas.sources.tables import stream_table
from roofatlas.streaming.batches import run_stream

_WEEKLY_RESOLUTION = 3
# Deduplication key: annotations that match on these columns are the same reading. The digest is a hash of data_points.
_READING_KEY = ["gtu_id", "vision_classifier_id", "created_at", "digest"]
_SEEN_SCHEMA = "gtu_id bigint, vision_classifier_id bigint, created_at timestamp, digest binary, week date"
_WEEKS_SCHEMA = "week date, malady string, hex string, count bigint, n_pos bigint"

_ALERT_KEY = ["property_id", "malady"]
_READINGS_SCHEMA = "property_id bigint, malady string, created_at timestamp, annotation_id bigint, area double"
# A row with a sign of -1 retracts an alert.
_ALERTS_SCHEMA = (
    "annotation_id bigint, property_id bigint, malady string, day date, area_malady double, previous_id bigint, "
    "sign bigint"
)


def stream_weekly_defect_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each defect's weekly rate per coarse hexagon, deduplicating redelivered annotations.

    Each batch appends its counts to ``{output}/weeks``. ``{output}/seen`` stores the keys of processed readings ordered
    by week, so a batch reads only the weeks it touches. It is a table rather than streaming state because it grows
    without bound, and because duplicates within a batch can then be removed before the shuffle.
    """
    output = resolve_output_folder(spark, output)
    annotations = Annotations.read(spark, source)
    seen_log = ChangeLog(spark, f"{output}/seen", _SEEN_SCHEMA, unix_date("week"))
    weekly_counts_log = ChangeLog(
        spark,
        f"{output}/weeks",
        _WEEKS_SCHEMA,
        unix_date("week"),
        make_count_combiner("count", "n_pos"),
    )

    def apply_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        hashed_df = batch_df.withColumn(
            "digest", unhex(coalesce(sha2("data_points", 256), lit("")))
        )
        readings = annotations.with_rows(
            hashed_df.where("created_at IS NOT NULL")
        ).readings()
        readings = readings.select(
            *_READING_KEY, "malady", "area", utc_week_start("created_at").alias("week")
        )
        distinct_readings = materialize(readings.distinct())
        new_readings = materialize(
            distinct_readings.join(
                seen_log.entries_near(distinct_readings), _READING_KEY, "left_anti"
            )
        )
        # Commit the counts first: until the readings are marked as seen, a replay finds the same new readings.
        weekly_counts_log.append(
            annotations.per_hex(["week", "malady"], _WEEKLY_RESOLUTION, new_readings),
            txn_id,
        )
        seen_log.append(new_readings.drop("malady", "area"), txn_id)

    run_stream(
        stream_table(spark, source, "annotation", files_per_batch),
        apply_batch,
        output,
        follow,
    )
    return weekly_counts_log.read().selectExpr(
        "week", "malady", "hex", "count", "n_pos", "n_pos / count AS rate"
    )


def detect_new_defects(readings: DataFrame) -> DataFrame:
    """Return the readings that detect a defect that was absent from the property's previous reading for that defect."""
    lagged_df = with_previous_row(
        readings, _ALERT_KEY, ["created_at", "annotation_id"], ["area"]
    )
    return lagged_df.where("area > 0 AND previous.area <= 0").select(
        "annotation_id",
        *_ALERT_KEY,
        to_utc_date("created_at").alias("day"),
        col("area").alias("area_malady"),
        col("previous.annotation_id").alias("previous_id"),
    )


def stream_new_defect_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Emit an alert when a defect appears on a property whose previous reading did not show it.

    A late reading can add, change or retract an alert, so all readings are stored in ``{output}/readings`` and each
    batch recomputes the alerts for the (property, defect) keys it contains. Only the delta from the existing alerts is
    appended to ``{output}/alerts``.
    """
    output = resolve_output_folder(spark, output)
    annotations = Annotations.read(spark, source)
    property_lookup = Lookup.of_stored(annotations.properties())
    readings_log = ChangeLog(
        spark, f"{output}/readings", _READINGS_SCHEMA, key_bucket(*_ALERT_KEY)
    )
    alerts_log = ChangeLog(
        spark,
        f"{output}/alerts",
        _ALERTS_SCHEMA,
        key_bucket(*_ALERT_KEY),
        make_count_combiner("sign"),
    )

    def apply_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        readings = (
            annotations.with_rows(batch_df.where("created_at IS NOT NULL"))
            .readings()
            .where("area IS NOT NULL")
        )
        property_readings = property_lookup.join(readings, ["gtu_id"])
        new_readings = materialize(
            property_readings.select(*_ALERT_KEY, "created_at", "annotation_id", "area")
        )
        # Commit the alerts first: until the readings are appended too, a replay sees the same history.
        if not alerts_log.has_applied(txn_id):
            affected_keys = Lookup.of(new_readings.select(*_ALERT_KEY).distinct())
            existing_readings, existing_alerts = (
                affected_keys.join(log.entries_near(new_readings), _ALERT_KEY, "semi")
                for log in (readings_log, alerts_log)
            )
            recomputed_alerts = detect_new_defects(
                existing_readings.unionByName(new_readings)
            ).withColumn("sign", lit(1))
            alerts_log.append(
                make_count_combiner("sign")(
                    recomputed_alerts.unionByName(
                        existing_alerts.withColumn("sign", -col("sign"))
                    )
                ),
                txn_id,
            )
        readings_log.append(new_readings, txn_id)

    run_stream(
        stream_table(spark, source, "annotation", files_per_batch),
        apply_batch,
        output,
        follow,
    )
    return alerts_log.read().drop("sign")
