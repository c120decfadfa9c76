"""Streaming hexagon counts from point exports and carrier scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roofatlas import storage
from roofatlas.functions.cells import to_hex
from roofatlas.functions.scores import is_low_bin
from roofatlas.operators.hexgrid import with_cell
from roofatlas.operators.lookup import Lookup
from roofatlas.operators.rates import compute_supported_rates
from roofatlas.plans.carrier_tables import UNIT_KEY, current_rows, current_units_table
from roofatlas.plans.point_exports import count_points
from roofatlas.plans.units import filter_countable_units
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.change_log import ChangeLog, key_bucket, make_count_combiner
from roofatlas.sinks.versioned import TransactionId, VersionedTable
from roofatlas.sources.point_files import (
    SCAN_OPTIONS,
    with_line_numbers,
    with_file_metadata,
)
from roofatlas.sources.tables import stream_table
from roofatlas.streaming.batches import run_stream

_COUNTS_SCHEMA = "export_name string, hex string, count bigint, n_files bigint"
_REJECTS_SCHEMA = (
    "file_name string, line_no bigint, line_text string, status string, batch bigint"
)
_CELLS_SCHEMA = "carrier string, hex string, count bigint, n_low bigint"


def stream_hex_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Watch ``{source}/point_lines`` for new CSV exports and incrementally update each export's hexagon counts.

    Files must be moved into the folder atomically. Counts are stored in ``{output}/counts`` and rejected lines in
    ``{output}/quarantine``.
    """
    output = resolve_output_folder(spark, output)
    input_folder = f"{storage.qualify_path(spark, source)}/point_lines"
    counts_log = ChangeLog(
        spark,
        f"{output}/counts",
        _COUNTS_SCHEMA,
        key_bucket("hex"),
        make_count_combiner("count", "n_files"),
    )
    quarantine_table = VersionedTable(
        spark, f"{output}/quarantine", _REJECTS_SCHEMA, "batch"
    )

    def apply_batch(lines: DataFrame, txn_id: TransactionId) -> None:
        count_deltas, rejected_lines = count_points(with_line_numbers(lines))
        quarantine_table.replace_partitions(
            rejected_lines.withColumn("batch", lit(txn_id.number))
        )
        # Each file belongs to exactly one batch, so file counts are additive, just like point counts.
        counts_log.append(count_deltas, txn_id)

    reader = spark.readStream.options(**SCAN_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    run_stream(
        with_file_metadata(
            reader.text(storage.escape_glob(input_folder)), input_folder
        ),
        apply_batch,
        output,
        follow,
    )
    return counts_log.read()


def compute_cell_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the change in ``count`` and ``n_low`` per carrier and hexagon between two snapshots of the units."""
    signed_units = before_df.withColumn("sign", lit(-1)).unionByName(
        after_df.withColumn("sign", lit(1))
    )
    by_cell = with_cell(filter_countable_units(signed_units)).groupBy("carrier", "cell")
    deltas = by_cell.agg(
        F.sum("sign").alias("count"),
        F.sum(col("sign") * is_low_bin().cast("int")).alias("n_low"),
    )
    return deltas.where("count != 0 OR n_low != 0").select(
        "carrier", to_hex().alias("hex"), "count", "n_low"
    )


def stream_current_low_score_hexes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each carrier's low-score hexagons as units are rescored or move, counting each unit once.

    ``{output}/current_units`` stores the latest record for each unit, so that its previous count can be retracted.
    ``{output}/cells`` stores all non-empty cells; only those that meet the minimum support are returned.
    """
    output = resolve_output_folder(spark, output)
    units_log = current_units_table(spark, output)
    cells_log = ChangeLog(
        spark,
        f"{output}/cells",
        _CELLS_SCHEMA,
        key_bucket("hex"),
        make_count_combiner("count", "n_low"),
    )

    def apply_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        incoming_units = materialize(current_rows(batch_df))
        affected_keys = Lookup.of_stored(incoming_units.select(*UNIT_KEY))
        existing_units = materialize(
            current_rows(
                affected_keys.join(
                    units_log.entries_near(incoming_units), UNIT_KEY, "left_semi"
                )
            )
        )
        # Commit the cell deltas first: until the units are appended too, a replay sees the same existing records.
        cells_log.append(
            compute_cell_deltas(
                existing_units, current_rows(existing_units.unionByName(incoming_units))
            ),
            txn_id,
        )
        units_log.append(incoming_units, txn_id)

    run_stream(
        stream_table(spark, source, "unit_scores", files_per_batch),
        apply_batch,
        output,
        follow,
    )
    return compute_supported_rates(cells_log.read(), "n_low", "pct")
