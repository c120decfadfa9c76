"""Test that streaming and merge jobs match a single batch run, regardless of batch boundaries or failure points."""

import logging
import random
from datetime import datetime, timedelta

import pytest

from roofatlas.jobs import JOBS
from roofatlas.plans.carrier_tables import unidentified_units_table
from roofatlas.sinks.change_log import ChangeLog, key_bucket, make_count_combiner
from roofatlas.sinks.versioned import (
    RETAINED_VERSIONS_SETTING,
    TransactionId,
    VersionedTable,
    make_additive_merge,
)
from roofatlas.sources.schemas import SCHEMAS
from tests.brute import zones
from tests.brute.tables import Tables
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    physical_plan,
    settings,
    stopping_at,
    count_stored_rows,
    write_rows,
    write_tables,
)


def split_into_three_batches(rows):
    rows = random.Random(3).sample(rows, len(rows))
    return [rows[n::3] for n in range(3)]


def write_source_without(folder, tables, excluded_table):
    folder.mkdir()
    for name in SCHEMAS.keys() - {excluded_table}:
        (folder / f"{name}.parquet").symlink_to(f"{tables.folder}/{name}.parquet")
    return str(folder)


def test_units_with_null_id_are_quarantined(spark, tmp_path):
    write_rows(
        tmp_path / "unit_scores.parquet",
        "unit_scores",
        [(None, "c", 1.0, 2.0, 3, None), (1, "c", 1.0, 2.0, 3, None)],
    )
    JOBS["unit_score_upsert"](spark, str(tmp_path), str(tmp_path / "out"))
    quarantine = unidentified_units_table(spark, f"file://{tmp_path}/out")
    assert quarantine.read().collect() == [(None, "c", 1.0, 2.0, 3, None)]


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, f"file://{tmp_path}", "part string, n bigint", "part")

    def merge_rows(txn_id, *rows):
        changes_df = spark.createDataFrame(rows, table.schema)
        table.merge(
            changes_df,
            lambda target, updates: make_additive_merge("n")(target, updates).where(
                "n > 0"
            ),
            TransactionId(txn_id),
        )

    merge_rows("first", ("007", 1), ("", 2), ("a/b", 3))
    snapshot_df = table.read()
    old_folders = table.partitions()
    with stopping_at("versions"), pytest.raises(SimulatedCrash):
        merge_rows("second", ("007", 10), ("", -2))
    assert_same_rows(table.read(), [("007", 1), ("", 2), ("a/b", 3)])

    merge_rows("second", ("007", 10), ("", -2))
    merge_rows("first", ("007", 1))
    assert_same_rows(table.read(), [("007", 11), ("a/b", 3)])
    assert snapshot_df.count() == 3 and table.partitions()["a/b"] == old_folders["a/b"]
    assert len(table.unused_folders()) == 3 and {
        old_folders["007"],
        old_folders[""],
    } < set(table.unused_folders())


def scores(numbers):
    return [(n, "c", 30 + n / 100, -96.0, n % 5, None) for n in numbers]


def readings(numbers):
    """Return two annotation rows per property, with the defect present only in the second."""
    return [
        (n, n // 2, 1, f'{{"key": {n % 2}}}', datetime(2024, 1, 1) + timedelta(hours=n))
        for n in numbers
    ]


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [
        ("unit_score_upsert", "unit_scores", scores),
        ("stream_current_low_score_hexes", "unit_scores", scores),
        ("stream_weekly_defect_rates", "annotation", readings),
        ("stream_new_defect_alerts", "annotation", readings),
    ],
)
def test_small_batch_has_bounded_write_amplification(
    spark, tmp_path, name, table, rows
):
    lookups = write_tables(
        tmp_path / "lookups",
        gtu=[(n, n, n % 80, n % 170) for n in range(1010)],
        auto_ingest_predict=[(1, 1)],
        annotation_type=[(1, "prefixtarp")],
        defect_keys=[("tarp", "key")],
    )
    source = write_source_without(tmp_path / "in", Tables(lookups), table)
    row_counts = []
    for ids in (range(2000), range(2000, 2020)):
        write_rows(
            f"{source}/{table}.parquet/{ids[0] if 'stream' in name else 0}.parquet",
            table,
            rows(ids),
        )
        JOBS[name](spark, source, str(tmp_path / "out"))
        row_counts.append(count_stored_rows(tmp_path / "out"))
    assert row_counts[0] >= 2000 and 20 <= row_counts[1] - row_counts[0] <= 40


def test_change_log_compacts_and_expires_old_segments(spark, tmp_path):
    log = ChangeLog(
        spark,
        f"file://{tmp_path}",
        "key bigint, n bigint",
        key_bucket("key"),
        make_count_combiner("n"),
    )
    log.append(spark.range(1000).selectExpr("id AS key", "1L AS n"))
    log.append(spark.sql("SELECT 5L AS key, -1L AS n"))
    with settings(spark, {RETAINED_VERSIONS_SETTING: "1"}):
        for _ in range(7):
            log.append(spark.sql("SELECT 7L AS key, 1L AS n"))
    assert_same_rows(
        log.read(), [(key, 8 if key == 7 else 1) for key in range(1000) if key != 5]
    )
    # The large segment, the eight small segments compacted to two rows, and the one written before expiry was enabled.
    assert count_stored_rows(tmp_path) == 1000 + 2 + 1
    candidates_df = log.entries_near(spark.sql("SELECT 7L AS key"))
    assert "EqualTo(place" in physical_plan(candidates_df) and sorted(
        candidates_df.where("key = 7").collect()
    ) == [(7, 1), (7, 7)]
