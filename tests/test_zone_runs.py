"""Tests for zone job output and for resuming after a failure."""

import json
import logging
import math
from pathlib import Path

import numpy as np
import pytest

from roofatlas.plans import zone_maps, zone_summary
from roofatlas.plans.footprint_store import footprint_spatial_store
from roofatlas.plans.footprints import footprint_geometry_audit
from roofatlas.plans.zone_runs import compact_zone_files
from roofatlas.plans.zone_summary import (
    listed_zone_summary,
    repair_zone_summary,
    resume_zone_summary,
    zone_score_summary,
)
from roofatlas.sources.tables import read_table
from tests.brute import zones
from tests.helpers import SimulatedCrash, write_tables
from tests.odd_rows import point


def read_folder_contents(folder):
    return {file.name: file.read_bytes().decode() for file in Path(folder).iterdir()}


def stored_results(spark, source):
    return compact_zone_files(spark, str(source)).drop("file_name", "line_no", "region")


def test_only_files_needing_repair_are_overwritten(spark, odd_tables, tmp_path):
    before = {file.file_name: file.file_text for file in odd_tables.zone_files}
    for name, text in before.items():
        (tmp_path / name).write_bytes(text.encode())
    resume_zone_summary(spark, odd_tables.folder, str(tmp_path))
    assert before.items() <= read_folder_contents(tmp_path).items()

    before = read_folder_contents(tmp_path)
    repair_zone_summary(spark, odd_tables.folder, str(tmp_path))
    after = read_folder_contents(tmp_path)
    assert after.keys() == before.keys()
    assert {name for name in after if after[name] != before[name]} == {
        "2_37002.csv",
        "3_37003.csv",
        "13_41001.csv",
    }
    assert [
        row[:3]
        for row in repair_zone_summary(
            spark, odd_tables.folder, str(tmp_path)
        ).collect()
    ] == [(13, "41001", 0)]


@pytest.fixture
def stages(monkeypatch):
    """Record the gids of each stage that starts, and simulate a crash during the second stage's join."""
    started_stages = []
    original_zone_results = zone_summary.zone_results

    def fail_on_second_stage(footprints_df, pending_df, *args):
        started_stages.append({row.gid for row in pending_df.collect()})
        if len(started_stages) == 2:
            raise SimulatedCrash
        return original_zone_results(footprints_df, pending_df, *args)

    monkeypatch.setattr(zone_summary, "zone_results", fail_on_second_stage)
    return started_stages


def test_colocated_footprints_are_balanced_across_blocks(spark, tmp_path):
    source = write_tables(
        tmp_path,
        footprints=[(n, None, None, point([1, 2]), None, None) for n in range(3000)],
    )
    block_sizes = [
        row[1]
        for row in footprint_spatial_store(spark, source, n_blocks=6)
        .groupBy("block")
        .count()
        .collect()
    ]
    assert len(block_sizes) == 6 and max(block_sizes) < 600


def test_choropleth_output_includes_geometry_and_fill_color(
    spark, odd_tables, tmp_path
):
    rows = zone_maps.zone_choropleth_layer(
        spark, odd_tables.folder, str(tmp_path)
    ).collect()
    documents = map(json.loads, read_folder_contents(tmp_path / "documents").values())
    features = {
        feature["properties"]["gid"]: feature
        for document in documents
        for feature in document["features"]
    }
    assert {
        gid: feature["properties"]["fill_color"] for gid, feature in features.items()
    } == {row.gid: list(row[-3:]) for row in rows}
    assert features[2]["geometry"] == {
        "type": "Polygon",
        "coordinates": odd_tables.zones[1].geom["coordinates"][0],
    }
