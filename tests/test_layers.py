"""Tests for the output of the hexagon and point layer jobs."""

import json

import pytest

from roofatlas.jobs import JOBS
from roofatlas.plans.annotations import defect_area_points
from roofatlas.plans.carrier_hexes import low_score_hexes, republish_carrier_maps
from roofatlas.plans.carrier_points import score_point_tiles, score_points
from roofatlas.plans.point_exports import (
    hex_column_counts,
    hex_counts,
    ingest_point_files,
)
from tests.helpers import (
    assert_same_rows,
    read_published_layers,
    collect_rows,
)


def test_single_carrier_layer_uses_custom_palette_and_bounds(
    spark, odd_tables, tmp_path
):
    rows = low_score_hexes(
        spark, odd_tables.folder, str(tmp_path), "large", ["000000", "ff0000"], vmax=0.3
    ).collect()
    assert list(read_published_layers(tmp_path / "layers")) == ["large"]
    records = {
        record.pop("hex"): record
        for record in read_published_layers(tmp_path / "layers")["large"]
    }
    assert records == {
        row.hex: {
            "count": row["count"],
            "pct": row.pct,
            "fill_color": [row.color_index, 0, 0],
            "tooltip": row.tooltip,
        }
        for row in rows
    }
    assert {row.color_index for row in rows if row.pct >= 0.3} == {255}


def test_points_are_written_longitude_first(spark, odd_tables, tmp_path):
    score_points(spark, odd_tables.folder, str(tmp_path), carrier="no_bin")
    assert read_published_layers(tmp_path / "layers")["no_bin"] == [
        {
            "position": [-96.07, 39.93],
            "unit_id": 1,
            "score_binned": None,
            "fill_color": [0, 0, 0],
            "tooltip": None,
        }
    ]


@pytest.mark.parametrize(
    "name", ["score_points", "defect_hexes_from_point_files", "zone_features"]
)
def test_rerun_to_same_output_path_is_idempotent(spark, odd_tables, tmp_path, name):
    first_run_rows = collect_rows(JOBS[name](spark, odd_tables.folder, str(tmp_path)))
    assert_same_rows(
        JOBS[name](spark, odd_tables.folder, str(tmp_path)), first_run_rows
    )
