import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from roofatlas.functions.cells import cell_to_parent, is_valid_cell, to_hex
from roofatlas.operators.hexgrid import (
    cell_outlines,
    with_cell,
    with_cells,
    with_centre,
    with_neighbours,
    with_parsed_cell,
)
from tests.brute import hexes
from tests.helpers import physical_plan, settings

# Well-known H3 cells. (0, 0) lies in a pentagon's base cell.
KNOWN_CELLS = [
    (37.3615593, -122.0553238, 5, "85283473fffffff"),
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (48.8566, 2.3522, 9, "891fb466257ffff"),
    (51.5074, -0.1278, 9, "89195da49b7ffff"),
    (-33.8688, 151.2093, 7, "87be0e35cffffff"),
    (-23.5505, -46.6333, 7, "87a8100c0ffffff"),
    (0.0, 0.0, 0, "8075fffffffffff"),
    (0.0, 0.0, 15, "8f754e64992d6d8"),
]


def make_single_cell_df(spark, hex_id):
    return with_parsed_cell(
        spark.range(1).select(lit(hex_id).alias("hex")), int(hex_id[1], 16)
    )


def test_cells_match_reference_globally_at_all_resolutions(spark):
    rng = random.Random(4)
    points = [
        (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
        for _ in range(1000)
    ]
    points += [
        (90.0, 0.0),
        (-90.0, 180.0),
        (10.0, -180.0),
        *(known_cell[:2] for known_cell in KNOWN_CELLS),
    ]
    indexed_df = with_cells(
        spark.createDataFrame(points, "latitude double, longitude double"), range(16)
    )
    rows = indexed_df.withColumn("cell", to_hex()).collect()
    assert set(KNOWN_CELLS) <= set(rows)
    assert [row.cell for row in rows] == [hexes.hex_of(*row[:3]) for row in rows]


def test_centre_boundary_neighbours_and_parent_match_known_values(spark):
    cell_df = make_single_cell_df(spark, "85283473fffffff")
    assert with_centre(cell_df, 5).first()[2:] == pytest.approx(
        (37.34579337536848, -121.97637597255124), abs=1e-10
    )
    vertices = cell_outlines(cell_df, 5).first().ring
    assert (
        pytest.approx([-121.91508032705622, 37.271355866731895], abs=1e-10) in vertices
    )
    neighbours = (
        with_neighbours(make_single_cell_df(spark, "8928308280fffff"), 9)
        .select(to_hex("neighbour"))
        .collect()
    )
    assert {hex_id for (hex_id,) in neighbours} == {
        f"892830828{digits}ffff" for digits in ("0b", "07", "77", "03", "73", "3b")
    }
    assert (
        make_single_cell_df(spark, "86283472fffffff")
        .select(to_hex(cell_to_parent(5)))
        .first()[0]
        == "85283473fffffff"
    )


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_cells_tile_the_globe(spark, resolution):
    n_points = 100_000
    n_cells = 2 + 120 * 7**resolution
    spiral_df = spark.range(n_points).selectExpr(
        f"degrees(asin((2 * id + 1) / {n_points} - 1)) AS latitude",
        "id * 137.50776D % 360 - 180 AS longitude",
    )
    cells_df = with_cell(spiral_df, resolution).select("cell").distinct().cache()
    assert (
        cells_df.count() == cells_df.where(is_valid_cell(resolution)).count() == n_cells
    )
    assert (
        with_cell(with_centre(cells_df, resolution), resolution, name="again")
        .where("cell != again")
        .isEmpty()
    )
    neighbour_pairs = set(with_neighbours(cells_df, resolution).collect())
    assert len(neighbour_pairs) == 6 * n_cells - 12 and neighbour_pairs == {
        (b, a) for a, b in neighbour_pairs
    }
    vertices = {
        (round(x, 6), round(y, 6))
        for row in cell_outlines(cells_df, resolution).collect()
        for x, y in row.ring
    }
    assert len(vertices) == len(neighbour_pairs) / 3
    cells_df.unpersist()


def test_rejects_out_of_range_resolution(spark):
    with pytest.raises(ValueError, match="from 0 to 15"):
        with_cell(spark.sql("SELECT 0D AS latitude, 0D AS longitude"), 16)


@pytest.mark.parametrize("resolution", [6, 9, 15])
def test_codegen_methods_stay_below_jit_size_limit(spark, resolution):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        points_df = spark.range(9).selectExpr(
            "nullif(double(id), 1) AS latitude", "nullif(double(id), 2) AS longitude"
        )
        plan = physical_plan(
            with_neighbours(with_cell(points_df, resolution), resolution), "codegen"
        )
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000
