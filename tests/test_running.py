"""Tests for the CLI, the scratch folder, and the physical plans of queries that scan the large tables."""

from types import SimpleNamespace

import pytest

from roofatlas import cli, scratch, storage
from roofatlas.jobs import JOBS
from roofatlas.operators import lookup
from roofatlas.plans.units import read_units, count_units_per_cell
from roofatlas.plans.zone_summary import read_zone_index, summarize_zones
from roofatlas.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    as_cluster,
    assert_same_rows,
    physical_plan,
    settings,
    spark_only_uri,
)


def test_cli_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        "repair_zone_summary in --output out --prefixes 00 7".split()
    ).prefixes == ["00", "7"]
    assert parse(
        "score_points in --output out --palette 000000,ffffff".split()
    ).palette == ["000000", "ffffff"]
    args = parse("clamped_defect_hexes in --vmin 0 --vmax none".split())
    assert (args.vmin, args.vmax) == (0.0, None)
    with pytest.raises(SystemExit):
        parse("hex_counts in".split())


def test_cleanup_removes_only_current_run_scratch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_own_folders", {})
    (tmp_path / "roofatlas-of-another-run").mkdir()
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: f"file://{tmp_path}")
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch():
        scratch.materialize(materialized_df)
        assert len(list(tmp_path.glob("*/*"))) == 2
    assert len(list(tmp_path.glob("*/*"))) == 1 and materialized_df.count() == 3
    scratch.cleanup_scratch()
    assert [folder.name for folder in tmp_path.iterdir()] == [
        "roofatlas-of-another-run"
    ]


def test_interrupted_write_preserves_existing_file(tmp_path):
    def failing_chunks():
        yield b"new" * 100_000
        raise SimulatedCrash

    (tmp_path / "1_00601.csv").write_text("earlier")
    for name in ("1_00601.csv", "2_00602.csv"):
        with pytest.raises(SimulatedCrash):
            storage.write_atomic(f"file://{tmp_path}/{name}", failing_chunks())
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["earlier"]


def test_cluster_requires_shared_scratch_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_folder(cluster_session)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
@pytest.mark.parametrize("setting", ["spark.checkpoint.dir", "spark.sql.warehouse.dir"])
def test_cluster_scratch_uses_schemeless_checkpoint_or_warehouse_dir(
    spark, tmp_path, master, setting
):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        defaultParallelism=3,
        _jsc=spark._jsc,
    )
    conf = {
        "spark.sql.warehouse.dir": f"{tmp_path}/unused",
        setting: f"{tmp_path}/shared",
    }
    cluster_session = SimpleNamespace(
        conf=conf, sparkContext=context, range=spark.range
    )
    assert scratch.new_scratch_folder(cluster_session).startswith(
        f"file://{tmp_path}/shared/roofatlas-"
    )
    assert not list(tmp_path.rglob("part-*"))


def test_rejects_scratch_folder_missing_executor_files(spark, tmp_path, monkeypatch):
    original_file_names = storage.file_names
    monkeypatch.setattr(
        storage, "file_names", lambda folder: original_file_names(folder)[:-1]
    )
    with as_cluster(spark, tmp_path), pytest.raises(
        RuntimeError, match="differs between machines"
    ):
        scratch.new_scratch_folder(spark)


def test_approx_properties_per_hex_matches_in_local_and_cluster_mode(
    spark, odd_tables, tmp_path
):
    job = JOBS["approx_properties_per_hex"]
    expected = job(spark, odd_tables.folder).collect()
    assert expected
    with as_cluster(spark, tmp_path):
        assert_same_rows(job(spark, odd_tables.folder).collect(), expected)


def test_tables_are_found_without_pyarrow(spark, odd_tables, tmp_path, monkeypatch):
    job = JOBS["approx_properties_per_hex"]
    expected = job(spark, odd_tables.folder).collect()
    assert expected
    monkeypatch.delattr(storage, "resolve")
    assert_same_rows(
        job(spark, spark_only_uri(spark, odd_tables.folder)).collect(), expected
    )
    with pytest.raises(FileNotFoundError, match="holds no table"):
        job(spark, spark_only_uri(spark, tmp_path))


def test_cluster_requires_explicit_scheme_for_local_output_path(spark):
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", _jsc=spark.sparkContext._jsc)
    )
    with pytest.raises(ValueError, match="scheme"):
        scratch.resolve_output_folder(cluster_session, "/maps")
    assert (
        scratch.resolve_output_folder(cluster_session, "file:///mounted/maps")
        == "file:///mounted/maps"
    )


def test_zone_summary_scans_footprints_once_and_shuffles_only_aggregates(
    spark, odd_tables
):
    footprints_df = read_table(spark, odd_tables.folder, "footprints")
    plan = physical_plan(
        summarize_zones(footprints_df, read_zone_index(spark, odd_tables.folder))
    )
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("from_json")
        == plan.count("ArrowEvalPython")
        == 1
    )
    assert plan.count("FileScan") == 2 and "survey_id" not in plan
    assert (
        plan.index("from_json")
        < plan.index("ArrowEvalPython")
        < plan.index("BroadcastHashJoin")
    )


def test_hot_tile_sampling_avoids_json_parsing_and_python_udfs(
    spark, odd_tables, cramped, monkeypatch
):
    sample_plans = []
    original_hot_keys = lookup._hot_keys

    def hot_keys_spy(sample_keys, *args):
        sample_plans.append(physical_plan(sample_keys(0.001).select("tile")))
        return original_hot_keys(sample_keys, *args)

    monkeypatch.setattr(lookup, "_hot_keys", hot_keys_spy)
    footprints_df = read_table(spark, odd_tables.folder, "footprints")
    plan = physical_plan(
        summarize_zones(footprints_df, read_zone_index(spark, odd_tables.folder))
    )
    assert (
        "SortMergeJoin" in plan
        and plan.count("from_json") == plan.count("ArrowEvalPython") == 1
    )
    (sample_plan,) = sample_plans
    assert not any(
        token in sample_plan for token in ("from_json", "Python", "predictions")
    )
    assert "Generate" not in sample_plan[sample_plan.index("Sample") :]


def test_unmatched_footprints_are_found_in_one_scan(spark, odd_tables):
    footprints_df = read_table(spark, odd_tables.folder, "footprints")
    plan = physical_plan(
        read_zone_index(spark, odd_tables.folder).unmatched(
            footprints_df, "footprint_id"
        )
    )
    assert (
        plan.count("FileScan") == 2
        and plan.count("ArrowEvalPython") == 1
        and "SortMergeJoin" not in plan
    )


def test_count_units_per_cell_avoids_python_udfs(spark, odd_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            count_units_per_cell(
                read_units(spark, odd_tables.folder, "large"), ["carrier"]
            )
        )
    assert (
        "Python" not in plan
        and "scored_at" not in plan
        and "EqualTo(carrier,large)" in plan
    )
    assert plan.count("Exchange") == 1


def test_score_points_avoids_shuffle(spark, odd_tables):
    assert "Exchange hashpartitioning" not in physical_plan(
        JOBS["score_points"](spark, odd_tables.folder)
    )
