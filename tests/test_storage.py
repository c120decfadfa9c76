"""Tests for file operations on a filesystem that Spark can access but PyArrow cannot."""

import gzip
import json

import pytest

from roofatlas import scratch, storage
from tests.helpers import SimulatedCrash, as_cluster, spark_only_uri


def test_writes_overwrites_and_lists_files(spark, tmp_path):
    folder = spark_only_uri(spark, tmp_path)
    name = "é [1] 100%.json"
    assert not storage.is_executor_accessible(folder)
    assert not storage.exists(f"{folder}/maps")
    assert storage.file_names(f"{folder}/maps") == []
    fingerprints = set()
    for value in ("earlier", list(range(30_000))):
        storage.write_json(f"{folder}/maps/{name}", value)
        assert json.loads((tmp_path / "maps" / name).read_text()) == value
        assert json.loads(storage.read_text(f"{folder}/maps/{name}")) == value
        fingerprints.update(storage.file_fingerprints([f"{folder}/maps/{name}"]))
    assert len(fingerprints) == 2
    assert storage.folder_names(folder) == ["maps"]
    assert storage.file_names(f"{folder}/maps") == [name]


def test_interrupted_write_preserves_existing_file(spark, tmp_path):
    def failing_chunks():
        yield b"half"
        raise SimulatedCrash

    (tmp_path / "index.json").write_text("earlier")
    with pytest.raises(SimulatedCrash):
        storage.write_atomic(
            spark_only_uri(spark, tmp_path / "index.json"), failing_chunks()
        )
    assert (tmp_path / "index.json").read_text() == "earlier"


@pytest.mark.parametrize(
    "name, pack", [("scores.csv", bytes), ("scores.csv.gz", gzip.compress)]
)
def test_read_first_line_returns_csv_header(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack("unit_id,score\r\n1,2\r\n".encode("utf-8-sig")))
    assert (
        storage.read_first_line(spark_only_uri(spark, tmp_path / name))
        == "unit_id,score"
    )


def test_short_lived_scratch_is_removed(spark, tmp_path):
    with as_cluster(
        spark, spark_only_uri(spark, tmp_path)
    ), scratch.short_lived_scratch():
        assert scratch.materialize(spark.range(3)).count() == 3
        assert any(tmp_path.rglob("part-*"))
    assert not any(tmp_path.rglob("part-*"))
