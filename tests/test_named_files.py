"""Test that named files are written byte for byte, even on storage that only Spark's writers can access."""

import random

import pytest
from pyspark.errors import PySparkException

from roofatlas import storage
from roofatlas.sinks.named_files import write_named_files
from tests.helpers import settings, spark_only_uri


def write(spark, folder, files):
    def generate_files(batches):
        return (files[n] for batch in batches for n in batch["id"].to_pylist())

    write_named_files(
        spark.range(len(files), numPartitions=2),
        spark_only_uri(spark, folder),
        generate_files,
    )


def test_preserves_binary_content_and_special_file_names(spark, tmp_path):
    random_bytes = random.Random(0).randbytes
    files = [
        ("z.bin", [random_bytes(3 << 20), b"", random_bytes(2 << 20), b"\n"]),
        ("long lines.txt", [b"a" * (2 << 20) + b"\n", b"b\n", b"\n"]),
        ("_a b%2F=é+.json", [b"[]\n"]),
        ("inner/blank", [b"\n"]),
    ]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        write(spark, tmp_path, files)
    for name, chunks in files:
        assert (tmp_path / name).read_bytes() == b"".join(chunks)
    assert storage.folder_names(spark_only_uri(spark, tmp_path)) == ["inner"]


def test_rejects_file_without_trailing_newline(spark, tmp_path):
    with pytest.raises(PySparkException, match="does not end in"):
        write(spark, tmp_path, [("whole.txt", [b"a\n"]), ("open.txt", [b"a\nb"])])
    assert not any(tmp_path.iterdir())
