"""Parallel writes of files with exact names and contents to any storage that Spark supports."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roofatlas import storage
from roofatlas.scratch import remove_run_folder

_CHUNK_BYTES = 1 << 20

# Serializes the rows of one partition, yielding the name and byte chunks of each file.
FileSerializer = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[str, Iterable[bytes]]]
]


def _split_on_separator(
    name: str, chunks: Iterable[bytes], last_byte: bytes
) -> Iterator[bytes]:
    """Split a file into pieces that reproduce it when each is terminated with `last_byte`."""
    buffer = bytearray()
    for chunk in chunks:
        start = max(len(buffer) - 1, _CHUNK_BYTES)
        buffer += chunk
        while (split_index := buffer.find(last_byte, start, -1)) >= 0:
            yield bytes(buffer[:split_index])
            del buffer[: split_index + 1]
            start = _CHUNK_BYTES
    if not buffer.endswith(last_byte):
        raise ValueError(
            f"{name} does not end in {last_byte!r}, so it needs a store that PyArrow can open"
        )
    yield bytes(buffer[:-1])


def _write_through_spark(
    rows: DataFrame, folder: str, contents: FileSerializer, last_byte: bytes
) -> None:
    """Stage the files with Spark's text writer, then rename them into place.

    The text writer preserves arbitrary bytes but appends a separator to each row, so files are split on `last_byte`.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in contents(batches):
            for i, piece in enumerate(_split_on_separator(name, chunks, last_byte)):
                yield pa.record_batch({"name": [name], "n": [i], "piece": [piece]})

    pieces = rows.mapInArrow(
        split_files, "name string, n long, piece binary"
    ).sortWithinPartitions("name", "n")
    writer = pieces.select("name", col("piece").cast("string")).write.partitionBy(
        "name"
    )
    staging_folder = f"{folder}/.{uuid.uuid4().hex}"
    try:
        writer.option("maxRecordsPerFile", 0).text(
            staging_folder, compression="none", lineSep=last_byte.decode()
        )
        for partition in storage.folder_names(staging_folder):
            (part_file,) = (
                name
                for name in storage.file_names(f"{staging_folder}/{partition}")
                if name.startswith("part-")
            )
            storage.move(
                f"{staging_folder}/{partition}/{part_file}",
                f"{folder}/{unquote(partition.removeprefix('name='))}",
            )
    finally:
        remove_run_folder(staging_folder)


def write_named_files(
    rows: DataFrame, folder: str, contents: FileSerializer, last_byte: bytes = b"\n"
) -> None:
    """Serialize each partition with `contents` and stream its files atomically to the fully qualified `folder`.

    On storage that only Spark can access, every file must end in `last_byte`, an ASCII character, and any run of bytes
    without it is buffered in memory.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in contents(batches):
            storage.write_atomic(f"{folder}/{name}", chunks)
        yield from ()

    if storage.is_executor_accessible(folder):
        rows.mapInArrow(write_partition, "name string").write.format("noop").mode(
            "append"
        ).save()
    else:
        _write_through_spark(rows, folder, contents, last_byte)
