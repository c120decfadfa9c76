"""Writers for per-zone results, JSON arrays and GeoJSON, which need exact file names that Spark's writers cannot set.

Tasks write different files in parallel and stream each one, so a document is never held in memory. Each file is written
by a single task, which suits documents whose size is bounded by the number of zones or cells rather than of buildings.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rtrim, struct, to_json, when

from roofatlas import storage
from roofatlas.functions.documents import KEEP_NULLS_OPTIONS
from roofatlas.functions.text import source_file_name
from roofatlas.operators.computed import repartition_across_cores
from roofatlas.sinks.named_files import write_named_files

_COLLECTION_HEADER = '{"type":"FeatureCollection","features":['
_COLLECTION_FOOTER = "]}"


def write_documents(
    records: DataFrame,
    folder: str,
    order_by: Sequence[str] = (),
    header: str = "",
    separator: str = "",
    footer: str = "",
) -> None:
    """Write one file per ``file_name``: `header`, its ``text`` sorted by `order_by` and joined by `separator`, `footer`.

    Null ``text`` values are skipped, so a row with null text can be used to create an empty document. Each file is
    written atomically, and task retries are idempotent.
    """
    folder = storage.qualify_path(records.sparkSession, folder)

    def serialize_document(rows: Iterator[tuple[str, bytes | None]]) -> Iterator[bytes]:
        yield header.encode()
        for i, text in enumerate(text for _, text in rows if text is not None):
            yield separator.encode() + text if i else text
        yield footer.encode()

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Iterator[bytes]]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["text"].to_pylist())
        )
        for name, file_rows in groupby(rows, itemgetter(0)):
            yield name, serialize_document(file_rows)

    sorted_records = repartition_across_cores(
        records, "file_name"
    ).sortWithinPartitions("file_name", *order_by)
    encoded = sorted_records.select("file_name", col("text").cast("binary"))
    write_named_files(encoded, folder, serialize_partition)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` (string or binary) to its ``file_name``, which must be unique."""
    write_documents(files.withColumnRenamed("file_text", "text"), folder)


def write_count_arrays(counts: DataFrame, folder: str) -> None:
    """Write one JSON array of ``{hex, count}`` per ``file_name``, sorted by ``hex``."""
    records = counts.withColumn(
        "text",
        when(
            col("hex").isNotNull(), to_json(struct("hex", "count"), KEEP_NULLS_OPTIONS)
        ),
    )
    write_documents(records, folder, ["hex"], "[", ",", "]\n")


def write_feature_collections(
    features: DataFrame, folder: str, order_by: Sequence[str]
) -> None:
    """Write one GeoJSON FeatureCollection per ``file_name``, with one ``feature`` per line."""
    records = features.withColumn("text", col("feature"))
    write_documents(
        records,
        folder,
        [*order_by, "text"],
        f"{_COLLECTION_HEADER}\n",
        ",\n",
        f"\n{_COLLECTION_FOOTER}\n",
    )


def read_feature_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_feature_collections` as ``file_name`` and ``feature``.

    Header, footer and blank lines produce a null ``feature``.
    """
    lines = spark.read.text(
        storage.escape_glob(folder), lineSep="\n", pathGlobFilter="*.json"
    )
    is_envelope = col("value").isin(_COLLECTION_HEADER, "", _COLLECTION_FOOTER)
    feature = when(~is_envelope, rtrim("value", lit(",")))
    return lines.select(source_file_name().alias("file_name"), feature.alias("feature"))
