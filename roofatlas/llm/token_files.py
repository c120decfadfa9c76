"""Read and write token ids as compressed binary shards, in parallel across tasks.

Directory layout:

- ``shard-NNNNNN.rans``: independently decodable blocks of whole documents, sorted by ascending document id. The file
  ends with a newline so that it can be produced by Spark's built-in writer.
- ``checkpoints``: a Parquet index with each block's ``shard``, byte ``position`` and ``n_bytes``, its global token
  offset (``start``) and token count (``n_tokens``), and its minimum and maximum document id.
- ``manifest.json``: the frequency table shared by all blocks. It is written last and serves as the commit marker.

All numbers are little-endian. A block consists of a header, one record per document, the rANS coder's lane states and
words, and a CRC-32 of all the preceding bytes.
"""

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    format_string,
    inline,
    substring,
)

from roofatlas import storage
from roofatlas.functions.text import source_file_name
from roofatlas.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from roofatlas.llm.frames import WorkerSingleton
from roofatlas.llm.rans import RansCoder, scale_frequencies
from roofatlas.llm.shards import partition_into_ordered_shards
from roofatlas.llm.tokenizer import Encoder, TokenizerFile
from roofatlas.operators.lookup import Lookup
from roofatlas.operators.ordered import with_running_total
from roofatlas.scratch import materialize, materialize_with_metrics, remove_run_folder
from roofatlas.sinks.named_files import write_named_files
from roofatlas.sources.schemas import empty_table

_MAGIC = b"rANS"
# Magic bytes, document count, lane count, word count, and a CRC-32 of the decoded token ids.
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_CHECKSUM_BYTES = 4
_CHECKPOINT_SCHEMA = "shard long, position long, n_bytes long, n_tokens long, least_doc_id long, greatest_doc_id long"
_SHARD_NAME_FORMAT = "shard-%06d.rans"
_BLOCKS_PER_TASK = 8


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def encode_block(
    coder: RansCoder, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray
) -> bytes:
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), null_mask, lengths], dtype=_DOCUMENT_DTYPE
    )
    states, words = coder.encode(ids)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(documents),
        len(states),
        len(words),
        zlib.crc32(ids.astype("<u4")),
    )
    body = b"".join([header, documents.tobytes(), states, words])
    return body + _checksum(body)


def decode_block(
    coder: RansCoder, block: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block produced by `encode_block`. Raises ``ValueError`` if either checksum does not match."""
    body = block[:-_CHECKSUM_BYTES]
    if not block.startswith(_MAGIC) or not block.endswith(_checksum(body)):
        raise ValueError("the checksum of a token block is wrong")
    _, n_documents, n_lanes, n_words, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
    states = np.frombuffer(body, "<u8", n_lanes, _HEADER_BYTES + documents.nbytes)
    words = np.frombuffer(
        body, "<u4", n_words, _HEADER_BYTES + documents.nbytes + states.nbytes
    )
    lengths = documents["n_tokens"].astype(np.int64)
    ids = coder.decode(states, words.astype(np.uint64), lengths.sum())
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError("the checksum of a block's decoded ids is wrong")
    return (
        pa.array(documents["doc_id"].copy(), mask=documents["no_id"].copy()),
        ids,
        lengths,
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    encoder = tokenizer.on_workers(docs.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 4 << 20):
            ids, offsets, _ = encoder.get().encode(batch["text"]).ended_with(end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(ids.astype(id_dtype), offsets),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, "doc_id long, ids binary"
    )


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    id_counts = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n"))
        .toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[id_counts[0].to_numpy()] = id_counts[1].to_numpy()
    return totals


def _write_shards(
    sharded: DataFrame,
    folder: str,
    coder: WorkerSingleton,
    id_dtype: np.dtype,
    block_bytes: int,
    n_tokens: int,
) -> tuple[DataFrame, int]:
    """Stream each partition to a shard file and return the block index and block count. Task retries are idempotent."""
    spark = sharded.sparkSession
    staging_dir = f"blocks-{uuid.uuid4().hex}"

    def encode_blocks(
        shard: int, batches: Iterator[pa.RecordBatch], checkpoints: list[bytes]
    ) -> Iterator[bytes]:
        position = 0
        for batch in batches:
            data, offsets = flatten_bytes(batch["ids"])
            ids = data.view(id_dtype)
            block = encode_block(
                coder.get(), batch["doc_id"], ids, np.diff(offsets) // id_dtype.itemsize
            )
            values = (
                shard,
                position,
                len(block),
                len(ids),
                *pc.min_max(batch["doc_id"]).as_py().values(),
            )
            checkpoints.append(
                ",".join(
                    "" if value is None else str(value) for value in values
                ).encode()
                + b"\n"
            )
            position += len(block)
            yield block
        yield b"\n"

    def iter_shard_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Iterable[bytes]]]:
        for shard, shard_batches in groupby(
            rebatch_by_bytes(batches, "ids", block_bytes),
            lambda batch: batch["shard"][0].as_py(),
        ):
            checkpoints = []
            yield _SHARD_NAME_FORMAT % shard, encode_blocks(
                shard, shard_batches, checkpoints
            )
            yield f"{staging_dir}/{shard}.csv", checkpoints

    try:
        write_named_files(sharded, folder, iter_shard_files)
        staging_path = storage.escape_glob(f"{folder}/{staging_dir}")
        block_index = (
            spark.read.csv(staging_path, _CHECKPOINT_SCHEMA)
            if n_tokens
            else empty_table(spark, _CHECKPOINT_SCHEMA)
        )
        block_index, metrics = materialize_with_metrics(
            block_index, n_blocks=count("*"), n_tokens=F.sum("n_tokens")
        )
    finally:
        remove_run_folder(f"{folder}/{staging_dir}")
    if (metrics["n_tokens"] or 0) != n_tokens:
        raise RuntimeError(
            f"{folder} lacks some of the shards that were written; every executor must share it"
        )
    return block_index, metrics["n_blocks"]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_bytes: int = 32 << 20,
    block_bytes: int = 2 << 20,
) -> None:
    """Tokenize every text, append `end_id`, and write the token ids to `folder`, which must be new or empty.

    `shard_bytes` and `block_bytes` are uncompressed sizes. Texts are tokenized once, and the frequency table is built
    from all tokens. A null or empty text is written as `end_id` alone, and a long text enlarges its block instead of
    being split. Rows with duplicate ids are all written, and null ids sort last. Empty input produces a valid
    directory with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = storage.shared(spark, folder)
    if storage.file_names(folder) or storage.folder_names(folder):
        raise FileExistsError(f"{folder} is not empty")
    vocab_size = max(Encoder(tokenizer).n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokenized = materialize(
        _tokenize_documents(docs, tokenizer, end_id, id_dtype), "zstd"
    )
    counts = _count_token_ids(tokenized, vocab_size, id_dtype)
    frequencies = scale_frequencies(counts)

    sharded = partition_into_ordered_shards(tokenized, "ids", shard_bytes)
    coder = WorkerSingleton(spark, RansCoder, frequencies)
    block_index, n_blocks = _write_shards(
        sharded, folder, coder, id_dtype, block_bytes, int(counts.sum())
    )
    checkpoints = with_running_total(block_index, [], ["shard", "position"], "n_tokens")
    checkpoints.withColumnRenamed("before", "start").drop("total").write.parquet(
        f"{folder}/checkpoints"
    )
    manifest = {"tokenizer": tokenizer.digest(), "end_id": end_id, "n_blocks": n_blocks}
    storage.write_json(
        f"{folder}/manifest.json", {**manifest, "frequencies": frequencies.tolist()}
    )


def _read_block(folder: str, checkpoint: dict) -> bytes:
    filesystem, path = storage.resolve(
        f"{folder}/{_SHARD_NAME_FORMAT % checkpoint['shard']}"
    )
    with filesystem.open_input_file(path) as file:
        return file.read_at(checkpoint["n_bytes"], checkpoint["position"])


def _read_blocks_with_spark(folder: str, checkpoints: DataFrame) -> DataFrame:
    """Return the ``start`` and ``block`` of each checkpoint. Only the referenced shards are read, but each in full."""
    by_shard = checkpoints.groupBy(
        format_string(_SHARD_NAME_FORMAT, "shard").alias("name")
    )
    block_ranges = Lookup.of(
        by_shard.agg(
            collect_list(F.struct("start", "position", "n_bytes")).alias("places")
        )
    )
    shard_paths = [
        storage.escape_glob(f"{folder}/{name}")
        for (name,) in block_ranges.rows.select("name").collect()
    ]
    shards = checkpoints.sparkSession.read.load(shard_paths, "binaryFile").withColumn(
        "name", source_file_name()
    )
    exploded = block_ranges.join(shards, ["name"]).select("content", inline("places"))
    return exploded.select(
        "start",
        substring("content", col("position") + 1, col("n_bytes")).alias("block"),
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    ``start`` is the total number of tokens in all preceding documents. If `doc_ids` is given, only documents in that
    inclusive id range are returned and only the matching blocks are read, or the matching shards on storage that only
    Spark can access. A corrupt block fails the job.
    """
    folder = storage.qualify_path(spark, folder)
    manifest = json.loads(storage.read_text(f"{folder}/manifest.json"))
    coder = WorkerSingleton(spark, RansCoder, np.array(manifest["frequencies"]))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for checkpoint in (row for batch in batches for row in batch.to_pylist()):
            block = (
                checkpoint["block"]
                if "block" in checkpoint
                else _read_block(folder, checkpoint)
            )
            block_doc_ids, ids, lengths = decode_block(coder.get(), block)
            offsets = lengths_to_offsets(lengths)
            columns = [
                block_doc_ids,
                checkpoint["start"] + offsets[:-1],
                lengths,
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    checkpoints = spark.read.parquet(storage.escape_glob(f"{folder}/checkpoints"))
    if doc_ids:
        checkpoints = checkpoints.where(col("greatest_doc_id") >= doc_ids[0])
        checkpoints = checkpoints.where(col("least_doc_id") <= doc_ids[1])
    if storage.is_executor_accessible(folder):
        blocks = checkpoints.repartition(
            manifest["n_blocks"] // _BLOCKS_PER_TASK + 1, "start"
        )
    else:
        blocks = _read_blocks_with_spark(folder, checkpoints)
    documents = blocks.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
    return documents.where(col("doc_id").between(*doc_ids)) if doc_ids else documents
