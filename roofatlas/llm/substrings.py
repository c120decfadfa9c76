"""Exact substring deduplication: remove passages that occur in an earlier document, using super-k-mer partitioning.

A window's *minimiser* is the smallest hash among its *m-mers* (short word n-grams). Identical windows have the same
minimiser, and adjacent windows usually do too. Each run of windows with one minimiser, a *super-k-mer*, is therefore
shuffled as a single string to that minimiser's bucket, where sorting groups identical windows (Li et al., "Memory
efficient minimum substring partitioning", 2013). This shuffles each word about three times instead of once per window.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from roofatlas.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_offsets,
)
from roofatlas.llm.frames import (
    WorkerSingleton,
    document_key,
    with_document_key,
    bind_once,
    get_shuffle_partitions,
)
from roofatlas.llm.spans import SPANS_TYPE, merge_spans, remove_spans, count_span_words
from roofatlas.llm.words import CASE_SENSITIVE, Words, mix_hash64, ngram_hashes
from roofatlas.operators.computed import with_computed_columns
from roofatlas.operators.lookup import Lookup

DEFAULT_WINDOW = 13
# Bytes of input text per bucket. A bucket's super-k-mer strings take about three times as much.
BUCKET_BYTES = 16 << 20

_MMER_WORDS = 4
_NO_MMER = np.iinfo(np.uint64).max
# An m-mer is frequent if it occurs in this many sampled documents. The most frequent are never used as minimisers.
_SAMPLE_SHARE = 0.005
_COMMON_IN_SAMPLE = 10
_MOST_COMMON_CORES = 1_000_000
# Bytes of input text per shuffle batch. A batch's super-k-mers are written as one compressed block per bucket.
_SHUFFLE_BATCH_BYTES = 8 << 20
# A bucket receives about four times its input text size. Above this multiple, it deduplicates before reading more.
_ROOM_FACTOR = 8

# Super-k-mer metadata: its source location, its string size, and extra minimiser hash bits for sub-partitioning.
_ORIGIN_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("text_hash", "i4"),
        ("first", "i4"),
        ("n_words", "i4"),
        ("n_bytes", "i4"),
        ("part", "u1"),
    ]
)


def _find_frequent_mmers(docs: DataFrame, core: int) -> np.ndarray:
    """Return hashes of the `core`-word m-mers that would cause skew. They affect partitioning, never the result."""

    def count_mmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            words = Words.of(batch["text"], CASE_SENSITIVE)
            starts, text_idx = words.windows(core)
            mmers = pa.table(
                {
                    "core": ngram_hashes(words.hashes(), core, starts).view(np.int64),
                    "text": text_idx,
                }
            )
            yield from mmers.group_by("core", use_threads=False).aggregate(
                [("text", "count_distinct")]
            ).to_batches()

    sample_df = (
        docs.select("text")
        .sample(_SAMPLE_SHARE, seed=0)
        .mapInArrow(count_mmers, "core long, text_count_distinct long")
    )
    counts_df = (
        sample_df.groupBy("core")
        .agg(F.sum("text_count_distinct").alias("n"))
        .where(col("n") >= _COMMON_IN_SAMPLE)
    )
    return (
        counts_df.orderBy(desc("n"), "core")
        .limit(_MOST_COMMON_CORES)
        .toArrow()["core"]
        .to_numpy()
        .view(np.uint64)
    )


def _has_earlier_doc(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose group contains a smaller document id."""
    min_doc_ids = np.full(len(groups) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return doc_ids > min_doc_ids[groups]


def _is_duplicate_super_kmer(strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the super-k-mers that also occur in an earlier document.

    These are duplicates in full and cannot affect the result for any other super-k-mer.
    """
    return _has_earlier_doc(strings.dictionary_encode().indices.to_numpy(), doc_ids)


def _compute_minimisers(
    hashes: np.ndarray, at: np.ndarray, window: int, frequent_mmers: pd.Index
) -> np.ndarray:
    """Return the minimiser of each window starting at `at`, or the full window hash if all its m-mers are frequent."""
    mmer_size = min(_MMER_WORDS, window)
    min_hashes = ngram_hashes(hashes, mmer_size)
    min_hashes[frequent_mmers.get_indexer(min_hashes) >= 0] = _NO_MMER
    width = 1
    while step := min(width, window - mmer_size + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    minimisers = min_hashes[at]
    missing = np.flatnonzero(minimisers == _NO_MMER)
    minimisers[missing] = ngram_hashes(hashes, window, at[missing])
    return minimisers


def _extract_super_kmers(
    batch: pa.RecordBatch, window: int, frequent_mmers: pd.Index
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the partition key, origin metadata and string of each super-k-mer.

    Duplicates of an earlier document in the same batch are resolved map-side. Their strings are dropped and their keys
    are salted with the document id, so a passage shared by many documents causes little skew.
    """
    words = Words.of(batch["text"], CASE_SENSITIVE)
    starts, text_idx = words.windows(window)
    minimisers = _compute_minimisers(words.hashes(), starts, window, frequent_mmers)
    runs = run_offsets(minimisers, text_idx)
    starts = starts[runs[:-1]]
    text_idx = text_idx[runs[:-1]]
    minimisers = minimisers[runs[:-1]]
    doc_ids = batch["doc_id"].to_numpy()[text_idx]
    n_words = np.diff(runs) + window - 1

    strings = words.phrases(starts, n_words)
    is_duplicate = _is_duplicate_super_kmer(strings, doc_ids)
    strings = pc.if_else(is_duplicate, b"", strings)
    partition_keys = mix_hash64(
        minimisers + np.where(is_duplicate, doc_ids, 0).view(np.uint64)
    )
    fields = (
        doc_ids,
        batch["text_hash"].to_numpy()[text_idx],
        starts - words.bounds[text_idx],
        n_words,
    )
    origins = np.rec.fromarrays(
        [*fields, pc.binary_length(strings).to_numpy(), partition_keys >> 56],
        dtype=_ORIGIN_DTYPE,
    )
    return partition_keys, origins, strings


def _build_shuffle_blocks(
    batch: pa.RecordBatch, window: int, frequent_mmers: pd.Index, n_buckets: int
) -> pa.RecordBatch:
    partition_keys, origins, strings = zip(
        *(
            _extract_super_kmers(chunk, window, frequent_mmers)
            for chunk in rebatch_by_bytes([batch], "text")
        )
    )
    buckets = (np.concatenate(partition_keys) % n_buckets).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    buckets, origins = buckets[order], np.concatenate(origins).take(order)
    data, offsets = flatten_bytes(pa.concat_arrays(strings).take(order))
    runs = run_offsets(buckets)
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": buckets[runs[:-1]],
            "origins": pa.array(
                [
                    compress(origins[start:end].tobytes())
                    for start, end in pairwise(runs)
                ],
                pa.binary(),
            ),
            "strings": pa.array(
                [compress(data[start:end]) for start, end in pairwise(offsets[runs])],
                pa.binary(),
            ),
        }
    )


def _to_document_spans(
    origins: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert spans relative to their super-k-mers into spans relative to their documents."""
    span_bounds = [
        (origins["first"] + offset).astype(np.int32) for offset in (starts, ends)
    ]
    keys = [np.ascontiguousarray(origins[name]) for name in ("doc_id", "text_hash")]
    return pa.record_batch(
        [*keys, *span_bounds], ["doc_id", "text_hash", "first", "end"]
    )


def _to_full_spans(origins: np.ndarray) -> pa.RecordBatch:
    return _to_document_spans(origins, 0, origins["n_words"])


def _find_repeated_windows(
    origins: np.ndarray, strings: pa.Array, window: int
) -> pa.RecordBatch:
    """Return the spans covered by windows that also occur in an earlier document.

    Sorting by hash filters out the many unique windows. The remaining candidates are grouped exactly by their bytes.
    """
    words = Words.of(strings, CASE_SENSITIVE)
    window_starts, origin_idx = words.windows(window)
    hashes = ngram_hashes(words.hashes(), window, window_starts)
    order = np.argsort(hashes)
    counts = np.diff(run_offsets(hashes[order]))
    candidates = order[np.repeat(counts > 1, counts)]
    groups = (
        pc.rank(words.phrases(window_starts[candidates], window), tiebreaker="dense")
        .to_numpy()
        .astype(np.intp)
    )
    repeat_starts = window_starts[
        candidates[_has_earlier_doc(groups, origins["doc_id"][origin_idx[candidates]])]
    ]
    starts, ends = merge_spans(repeat_starts, repeat_starts + window)
    origin_idx = np.searchsorted(words.bounds, starts, "right") - 1
    return _to_document_spans(
        origins.take(origin_idx),
        starts - words.bounds[origin_idx],
        ends - words.bounds[origin_idx],
    )


def _unpacked(
    origin_bytes: bytearray, string_bytes: bytearray
) -> tuple[np.ndarray, pa.Array]:
    origins = np.frombuffer(origin_bytes, _ORIGIN_DTYPE)
    return origins, to_binary_array(
        np.frombuffer(string_bytes, np.uint8), lengths_to_offsets(origins["n_bytes"])
    )


def _find_repeats_in_bucket(
    blocks: Iterable[Iterable[pa.Scalar]], window: int, room: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one bucket.

    Buffering is limited to `room` bytes or twice the size of the distinct super-k-mers, whichever is larger,
    regardless of how many documents share a passage.
    """
    buffers = (bytearray(), bytearray())
    decompress = zstandard.ZstdDecompressor().decompress
    for block in blocks:
        for buffer, compressed in zip(buffers, block):
            buffer += decompress(compressed.as_buffer())
        if sum(map(len, buffers)) > room:
            origins, strings = _unpacked(*buffers)
            is_pending = (origins["n_bytes"] > 0) & ~_is_duplicate_super_kmer(
                strings, origins["doc_id"]
            )
            yield _to_full_spans(origins[~is_pending])
            buffers = bytearray(origins[is_pending].tobytes()), bytearray(
                flatten_bytes(strings.filter(is_pending))[0].data
            )
            room = max(room, 2 * sum(map(len, buffers)))

    origins, strings = _unpacked(*buffers)
    is_duplicate = origins["n_bytes"] == 0
    yield _to_full_spans(origins[is_duplicate])

    n_parts = strings.nbytes // SLICE_BYTES + 1
    part_ids = np.where(is_duplicate, -1, origins["part"].astype(np.int32) % n_parts)
    for part_id in range(n_parts):
        indices = np.flatnonzero(part_ids == part_id)
        yield _find_repeated_windows(
            origins.take(indices), strings.take(indices), window
        )


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. Their ends are also sorted, since all windows have the same length."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["first"] > get(spans, i - 1)["end"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1)["first"] > span["end"], lit(True)),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a["first"].alias("first"), b["end"].alias("end")),
    )


def _find_repeated_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the ``key`` and repeated ``spans`` of each document that has at least one repeated span."""
    texts_df = (
        with_document_key(docs)
        .select("key.doc_id", "key.text_hash", "row.text")
        .where(col("doc_id").isNotNull())
    )
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(n_bytes // bucket_bytes + 1, get_shuffle_partitions(docs))
    frequent_mmers = WorkerSingleton(
        docs.sparkSession,
        pd.Index,
        _find_frequent_mmers(texts_df, min(_MMER_WORDS, window)),
    )

    def map_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shuffle_blocks(batch, window, frequent_mmers.get(), n_buckets)
            for batch in rebatch_by_bytes(batches, "text", _SHUFFLE_BATCH_BYTES)
        )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in batches
            for block in zip(batch["origins"], batch["strings"])
        )
        return _find_repeats_in_bucket(blocks, window, _ROOM_FACTOR * bucket_bytes)

    blocks_df = texts_df.mapInArrow(
        map_to_blocks, "bucket int, origins binary, strings binary"
    ).repartitionById(n_buckets, "bucket")
    repeats_df = blocks_df.mapInArrow(
        reduce_bucket, "doc_id long, text_hash int, first int, end int"
    )
    by_document = repeats_df.groupBy(
        document_key(col("doc_id"), col("text_hash")).alias("key")
    )
    spans_df = by_document.agg(collect_set(struct("first", "end")).alias("spans"))
    return spans_df.withColumn(
        "spans", bind_once(sort_array("spans"), _merge_adjacent_spans)
    )


def _remove_repeated_spans(
    docs: DataFrame, text: Column, window: int, bucket_bytes: int
) -> DataFrame:
    joined_df = Lookup.of(_find_repeated_spans(docs, window, bucket_bytes)).join(
        with_document_key(docs), ["key"], "left"
    )
    joined_df = joined_df.withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )
    return with_computed_columns(
        joined_df, rest=remove_spans(text, col("spans"), CASE_SENSITIVE)
    )


def find_repeated_passages(
    docs: DataFrame, window: int = DEFAULT_WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, repeated ``spans`` and deduplicated ``text``.

    Words are split on ASCII whitespace and compared exactly. A word is repeated if it is covered by an n-gram of
    `window` words that also occurs in a document with a smaller id. All matching uses the original input text.

    There is one output row per input row. Repeats within a text or between rows with the same id are ignored, and rows
    with a null id are excluded from matching. Null, empty and short texts are unchanged, and long texts are searched
    in full. Empty input gives empty output, and other columns are ignored.
    """
    deduplicated_df = _remove_repeated_spans(
        docs.select("doc_id", "text"), col("row.text"), window, bucket_bytes
    )
    return deduplicated_df.select(
        "row.doc_id",
        "rest.n_words",
        count_span_words(col("spans")).alias("n_removed"),
        "spans",
        "rest.text",
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = DEFAULT_WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deduplicate ``text`` as in `find_repeated_passages`, keeping all rows and columns regardless of column names."""
    deduplicated_df = _remove_repeated_spans(
        docs, when(size("spans") > 0, col("row.text")), window, bucket_bytes
    )
    return deduplicated_df.select(
        col("row").withField("text", coalesce("rest.text", "row.text")).alias("row")
    ).select("row.*")
