"""Detect and remove benchmark contamination in a training corpus.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. A benchmark item's
windows are its n-grams of `window` words; a non-empty item with fewer words forms a single window.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from roofatlas.llm.arrays import apply_in_slices, to_list_array, owners, concat_ranges
from roofatlas.llm.frames import WorkerSingleton
from roofatlas.llm.spans import (
    SPANS_TYPE,
    flatten_spans,
    build_spans_column,
    remove_spans,
    count_span_words,
)
from roofatlas.llm.words import ALPHANUMERIC_WORD_RULE, Words, ngram_hashes
from roofatlas.scratch import materialize, materialize_with_metrics

DEFAULT_WINDOW = 10
# Bytes of benchmark text per broadcast. The window index takes about 30 times as much memory on a worker.
PART_BYTES = 8 << 20


def _distinct_members_by_group(
    groups: np.ndarray, members: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct members of each group and the group offsets."""
    pairs = np.unique(groups.astype(np.int64) << 32 | members)
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(n_groups + 1))


class _BenchmarkWindowIndex:
    """Index of benchmark window hashes, with the exact words and source items of each distinct window."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = Words.of(texts, ALPHANUMERIC_WORD_RULE)
        hashes, starts, offsets = words.shingles(window)
        item_idx = owners(offsets)
        lengths = np.minimum(words.counts, window)[item_idx]
        phrases = words.phrases(starts, lengths).dictionary_encode()
        self._item_ids = item_ids
        self._hashes = {
            length: pd.Index(hashes[lengths == length]).unique()
            for length in {window, *lengths.tolist()}
        }
        self._phrases = pd.Index(phrases.dictionary.to_numpy(zero_copy_only=False))
        self._items, self._item_offsets = _distinct_members_by_group(
            phrases.indices.to_numpy(), item_idx, len(self._phrases)
        )

    def _occurrences(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end, text index and window index of each hash hit that matches a window exactly."""
        hashes = words.hashes()
        hits = {
            n: np.flatnonzero(index.get_indexer(ngram_hashes(hashes, n)) >= 0)
            for n, index in self._hashes.items()
        }
        starts = np.concatenate(list(hits.values()))
        ends = np.concatenate([pos + n for n, pos in hits.items()])
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        window_idx = self._phrases.get_indexer(
            words.phrases(starts, ends - starts).to_numpy(zero_copy_only=False)
        )
        is_match = (window_idx >= 0) & (ends <= words.bounds[text_idx + 1])
        return (
            starts[is_match],
            ends[is_match],
            text_idx[is_match],
            window_idx[is_match],
        )

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC_WORD_RULE)
        starts, ends, text_idx, window_idx = self._occurrences(words)
        previous_starts, previous_ends, _ = flatten_spans(words, previous_spans)
        spans = build_spans_column(
            words, np.append(starts, previous_starts), np.append(ends, previous_ends)
        )

        window_idx, offsets = _distinct_members_by_group(
            text_idx, window_idx, len(texts)
        )
        n_items = np.diff(self._item_offsets)[window_idx]
        items = self._items[concat_ranges(self._item_offsets[window_idx], n_items)]
        items, offsets = _distinct_members_by_group(
            np.repeat(owners(offsets), n_items), items, len(texts)
        )
        columns = [
            words.counts,
            spans,
            to_list_array(self._item_ids.take(items), offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _scan_for_matches(df: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Merge the matches against `items` into the ``spans`` and ``item_ids`` columns of `df`."""
    columns = (column.combine_chunks() for column in items.toArrow().columns)
    window_index = WorkerSingleton(
        df.sparkSession, _BenchmarkWindowIndex, *columns, window
    )

    @arrow_udf(f"n_words long, spans {SPANS_TYPE}, item_ids array<string>")
    def find_windows(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_in_slices(window_index.get().scan, texts, spans)

    scanned = df.withColumn("found", find_windows("text", "spans"))
    item_ids = sort_array(array_compact(array_union("item_ids", "found.item_ids")))
    return scanned.select(
        "row", "text", "found.n_words", "found.spans", item_ids.alias("item_ids")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Return each ``text`` and the rest of its ``row``, with ``n_words`` and the matched ``spans`` and ``item_ids``."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where(col("text").isNotNull())
        .distinct()
    )
    items, metrics = materialize_with_metrics(
        items, n_bytes=F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    )
    n_parts = (metrics["n_bytes"] or 0) // part_bytes + 1
    matches = docs.select(
        struct("*").withField("text", lit("")).alias("row"),
        "text",
        array().cast(SPANS_TYPE).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    for part in range(n_parts):
        in_part = pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
        matches = _scan_for_matches(
            materialize(matches) if part else matches, items.where(in_part), window
        )
    return matches


def _restore_rows_with_text(matches: DataFrame, text: Column) -> DataFrame:
    return matches.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find the spans of each document that match benchmark windows.

    Returns ``doc_id``, ``n_words``, the number of matched words ``n_hit``, the matched ``spans`` and ``item_ids``.

    `benchmark` must have ``item_id`` and ``text`` columns. Its windows are broadcast as a hash set and every hit is
    verified word for word, so the corpus is not shuffled. The benchmark's size is computed first, and the corpus is
    scanned once per `part_bytes` of it.

    Item ids are deduplicated and sorted as strings. An item with a null id still matches but is not listed, and
    duplicate items count once. Null and empty texts have no words in either input, and long texts are not truncated.
    Each input row produces one output row, regardless of its id. An empty benchmark matches nothing, and other columns
    are ignored.
    """
    matches = _find_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, window, part_bytes
    )
    return matches.select(
        "row.doc_id",
        "n_words",
        count_span_words(col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns regardless of their names."""
    return _restore_rows_with_text(
        _find_benchmark_matches(docs, benchmark, window, part_bytes).where(
            size("spans") == 0
        ),
        col("text"),
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_contamination` from ``text``, preserving all rows and columns."""
    cleaned_text = remove_spans(col("text"), col("spans"), ALPHANUMERIC_WORD_RULE)[
        "text"
    ]
    return _restore_rows_with_text(
        _find_benchmark_matches(docs, benchmark, window, part_bytes), cleaned_text
    )
