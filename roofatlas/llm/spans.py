"""Word spans within a text, represented as half-open ranges ``[first, end)`` of zero-based word indices."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, lit

from roofatlas.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    apply_in_slices,
    to_list_array,
    lengths_to_offsets,
    owners,
)
from roofatlas.llm.words import WordSplitRule, Words

SPANS_TYPE = "array<struct<first: int, end: int>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return them sorted. Spans that are only adjacent stay separate."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def build_spans_column(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Convert spans indexed across all of `words` into a list of merged, text-relative spans per text."""
    starts, ends = merge_spans(starts, ends)
    offsets = np.searchsorted(starts, words.bounds)
    text_starts = words.bounds[owners(offsets)]
    fields = [
        (positions - text_starts).astype(np.int32) for positions in (starts, ends)
    ]
    return to_list_array(pa.StructArray.from_arrays(fields, ["first", "end"]), offsets)


def flatten_spans(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and text index of each span. This is the inverse of `build_spans_column`."""
    text_idx = owners(lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy()))
    starts, ends = (
        words.bounds[text_idx] + field.to_numpy() for field in spans.flatten().flatten()
    )
    return starts, ends, text_idx


def count_span_words(spans: Column) -> Column:
    """Count the words covered by `spans`, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["first"]
    )


def _remove_spans_batch(
    rule: WordSplitRule, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    words = Words.of(texts, rule)
    data, offsets = flatten_bytes(texts)
    starts, ends, text_idx = flatten_spans(words, spans)
    word_offsets = np.append(words.starts, len(words.data))
    byte_starts = word_offsets[starts] - text_idx - 1
    byte_ends = np.minimum(word_offsets[ends] - text_idx - 1, offsets[text_idx + 1])
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_before = lengths_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(text_idx, np.arange(len(offsets)))
    ]
    remaining_texts = pc.if_else(
        texts.is_valid(),
        to_binary_array(kept_bytes, offsets - removed_before).view(pa.string()),
        None,
    )
    return pa.StructArray.from_arrays(
        [remaining_texts, words.counts], ["text", "n_words"]
    )


def remove_spans(text: Column, spans: Column, rule: WordSplitRule) -> Column:
    """Remove `spans` from `text` and return a struct of the remaining ``text`` and the original ``n_words``.

    The spans must be sorted and disjoint. Each word is removed along with its trailing separators. All other bytes are
    preserved, and a null text stays null.
    """

    @arrow_udf("text string, n_words long")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return apply_in_slices(partial(_remove_spans_batch, rule), texts, span_lists)

    return remove_spans_udf(text, spans)
