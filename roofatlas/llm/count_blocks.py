"""Partial counts of symbol sequences, packed into a few bytes each to reduce shuffle size.

Symbol and sequence hashes do not compress, so a sequence is encoded as the ranks of its symbols in an *alphabet* sorted
by descending frequency. A symbol outside the alphabet has rank 0, and its hash is stored in the ``unranked`` column.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from roofatlas.llm.arrays import to_binary_array, flatten_bytes, run_offsets
from roofatlas.llm.suffix_tree import sequence_keys

COUNT_BLOCK_SCHEMA = "bucket int, ranks binary, unranked binary"
COUNT_SUM_SCHEMA = "context long, suffix long, n long, key long"
_PACKED_DTYPE = np.dtype("<u4")


def _count_distinct_keys(
    keys: np.ndarray, starts: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket, a representative start position and the count of each distinct key, sorted by bucket."""
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    distinct_indices = order[group_offsets[:-1]]
    return (
        ((keys[distinct_indices] >> 32) * n_buckets >> 32).astype(np.int32),
        starts[distinct_indices],
        np.diff(group_offsets).astype(_PACKED_DTYPE),
    )


def pack_counts(
    symbols: np.ndarray,
    starts: np.ndarray,
    keys: np.ndarray,
    length: int,
    alphabet: pd.Index,
    n_buckets: int,
) -> pa.RecordBatch:
    """Count the sequences of `length` symbols at `starts` and pack them into one block per hash bucket of `keys`."""
    buckets, starts, counts = _count_distinct_keys(keys, starts, n_buckets)
    ranks = (alphabet.get_indexer(symbols) + 1).astype(_PACKED_DTYPE)
    rows = np.column_stack(
        [*(ranks[position:][starts] for position in range(length)), counts]
    )
    unranked_rows, unranked_positions = np.nonzero(rows == 0)
    bucket_offsets = run_offsets(buckets)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Transposing groups the high bytes into long runs of zeros, which compress well.
    packed = [
        compress(rows[start:end].view(np.uint8).T.tobytes())
        for start, end in pairwise(bucket_offsets)
    ]
    unranked = to_binary_array(
        symbols[starts[unranked_rows] + unranked_positions],
        np.searchsorted(unranked_rows, bucket_offsets),
    )
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "ranks": pa.array(packed, pa.binary()),
            "unranked": unranked,
        }
    )


def _unpacked(
    blocks: pa.RecordBatch, length: int, alphabet: pd.Index
) -> list[np.ndarray]:
    """Decode the blocks into the context, suffix and count of every sequence."""
    decompress = zstandard.ZstdDecompressor().decompress
    row_bytes = (length + 1) * _PACKED_DTYPE.itemsize
    parts = (
        np.frombuffer(decompress(packed.as_buffer()), np.uint8)
        for packed in blocks["ranks"]
    )
    rows = (
        np.hstack([part.reshape(row_bytes, -1) for part in parts])
        .T.copy()
        .view(_PACKED_DTYPE)
    )
    symbols = np.append(0, alphabet)[rows[:, :length]]
    symbols[rows[:, :length] == 0] = flatten_bytes(blocks["unranked"])[0].view(np.int64)
    keys = list(symbols.T)
    while len(keys) > 2:
        keys = [sequence_keys(*pair) for pair in pairwise(keys)]
    return [*keys, rows[:, length].astype(np.int64)]


def sum_counts(
    blocks: pa.RecordBatch, length: int, alphabet: pd.Index, min_count: int
) -> pa.Table:
    """Sum the partial counts in a bucket's blocks and return the sequences with a total of at least `min_count`."""
    contexts, suffixes, counts = _unpacked(blocks, length, alphabet)
    keys = sequence_keys(contexts, suffixes)
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    totals = np.add.reduceat(counts[order], group_starts)
    is_frequent = totals >= min_count
    frequent_indices = order[group_starts[is_frequent]]
    return pa.table(
        {
            "context": contexts[frequent_indices],
            "suffix": suffixes[frequent_indices],
            "n": totals[is_frequent],
            "key": keys[frequent_indices],
        }
    )
