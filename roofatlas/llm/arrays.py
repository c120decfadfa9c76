"""Convert between Arrow columns and flat NumPy buffers, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per slice. The arrays derived from it use tens of times as much memory.
SLICE_BYTES = 2 << 20
# Added to each row's text size, so that a slice of empty strings is also bounded.
ROW_OVERHEAD_BYTES = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `columns` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each run of `items` as one binary value, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def apply_in_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *other_columns: pa.Array
) -> pa.Array:
    """Call ``func(texts, *other_columns)`` on slices of about `SLICE_BYTES` and concatenate the results."""
    slice_offsets = (
        run_offsets(lengths_to_offsets(_estimate_row_bytes(texts))[:-1] // SLICE_BYTES)
        if len(texts)
        else [0, 0]
    )
    return pa.concat_arrays(
        [
            func(*(column[start:end] for column in (texts, *other_columns)))
            for start, end in pairwise(slice_offsets)
        ]
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `target_bytes` in `column`. Boundaries do not depend on the input batching."""
    pending, total_bytes = [], 0
    for batch in batches:
        offsets = total_bytes + lengths_to_offsets(_estimate_row_bytes(batch[column]))
        for start, end in pairwise(run_offsets(offsets[:-1] // target_bytes)):
            pending.append(batch[start:end])
            if offsets[end] // target_bytes > offsets[start] // target_bytes:
                yield pa.concat_batches(pending)
                pending = []
        total_bytes = offsets[-1]
    if pending:
        yield pa.concat_batches(pending)
