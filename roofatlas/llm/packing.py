"""Pack documents, in order, into training sequences, choosing the cut points by dynamic programming."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roofatlas.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from roofatlas.llm.shards import partition_into_ordered_shards
from roofatlas.llm.tokenizer import TokenizerFile, Tokens


@dataclass(frozen=True)
class Packing:
    """Packing settings. Sequences hold at most `length` token ids, and `end_id` is appended to each document.

    Penalties are measured in padding tokens. A cut between documents is free, and one between sentences costs
    `sentence_penalty`. A sentence may also be cut every `sentence_step` tokens, at a cost of `truncation_penalty`.
    Each task packs a shard of `shard_bytes` of text and optimises the cuts per batch of `stretch_bytes`.
    """

    end_id: int
    length: int = 4096
    sentence_penalty: int = 32
    truncation_penalty: int = 96
    sentence_step: int = 64
    shard_bytes: int = 32 << 20
    stretch_bytes: int = 4 << 20


def find_candidate_cuts(
    tokens: Tokens, config: Packing
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted token offsets at which a sequence may end, and the penalty for each."""
    boundaries = np.sort(np.append(tokens.offsets, tokens.sentence_ends))
    step = min(config.sentence_step, config.length)
    counts = np.append(-(-np.diff(boundaries) // step), 1)
    step_indices = concat_ranges(0, counts)
    positions = np.repeat(boundaries, counts) + step_indices * step
    penalties = np.where(
        step_indices > 0, config.truncation_penalty, config.sentence_penalty
    )
    penalties[np.searchsorted(positions, tokens.offsets)] = 0
    return positions, penalties


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, length: int
) -> np.ndarray:
    """Return the subset of `positions` that minimises padding plus penalties, always including the first and last.

    Total padding is `length` per sequence minus the token count, which is constant. The cost of a cut is therefore
    its penalty plus `length` plus the minimum cost within the previous `length` tokens. A monotonic queue tracks that
    sliding-window minimum.
    """
    queue = deque([(0, int(positions[0]), None)])
    for position, penalty in zip(
        positions[1:].tolist(), (penalties[1:] + length).tolist()
    ):
        while queue[0][1] < position - length:
            queue.popleft()
        previous = queue[0]
        cost = previous[0] + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, previous))
    cuts, node = [], queue[-1]
    while node:
        _, position, node = node
        cuts.append(position)
    return np.array(cuts[::-1])


def _pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    config: Packing,
    build_columns: Callable[[pa.Array, Tokens, np.ndarray, int], dict],
    schema: str,
) -> DataFrame:
    """Pack each batch and call `build_columns` with its document ids, tokens, cuts and first sequence id."""
    encoder = tokenizer.on_workers(docs.sparkSession)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in rebatch_by_bytes(batches, "text", config.stretch_bytes):
            tokens = encoder.get().encode(batch["text"]).ended_with(config.end_id)
            cuts = find_optimal_cuts(
                *find_candidate_cuts(tokens, config), config.length
            )
            first_id = (batch["shard"][0].as_py() << 32) + n_sequences
            yield pa.record_batch(
                build_columns(batch["doc_id"], tokens, cuts, first_id)
            )
            n_sequences += len(cuts) - 1

    return partition_into_ordered_shards(docs, "text", config.shard_bytes).mapInArrow(
        pack_shard, schema
    )


def pack_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, config: Packing
) -> DataFrame:
    """Pack documents and return one row per piece, the part of a document that falls in one sequence.

    Every token belongs to exactly one piece. A piece holds ``length`` token ``ids`` (little-endian uint32), begins at
    ``start`` within its document's ``doc_tokens`` tokens, and is located at ``offset`` in its sequence. Sequence ids
    increase with document ids, with gaps between shards.

    A null or empty text yields only the end id, and a long text spans as many sequences as needed. Rows with duplicate
    ids are all packed, and null ids sort last. Empty input gives empty output, and other columns are ignored.
    """

    def build_piece_columns(
        doc_ids: pa.Array, tokens: Tokens, cuts: np.ndarray, first_id: int
    ) -> dict:
        edges = np.union1d(cuts, tokens.offsets)
        doc_idx, seq_idx = (
            np.searchsorted(bounds, edges[:-1], "right") - 1
            for bounds in (tokens.offsets, cuts)
        )
        return {
            "doc_id": doc_ids.take(doc_idx),
            "start": edges[:-1] - tokens.offsets[doc_idx],
            "length": np.diff(edges),
            "ids": to_binary_array(tokens.ids, edges),
            "doc_tokens": np.diff(tokens.offsets)[doc_idx],
            "sequence_id": first_id + seq_idx,
            "offset": edges[:-1] - cuts[seq_idx],
        }

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return _pack_documents(docs, tokenizer, config, build_piece_columns, schema)


def pack_sequences(
    docs: DataFrame, tokenizer: TokenizerFile, config: Packing, pad_id: int
) -> DataFrame:
    """Pack documents as in `pack_pieces` and return training rows: ``sequence_id``, ``n_tokens`` and an ``ids`` array.

    Each sequence is padded to the full length with `pad_id`, unless its own length is a power of two.
    """

    def build_sequence_columns(
        _: pa.Array, tokens: Tokens, cuts: np.ndarray, first_id: int
    ) -> dict:
        lengths = np.diff(cuts)
        offsets = lengths_to_offsets(
            np.where(lengths & (lengths - 1), config.length, lengths)
        )
        ids = np.full(offsets[-1], pad_id, np.int32)
        ids[concat_ranges(offsets[:-1], lengths)] = tokens.ids
        sequence_ids = first_id + np.arange(len(lengths))
        return {
            "sequence_id": sequence_ids,
            "n_tokens": lengths,
            "ids": to_list_array(ids, offsets),
        }

    return _pack_documents(
        docs,
        tokenizer,
        config,
        build_sequence_columns,
        "sequence_id long, n_tokens long, ids array<int>",
    )
