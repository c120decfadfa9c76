"""Vectorized word tokenization and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roofatlas.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
# Words up to this many bytes are hashed in vectorized 8-byte steps; longer words are hashed individually.
_LONG_WORD_BYTES = 40


class WordSplitRule(NamedTuple):
    """Tokenizer settings: ASCII `separators` (including the space) delimit words, and `fold_case` lowercases A-Z."""

    separators: bytes
    fold_case: bool

    def table(self) -> bytes:
        """Return a ``bytes.translate`` table that maps separators to spaces and optionally folds case."""
        byte_map = bytes(range(256)).lower() if self.fold_case else bytes(range(256))
        return bytes(_SPACE if byte in self.separators else byte for byte in byte_map)


CASE_SENSITIVE = WordSplitRule(b" \t\n\v\f\r", fold_case=False)
CASE_INSENSITIVE = WordSplitRule(CASE_SENSITIVE.separators, fold_case=True)
ALPHANUMERIC_WORD_RULE = WordSplitRule(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def ngram_hashes(
    hashes: np.ndarray, length: int, positions: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-grams of `length` words starting at `positions`, or every complete n-gram by default."""
    n_windows = (
        max(len(hashes) - length + 1, 0) if positions is None else len(positions)
    )
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        combined *= GOLDEN_GAMMA
        combined += (
            hashes[offset : offset + n_windows]
            if positions is None
            else hashes[offset:][positions]
        )
    return mix_hash64(combined)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the words from ``bounds[t]`` to ``bounds[t + 1]``.
    Each text in `data` is prefixed with one space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: WordSplitRule) -> "Words":
        """Tokenize a string or binary column. Null values produce no words."""
        prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        raw, offsets = flatten_bytes(prefixed)
        data = np.frombuffer(
            b"".join([raw, b" " * 8]).translate(rule.table()), np.uint8
        )
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[0::2] + 1
        return cls(data, starts, edges[1::2] + 1, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def leading(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Pack `n_bytes` (at most eight) of `data` from each start offset into the high bytes of a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] << (np.maximum(8 - n_bytes, 0) << 3).view(np.uint64)

    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = mix_hash64(
            self.leading(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix_hash64(
                hashes[pending]
                + self.leading(self.starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            (
                xxhash.xxh3_64_intdigest(self.data[self.starts[word] : self.ends[word]])
                for word in pending
            ),
            np.uint64,
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every sliding window of `length` words within a single text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), owners(
            lengths_to_offsets(counts)
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, start positions and per-text offsets of all shingles of `length` words.

        A non-empty text with fewer than `length` words produces a single shingle.
        """
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        offsets = lengths_to_offsets(counts)
        positions = concat_ranges(self.bounds[:-1], counts)
        hashes = self.hashes()
        shingles = ngram_hashes(np.pad(hashes, (0, length)), length)[positions]
        for n_words in range(1, length):
            short_indices = offsets[:-1][self.counts == n_words]
            shingles[short_indices] = ngram_hashes(
                hashes, n_words, positions[short_indices]
            )
        return shingles, positions, offsets

    def column(self) -> pa.Array:
        """Return all words as a binary array, each with one trailing space."""
        keep_mask = self.data != _SPACE
        keep_mask[self.ends] = True
        return to_binary_array(
            self.data[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)
        )

    def phrases(self, positions: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return the phrases of `lengths` words starting at `positions`, with one space after each word."""
        lengths = np.broadcast_to(lengths, positions.shape)
        data, offsets = flatten_bytes(
            self.column().take(concat_ranges(positions, lengths))
        )
        return to_binary_array(data, offsets[lengths_to_offsets(lengths)])
