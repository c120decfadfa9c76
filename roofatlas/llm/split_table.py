"""Look up 64-bit hashes in a table of any size by broadcasting its most frequent rows and joining the rest."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, shiftright

_KEYS_PER_WORD = 2
_WORDS_PER_HEAD_ROW = 4


class KeyFilter(NamedTuple):
    """A blocked Bloom filter that sets two bits in one 64-bit word per key.

    It has no false negatives, and its false positive rate rises as it fills.
    """

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, n_rows: int, head_rows: int) -> "KeyFilter":
        """Build a filter on the ``key`` column, using no more memory than a broadcast head of `head_rows` rows."""
        words = np.zeros(
            min(n_rows // _KEYS_PER_WORD, head_rows * _WORDS_PER_HEAD_ROW) + 1, np.int64
        )
        if n_rows:
            word_idx = pmod(shiftright("key", 12), lit(len(words)))
            bitmask = expr(
                "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63)))"
            )
            indices, values = df.groupBy(word_idx).agg(bitmask).toArrow().columns
            words[indices.to_numpy()] = values.to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bitmask = 1 << (keys & 63) | 1 << (keys >> 6 & 63)
        return self.words[(keys >> 12) % len(self.words)] & bitmask == bitmask


class BroadcastHead(NamedTuple):
    """The broadcast part of a table. `values` ends with a zero, which is the default for missing keys."""

    keys: pd.Index
    values: np.ndarray
    tail_filter: KeyFilter

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key, and the indices of the keys that still need a lookup in the tail."""
        indices = self.keys.get_indexer(keys)
        missing = np.flatnonzero(indices < 0)
        return self.values[indices], missing[self.tail_filter.passes(keys[missing])]


@dataclass(frozen=True)
class SplitTable:
    """A lookup table split into a broadcast `head` and a distributed `tail` holding the other `n_tail` rows."""

    head: BroadcastHead
    tail: DataFrame
    n_tail: int

    @classmethod
    def of(cls, df: DataFrame, value_col: str, head_rows: int) -> "SplitTable":
        """Split a materialised table with a unique ``key``. Up to `head_rows` rows with the top ``n`` form the head."""
        frequencies, row_counts = (
            column.to_numpy()
            for column in df.groupBy("n").count().toArrow().sort_by("n").columns
        )
        in_tail = np.cumsum(row_counts[::-1])[::-1] > head_rows
        in_head = col("n") > int(frequencies[in_tail].max(initial=-1))
        n_tail = int(row_counts[in_tail].sum())
        keys, values = (
            column.to_numpy()
            for column in df.where(in_head).select("key", value_col).toArrow().columns
        )
        tail_df = df.where(~in_head).select("key", value_col)
        return cls(
            BroadcastHead(
                pd.Index(keys),
                np.append(values, 0),
                KeyFilter.of(tail_df, n_tail, head_rows),
            ),
            tail_df,
            n_tail,
        )
