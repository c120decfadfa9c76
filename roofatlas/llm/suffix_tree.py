"""A probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996), stored in Spark DataFrames.

A node at depth ``d`` is a context of ``d`` symbols, and its parent is that context without its oldest symbol. Every
node has a smoothed next-symbol distribution. A node is a *state* if that distribution diverges from what the shorter
contexts predict; other nodes only link to longer contexts.

A *sequence* is a context followed by a next symbol, and its *suffix* is that sequence without its oldest symbol.
Sequences, suffixes and contexts are identified by a 64-bit hash key; a single symbol is its own key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, log, log10

from roofatlas.llm.words import GOLDEN_GAMMA, mix_hash64
from roofatlas.operators.lookup import Lookup
from roofatlas.scratch import materialize, materialize_with_count, short_lived_scratch


def sequence_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix_hash64(
        mix_hash64(contexts.view(np.uint64) + GOLDEN_GAMMA) + suffixes.view(np.uint64)
    ).view(np.int64)


def iter_keys_by_depth(symbols: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Yield the keys of the sequences ending at each position, for every depth from 0 to `depth`.

    A key at depth ``d`` is only valid if at least ``d`` symbols precede its position.
    """
    keys = symbols
    yield keys
    for _ in range(depth):
        keys = sequence_keys(np.roll(keys, 1), keys)
        yield keys


class TreeLevel(NamedTuple):
    """The tree nodes at a single depth.

    `sequences` holds the ``key``, count ``n`` and last-symbol probability ``p`` of every frequent sequence.
    `states` holds each state's ``context``, count ``total`` and ``backoff`` weight. A state adds its backoff weight to
    the log10 probability that shorter contexts assign to a symbol, plus the sequence's ``gain`` if the symbol
    completes one of the state's sequences.
    """

    sequences: DataFrame
    n_sequences: int
    states: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A tree whose `root` holds the ``key``, count ``n`` and unigram probability ``p`` of all `n_symbols` symbols."""

    root: DataFrame
    n_symbols: int
    levels: tuple[TreeLevel, ...] = ()

    def deeper(
        self, counts: DataFrame, prior: float, min_divergence: float
    ) -> "SuffixTree":
        """Return the tree extended by one level.

        `counts` holds the ``context``, ``suffix``, ``key`` and count ``n`` of the new level's frequent sequences.

        Each distribution is smoothed with `prior` pseudo-counts from the parent context, and the remaining
        probability mass is split among the other symbols in proportion to the parent's distribution. A node becomes a
        state if its Kullback-Leibler divergence from the parent is at least `min_divergence` and its log-likelihood
        gain exceeds the description length of its symbols and their counts.
        """
        # A sequence's context and suffix occur at least as often as the sequence, so the parent level contains both.
        parent_level = self.levels[-1].sequences if self.levels else self.root
        total = col("total")
        parent_prob = col("shorter")
        smoothed_count = col("n") + prior * parent_prob
        smoothed_total = total + prior
        parent_residual = greatest(1 - parent_prob, lit(1e-15))
        prob = smoothed_count / smoothed_total
        residual = (total - col("n") + prior * parent_residual) / smoothed_total
        divergence = (
            col("surprise") - smoothed_count * log(smoothed_total)
        ) / smoothed_total + residual * log(residual / parent_residual)
        description_length = col("n_entries") * (
            math.log(self.n_symbols) + log(total) / 2
        )
        backoff = log10(residual / parent_residual).alias("backoff")
        fitted_cols = coalesce(prob, parent_prob).alias("p"), (
            log10(prob / parent_prob) - col("backoff")
        ).alias("gain")

        with short_lived_scratch() as in_outer_scope:
            counts, n_sequences = materialize_with_count(counts)
            suffixes = Lookup.of_stored(
                parent_level.select("key", "p").toDF("suffix", "shorter")
            )
            entries = materialize(suffixes.join(counts, ["suffix"]).drop("suffix"))
            nodes = entries.groupBy("context").agg(
                count("*").alias("n_entries"),
                F.sum("n").alias("n"),
                F.sum("shorter").alias("shorter"),
                F.sum(smoothed_count * log(smoothed_count / parent_prob)).alias(
                    "surprise"
                ),
            )
            nodes = nodes.join(
                parent_level.select("key", "n").toDF("context", "total"), "context"
            )
            retained = nodes.where(
                (divergence >= min_divergence)
                & (total * divergence > description_length)
            )
            states = in_outer_scope(
                Lookup.of, retained.select("context", "total", backoff)
            )
            sequences = in_outer_scope(
                materialize,
                states.join(entries, ["context"], "left").select(
                    "key", "n", *fitted_cols
                ),
            )
        return SuffixTree(
            self.root,
            self.n_symbols,
            (*self.levels, TreeLevel(sequences, n_sequences, states.rows)),
        )

    def weights(self) -> DataFrame:
        """Return each ``key``, its count ``n`` and the ``weight`` one occurrence adds to a text's log10 probability.

        At any position, each state cancels the prediction of the shorter states. The sum therefore telescopes to the
        longest state's prediction, and its terms can be looked up independently.
        """
        parts = [self.root.select("key", "n", lit(0.0).alias("weight")).limit(0)]
        for level in self.levels:
            parts.append(level.states.select("context", "total", "backoff"))
            parts.append(
                level.sequences.select("key", "n", "gain").where(
                    col("gain").isNotNull()
                )
            )
        return (
            reduce(DataFrame.union, parts)
            .groupBy("key")
            .agg(F.max("n").alias("n"), F.sum("weight").alias("weight"))
        )
