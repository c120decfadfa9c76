"""Train a word-level variable-length Markov model on a whole corpus and score texts with it.

Texts are split on ASCII whitespace, with A to Z lowercased, and an end token is appended to each. Tokens are identified
by 64-bit hashes. The suffix tree's alphabet consists of the end token, the frequent words and one shared symbol for all
rare words; a rare word's probability is that symbol's probability times the word's smoothed share of it. The vocabulary
and the tree are tables that grow with the corpus, so only their most frequent rows (the head) are broadcast, and the
rest (the tail) are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from roofatlas.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    rebatch_by_bytes,
    run_offsets,
)
from roofatlas.llm.count_blocks import (
    COUNT_BLOCK_SCHEMA,
    COUNT_SUM_SCHEMA,
    pack_counts,
    sum_counts,
)
from roofatlas.llm.frames import WorkerSingleton, get_shuffle_partitions
from roofatlas.llm.split_table import BroadcastHead, KeyFilter, SplitTable
from roofatlas.llm.suffix_tree import SuffixTree, sequence_keys, iter_keys_by_depth
from roofatlas.llm.words import CASE_INSENSITIVE, Words
from roofatlas.operators.lookup import get_rows_per_task, salted_join
from roofatlas.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
    short_lived_scratch,
    short_lived_shuffles,
)

# Reserved symbols for end of text, any rare word, and start of text. All other symbols are word hashes.
_END_TOKEN, _RARE, _START = range(3)
# Bytes of text over which key counts are pre-aggregated before the shuffle.
_COUNT_BATCH_BYTES = 16 << 20
# Emit counts from Python in small batches, because the JVM holds each batch off-heap.
_COUNTS_PER_BATCH = 1 << 15
# Each token ends one sequence of each length, so this roughly bounds the partial counts that one task sums.
_TOKENS_PER_BUCKET = 1 << 20
# Bytes of text per scoring chunk. Every chunk rereads the model's tables, so chunks grow once _MAX_CHUNKS is reached.
SCORING_CHUNK_BYTES = 256 << 20
_MAX_CHUNKS = 8
_KEY_COUNTS_TYPE = "array<struct<key: long, times: long>>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Training parameters for the language model.

    A word, context or continuation is frequent if it occurs at least `least_count` times, regardless of corpus size.
    Rarer continuations back off to shorter contexts. `pseudo_count` is added to the count of every token, including one
    extra token that represents unseen words. For `prior` and `least_divergence`, see `SuffixTree.deeper`. At most
    `head_rows` words and `head_rows` tree weights are broadcast for lookups; this limit does not affect scores.
    """

    max_depth: int = 3
    least_count: int = 5
    pseudo_count: float = 0.1
    prior: float = 100.0
    least_divergence: float = 0.01
    head_rows: int = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `vocabulary` holds the count ``n`` of each ``token``; it has `n_types` rows whose counts sum to `n_tokens`.
    `lexicon` holds the counts of the tokens that are tree symbols, and `weights` holds `SuffixTree.weights`.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    pseudo_count: float
    lexicon: SplitTable
    tree: SuffixTree
    weights: SplitTable


@dataclass(frozen=True)
class _TailTables:
    """Lookup tables for rows that are not broadcast: the token count ``n`` and the tree ``weight``, each by ``key``."""

    tokens: DataFrame
    weights: DataFrame
    is_bucketed: bool = False


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, CASE_INSENSITIVE)
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN
    ), lengths_to_offsets(words.counts + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
        tokens = np.concatenate(
            [
                _hash_tokens(part["text"])[0]
                for part in rebatch_by_bytes([batch], "text")
            ]
        )
        yield pa.record_batch(list(np.unique_counts(tokens)), ["token", "n"])


def _count_pairs(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Count pairs, sorted by their low 32 bits. Pairs that collide on those bits may get several partial counts."""
    order = np.argsort(first << 32 | second & 0xFFFFFFFF)
    first, second = first[order], second[order]
    runs = run_offsets(first, second)
    return [first[runs[:-1]], second[runs[:-1]], np.diff(runs)]


def _count_keys_per_text(
    text_idx: np.ndarray, keys: np.ndarray, n_texts: int
) -> pa.Array:
    """Return a list of keys and their occurrence counts for each text."""
    text_idx, keys, counts = _count_pairs(text_idx, keys)
    key_counts = pa.StructArray.from_arrays([keys, counts], ["key", "times"])
    return to_list_array(
        key_counts, lengths_to_offsets(np.bincount(text_idx, minlength=n_texts))
    )


def _join_key_counts(
    numbered: DataFrame, counts_col: str, table: DataFrame, is_bucketed: bool = False
) -> DataFrame:
    # Salt the join: a key that was rare in training can still be heavily skewed in these texts.
    return salted_join(
        numbered.select("number", inline(counts_col)),
        table,
        ["key"],
        is_bucketed=is_bucketed,
    )


def _with_tail_words(docs: DataFrame, lexicon: SplitTable) -> DataFrame:
    """Add a ``tail_words`` column with each text's frequent words that are not broadcast."""
    if not lexicon.n_tail:
        return docs.withColumn("tail_words", array().cast("array<long>"))
    lexicon_head = WorkerSingleton(docs.sparkSession, BroadcastHead, *lexicon.head)

    def add_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            tokens, offsets = _hash_tokens(batch["text"])
            _, tail_idx = lexicon_head.get().look_up(tokens)
            lookup_keys = _count_keys_per_text(
                owners(offsets)[tail_idx], tokens[tail_idx], len(batch)
            )
            yield pa.record_batch(
                [*batch.columns, lookup_keys], [*batch.schema.names, "asked"]
            )

    with_keys = docs.mapInArrow(
        add_lookup_keys,
        docs.withColumn("asked", lit(None).cast(_KEY_COUNTS_TYPE)).schema,
    )
    with short_lived_scratch() as in_outer_scope:
        numbered = materialize(
            with_keys.withColumn("number", monotonically_increasing_id()), "zstd"
        )
        matched = _join_key_counts(numbered, "asked", lexicon.tail)
        by_text = matched.groupBy("number").agg(collect_list("key").alias("tail_words"))
        return in_outer_scope(
            materialize,
            numbered.join(by_text, "number", "left").drop("number", "asked"),
            "zstd",
        )


def _encode_symbols(
    tokens: np.ndarray, offsets: np.ndarray, in_head: np.ndarray, tail_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' symbols, with a start symbol prepended to each text, and each symbol's position in its text."""
    is_symbol = in_head | (tokens == _END_TOKEN)
    miss_idx = np.flatnonzero(~is_symbol)
    is_symbol[miss_idx] = np.isin(tokens[miss_idx], tail_words.flatten().to_numpy())
    return np.insert(
        np.where(is_symbol, tokens, _RARE), offsets[:-1], _START
    ), concat_ranges(0, np.diff(offsets) + 1)


def _count_frequent_sequences(
    texts: DataFrame,
    n_tokens: int,
    lexicon: BroadcastHead,
    tree: SuffixTree,
    config: LanguageModelConfig,
) -> DataFrame:
    """Return ``context``, ``suffix``, ``key`` and count ``n`` for the frequent sequences of the tree's next level."""
    depth, parent_filter = len(tree.levels) + 1, None
    if tree.levels:
        parent_filter = KeyFilter.of(
            tree.levels[-1].sequences, tree.levels[-1].n_sequences, config.head_rows
        )
    symbols_by_frequency = np.append(
        [_END_TOKEN, _RARE, _START], lexicon.keys[np.argsort(-lexicon.values[:-1])]
    )
    worker_state = WorkerSingleton(
        texts.sparkSession,
        tuple,
        (pd.Index(pd.unique(symbols_by_frequency)), parent_filter),
    )
    n_buckets = max(n_tokens // _TOKENS_PER_BUCKET + 1, get_shuffle_partitions(texts))

    def find_candidates(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        alphabet, key_filter = worker_state.get()
        tokens, offsets = _hash_tokens(batch["text"])
        symbols, positions = _encode_symbols(
            tokens, offsets, alphabet.get_indexer(tokens) >= 0, batch["tail_words"]
        )
        *_, keys = iter_keys_by_depth(symbols, depth - 1)
        is_candidate = positions >= depth
        if key_filter is not None:
            # Apriori pruning: a sequence can only be frequent if both its context and its suffix are.
            may_be_frequent = key_filter.passes(keys)
            is_candidate &= may_be_frequent & np.roll(may_be_frequent, 1)
        candidate_idx = np.flatnonzero(is_candidate)
        return (
            symbols,
            is_candidate,
            sequence_keys(keys[candidate_idx - 1], keys[candidate_idx]),
        )

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, is_last, keys = map(
            np.concatenate,
            zip(*map(find_candidates, rebatch_by_bytes([batch], "text"))),
        )
        return pack_counts(
            symbols,
            np.flatnonzero(is_last) - depth,
            keys,
            depth + 1,
            worker_state.get()[0],
            n_buckets,
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(count_batch, rebatch_by_bytes(batches, "text", _COUNT_BATCH_BYTES))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := list(batches):
            sums = sum_counts(
                pa.concat_batches(blocks),
                depth + 1,
                worker_state.get()[0],
                config.least_count,
            )
            yield from sums.to_batches(_COUNTS_PER_BATCH)

    return (
        texts.mapInArrow(count_partition, COUNT_BLOCK_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(merge_counts, COUNT_SUM_SCHEMA)
    )


def _fit_model(docs: DataFrame, config: LanguageModelConfig) -> LanguageModel:
    texts = docs.select("text")
    n = col("n")
    is_end = col("token") == _END_TOKEN
    is_symbol = (n >= config.least_count) | is_end
    vocabulary, metrics = materialize_with_metrics(
        texts.mapInArrow(_count_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum(n).alias("n")),
        n_tokens=coalesce(F.sum(n), lit(0)),
        n_texts=coalesce(F.sum(when(is_end, n)), lit(0)),
        n_rare_tokens=coalesce(F.sum(when(~is_symbol, n)), lit(0)),
        n_types=count("*"),
        n_rare_types=count(when(~is_symbol, n)),
    )
    symbols = vocabulary.where(is_symbol).toDF("key", "n")
    lexicon = SplitTable.of(symbols, "n", config.head_rows)

    total_mass = metrics["n_tokens"] + config.pseudo_count * (metrics["n_types"] + 1)
    rare_mass = metrics["n_rare_tokens"] + config.pseudo_count * (
        metrics["n_rare_types"] + 1
    )
    root = symbols.withColumn("p", (n + config.pseudo_count) / total_mass)
    for row in (_RARE, metrics["n_rare_tokens"], rare_mass / total_mass), (
        _START,
        metrics["n_texts"],
        0.0,
    ):
        root = root.union(
            docs.sparkSession.range(1, numPartitions=1).select(*map(lit, row))
        )
    tree = SuffixTree(root, metrics["n_types"] - metrics["n_rare_types"] + 2)
    with short_lived_scratch() as in_outer_scope:
        texts = _with_tail_words(texts, lexicon)
        while len(tree.levels) < config.max_depth and all(
            level.n_sequences for level in tree.levels
        ):
            counts = _count_frequent_sequences(
                texts, metrics["n_tokens"], lexicon.head, tree, config
            )
            tree = in_outer_scope(
                tree.deeper, counts, config.prior, config.least_divergence
            )
    weights = SplitTable.of(materialize(tree.weights()), "weight", config.head_rows)
    return LanguageModel(
        vocabulary,
        metrics["n_tokens"],
        metrics["n_types"],
        config.pseudo_count,
        lexicon,
        tree,
        weights,
    )


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train a model by counting all tokens, then growing the suffix tree by one level per additional pass.

    A null text is treated as empty and contributes one end token. Duplicate rows are all counted, and an empty input
    produces a model with an empty vocabulary. Columns other than ``text`` are ignored. Only the model's own tables
    remain on disk.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _fit_model(docs, config)


def _score_with_broadcast(
    docs: DataFrame, model: LanguageModel, heads: WorkerSingleton
) -> DataFrame:
    """Compute partial scores from the broadcast rows, with pending lookups in ``other_tokens`` and ``other_keys``."""
    pseudo_count = model.pseudo_count
    max_depth = len(model.tree.levels)
    log_mass = math.log10(model.n_tokens + pseudo_count * (model.n_types + 1))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = heads.get()
        unigram_log_probs = np.log10(lexicon.values + pseudo_count) - log_mass
        for batch in rebatch_by_bytes(batches, "text"):
            tokens, offsets = _hash_tokens(batch["text"])
            head_idx = lexicon.keys.get_indexer(tokens)
            symbols, positions = _encode_symbols(
                tokens, offsets, head_idx >= 0, batch["tail_words"]
            )
            base_scores = np.add.reduceat(unigram_log_probs[head_idx], offsets[:-1])
            scores = base_scores.copy()
            symbol_text_idx = np.cumsum(positions == 0) - 1
            tail_lookups = []
            for depth, keys in enumerate(iter_keys_by_depth(symbols, max_depth)):
                text_idx = symbol_text_idx[positions >= depth]
                keys = keys[positions >= depth]
                values, tail_idx = weights.look_up(keys)
                scores += np.bincount(text_idx, values, len(batch))
                tail_lookups.append((text_idx[tail_idx], keys[tail_idx]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(head_idx >= 0, offsets[:-1]),
                    "base_score": base_scores,
                    "score": scores,
                    "other_tokens": _count_keys_per_text(
                        owners(offsets)[head_idx < 0], tokens[head_idx < 0], len(batch)
                    ),
                    "other_keys": _count_keys_per_text(
                        *map(np.concatenate, zip(*tail_lookups)), len(batch)
                    ),
                }
            )

    score_schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    texts = _with_tail_words(docs, model.lexicon)
    return texts.mapInArrow(
        score_partition,
        f"{score_schema}, other_tokens {_KEY_COUNTS_TYPE}, other_keys {_KEY_COUNTS_TYPE}",
    )


def _materialize_partial_scores(
    docs: DataFrame, model: LanguageModel, heads: WorkerSingleton
) -> DataFrame:
    # The generated row ids are nondeterministic, so materialize them before anything depends on them.
    return materialize(
        _score_with_broadcast(docs, model, heads).withColumn(
            "number", monotonically_increasing_id()
        )
    )


def _bucket_tail_tables(tails: _TailTables, scored: DataFrame) -> _TailTables:
    """Bucket the tail tables so that each bucket, and its lookups from a chunk like `scored`, fits in one task."""

    def bucket_table(table: DataFrame, counts_col: str) -> DataFrame:
        n_rows = table.count()
        n_lookups = scored.agg(F.sum(size(counts_col))).first()[0] or 0
        n_buckets = max(n_rows, n_lookups) // get_rows_per_task(table) + 1
        return materialize_bucketed(table, n_buckets, "key") if n_rows else table

    return _TailTables(
        bucket_table(tails.tokens, "other_tokens"),
        bucket_table(tails.weights, "other_keys"),
        is_bucketed=True,
    )


def _score_chunk(
    scored: DataFrame, model: LanguageModel, tails: _TailTables
) -> DataFrame:
    occurrences = col("times")
    gain = occurrences * log10(col("n") / model.pseudo_count + 1)
    tokens = _join_key_counts(scored, "other_tokens", tails.tokens, tails.is_bucketed)
    weights = _join_key_counts(scored, "other_keys", tails.weights, tails.is_bucketed)
    terms = tokens.select(
        "number", occurrences.alias("n"), gain.alias("gain")
    ).unionByName(
        weights.select("number", (occurrences * col("weight")).alias("weight")),
        allowMissingColumns=True,
    )
    sum_cols = ["n", "gain", "weight"]
    sums = terms.groupBy("number").agg(*(F.sum(name).alias(name) for name in sum_cols))
    joined = scored.join(sums, "number", "left").fillna(0, sum_cols)
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("n")).alias("n_known"),
        (col("base_score") + col("gain")).alias("base_score"),
        (col("score") + col("gain") + col("weight")).alias("score"),
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, portion_bytes: int = SCORING_CHUNK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, in-vocabulary token count ``n_known`` and two log10 probabilities.

    ``score`` comes from the full model and ``base_score`` from the smoothed unigram counts alone. Texts are never
    truncated, and a null or empty text is scored as a single end token. Each input row produces one output row,
    regardless of its id; an empty input produces an empty result, and other columns are ignored.

    A text's lookups can take several times its size on disk, so rows are scored in chunks, and each chunk's lookups are
    freed before the next begins. `docs` is reread for every chunk and must be deterministic. With multiple chunks, the
    model's tables are bucketed first so that no chunk shuffles them.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_chunks = min(n_bytes // portion_bytes + 1, _MAX_CHUNKS)
    chunk_id = pmod(xxhash64("doc_id", "text"), lit(n_chunks))
    *earlier_chunks, last_chunk = (texts.where(chunk_id == i) for i in range(n_chunks))
    heads = WorkerSingleton(spark, tuple, (model.lexicon.head, model.weights.head))
    scores = []
    tails = _TailTables(model.vocabulary.toDF("key", "n"), model.weights.tail)
    with short_lived_shuffles(spark):
        for chunk in earlier_chunks:
            with short_lived_scratch() as in_outer_scope:
                scored = _materialize_partial_scores(chunk, model, heads)
                if not tails.is_bucketed:
                    tails = in_outer_scope(_bucket_tail_tables, tails, scored)
                scores.append(
                    in_outer_scope(materialize, _score_chunk(scored, model, tails))
                )
        return reduce(
            DataFrame.union,
            scores,
            _score_chunk(
                _materialize_partial_scores(last_chunk, model, heads), model, tails
            ),
        )
