import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from roofatlas.llm.count_blocks import pack_counts, sum_counts
from roofatlas.llm.language_model import (
    LanguageModelConfig,
    score_texts,
    train_language_model,
)
from roofatlas.llm.queries import language_model_scores
from roofatlas.llm.suffix_tree import iter_keys_by_depth
from roofatlas.operators.lookup import ROWS_PER_TASK_SETTING
from tests.helpers import (
    as_cluster,
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
)
from tests.llm.corpora import (
    assign_fold,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    words_of,
)


def tokenize(text):
    return [*words_of(lower_ascii(text)), None]


def reference_unigram_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )


def reference_context_tree_scores(rows, training_rows, prior=100.0):
    """Yield each row's scores, predicting every symbol from the longest preceding context that is a state."""
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    root_probs = {
        token: (n + 0.1) / smoothed_total
        for token, n in counts.items()
        if n >= 5 or token is None
    }
    root_probs["a rare word"] = 1 - sum(root_probs.values())
    next_counts, states = defaultdict(Counter), {}

    def get_transitions(text):
        symbols = [
            "the start",
            *(
                token if token in root_probs else "a rare word"
                for token in tokenize(text)
            ),
        ]
        return [
            (tuple(symbols[max(i - 3, 0) : i]), symbols[i])
            for i in range(1, len(symbols))
        ]

    def probability(context, symbol):
        probs, backoff = states.get(context, ({}, 1)) if context else (root_probs, 0)
        return probs.get(symbol) or backoff * probability(context[1:], symbol)

    for context, symbol in (
        transition for _, text in training_rows for transition in get_transitions(text)
    ):
        for start in range(len(context)):
            next_counts[context[start:]][symbol] += 1
    for context in sorted(next_counts, key=len):
        total, frequent_counts = next_counts[context].total(), {
            s: n for s, n in next_counts[context].items() if n >= 5
        }
        parent_probs = {s: probability(context[1:], s) for s in frequent_counts}
        probs = {
            s: (n + prior * parent_probs[s]) / (total + prior)
            for s, n in frequent_counts.items()
        }
        parent_residual = max(1 - sum(parent_probs.values()), 1e-15)
        residual = (total - sum(frequent_counts.values()) + prior * parent_residual) / (
            total + prior
        )
        kl_divergence = sum(
            probs[s] * math.log(probs[s] / parent_probs[s]) for s in frequent_counts
        ) + residual * math.log(residual / parent_residual)
        if kl_divergence >= 0.01 and total * kl_divergence > len(frequent_counts) * (
            math.log(len(root_probs) + 1) + math.log(total) / 2
        ):
            states[context] = probs, residual / parent_residual
    for (_, text), unigram_row in zip(
        rows, reference_unigram_scores(rows, training_rows)
    ):
        yield *unigram_row, unigram_row[-1] + sum(
            math.log10(probability(context, s) / root_probs[s])
            for context, s in get_transitions(text)
        )


def generate_markov_text(seed):
    """Generate random words, except that "p q" is always followed by "x", and "r q" by "y"."""
    rng, words = random.Random(seed), ["s"]
    for _ in range(150):
        words.append(
            {("p", "q"): "x", ("r", "q"): "y"}.get(tuple(words[-2:]))
            or rng.choice("pqrsxy")
        )
    return " ".join([*words, f"rare{seed % 100}"])


@pytest.fixture(scope="module")
def chain_model(spark):
    return train_language_model(
        make_documents_df(spark, [(n, generate_markov_text(n)) for n in range(300)]),
        LanguageModelConfig(prior=10.0),
    )


def predict_probabilities(spark, model, texts):
    scores = dict(
        collect_rows(
            score_texts(make_documents_df(spark, enumerate(texts)), model).select(
                "doc_id", "score"
            )
        )
    )
    return np.array([10 ** scores[doc_id] for doc_id in range(len(texts))])


def test_only_informative_contexts_become_states(chain_model):
    n_states = [level.states.count() for level in chain_model.tree.levels]
    # Depth 1: the start symbol, the rare-word symbol and "q". Depth 2: "q" after each of the six words. Depth 3: none.
    assert n_states == [3, 6, 0]


def test_probabilities_sum_to_one_in_every_state(chain_model):
    tree = chain_model.tree
    rng = np.random.default_rng(0)
    root_probs = dict(collect_rows(tree.root.select("key", "p")))
    backoffs = [
        dict(collect_rows(level.states.select("context", "backoff")))
        for level in tree.levels
    ]
    gains = [
        dict(collect_rows(level.sequences.select("key", "gain").dropna()))
        for level in tree.levels
    ]

    def log_probability(symbols):
        keys = list(iter_keys_by_depth(np.array(symbols), len(symbols) - 1))
        levels = zip(backoffs, gains, keys, keys[1:])
        terms = (
            backoff.get(context_keys[-2], 0) + gain.get(ngram_keys[-1], 0)
            for backoff, gain, context_keys, ngram_keys in levels
        )
        return math.log10(root_probs[symbols[-1]]) + sum(terms)

    start_symbol = 2
    vocabulary = sorted(root_probs.keys() - {start_symbol})
    for context in (
        [start_symbol, *rng.choice(vocabulary, length)]
        for length in range(4)
        for _ in range(40)
    ):
        log_probs = [log_probability([*context, s]) for s in vocabulary]
        assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1)


def test_predicts_from_longest_matching_state(spark, chain_model):
    texts = ["s p q x s", "s p q y s", "s r q y s", "s r q x s", "s rare1", "s unseen"]
    px, py, ry, rx, rare, unseen = predict_probabilities(spark, chain_model, texts)
    assert px > 100 * py and ry > 100 * rx
    assert rare / unseen == pytest.approx(3.1 / 0.1)


@pytest.mark.parametrize(
    "training_rows", [edge_case_rows()[5:], []], ids=["odd rows", "no rows"]
)
def test_counts_and_unigram_scores_on_edge_cases(spark, training_rows):
    model = train_language_model(make_documents_df(spark, training_rows, clashing=True))
    actual = collect_rows(
        score_texts(make_documents_df(spark, edge_case_rows(), clashing=True), model)
    )
    assert_same_rows(
        [row[:-1] for row in actual],
        list(reference_unigram_scores(edge_case_rows(), training_rows)),
    )
    assert all(-math.inf < row[-1] <= 0 for row in actual)
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_folder, sample_rows
):
    actual = collect_rows(language_model_scores(spark, sample_folder))
    training_rows = [row for row in sample_rows if assign_fold(row[0], 10)]
    n_tokens = sum(len(tokenize(text)) for _, text in training_rows)
    unigram_rows = reference_unigram_scores(sample_rows, training_rows)
    assert_same_rows(
        [row[:-1] for row in actual],
        [
            (doc_id, not assign_fold(doc_id, 10), *counts, n_tokens, score)
            for doc_id, *counts, score in unigram_rows
        ],
    )
    baseline_scores, model_scores = np.array([row[-2:] for row in actual if row[1]]).T
    assert (
        model_scores.sum() > 0.99 * baseline_scores.sum()
        and (model_scores > baseline_scores).mean() > 0.8
    )


def test_salts_token_that_is_rare_in_training_but_hot_in_scoring(
    spark, chain_model, no_broadcasts
):
    rows = [(n, f"rare1 rare1 rare{n}") for n in range(90)]
    scored_df = score_texts(make_documents_df(spark, rows), chain_model)
    assert "_salt" in physical_plan(scored_df)
    assert_same_rows(
        scored_df.drop("score"),
        list(
            reference_unigram_scores(
                rows, [(n, generate_markov_text(n)) for n in range(300)]
            )
        ),
    )


def test_learns_ngram_with_five_occurrences_in_large_corpus(spark):
    filler_df = spark.range(110).selectExpr(
        "id AS doc_id", "repeat('a ', 100000) AS text"
    )
    phrases_df = make_documents_df(
        spark, enumerate(["slate roof"] * 35 + ["slate tile", "copper gutter"] * 5)
    )
    model = train_language_model(filler_df.union(phrases_df.select("doc_id", "text")))
    seen_prob, unseen_prob = predict_probabilities(
        spark, model, ["slate tile", "slate gutter"]
    )
    assert model.n_tokens > 11_000_000
    assert seen_prob > 1000 * unseen_prob


@pytest.mark.parametrize(
    "head_rows", [1_000_000, 50], ids=["all broadcast", "mostly joined"]
)
def test_scores_match_reference_context_tree(spark, sample_rows, head_rows):
    training_rows = [row for row in sample_rows if assign_fold(row[0], 10)]
    rows = [*sample_rows, *edge_case_rows()]
    model = train_language_model(
        make_documents_df(spark, training_rows),
        LanguageModelConfig(head_rows=head_rows),
    )
    for table in model.lexicon, model.weights:
        assert 0 < len(table.head.keys) <= head_rows and (table.n_tail > 0) == (
            head_rows == 50
        )
    assert_same_rows(
        score_texts(make_documents_df(spark, rows), model),
        list(reference_context_tree_scores(rows, training_rows)),
    )


def test_scores_match_reference_without_broadcasts(spark, no_broadcasts):
    training_rows = [(n, generate_markov_text(n)) for n in range(60)] + list(
        enumerate(["e f g h", "i f g j"] * 40)
    )
    rows = [
        *training_rows[30:],
        (0, generate_markov_text(60)),
        (None, None),
        (None, "unseen"),
    ]
    scored_df = score_texts(
        make_documents_df(spark, rows),
        train_language_model(
            make_documents_df(spark, training_rows), LanguageModelConfig(head_rows=0)
        ),
    )
    assert "_salt" in physical_plan(scored_df)
    assert_same_rows(
        scored_df, list(reference_context_tree_scores(rows, training_rows))
    )


@pytest.mark.parametrize("length", [2, 3, 4])
def test_packed_counts_are_exact_and_compact(length):
    rng = np.random.default_rng(length)
    hashes = rng.integers(-(2**63), 2**63, 5000)
    alphabet, expected, blocks = pd.Index(hashes[:4900]), Counter(), []
    for n_symbols in 60_000, length - 1, length, 40_000:
        symbols = hashes[rng.zipf(1.2, n_symbols) % len(hashes)]
        *_, lower_order_keys, keys = iter_keys_by_depth(symbols, length - 1)
        ends = np.arange(length - 1, n_symbols)
        expected.update(
            zip(lower_order_keys[ends - 1], lower_order_keys[ends], keys[ends])
        )
        blocks.append(
            pack_counts(symbols, ends - length + 1, keys[ends], length, alphabet, 3)
        )
    blocks = pa.concat_batches(blocks)
    bucket_sums = [
        sum_counts(
            blocks.filter(blocks["bucket"].to_numpy() == bucket), length, alphabet, 2
        )
        for bucket in range(3)
    ]
    actual = [
        ((row["context"], row["suffix"], row["key"]), row["n"])
        for row in pa.concat_tables(bucket_sums).to_pylist()
    ]
    assert sorted(actual) == sorted(item for item in expected.items() if item[1] >= 2)
    assert blocks.nbytes < 2.5 * length * len(expected)


def test_training_cleans_up_intermediate_files(spark, tmp_path):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    make_documents_df(
        spark, [(n, generate_markov_text(n)) for n in range(20)]
    ).write.parquet(f"{tmp_path}/docs")
    files_before = list_shuffle_files()
    with as_cluster(spark, tmp_path):
        train_language_model(
            spark.read.parquet(f"{tmp_path}/docs"),
            LanguageModelConfig(max_depth=1, head_rows=2),
        )
    assert list_shuffle_files() <= files_before
    # Only the model tables remain: the vocabulary, the weights, and one level's states and sequences.
    assert len(list(tmp_path.glob("roofatlas-*/*"))) == 4


def test_chunked_scoring_matches_reference_and_cleans_up_lookups(
    spark, chain_model, tmp_path
):
    rows = [
        *((n % 15, generate_markov_text(n)) for n in range(20)),
        (0, generate_markov_text(0)),
        (None, None),
        (None, "unseen"),
    ]
    with as_cluster(spark, tmp_path):
        scored_df = score_texts(
            make_documents_df(spark, rows), chain_model, portion_bytes=2500
        )
    assert_same_rows(
        scored_df,
        list(
            reference_context_tree_scores(
                rows, [(n, generate_markov_text(n)) for n in range(300)], prior=10.0
            )
        ),
    )
    table_columns = [
        spark.read.parquet(str(folder)).columns
        for folder in tmp_path.glob("roofatlas-*/*")
    ]
    assert (
        table_columns.count(scored_df.columns) == 2
        and sum("other_keys" in columns for columns in table_columns) == 1
    )


@pytest.fixture(scope="module")
def joined_model(spark):
    return train_language_model(
        make_documents_df(spark, [(n, generate_markov_text(n)) for n in range(60)]),
        LanguageModelConfig(head_rows=7),
    )


@pytest.mark.parametrize("is_hot", [False, True], ids=["even keys", "hot keys"])
def test_chunked_scoring_does_not_shuffle_model(spark, joined_model, is_hot):
    rows = [
        *((n % 15, generate_markov_text(n)) for n in range(30)),
        (0, generate_markov_text(0)),
        (None, None),
        (None, "unseen"),
        (7, ""),
    ]
    with settings(spark, {ROWS_PER_TASK_SETTING: "10" if is_hot else "100"}):
        scored_df = score_texts(
            make_documents_df(spark, rows), joined_model, portion_bytes=6000
        )
    plan = physical_plan(scored_df)
    assert joined_model.weights.n_tail and ("_salt" in plan) == is_hot
    # The joins to the vocabulary and to the weights each shuffle one side only.
    assert len(re.findall(r"SortMergeJoin \[key#\d+L\]", plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\(key#\d+L, \d+\)", plan)) == 2
    assert_same_rows(
        scored_df,
        list(
            reference_context_tree_scores(
                rows, [(n, generate_markov_text(n)) for n in range(60)]
            )
        ),
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())
