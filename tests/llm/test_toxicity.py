import random

import numpy as np
import pyarrow as pa
import pytest

from roofatlas.llm import gru, toxicity
from roofatlas.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)

# Synthetic insults: two standalone words and one stem with several suffixes.
INSULTS = [
    "grawk",
    "snurf",
    *(f"plonk{suffix}" for suffix in "a er ing ish o us".split()),
]


def insert_insults(text, seed, insults=INSULTS):
    rng, words = random.Random(seed), words_of(text)
    for _ in range(2):
        words.insert(rng.randrange(len(words) + 1), rng.choice(insults))
    return " ".join(words)


def corpus(doc_ids):
    return [
        (
            n,
            (
                insert_insults(generate_text(n, 20 + n % 90), n)
                if n % 4 == 0
                else generate_text(n, 20 + n % 90)
            ),
        )
        for n in doc_ids
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 4 == 0)) for n in range(100, 1100)] + [
        (1, 0),
        (2, 1),
        (4, None),
        (None, 1),
        (100, 0),
    ]
    docs_df = make_documents_df(
        spark, corpus(range(100, 1100)) + edge_case_rows(), clashing=True
    )
    return train_toxicity(docs_df, labels(spark, label_rows), TrainingConfig(steps=200))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(np.float64) for weights in gru.Network.random(4, 3, rng))
    )
    inputs = rng.normal(size=(5, 2, 4))
    word_mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([0.7, -1.3])
    d_network, d_inputs = gru.backward(
        network, inputs, gru.forward(network, inputs, word_mask, True), d_logits
    )
    for values, gradient in zip([*network, inputs], [*d_network, d_inputs]):
        base_logits = gru.forward(network, inputs, word_mask).logits
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        finite_diff = (
            gru.forward(network, inputs, word_mask).logits - base_logits
        ) @ d_logits
        assert finite_diff == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_held_out_accuracy(spark, model):
    scores = collect_rows(
        score_toxicity(make_documents_df(spark, corpus(range(5000, 5400))), model)
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 4 == 0) for doc_id, _, score in scores])
        > 0.97
    )


def test_detects_insults_at_any_position_in_long_text(model):
    words = words_of(generate_text("long", 3001))
    texts = [
        " ".join([*words[:position], "grawk snurf", *words[position:]])
        for position in (0, 23, 31, 1500, 2990, 3001)
    ]
    clean_score, *toxic_scores = model.scores(
        pa.array([" ".join(words), *texts])
    ).to_pylist()
    assert clean_score < 0.3 < min(toxic_scores)


def test_character_features_generalize_to_unseen_words(model):
    texts = [
        insert_insults(generate_text(n, 20), n, ["Plonketh", "plonky!"])
        for n in range(20)
    ]
    assert np.median(model.scores(pa.array(texts))) > 0.3


def test_batch_scores_match_single_row_scores_on_edge_cases(spark, model):
    actual = collect_rows(
        score_toxicity(make_documents_df(spark, edge_case_rows(), clashing=True), model)
    )
    assert_same_rows(
        [row[:-1] for row in actual], with_conflicting_columns(edge_case_rows())
    )
    for _, text, *_, score in actual:
        assert score == pytest.approx(
            model.scores(pa.array([text], pa.string()))[0].as_py(), abs=1e-5
        )
        assert 0 < score < 1 if words_of(text) else score == 0


def test_training_sample_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, targets, _: (texts, targets))
    docs_df = make_documents_df(spark, corpus(range(400)))
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    assert np.bincount(
        train_toxicity(docs_df, labels_df, TrainingConfig(sample_rows=30))[1]
    ).tolist() == [30, 30]
    assert (
        10_000
        < train_toxicity(docs_df, labels_df, TrainingConfig(sample_bytes=10_000))[
            0
        ].nbytes
        < 30_000
    )


def test_empty_tables(spark):
    untrained_model = train_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert score_toxicity(make_documents_df(spark, []), untrained_model).collect() == []
    assert (
        max(untrained_model.scores(pa.array(["grawk", "any text"])).to_pylist()) < 0.3
    )
