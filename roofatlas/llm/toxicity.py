"""Toxicity scores from a small recurrent network that reads every overlapping window of a text.

A word's input is its own embedding beside the pooled embeddings of its character n-grams, so that unseen spellings
of a known stem are recognised. A text is as toxic as its worst window, which lets whole-text labels train the network.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from roofatlas.llm import gru
from roofatlas.llm.arrays import (
    apply_in_slices,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from roofatlas.llm.frames import WorkerSingleton
from roofatlas.llm.words import GOLDEN_GAMMA, ALPHANUMERIC_WORD_RULE, Words
from roofatlas.scratch import materialize_with_metrics

# Words and character n-grams are each hashed to this many bits, and embedded in this many numbers.
_TABLE_BITS, _WIDTH = 18, 8
_NGRAM_BYTES = 5
_HIDDEN_UNITS = 12
_WINDOW, _STRIDE = 32, 24
_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class TrainingConfig:
    """The fit uses a random sample of at most `sample_rows` texts and about `sample_bytes` for each label."""

    sample_rows: int = 4000
    sample_bytes: int = 16 << 20
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 0


class _Reading(NamedTuple):
    """Texts as windows of distinct words. Code -1 pads the window of a short text."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray
    codes: np.ndarray
    window_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Reading":
        words = Words.of(texts, ALPHANUMERIC_WORD_RULE)
        codes, hashes = pd.factorize(words.hashes())
        example = np.empty(len(hashes), np.intp)
        example[codes] = np.arange(len(codes))

        n_windows = np.where(
            words.counts > 0,
            -(-np.maximum(words.counts - _WINDOW, 0) // _STRIDE) + 1,
            0,
        )
        text = owners(lengths_to_offsets(n_windows))
        firsts = np.minimum(
            concat_ranges(0, n_windows) * _STRIDE,
            np.maximum(words.counts - _WINDOW, 0)[text],
        )
        places = words.bounds[text] + firsts + np.arange(_WINDOW)[:, None]
        windows = np.where(
            places < words.bounds[text + 1], codes.take(places, mode="clip"), -1
        )
        return cls(
            _hash_to_embedding_rows(hashes),
            *_extract_ngram_rows(words, example),
            windows,
            lengths_to_offsets(n_windows)
        )


def _hash_to_embedding_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _TABLE_BITS)).astype(np.intp)


def _extract_ngram_rows(
    words: Words, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of the n-grams of each chosen word with a space on either side, and their offsets."""
    lengths = words.ends[chosen] - words.starts[chosen] + 2
    counts = np.maximum(lengths - _NGRAM_BYTES + 1, 1)
    grams = words.leading(
        concat_ranges(words.starts[chosen] - 1, counts),
        np.repeat(np.minimum(lengths, _NGRAM_BYTES), counts),
    )
    return _hash_to_embedding_rows((grams >> 8) * GOLDEN_GAMMA) + (
        1 << _TABLE_BITS
    ), lengths_to_offsets(counts)


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray
    network: gru.Network

    def word_inputs(self, reading: _Reading) -> np.ndarray:
        """The network's input for each distinct word, and a last row of zeros for padding."""
        inputs = np.zeros((len(reading.word_rows) + 1, 2 * _WIDTH), np.float32)
        inputs[:-1, :_WIDTH] = self.embeddings.take(reading.word_rows, 0)
        sums = np.add.reduceat(
            self.embeddings.take(reading.gram_rows, 0), reading.gram_offsets[:-1]
        )
        inputs[:-1, _WIDTH:] = (
            sums / np.sqrt(np.diff(reading.gram_offsets), dtype=np.float32)[:, None]
        )
        return inputs

    def window_logits(self, inputs: np.ndarray, codes: np.ndarray) -> np.ndarray:
        parts = np.array_split(codes, codes.shape[1] // _WINDOWS_PER_BATCH + 1, axis=1)
        return np.concatenate(
            [
                gru.forward(self.network, inputs.take(part, 0), part >= 0).logits
                for part in parts
            ]
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        reading = _Reading.of(texts)
        logits = self.window_logits(self.word_inputs(reading), reading.codes)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            owners(reading.window_offsets),
            gru.sigmoid(logits.astype(np.float64)),
        )
        return pa.array(scores)


def _compute_gradients(
    model: ToxicityModel, texts: pa.Array, labels: np.ndarray
) -> tuple[gru.Network, np.ndarray, np.ndarray]:
    """Of the log loss of each text's worst window: for the network, and as rows and values for the embeddings."""
    reading = _Reading.of(texts)
    inputs = model.word_inputs(reading)
    text = owners(reading.window_offsets)
    worst = np.lexsort((model.window_logits(inputs, reading.codes), text))[
        np.unique(reading.window_offsets)[1:] - 1
    ]
    codes = reading.codes[:, worst]
    done = gru.forward(model.network, inputs[codes], codes >= 0, for_training=True)
    errors = (gru.sigmoid(done.logits) - labels[text[worst]]).astype(np.float32) / len(
        texts
    )
    d_network, d_inputs = gru.backward(model.network, inputs[codes], done, errors)

    words = codes[codes >= 0]
    d_words = d_inputs[codes >= 0]
    n_grams = np.diff(reading.gram_offsets)[words]
    gram_rows = reading.gram_rows[concat_ranges(reading.gram_offsets[words], n_grams)]
    d_grams = np.repeat(
        d_words[:, _WIDTH:] / np.sqrt(n_grams, dtype=np.float32)[:, None], n_grams, 0
    )
    rows, row_of = np.unique(
        np.append(reading.word_rows[words], gram_rows), return_inverse=True
    )
    d_rows = np.zeros((len(rows), _WIDTH), np.float32)
    np.add.at(d_rows, row_of, np.concatenate([d_words[:, :_WIDTH], d_grams]))
    return d_network, rows, d_rows


def fit(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on equally many texts of both labels in each step. Without both, the model gives one constant score.

    The network follows Adam. The embeddings start at zero and share one step size, so a word moves only as far as the
    evidence against it goes, and rare words stay neutral.
    """
    rng = np.random.default_rng(training.seed)
    network = gru.Network.random(2 * _WIDTH, _HIDDEN_UNITS, rng)
    model = ToxicityModel(np.zeros((2 << _TABLE_BITS, _WIDTH), np.float32), network)
    network.output_bias[:] = np.log(
        (labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)
    )
    by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, by_label)):
        return model

    means, squares = ([np.zeros_like(weights) for weights in network] for _ in range(2))
    embedding_square = 0.0
    for step in range(1, training.steps + 1):
        chosen = np.concatenate(
            [rng.choice(rows, training.texts_per_step // 2) for rows in by_label]
        )
        d_network, rows, d_rows = _compute_gradients(
            model, texts.take(chosen), labels[chosen]
        )
        pace = min(1.0, 2 * (1 - step / (training.steps + 1))) * np.sqrt(
            1 - 0.999**step
        )
        for weights, gradient, mean, square in zip(network, d_network, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weights -= training.learning_rate * pace * mean / (np.sqrt(square) + 1e-8)
        embedding_square += 0.001 * (
            np.square(d_rows).sum(1).max(initial=0) - embedding_square
        )
        model.embeddings[rows] -= (
            training.embedding_rate
            * pace
            * d_rows
            / (np.sqrt(embedding_square) + 1e-12)
        )
    return model


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to a bounded sample of the documents that `labels` marks as ``toxic`` (1) or not (0).

    Only texts are inputs. Null labels, ids and texts are left out, as is a text larger than the whole sample. Copies
    of a text count once, and as toxic if any label says so. Other columns are ignored.
    """
    marked = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    marked = marked.join(docs.select("doc_id").distinct(), "doc_id")
    chance = xxhash64(lit(training.seed), "doc_id")
    clean, toxic = (
        marked.where(col("toxic") == n).orderBy(chance).limit(training.sample_rows)
        for n in (0, 1)
    )
    texts = docs.select("doc_id", "text").where(
        octet_length("text") <= training.sample_bytes
    )
    texts = (
        texts.join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )

    sizes = {
        str(n): F.sum(when(col("toxic") == n, octet_length("text"))) for n in (0, 1)
    }
    texts, n_bytes = materialize_with_metrics(texts, **sizes)
    label_bytes = when(col("toxic") == 0, n_bytes["0"] or 1).otherwise(
        n_bytes["1"] or 1
    )
    fits = (
        pmod(xxhash64(lit(training.seed), "text"), label_bytes) < training.sample_bytes
    )
    sample = texts.where(fits).toArrow().sort_by("text")
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), training)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, replacing a column of that name. Nothing is shuffled.

    Every window of every text is read, however long it is. A text without words, null included, scores 0. Every row
    gives one row, whatever its other columns hold, and no rows give no rows.
    """
    on_workers = WorkerSingleton(docs.sparkSession, ToxicityModel, *model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return apply_in_slices(on_workers.get().scores, texts)

    return docs.withColumn("score", toxicity("text"))
