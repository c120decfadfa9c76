import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roofatlas.llm import tokenizer
from roofatlas.llm.arrays import rebatch_by_bytes
from roofatlas.llm.tokenizer import Encoder, TokenizerFile
from roofatlas.llm.words import CASE_SENSITIVE, ALPHANUMERIC_WORD_RULE, Words
from tests.llm.corpora import reference_token_ids, lower_ascii, edge_case_rows, words_of

TEXT_FRAGMENTS = [
    *"   \n\n\r\t.,!'/#-|1aZséÀÿ×÷ßİΣй中😀\0\x1c\x85\xa0̸́  　",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
    | st.text(),
    max_size=12,
)


def split(tokens):
    return [tokens.ids[start:end].tolist() for start, end in pairwise(tokens.offsets)]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, Encoder(TokenizerFile.load(request.param))


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_word_splitting_preserves_token_ids(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    assert encoder.cuts_words
    assert split(encoder.encode(pa.array(texts, pa.string()))) == [
        reference_token_ids(tokenizer_name, text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(
    named_encoder, sample_rows, monkeypatch
):
    tokenizer_name, encoder = named_encoder
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 1000)
    for rows in (sample_rows[:150], edge_case_rows(), sample_rows[100:250]):
        texts = [text for _, text in rows]
        assert split(encoder.encode(pa.array(texts))) == [
            reference_token_ids(tokenizer_name, text) for text in texts
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    texts = [text for _, text in edge_case_rows()[7:]]
    sentencepiece_file = TokenizerFile.load("piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_proto=sentencepiece_file.content).encode(
        [text or "" for text in texts]
    )
    assert split(Encoder(sentencepiece_file).encode(pa.array(texts))) == expected

    config = json.loads(TokenizerFile.load("byte_bpe_50k.json").content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_file = TokenizerFile("tokenizers", json.dumps(config).encode())
    encoder = Encoder(modified_file)
    reference_tokenizer = Tokenizer.from_buffer(modified_file.content)
    assert not encoder.cuts_words
    assert split(encoder.encode(pa.array(texts))) == [
        reference_tokenizer.encode(text or "").ids for text in texts
    ]


def test_appending_eos_shifts_sentence_boundaries():
    texts = pa.array(["a b. c 3.5 d! e", None, "f\ng"])
    tokens = (
        Encoder(TokenizerFile.load("word_bpe_49k.json")).encode(texts).ended_with(2)
    )
    assert tokens.offsets.tolist() == [0, 11, 12, 15]
    assert tokens.sentence_ends.tolist() == [3, 9, 13]


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    def normalized_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    for rule, expected_words in (
        (CASE_SENSITIVE, words_of),
        (ALPHANUMERIC_WORD_RULE, normalized_words),
    ):
        words = Words.of(pa.array(["before", *texts], pa.string())[1:], rule)
        assert words.counts.tolist() == [len(expected_words(text)) for text in texts]
        assert words.column().to_pylist() == [
            f"{word} ".encode() for text in texts for word in expected_words(text)
        ]


def test_word_hashes_use_every_byte_and_ignore_context():
    distinct_words = sorted(
        {
            "a" * i + byte + "a" * (n - i)
            for n in range(60)
            for i in range(n + 1)
            for byte in "ab\0"
        }
    )
    hashes = Words.of(
        pa.array([" ".join(distinct_words), "\n\t".join(reversed(distinct_words))]),
        CASE_SENSITIVE,
    ).hashes()
    assert len(np.unique(hashes)) == len(distinct_words)
    assert (hashes == hashes[::-1]).all()


@given(st.lists(st.integers(0, 3000), max_size=30), st.integers(1, 7))
def test_rebatching_is_independent_of_input_batch_size(lengths, batch_size):
    full_batch = pa.record_batch(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    expected = list(rebatch_by_bytes([full_batch], "text", 2000))
    assert (
        list(
            rebatch_by_bytes(
                (
                    full_batch[start : start + batch_size]
                    for start in range(0, len(lengths), batch_size)
                ),
                "text",
                2000,
            )
        )
        == expected
    )
    assert sum(batch.num_rows for batch in expected) == len(lengths)
