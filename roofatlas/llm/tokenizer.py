"""Tokenize text with a public tokenizer file, matching its library's output exactly while caching ids per word."""

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roofatlas.llm.arrays import to_binary_array, flatten_bytes
from roofatlas.llm.frames import WorkerSingleton

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenizer and normalizer steps under which no token spans a word boundary found by `_find_word_starts`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_WITH_SPACES = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_SPLIT_WITHOUT_SPACES = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
)
# The steps above never split a word matching this pattern; at most they strip its leading space and lowercase it.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+\z"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# UTF-8 lead byte of U+00C0 to U+00FF, and the continuation byte (with the case bit set) of the only two non-letters
# in that range, the multiplication and division signs.
_ACCENTED_LEAD, _TIMES_OR_DIVIDED = 0xC3, 0xB7
# Inclusive range of the punctuation characters that are split off the end of a word.
_PUNCTUATION = "!", "/"

# When a worker's word cache exceeds this size, the newer half is evicted, since it holds the rarer words.
_MEMORY_BYTES = 48 << 20
_TEXTS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. It is read on the driver, so executors do not need a local copy."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

        A relative `name` is resolved against `folder`, which defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{name!r} is neither a .json nor a .model file")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 digest of the library name, library version and file contents."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()

    def on_workers(self, spark: SparkSession) -> WorkerSingleton:
        """Return a per-worker `Encoder` singleton for use in Spark tasks."""
        return WorkerSingleton(spark, Encoder, self)


class Tokens(NamedTuple):
    """The concatenated token ids of a batch of texts, with the offsets of each text and each sentence end."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray

    def ended_with(self, end_id: int) -> "Tokens":
        """Return a copy with `end_id` appended to each text."""
        shifted_ends = self.sentence_ends + np.searchsorted(
            self.offsets[1:], self.sentence_ends, "right"
        )
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return Tokens(ids, self.offsets + np.arange(len(self.offsets)), shifted_ends)


def _get_pipeline_steps(section: dict | None, name: str) -> list[dict]:
    steps = section.get(name, [section]) if section else []
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]


def _encodes_words_independently(config: dict) -> bool:
    def may_span_words(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
        )
        return is_context_sensitive or any(
            c.isspace() or _PUNCTUATION[0] <= c <= _PUNCTUATION[1]
            for c in token["content"]
        )

    return (
        _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        in (_SPLIT_WITH_SPACES, _SPLIT_WITHOUT_SPACES)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and not any(map(may_span_words, config["added_tokens"]))
    )


def _byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the byte positions where the pre-tokenizer is guaranteed to start a new word."""
    prev_bytes, curr_bytes = data[:-1], data[1:]
    is_start = np.zeros(len(data) + 1, bool)
    after_visible = _in_char_range(prev_bytes, "!", "~")
    is_letter = _in_char_range(data | 0x20, "a", "z")
    is_letter_end = is_letter.copy()
    is_letter_end[1:] |= (prev_bytes == _ACCENTED_LEAD) & (
        curr_bytes | 0x20 != _TIMES_OR_DIVIDED
    )
    is_start[1:-1] = after_visible & (
        (curr_bytes == ord(" ")) | (curr_bytes == ord("\n")) | (curr_bytes == ord("\r"))
    )
    is_start[1:-1] |= is_letter_end[:-1] & _in_char_range(curr_bytes, *_PUNCTUATION)
    is_start[2:-1] |= (
        after_visible[:-1] & (curr_bytes[:-1] == ord("\n")) & is_letter[2:]
    )
    space_positions = np.flatnonzero(
        (prev_bytes == ord(" ")) & (curr_bytes > ord(" ")) & ~is_start[:-2]
    )
    is_start[
        space_positions[
            ~np.isin(curr_bytes[space_positions], _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _is_sentence_end(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    prev_bytes, curr_bytes = data[at - 1], data[at]
    after_terminator = (
        (prev_bytes == ord(".")) | (prev_bytes == ord("!")) | (prev_bytes == ord("?"))
    )
    return after_terminator | (curr_bytes == ord("\n")) | (curr_bytes == ord("\r"))


class _WordIdCache:
    """A size-bounded cache of token ids per word.

    Normalising and pre-tokenizing a word costs four times as much as encoding it, so plain words bypass those steps
    and go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        self._tokenizer = tokenizer
        self._alphabet = _byte_alphabet()
        self._drops_spaces = (
            _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
            == _SPLIT_WITHOUT_SPACES
        )
        self._lower_cases = _LOWERCASE in _get_pipeline_steps(
            config["normalizer"], "normalizers"
        )
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _of_plain(self, words: pa.Array) -> pa.Array:
        joined = "\n".join(words.to_numpy(zero_copy_only=False))
        joined = joined.replace(" ", "") if self._drops_spaces else joined
        joined = joined.lower() if self._lower_cases else joined
        byte_level_words = codecs.charmap_decode(
            joined.encode(), "strict", self._alphabet
        )[0].split(self._alphabet[ord("\n")])
        tokenize = self._tokenizer.model.tokenize
        return _pack_ids(
            [token.id for token in tokenize(word)]
            for word in byte_level_words[: len(words)]
        )

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if self._known.nbytes > _MEMORY_BYTES:
            self._known = self._known[: len(self._known) // 2]
        match_indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        is_plain = pc.match_substring_regex(
            distinct_words.take(miss_indices), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_indices = miss_indices[is_plain]
        other_indices = miss_indices[~is_plain]
        new_words = distinct_words.take(plain_indices), distinct_words.take(
            other_indices
        )
        new_ids = pa.concat_arrays(
            [
                self._of_plain(new_words[0]),
                _encode_full_texts(self._tokenizer, new_words[1]),
            ]
        )
        if len(miss_indices):
            self._known = pa.concat_tables(
                [
                    self._known,
                    pa.table({"word": pa.concat_arrays(new_words), "ids": new_ids}),
                ]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, plain_indices, other_indices]))
        )


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.binary())


def _encode_full_texts(
    model: Tokenizer | SentencePieceProcessor, texts: pa.Array
) -> pa.Array:
    def iter_id_lists() -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            if isinstance(model, Tokenizer):
                yield from (
                    encoding.ids
                    for encoding in model.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )
            else:
                yield from model.encode(batch, num_threads=1)

    return _pack_ids(iter_id_lists())


class Encoder:
    """Encodes whole texts without adding special tokens, truncating or padding.

    Most words in a corpus are repeats. If the tokenizer's pipeline is known to encode words independently, texts are
    split into words and only cache misses are passed to the library. Any other tokenizer receives the full texts.
    """

    def __init__(self, file: TokenizerFile) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if file.library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=file.content)
            self.n_ids = model.get_piece_size()
            self.cuts_words = False
        else:
            model = Tokenizer.from_buffer(file.content)
            config = json.loads(file.content)
            model.no_truncation()
            model.no_padding()
            self.n_ids = max(model.get_vocab().values()) + 1
            self.cuts_words = _encodes_words_independently(config)
        self._ids_of = (
            _WordIdCache(model, config)
            if self.cuts_words
            else partial(_encode_full_texts, model)
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize `texts`, treating null as empty. Sentence ends are only detected when texts are split into words."""
        data, offsets = flatten_bytes(texts)
        starts = (
            _find_word_starts(data, offsets) if self.cuts_words else np.unique(offsets)
        )
        words = to_binary_array(data, starts).view(pa.string()).dictionary_encode()
        packed, packed_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        sentence_ends = packed_offsets[1:-1][_is_sentence_end(data, starts[1:-1])]
        return Tokens(
            packed.view(np.uint32),
            packed_offsets[np.searchsorted(starts, offsets)] // 4,
            sentence_ends // 4,
        )
