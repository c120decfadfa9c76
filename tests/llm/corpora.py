"""Small test corpora. All texts are synthetic."""

import random
import re
import struct
import zlib
from functools import cache

from tokenizers import Tokenizer

from roofatlas.llm.tokenizer import TokenizerFile

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "spans",
    "rest",
    "kept",
    "n_words",
    "digest",
    "node",
    "shard",
    "rank",
    "_key",
    "_salt",
    "a.b",
)
_SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñ ß an or".split()
_FUNCTION_WORDS = "the of and to in is that".split()


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def random_word():
        is_function_word = rng.random() < 0.25
        return (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return "".join(
        random_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(n_words)
    ).strip()


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, unusual characters, duplicate rows and duplicate ids."""
    shared_text = generate_text("shared", 60)
    return [
        (0, generate_text(0, 120)),
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (5, "Two  words"),
        (6, generate_text(6, 30_000)),
        (7, "x" * 20_000),
        (8, f"{generate_text(8, 40)} {shared_text}"),
        (8, f"{generate_text(8, 40)} {shared_text}"),
        (8, f"{shared_text}\n{generate_text('other', 50)}"),
        (
            9,
            f"  {shared_text.replace(' ', chr(9))}  {generate_text(9, 30)} {shared_text} ",
        ),
        (10, "echo " * 500),
        (
            11,
            "İstanbul ΟΔΟΣ a b c \u0085d é ́ 😀😀 \x00 a\x00 it's <|endoftext|> 3.14 ×÷, мир.",
        ),
        (
            12,
            "\n".join(
                ["the same line again"] * 9
                + ["", "", "- a bullet...", "the same line again\r"]
            ),
        ),
        (-5, generate_text(0, 120)),
        (2**63 - 1, shared_text.upper()),
        (None, shared_text),
        (None, None),
    ]


def make_documents_df(spark, rows, clashing=False):
    """Build a documents DataFrame with three partitions, adding `CONFLICTING_COLUMNS` if `clashing` is set."""
    extra_columns = CONFLICTING_COLUMNS if clashing else ()
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return spark.createDataFrame(
        [(*row, *extra_columns) for row in rows], schema
    ).repartition(3)


def with_conflicting_columns(rows):
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def word_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def covered_positions(spans):
    return {
        position for span in spans for position in range(span["first"], span["end"])
    }


@cache
def _load_reference_tokenizer(name):
    return Tokenizer.from_buffer(TokenizerFile.load(name).content)


def reference_token_ids(name, text):
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds
