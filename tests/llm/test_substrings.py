import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from roofatlas.llm import substrings
from roofatlas.llm.substrings import remove_repeated_passages, find_repeated_passages
from roofatlas.llm.words import Words
from tests.helpers import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpora import (
    covered_positions,
    make_documents_df,
    edge_case_rows,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)


def brute_force_substring_dedup(rows, window):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(words_of(text), window):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        ngrams = enumerate(word_ngrams(words, window) if doc_id is not None else [])
        removed = {
            start + offset
            for start, ngram in ngrams
            if first_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), sorted(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, window=13, **options):
    result_rows = collect_rows(
        find_repeated_passages(
            make_documents_df(spark, rows, clashing=True), window, **options
        )
    )
    actual = [
        (*counts, sorted(covered_positions(spans)), words_of(text))
        for *counts, spans, text in result_rows
    ]
    assert_same_rows(actual, list(brute_force_substring_dedup(rows, window)))


def to_record_batch(rows):
    doc_ids, texts = zip(*rows)
    return pa.record_batch(
        {"doc_id": doc_ids, "text_hash": np.zeros(len(rows), np.int32), "text": texts}
    )


def assert_bucket_matches_brute_force(rows, batches, room):
    blocks = pa.concat_batches(
        [
            substrings._build_shuffle_blocks(
                to_record_batch(batch), 13, pd.Index([], np.uint64), 1
            )
            for batch in batches
        ]
    )
    span_batches = substrings._find_repeats_in_bucket(
        zip(blocks["origins"], blocks["strings"]), 13, room
    )
    removed = {doc_id: set() for doc_id, _ in rows}
    for span in pa.Table.from_batches(span_batches).to_pylist():
        removed[span["doc_id"]] |= covered_positions([span])
    assert [sorted(positions) for positions in removed.values()] == [
        row[3] for row in brute_force_substring_dedup(rows, 13)
    ]


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, edge_case_rows(), bucket_bytes=30_000)


@pytest.mark.parametrize("window", [1, 5, 13])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    assert_matches_brute_force(
        spark,
        [(n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(150)],
        window,
    )


def test_passage_in_every_document_does_not_skew_buckets(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 14)} {generate_text('common', 20)} {generate_text(-n - 1, 14)}",
        )
        for n in range(5000)
    ]
    assert_matches_brute_force(spark, rows)
    frequent_mmers = substrings._find_frequent_mmers(make_documents_df(spark, rows), 4)
    assert len(frequent_mmers) >= 17
    blocks = substrings._build_shuffle_blocks(
        to_record_batch(rows), 13, pd.Index(frequent_mmers), 50
    )
    sizes = [len(block) for block in blocks["strings"].to_pylist()]
    assert max(sizes) < 2.5 * np.mean(sizes)


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words: (words.ends - words.starts).astype(np.uint64) // 9,
    )
    rows = [
        (n, f"{generate_text(n, 30)} {generate_text(n % 3 + 100, 16)}")
        for n in range(9)
    ]
    assert_bucket_matches_brute_force(rows, [rows], room=1 << 20)


def test_bucket_memory_is_bounded_for_repeated_passage(monkeypatch):
    sizes, original_unpack = [], substrings._unpacked

    def unpack_spy(*buffers):
        sizes.append(sum(map(len, buffers)))
        return original_unpack(*buffers)

    monkeypatch.setattr(substrings, "_unpacked", unpack_spy)
    rows = [
        (n, f"{generate_text(n % 3, 5)} {generate_text('common', 40)}")
        for n in random.Random(0).sample(range(400), 400)
    ]
    assert_bucket_matches_brute_force(
        rows, [rows[start : start + 2] for start in range(0, 400, 2)], room=10_000
    )
    assert max(sizes) < 15_000 < sum(sizes) / 10


def test_edge_cases_match_brute_force_when_every_bucket_overflows(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_ROOM_FACTOR", 0)
    assert_matches_brute_force(spark, edge_case_rows())


def test_removal_preserves_whitespace_and_columns_without_broadcasts(
    spark, no_broadcasts
):
    rows = [
        (1, "a b c"),
        (2, " é\n\na  b\tc  z\n"),
        (3, "a b c"),
        (4, None),
        (5, ""),
        (None, "a b c"),
    ]
    expected = [rows[0], (2, " é\n\nz\n"), (3, ""), *rows[3:]]
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows, clashing=True), 3),
        with_conflicting_columns(expected),
    )


def test_empty_table(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_downstream_filter_does_not_reevaluate_udf(spark):
    filtered_df = remove_repeated_passages(
        make_documents_df(spark, [(1, generate_text(1, 20)), (2, generate_text(1, 20))])
    ).where("text != ''")
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df, [(1, generate_text(1, 20))])
