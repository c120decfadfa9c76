import re

import numpy as np
import pyarrow as pa
import pytest

from roofatlas.llm import decontamination
from roofatlas.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from roofatlas.llm.words import Words
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    covered_positions,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (10, generate_text("shared", 60)[40:200]),
    (10, generate_text("shared", 60)[40:200]),
    (9, generate_text("shared", 60)[100:300].replace(" ", " -- ")),
    (2, "TWO, words!"),
    (3, "echo " * 12),
    (4, "one two"),
    (5, None),
    (6, " ... "),
    (None, "3.14"),
]


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def expected_overlap(text):
    words = normalized_words(text)
    positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        if length := min(len(normalized_words(item_text)), 10):
            item_ngrams = set(word_ngrams(normalized_words(item_text), length))
            for start in (
                i
                for i, ngram in enumerate(word_ngrams(words, length))
                if ngram in item_ngrams
            ):
                positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(words),
        len(positions),
        sorted(positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("part_bytes", [1 << 20, 250], ids=["one broadcast", "several"])
def test_matches_brute_force_on_edge_cases(spark, part_bytes):
    result_df = find_contamination(
        make_documents_df(spark, edge_case_rows(), clashing=True),
        benchmark(spark),
        part_bytes=part_bytes,
    )
    actual = [
        (*counts, sorted(covered_positions(spans)), item_ids)
        for *counts, spans, item_ids in collect_rows(result_df)
    ]
    assert_same_rows(
        actual, [(doc_id, *expected_overlap(text)) for doc_id, text in edge_case_rows()]
    )
    assert ["10", "9"] in [item_ids for *_, item_ids in actual]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    texts = [text for _, text in edge_case_rows()]
    window_index = decontamination._BenchmarkWindowIndex(
        *(pa.array(column) for column in zip(*BENCHMARK_ITEMS)), 10
    )
    empty_spans = pa.array(
        [[]] * len(texts), pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()}))
    )
    matches = window_index.scan(pa.array(texts), empty_spans).to_pylist()
    assert [sorted(covered_positions(row["spans"])) for row in matches] == [
        expected_overlap(text)[2] for text in texts
    ]


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, "Keep (two WORDS), é this."),
        (2, "two clean words"),
        (3, None),
        (None, "so: one two"),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark(spark)),
        with_conflicting_columns([rows[1], rows[2], rows[4]]),
    )
    expected = [(1, "Keep (é this."), rows[1], rows[2], (None, "so: "), rows[4]]
    assert_same_rows(
        remove_contaminated_spans(docs_df, benchmark(spark)),
        with_conflicting_columns(expected),
    )


def test_empty_tables(spark):
    assert (
        remove_contaminated_spans(
            make_documents_df(spark, []), benchmark(spark)
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(
            make_documents_df(spark, edge_case_rows()), benchmark(spark, [])
        ),
        edge_case_rows(),
    )
