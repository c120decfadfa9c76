from collections import Counter

import pyarrow.parquet as pq

from roofatlas.llm.quality import Threshold, assess_quality, drop_low_quality
from roofatlas.llm.queries import quality_verdicts
from tests.helpers import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)

COUNTS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_quality_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_counts = Counter(ngrams := word_ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (20, "a " * 8),
        (21, "a " * 9),
        (22, "a b c d e f g h x a b c d e f g h #<y>"),
    ]
    assert_same_rows(
        assess_quality(make_documents_df(spark, rows, clashing=True)).select(COUNTS),
        [expected_quality_counts(*row) for row in rows],
    )


def test_query_matches_reference_counts_and_labels(spark, sample_folder, sample_rows):
    actual = collect_rows(
        quality_verdicts(spark, sample_folder).select(*COUNTS, "base_failed", "kept")
    )
    expected_counts = [expected_quality_counts(*row) for row in sample_rows]
    assert_same_rows(
        [row[:-1] for row in actual],
        [(*c, c[1] < 20 or 100 * c[-1] > 30 * c[1]) for c in expected_counts],
    )
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    }
    label_matches = [
        kept == labels[doc_id]
        for doc_id, n_words, *_, kept in actual
        if doc_id in labels and n_words >= 20
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)


def test_each_rule_rejects_only_targeted_text(spark):
    words = words_of(generate_text(1, 100))
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    text_by_rule = {
        "n_words": " ".join(words[:19]),
        "repeat_word_ratio": " ".join(words + words[:30]),
        "mean_word_length": " ".join(
            word * 4 if len(word) > 4 else word for word in words
        ),
        "symbol_ratio": " ".join(words).replace("a", "#"),
        "capital_ratio": " ".join(words).upper(),
        "stop_word_ratio": "q ".join(words),
        "duplicate_line_ratio": " ".join(words) + "\nmenu" * 8,
        "bullet_line_ratio": "- " + "\n- ".join(lines),
        "ellipsis_line_ratio": "... \n".join(lines),
    }
    failed_rules = dict(
        collect_rows(
            assess_quality(
                make_documents_df(spark, enumerate(text_by_rule.values()))
            ).select("doc_id", "failed_rules")
        )
    )
    assert [failed_rules[doc_id] for doc_id in range(len(text_by_rule))] == [
        [rule] for rule in text_by_rule
    ]


def test_thresholds_are_inclusive_and_configurable(spark):
    docs_df = make_documents_df(spark, [(n, "word " * n) for n in range(6)])
    assert sorted(
        collect_rows(
            drop_low_quality(docs_df, [Threshold("n_words", 2, 4)]).select("doc_id")
        )
    ) == [(2,), (3,), (4,)]
    assert drop_low_quality(docs_df, []).count() == 6


def test_drop_low_quality_preserves_columns_and_handles_empty_input(spark):
    valid_rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80)),
    ]
    assert_same_rows(
        drop_low_quality(
            make_documents_df(spark, [*valid_rows, (2, None), (3, "")], clashing=True)
        ),
        with_conflicting_columns(valid_rows),
    )
    assert drop_low_quality(make_documents_df(spark, [])).count() == 0


def test_plan_has_no_udf_or_shuffle(spark, sample_folder):
    plan = physical_plan(
        drop_low_quality(spark.read.parquet(f"{sample_folder}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("Generate") == plan.count("FileScan") == 1
