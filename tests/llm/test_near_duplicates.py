import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from roofatlas.llm import near_duplicates
from roofatlas.llm.bag_minhash import compute_signatures
from roofatlas.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from roofatlas.scratch import materialize
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)


def count_shingles(text):
    words = words_of(lower_ascii(text))
    return Counter(word_ngrams(words, min(len(words), 5)))


def brute_force_near_duplicates(rows):
    bags, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    weights = [bag.total() for bag in bags]
    for a, b in combinations(range(len(rows)), 2):
        intersection = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if 5 * intersection >= 4 * (weights[a] + weights[b] - intersection):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {
        label: [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    }
    return [
        (row[0], min(set(members[label]) - {None}, default=None))
        for row, label in zip(rows, labels)
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), words_of(text)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def signature(bags, size):
    entries = [
        (bag_id, element, weight)
        for bag_id, bag in enumerate(bags)
        for element, weight in bag.items()
    ]
    bag_ids, elements, weights = map(np.array, zip(*entries))
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    return compute_signatures(bag_ids, hashes[elements], weights, len(bags), size)


@pytest.mark.parametrize(
    "one, other",
    [
        ({0: 3}, {0: 4}),
        ({0: 1000, 1: 1}, {0: 37, 1: 600}),
        ({n: 1 for n in range(90)}, {n: 1 for n in range(10, 100)}),
        ({n: n + 1 for n in range(40)}, {n: 40 - n for n in range(40)}),
        ({0: 5}, {1: 5}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    similarity = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    size = 20_000
    signatures = signature([one, other], size)
    assert abs((signatures[0] == signatures[1]).mean() - similarity) <= 4 * np.sqrt(
        similarity * (1 - similarity) / size
    )


def test_early_stopping_does_not_change_signatures():
    bags = [
        {n: 1 + n % 7 for n in range(start, start + length)}
        for start, length in ((0, 1), (1, 30), (20, 4000))
    ]
    union = {element: weight for bag in bags for element, weight in bag.items()}
    assert (signature(bags, 160).min(0) == signature([union], 160)[0]).all()


def test_matches_brute_force_on_edge_cases_chains_and_large_clusters(spark):
    texts = [
        # One pair exactly at the similarity threshold, and one just below it.
        *(
            make_numbered_words(0, 94),
            make_numbered_words(10, 104),
            make_numbered_words(1000, 1093),
            make_numbered_words(1010, 1103),
        ),
        *(make_numbered_words(2000 + 8 * n, 2100 + 8 * n) for n in range(12)),
        # Equal as sets but not as multisets.
        *("echo " * 450, "echo " * 100),
        *(
            apply_random_edits(generate_text("family", 150), n % 7, n)
            for n in range(60)
        ),
        *(
            f"{generate_text('passage', 100)} {generate_text(n, 8 + n)}"
            for n in range(40)
        ),
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    assert_same_rows(
        near_duplicate_classes(make_documents_df(spark, rows, clashing=True)),
        brute_force_near_duplicates(rows),
    )


def test_class_merging_finds_all_links_without_comparing_all_pairs(spark, monkeypatch):
    texts = [
        apply_random_edits(generate_text("family", 200), 1 if n < 150 else 4, n)
        for n in range(180)
    ]
    bags_df = materialize(
        near_duplicates._build_shingle_bags(
            make_documents_df(spark, enumerate(texts)).toDF("node", "text"), 5
        )
    )
    singletons_df = bags_df.withColumn("class", col("node"))
    pair_counts = []
    original_verified = near_duplicates._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    assignments = collect_rows(
        near_duplicates._merge_linked_classes(
            singletons_df.drop("bag"), singletons_df, 0.8
        )
    )
    min_node_by_label = {
        label: node for node, label in sorted(assignments, reverse=True)
    }
    assert_same_rows(
        [(node, min_node_by_label[label]) for node, label in assignments],
        brute_force_near_duplicates(list(enumerate(texts))),
    )
    assert sum(pair_counts) < 180 * 179 / 2 / 2


def test_keeps_one_row_per_duplicate_class(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 0)),
        (2, apply_random_edits(text, 1, 0)),
        (None, text),
        (None, "alone"),
        (2, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*rows, (8, None), (9, "")], clashing=True)
    )
    assert_same_rows(
        deduplicated_df,
        with_conflicting_columns([rows[1], rows[4], rows[5], (8, None)]),
    )


def test_deduplicates_skewed_groups_without_broadcasts(spark, no_broadcasts):
    rows = list(
        enumerate(
            [generate_text(1, 50)] * 45
            + [apply_random_edits(generate_text(2, 200), 1, n) for n in range(45)]
            + [generate_text(3, 50)]
        )
    )
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, rows, clashing=True)),
        with_conflicting_columns(rows[::45]),
    )


def test_empty_table(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []
