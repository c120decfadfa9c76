import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.functions import trim

from roofatlas.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER, token_counts
from roofatlas.llm.token_counts import count_tokens
from roofatlas.llm.tokenizer import TokenizerFile
from tests.helpers import assert_same_rows, spark_only_uri, count_stored_rows
from tests.llm.corpora import make_documents_df, reference_token_ids, edge_case_rows


def expected_token_counts(rows, tokenizer_name=COUNTING_TOKENIZER):
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(tokenizer_name, text)),
        )
        for doc_id, text in rows
    ]


def count(spark, rows, cache_dir, tokenizer_name=COUNTING_TOKENIZER, **options):
    return count_tokens(
        make_documents_df(spark, rows, clashing=True),
        TokenizerFile.load(tokenizer_name),
        cache_dir,
        **options,
    )


def test_only_distinct_cache_misses_are_appended(spark, tmp_path):
    for rows in ([], edge_case_rows()[:9], edge_case_rows(), edge_case_rows()):
        assert_same_rows(count(spark, rows, tmp_path), expected_token_counts(rows))
        n_entries = sum(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("*/*.parquet")
        )
        assert n_entries == len({text or "" for _, text in rows})


def test_cache_is_reused_per_tokenizer_and_tolerates_duplicates(spark, tmp_path):
    rows = [(1, "Some  text")]
    count(spark, rows, tmp_path / "real")
    (partition_dir,) = (tmp_path / "real").iterdir()
    entries = pq.read_table(partition_dir, partitioning=None)
    tampered_dir = tmp_path / "forged" / partition_dir.name
    tampered_dir.mkdir(parents=True)
    # Alter the cached count to verify that it is not recomputed.
    pq.write_table(
        entries.set_column(1, "n_tokens", pc.add(entries["n_tokens"], 100)),
        tampered_dir / "a.parquet",
    )
    shutil.copy(tampered_dir / "a.parquet", tampered_dir / "b.parquet")
    assert_same_rows(count(spark, rows, tampered_dir.parent), [(1, 10, 103)])
    assert_same_rows(
        count(spark, rows, tampered_dir.parent, TRAINING_TOKENIZER),
        expected_token_counts(rows, TRAINING_TOKENIZER),
    )


def test_normalized_duplicates_share_cache_entry_without_broadcasts(
    spark, tmp_path, no_broadcasts
):
    rows = [(n, f"{' ' * (n % 3)}text {n % 2}") for n in range(90)]
    assert_same_rows(
        count(spark, rows, tmp_path, normalize=trim),
        expected_token_counts((n, text.strip()) for n, text in rows),
    )
    assert pq.read_table(tmp_path).num_rows == 2


def test_query_matches_reference_counts(spark, sample_folder, sample_rows):
    assert_same_rows(
        token_counts(spark, sample_folder),
        [(*row, row[2] > 512) for row in expected_token_counts(sample_rows)],
    )


def test_cache_on_spark_only_filesystem_is_populated_once(spark, tmp_path):
    rows = [(1, "a flat roof"), (2, "a flat roof"), (3, "")]
    tokenizer = TokenizerFile.load(COUNTING_TOKENIZER)
    expected = [
        (doc_id, len(text), len(reference_token_ids(COUNTING_TOKENIZER, text)))
        for doc_id, text in rows
    ]
    for _ in range(2):
        assert_same_rows(
            count_tokens(
                make_documents_df(spark, rows),
                tokenizer,
                spark_only_uri(spark, tmp_path),
            ),
            expected,
        )
        assert count_stored_rows(tmp_path) == 2
