import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from roofatlas.llm import token_files
from roofatlas.llm.queries import TRAINING_TOKENIZER, token_file_contents
from roofatlas.llm.rans import RansCoder, scale_frequencies
from roofatlas.llm.token_files import (
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from roofatlas.llm.tokenizer import TokenizerFile
from tests.helpers import assert_same_rows, collect_rows, spark_only_uri
from tests.llm.corpora import (
    make_documents_df,
    reference_token_ids,
    edge_case_rows,
    packed,
    generate_text,
)


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 5000), st.integers(1, 70_000), st.floats(1.05, 9))
def test_rans_round_trip(n_symbols, alphabet_size, skew):
    symbols = np.random.default_rng(n_symbols).zipf(skew, n_symbols) % alphabet_size
    coder = RansCoder(scale_frequencies(np.bincount(symbols, minlength=alphabet_size)))
    assert coder.decode(*coder.encode(symbols), n_symbols).tolist() == symbols.tolist()


def test_corrupt_block_or_wrong_frequency_table_raises():
    coder = RansCoder(scale_frequencies(np.array([5, 1, 3, 0])))
    block = encode_block(
        coder, pa.array([4, None]), np.arange(60) % 3, np.array([20, 40])
    )
    bit_flipped_blocks = (
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in (*bit_flipped_blocks, block[:-1], b""):
        with pytest.raises(ValueError):
            decode_block(coder, corrupt_block)
    with pytest.raises(ValueError):
        decode_block(RansCoder(scale_frequencies(np.array([1, 5, 3, 0]))), block)
    with pytest.raises(ValueError):
        coder.encode(np.array([3]))


def test_edge_cases_round_trip_in_order_and_blocks_are_independent(spark, tmp_path):
    rows = edge_case_rows() + [(100 + n, generate_text(n, 200)) for n in range(30)]
    tokenizer = TokenizerFile.load(TRAINING_TOKENIZER)
    write_token_files(
        make_documents_df(spark, rows, clashing=True),
        tmp_path,
        tokenizer,
        70_000,
        30_000,
        5000,
    )
    actual = sorted(
        collect_rows(read_token_files(spark, tmp_path)), key=lambda row: row[1]
    )
    doc_ids, starts, lengths, contents = zip(*actual)
    expected = Counter(
        (doc_id, packed([*reference_token_ids(TRAINING_TOKENIZER, text), 70_000]))
        for doc_id, text in rows
    )
    assert Counter(zip(doc_ids, contents)) == expected
    assert list(doc_ids) == sorted(doc_ids, key=lambda n: (n is None, n))
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), tmp_path, tokenizer, 1)

    # Deliberately corrupt the first shard.
    (tmp_path / "shard-000000.rans").write_bytes(
        bytes((tmp_path / "shard-000000.rans").stat().st_size)
    )
    assert_same_rows(
        read_token_files(spark, tmp_path, (110, 120)),
        [row for row in actual if row[0] in range(110, 121)],
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, tmp_path).collect()


def test_query_round_trips_and_compresses_near_entropy_limit(
    spark, sample_folder, sample_rows, tmp_path
):
    ids_by_doc = {
        doc_id: [*reference_token_ids(TRAINING_TOKENIZER, text), 1]
        for doc_id, text in sorted(sample_rows)
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(packed(token_ids)))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert_same_rows(token_file_contents(spark, sample_folder, str(tmp_path)), expected)
    counts = np.unique_counts(np.concatenate(list(ids_by_doc.values()))).counts
    entropy_bytes = -(counts * np.log2(counts / counts.sum())).sum() / 8
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.rans"))
        < 1.05 * entropy_bytes
    )


def test_empty_table(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        tmp_path,
        TokenizerFile.load(TRAINING_TOKENIZER),
        1,
    )
    assert read_token_files(spark, tmp_path).collect() == []


def test_output_on_spark_only_filesystem_matches_local(spark, tmp_path):
    rows = edge_case_rows() + [(100 + n, generate_text(n, 200)) for n in range(30)]
    tokenizer = TokenizerFile.load(TRAINING_TOKENIZER)
    local_dir = tmp_path / "local"
    remote_dir = tmp_path / "remote"
    remote_uri = spark_only_uri(spark, remote_dir)
    for output_dir in (local_dir, remote_uri):
        write_token_files(
            make_documents_df(spark, rows), output_dir, tokenizer, 1, 15_000, 2500
        )
    shards = {file.name: file.read_bytes() for file in local_dir.glob("*.rans")}
    assert len(shards) > 1
    assert {
        file.name: file.read_bytes() for file in remote_dir.glob("*.rans")
    } == shards
    assert not any(tmp_path.glob("*/blocks-*"))
    for doc_id_range in (None, (110, 120), (1000, 2000)):
        assert_same_rows(
            read_token_files(spark, remote_uri, doc_id_range),
            collect_rows(read_token_files(spark, local_dir, doc_id_range)),
        )


def test_missing_shard_fails_write(spark, tmp_path, monkeypatch):
    original_write = token_files.write_named_files
    monkeypatch.setattr(
        token_files,
        "write_named_files",
        lambda df, *args: original_write(df.where("shard > 0"), *args),
    )
    docs_df = make_documents_df(spark, [(n, generate_text(n, 200)) for n in range(4)])
    with pytest.raises(RuntimeError, match="lacks some of the shards"):
        write_token_files(
            docs_df, tmp_path, TokenizerFile.load(TRAINING_TOKENIZER), 1, 500
        )
    assert not (tmp_path / "manifest.json").exists()
