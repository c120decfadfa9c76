"""Queries that run each corpus operator on a full table from a source folder, using production parameters.

Where an operator returns texts or token ids, its query reports digests of them, which are cheap to store and compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from roofatlas import storage
from roofatlas.llm.decontamination import find_contamination
from roofatlas.llm.frames import assign_fold
from roofatlas.llm.language_model import score_texts, train_language_model
from roofatlas.llm.near_duplicates import near_duplicate_classes
from roofatlas.llm.packing import Packing, pack_pieces
from roofatlas.llm.quality import BASE_THRESHOLDS, assess_quality, failed_rules
from roofatlas.llm.substrings import find_repeated_passages
from roofatlas.llm.token_counts import count_tokens
from roofatlas.llm.token_files import read_token_files, write_token_files
from roofatlas.llm.tokenizer import TokenizerFile
from roofatlas.llm.toxicity import score_toxicity, train_toxicity
from roofatlas.llm.url_filter import ALLOW, BLOCK, build_rule_index, apply_url_rules
from roofatlas.scratch import resolve_output_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_CONFIG = Packing(end_id=2, length=4096)
FILE_END_ID = 1
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3

# Each URL rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.escape_glob(f"{source}/{name}.parquet"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained with one of four label folds held out."""
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    is_held_out = assign_fold("doc_id", 4) == 2
    scored_df = score_toxicity(docs, train_toxicity(docs, labels.where(~is_held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    clusters_df = near_duplicate_classes(read_corpus_table(spark, source, "documents"))
    return clusters_df.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def packed_piece_digests(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 4096-token sequences and return the pieces, with their token ids replaced by a CRC-32."""
    pieces_df = pack_pieces(
        docs, TokenizerFile.load(TRAINING_TOKENIZER), PACKING_CONFIG
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_piece_digests(read_corpus_table(spark, source, "documents"))


def token_file_contents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to compressed token files, then read them back and return a checksum per document."""
    folder = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, source, "documents")
    write_token_files(docs, folder, TokenizerFile.load(TRAINING_TOKENIZER), FILE_END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens and flag those over the limit. Use a new cache if `cache` is omitted."""
    docs = read_corpus_table(spark, source, "documents")
    counts_df = count_tokens(
        docs,
        TokenizerFile.load(COUNTING_TOKENIZER),
        resolve_output_folder(spark, cache),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    quality_df = assess_quality(read_corpus_table(spark, source, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = size(failed_rules(BASE_THRESHOLDS)) > 0
    return quality_df.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words covered by benchmark n-grams and a digest of the matching item ids."""
    overlap_df = find_contamination(
        *(read_corpus_table(spark, source, name) for name in ("documents", "benchmark"))
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Pages that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    index = build_rule_index(rules_df, resolve_output_folder(spark, output))
    return apply_url_rules(
        read_corpus_table(spark, source, "pages").select("page_id", "url"), index
    ).drop("url")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    deduplicated_df = find_repeated_passages(
        read_corpus_table(spark, source, "documents")
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log probability under a suffix tree model trained with one of ten folds held out."""
    docs = read_corpus_table(spark, source, "documents")
    is_held_out = assign_fold("doc_id", 10) == 0
    model = train_language_model(docs.where(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    columns = (
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return score_texts(docs, model).select("doc_id", *columns)


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        toxicity_scores,
        language_model_scores,
        url_verdicts,
        near_duplicates,
        repeated_passages,
        benchmark_overlap,
        token_counts,
        packed_pieces,
        token_file_contents,
    )
}
