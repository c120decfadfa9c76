"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the source directory. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from roofatlas.llm.decontamination import drop_contaminated
from roofatlas.llm.near_duplicates import drop_near_duplicates
from roofatlas.llm.quality import WORD_PATTERN, drop_low_quality
from roofatlas.llm.queries import packed_piece_digests, read_corpus_table
from roofatlas.llm.substrings import remove_repeated_passages
from roofatlas.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per cluster of exact and near duplicates, including duplicate rows."""
    return drop_near_duplicates(docs)


def keep_first_occurrences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, drop documents with no words left, and update ``n_chars``."""
    deduped = remove_repeated_passages(docs).where(col("text").rlike(WORD_PATTERN))
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed_piece_digests(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", keep_first_occurrences),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result in the shared scratch directory. Empty input gives empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
