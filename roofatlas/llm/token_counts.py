"""Cached token counting, so that no text is encoded twice by the same tokenizer."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length, sha2, unhex

from roofatlas import storage
from roofatlas.llm.arrays import rebatch_by_bytes
from roofatlas.llm.tokenizer import TokenizerFile
from roofatlas.operators.lookup import Lookup
from roofatlas.scratch import materialize
from roofatlas.sources.schemas import empty_table

_CACHE_SCHEMA = "digest binary, n_tokens long"


def _read_cache_entries(spark: SparkSession, cache_dir: str) -> DataFrame:
    if not storage.exists(cache_dir):
        return empty_table(spark, _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(storage.escape_glob(cache_dir))


def _deduplicate_uncached_texts(texts: DataFrame, cache_misses: Lookup) -> DataFrame:
    """Return one row per uncached digest. Both branches shuffle the texts once, after map-side deduplication."""
    if cache_misses.is_small:
        return cache_misses.join(texts, ["digest"], "semi").dropDuplicates(["digest"])
    return texts.dropDuplicates(["digest"]).join(
        cache_misses.rows.hint("merge"), "digest", "semi"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    encoder = tokenizer.on_workers(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 4 << 20):
            offsets = encoder.get().encode(batch["text"]).offsets
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.diff(offsets)}
            )

    return texts.mapInArrow(count_partition, _CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its normalised text.

    Normalisation replaces null with an empty string and then applies `normalize`, if given; nothing else is changed,
    since whitespace also produces tokens. The `cache` directory stores counts keyed by the SHA-256 of the normalised
    text, partitioned by a digest of the tokenizer file and library version. Only distinct uncached texts are encoded,
    and their counts are appended to the cache. Duplicate entries left by an interrupted or retried run are harmless.

    Returns one row per input row, including rows with null or duplicate ids and texts of any length. An empty text
    has zero tokens, empty input gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    cache_dir = f"{storage.shared(spark, cache)}/tokenizer={tokenizer.digest()}"
    text = coalesce("text", lit(""))
    texts = docs.select(
        "doc_id",
        (coalesce(normalize(text), lit("")) if normalize else text).alias("text"),
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))

    digests = materialize(
        texts.select(
            "doc_id", octet_length("text").cast("long").alias("n_bytes"), "digest"
        )
    )
    distinct_digests = digests.select("digest").distinct()
    cache_misses = Lookup.of(
        distinct_digests.join(_read_cache_entries(spark, cache_dir), "digest", "anti")
    )
    if not cache_misses.is_empty:
        _compute_token_counts(
            _deduplicate_uncached_texts(texts.drop("doc_id"), cache_misses), tokenizer
        ).write.mode("append").parquet(cache_dir)
    counts = (
        _read_cache_entries(spark, cache_dir)
        .dropDuplicates(["digest"])
        .join(distinct_digests, "digest", "semi")
    )
    return (
        Lookup.of(counts)
        .join(digests, ["digest"])
        .select("doc_id", "n_bytes", "n_tokens")
    )
