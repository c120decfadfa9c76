"""A log-structured table whose write cost scales with the size of the batch, not of the table.

Each batch is appended as a *segment*, and segments are merged on read. Size-tiered compaction keeps both the segment
count and write amplification logarithmic. Segments are sorted by a clustering key (the ``place`` column), such as a
hash of the row key, which lets Parquet skip rows that are irrelevant to a batch.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from roofatlas.scratch import materialize_with_count
from roofatlas.sinks.versioned import TransactionId, VersionedTable

_SEGMENTS_PER_TIER = 8
_N_BUCKETS = 4096


def key_bucket(*key_columns: str) -> Column:
    """Hash `key_columns` into evenly distributed buckets, for use as a clustering key."""
    return pmod(xxhash64(*key_columns), lit(_N_BUCKETS))


def make_count_combiner(*count_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that sums `count_columns` grouped by all other columns, dropping rows whose sums are all 0."""

    def combine(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *(name for name in df.columns if name not in count_columns)
        )
        sums = grouped.agg(*(F.sum(name).alias(name) for name in count_columns))
        return sums.where(" OR ".join(f"{name} != 0" for name in count_columns))

    return combine


def _segment_row_count(segment: str) -> int:
    return int(segment.partition("-")[0])


def _size_tier(n_rows: int) -> int:
    return int(math.log(n_rows + 1, _SEGMENTS_PER_TIER))


class ChangeLog:
    """A merge-on-read table of appended segments.

    `combine` reduces log entries to the current rows and must be associative and commutative. `clustering_key` should
    have low cardinality.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        clustering_key: Column,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._segments = VersionedTable(
            spark, location, f"{schema}, place bigint, segment string", "segment"
        )
        self._place = clustering_key.cast("bigint")
        self._combine = combine

    def has_applied(self, txn_id: TransactionId) -> bool:
        return not self._segments.unapplied([txn_id])

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._combine(self._segments.read().drop("place", "segment"))

    def entries_near(self, df: DataFrame) -> DataFrame:
        """Return the uncombined log entries that share a clustering key with any row of `df`."""
        key_values = df.agg(collect_set(self._place)).first()[0]
        predicate = f"place IN ({', '.join(map(str, key_values)) or 'NULL'})"
        return self._segments.read().where(predicate).drop("place", "segment")

    def append(self, df: DataFrame, *txn_ids: TransactionId) -> None:
        """Append `df` atomically, unless `txn_ids` are given and have all been applied already."""
        if txn_ids and not self._segments.unapplied(txn_ids):
            return
        df, n_rows = materialize_with_count(df)
        segments, to_compact = set(self._segments.partitions()), set()
        while True:
            same_tier = {
                segment
                for segment in segments - to_compact
                if _size_tier(_segment_row_count(segment)) == _size_tier(n_rows)
            }
            if len(same_tier) + 1 < _SEGMENTS_PER_TIER:
                break
            to_compact, n_rows = to_compact | same_tier, n_rows + sum(
                map(_segment_row_count, same_tier)
            )
        if to_compact:
            existing = self._segments.read(to_compact).drop("place", "segment")
            df = self._combine(existing.unionByName(df.select(*existing.columns)))
        clustered = df.withColumn("place", self._place).repartitionByRange(
            "place", xxhash64(*df.columns)
        )
        segment_df = clustered.withColumn(
            "segment", lit(f"{n_rows}-{uuid.uuid4().hex[:8]}")
        )
        self._segments.replace_partitions(
            segment_df.sortWithinPartitions("segment", "place"),
            *txn_ids,
            emptied=to_compact,
        )
