"""A partitioned table with atomic commits.

Overwriting partitions in place loses data if a job fails midway. Instead, each commit writes to a new folder under
``data``, then adds a small numbered manifest under ``versions`` that records each partition's folder and the applied
transactions. Readers use the latest manifest, so a commit that fails before writing one is never visible. Concurrent
writers are not supported.

Data written by earlier runs is never deleted; see `VersionedTable.unused_folders`. If ``spark.roofatlas.keptVersions``
is set, a run deletes its own folders once they are that many versions out of date.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StringType, StructType

from roofatlas import storage
from roofatlas.functions.documents import KEEP_NULLS_OPTIONS
from roofatlas.scratch import materialize_with_metrics, remove_run_folder
from roofatlas.sources.schemas import empty_table

logger = logging.getLogger(__name__)

# The folder name that Spark uses for an empty-string partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

RETAINED_VERSIONS_SETTING = "spark.roofatlas.keptVersions"

# Per table, maps each folder written by this run to the last version that referenced it.
_own_folders: dict[str, dict[str, int]] = {}


class TransactionId(NamedTuple):
    """Idempotency key of a commit. A stream reuses its name with an increasing number."""

    name: str
    number: int = 0


class _Version(NamedTuple):
    number: int
    partitions: dict[str, str]
    applied: dict[str, int]
    layout: dict[str, str] | None = None


def _read_latest_version(location: str) -> _Version:
    manifests = [
        name
        for name in storage.file_names(f"{location}/versions")
        if name.endswith(".json")
    ]
    if not manifests:
        return _Version(0, {}, {})
    return _Version(
        **json.loads(storage.read_text(f"{location}/versions/{manifests[-1]}"))
    )


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table. `location` must be fully qualified, and the `partition_by` column must not be null."""

    spark: SparkSession
    location: str
    schema: str
    partition_by: str
    file_format: str = "parquet"

    @classmethod
    def like(
        cls,
        df: DataFrame,
        location: str,
        partition_by: str,
        file_format: str = "parquet",
    ) -> "VersionedTable":
        """Define a table with the schema of `df`."""
        return cls(
            df.sparkSession,
            location,
            df.schema.toNullable().toDDL(),
            partition_by,
            file_format,
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "VersionedTable":
        """Open an existing table."""
        location = storage.qualify_path(spark, location)
        if not (layout := _read_latest_version(location).layout):
            raise FileNotFoundError(f"{location} holds no table")
        return cls(spark, location, **layout)

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its folder."""
        folders = _read_latest_version(self.location).partitions
        return {
            value: f"{self.location}/data/{folder}" for value, folder in folders.items()
        }

    def unused_folders(self) -> list[str]:
        """List the folders left by older versions or failed commits. Their retention is up to the caller."""
        commit_folders = (
            f"{self.location}/data/{name}"
            for name in storage.folder_names(f"{self.location}/data")
        )
        partition_folders = {
            f"{folder}/{name}"
            for folder in commit_folders
            for name in storage.folder_names(folder)
        }
        return sorted(partition_folders - set(self.partitions().values()))

    def unapplied(self, txn_ids: Iterable[TransactionId]) -> list[TransactionId]:
        applied = _read_latest_version(self.location).applied
        return [
            txn_id for txn_id in txn_ids if applied.get(txn_id.name, -1) < txn_id.number
        ]

    def read(self, partition_values: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the given partitions (all by default), unaffected by later commits."""
        folders = [
            folder
            for value, folder in self.partitions().items()
            if partition_values is None or value in partition_values
        ]
        if not folders:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, change string").option(
            "basePath", f"{self.location}/data"
        )
        df = reader.load(
            [storage.escape_glob(folder) for folder in folders], self.file_format
        )
        if df.schema[self.partition_by].dataType == StringType():
            df = df.fillna("", [self.partition_by])
        return df.select(*StructType.fromDDL(self.schema).names)

    def replace_partitions(
        self, df: DataFrame, *txn_ids: TransactionId, emptied: Collection[str] = ()
    ) -> None:
        """Replace the partitions present in `df` or listed in `emptied`, leaving all others unchanged."""
        current = _read_latest_version(self.location)
        commit_folder = f"change={current.number + 1}-{uuid.uuid4().hex[:8]}"
        writer = (
            df.to(StructType.fromDDL(self.schema))
            .write.options(**KEEP_NULLS_OPTIONS)
            .partitionBy(self.partition_by)
        )
        writer.save(f"{self.location}/data/{commit_folder}", self.file_format)

        partitions = {
            value: folder
            for value, folder in current.partitions.items()
            if value not in emptied
        }
        for name in storage.folder_names(f"{self.location}/data/{commit_folder}"):
            value = unquote(name.removeprefix(f"{self.partition_by}="))
            partitions["" if value == _HIVE_DEFAULT_PARTITION else value] = (
                f"{commit_folder}/{name}"
            )
        layout = {
            "schema": self.schema,
            "partition_by": self.partition_by,
            "file_format": self.file_format,
        }
        version = _Version(
            current.number + 1, partitions, current.applied | dict(txn_ids), layout
        )
        storage.write_json(
            f"{self.location}/versions/{version.number:012}.json", version._asdict()
        )
        self._expire(version, commit_folder)

    def _expire(self, version: _Version, commit_folder: str) -> None:
        if not (n_retained := int(self.spark.conf.get(RETAINED_VERSIONS_SETTING, "0"))):
            return
        run_folders = _own_folders.setdefault(self.location, {})
        in_use = [
            folder
            for folder in version.partitions.values()
            if folder in run_folders or folder.startswith(f"{commit_folder}/")
        ]
        run_folders.update(dict.fromkeys(in_use, version.number))
        for folder in [
            folder
            for folder, last_used in run_folders.items()
            if last_used <= version.number - max(n_retained, 1)
        ]:
            remove_run_folder(f"{self.location}/data/{folder}")
            del run_folders[folder]

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        *txn_ids: TransactionId,
    ) -> None:
        """Rewrite the partitions affected by `changes` as ``combine(existing rows, changes)``.

        If `txn_ids` are given and have all been applied already, `changes` is not read. This suits tables whose size is
        bounded by the number of zones or cells; for tables that grow with the input, see `roofatlas.sinks.change_log`.
        """
        if txn_ids and not self.unapplied(txn_ids):
            logger.warning(
                "Skipped %s: already applied to %s",
                ", ".join(map(str, txn_ids)),
                self.location,
            )
            return
        changes, metrics = materialize_with_metrics(
            changes, touched=collect_set(col(self.partition_by).cast("string"))
        )
        affected_partitions = set(metrics["touched"])
        self.replace_partitions(
            combine(self.read(affected_partitions), changes),
            *txn_ids,
            emptied=affected_partitions,
        )


def make_additive_merge(
    *count_columns: str,
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a combiner for `VersionedTable.merge` that sums `count_columns` grouped by all other columns."""

    def combine(existing: DataFrame, changes: DataFrame) -> DataFrame:
        key_columns = [name for name in existing.columns if name not in count_columns]
        return (
            existing.unionByName(changes)
            .groupBy(*key_columns)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )

    return combine
