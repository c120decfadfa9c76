"""Intermediate tables in a shared folder: the one that ``spark.checkpoint.dir`` names, or else a cluster's warehouse.

They are written as Parquet. That cuts the lineage, outlives any executor, and gives the optimizer true sizes
and column pruning for the next step.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from roofatlas import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

# Maps each shared folder to this run's randomly named subfolder.
_own_folders: dict[str, str] = {}
_temporary_folders: ContextVar[list[str]] = ContextVar("short_lived")


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and _is_local_mode(spark):
        folder = tempfile.mkdtemp(prefix="roofatlas-")
        spark.sparkContext.setCheckpointDir(folder)
    folder = folder or spark.conf.get(WAREHOUSE_SETTING)
    if not folder:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return storage.qualify_path(spark, folder)


def _validate_shared_storage(spark: SparkSession, own: str) -> None:
    """Raise unless the driver can see files that tasks write to `own`. Node-local disks would silently lose rows."""
    probe_folder = f"{own}/{uuid.uuid4().hex}"
    n_tasks = spark.sparkContext.defaultParallelism
    spark.range(n_tasks, numPartitions=n_tasks).write.parquet(probe_folder)
    n_files = sum(name.startswith("part-") for name in storage.file_names(probe_folder))
    remove_run_folder(probe_folder)
    if n_files < n_tasks:
        raise RuntimeError(
            f"{own} differs between machines; set {CHECKPOINT_SETTING} to a folder that they share"
        )


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = _shared_folder(spark)
    run_folder = f"{shared_folder}/roofatlas-{uuid.uuid4().hex}"
    if (
        shared_folder not in _own_folders
        and shared_folder.startswith("file:")
        and not _is_local_mode(spark)
    ):
        _validate_shared_storage(spark, run_folder)
    return _own_folders.setdefault(shared_folder, run_folder)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch folder."""
    folder = f"{_get_run_folder(spark)}/{uuid.uuid4().hex}"
    _temporary_folders.get([]).append(folder)
    return folder


def remove_run_folder(folder: str) -> None:
    """Delete a randomly named folder created by this run."""
    if storage.exists(folder):
        filesystem, path = storage.resolve(folder)
        filesystem.delete_dir(path)


def cleanup_scratch() -> None:
    """Delete all of this run's scratch folders. DataFrames returned by jobs become unreadable."""
    while _own_folders:
        remove_run_folder(_own_folders.popitem()[1])


@contextmanager
def short_lived_scratch() -> Iterator[Callable[..., Any]]:
    """On exit, delete the folders that `new_scratch_folder` allocated within the block.

    Yields a callable ``run(function, *args)`` for calls whose scratch folders must outlive the block.
    """
    created_folders: list[str] = []
    outer_context = copy_context()
    token = _temporary_folders.set(created_folders)
    try:
        yield outer_context.run
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            remove_run_folder(folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Resolve a job's output folder, defaulting to a new scratch folder."""
    return storage.shared(spark, output) if output else new_scratch_folder(spark)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it can be reused without recomputation."""
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_bucketed(df: DataFrame, n_buckets: int, key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so that joins on `key` shuffle only the other side."""
    spark = df.sparkSession
    table_name = f"roofatlas_{uuid.uuid4().hex}"
    n_buckets = min(n_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, format="parquet", path=new_scratch_folder(spark))
    try:
        return spark.table(table_name)
    finally:
        # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the aggregate `metrics` over all rows in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(df, n_rows=count("*"))
    return materialized, metrics["n_rows"]
