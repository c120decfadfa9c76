"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, struct, transform


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *args: Any
    ) -> None:
        # Broadcasts use standard pickle, which would require this package to be installed on the executors.
        self._broadcast = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    def get(self) -> Any:
        cache = self._broadcast.value
        if "made" not in cache:
            factory, args = cloudpickle.loads(cache["recipe"])
            cache.update(made=factory(*args), recipe=None)
        return cache["made"]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` only once even if `func` uses it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def document_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a non-null key that distinguishes rows even with null or duplicate ids. Keys sort by id, nulls last."""
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.cast("long").alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and its columns nested in a ``row`` struct, to avoid column name collisions."""
    return docs.select(
        document_key(col("doc_id"), F.hash("text")).alias("key"),
        struct("*").alias("row"),
    )


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a deterministic holdout fold: the CRC-32 of the id as a string, modulo `n_folds`."""
    return crc32(col(id_col).cast("string")) % n_folds


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
