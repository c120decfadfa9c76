"""Join a large, possibly skewed fact table to a lookup table that is usually, but not always, small."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from roofatlas.scratch import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.roofatlas.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.roofatlas.rowsPerTask"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_ROWS_PER_TASK = 250_000

# Sample size for hot key detection, per task's worth of rows.
_SAMPLED_KEYS_PER_TASK = 200
_WORD_BYTES = 8

# Takes a sampling fraction and returns the join keys of a random sample of the fact table.
KeySampler = Callable[[float], DataFrame]
# Joins a fact table to a lookup table on the given join keys.
JoinFunction = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def get_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows with the same key that a single task should process."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )


def _estimate_value_bytes(value: str, data_type: DataType) -> int | str:
    """Estimate a value's size in Spark's row format, as an int for fixed-width types or else a SQL expression."""
    if isinstance(data_type, StringType | BinaryType):
        return f"({2 * _WORD_BYTES}L + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, StructType):
        sizes = [
            2 * _WORD_BYTES,
            *(
                _estimate_value_bytes(f"{value}.`{field.name}`", field.dataType)
                for field in data_type
            ),
        ]
        return (
            sum(sizes)
            if all(isinstance(size, int) for size in sizes)
            else f"({' + '.join(map(str, sizes))})"
        )
    if isinstance(data_type, ArrayType):
        element_size = _estimate_value_bytes("item", data_type.elementType)
        is_fixed_width = isinstance(element_size, int)
        total_size = (
            f"{element_size}L * array_size({value})"
            if is_fixed_width
            else f"aggregate({value}, 0L, (n, item) -> n + {element_size})"
        )
        return f"({3 * _WORD_BYTES}L + coalesce({total_size}, 0))"
    return _WORD_BYTES


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the memory `df` would use in a join's hash table."""
    sizes = [
        f"{3 * _WORD_BYTES}L",
        *(
            str(_estimate_value_bytes(f"`{field.name}`", field.dataType))
            for field in df.schema
        ),
    ]
    return expr(f"coalesce(sum({' + '.join(sizes)}), 0)")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its estimated size, reusable across joins."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize `df` and estimate its size in a single pass."""
        rows, metrics = materialize_with_metrics(df, n_bytes=estimate_total_bytes(df))
        return cls(rows, metrics["n_bytes"])

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Estimate the size of a DataFrame that is cheap to re-read, without materializing it."""
        return cls(df, df.agg(estimate_total_bytes(df)).first()[0])

    def renamed(self, *names: str) -> "Lookup":
        """Return the lookup with all columns renamed to `names`."""
        return Lookup(self.rows.toDF(*names), self.n_bytes)

    def where(self, condition: Column) -> "Lookup":
        """Filter the rows. A small lookup stays small, so it keeps its unfiltered size as an upper bound."""
        rows = self.rows.where(condition)
        return Lookup(rows, self.n_bytes) if self.is_small else Lookup.of_stored(rows)

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        broadcast_threshold = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(broadcast_threshold)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        sample_keys: KeySampler | None = None,
    ) -> DataFrame:
        """Return the equivalent of ``facts.join(rows, on, how)`` for an inner, left, semi or anti join.

        A small lookup is broadcast to avoid shuffling the fact table. A large one falls back to `salted_join`.
        """
        if self.is_small:
            return facts.join(broadcast(self.rows), list(on), how)
        return salted_join(facts, self.rows, on, how, sample_keys)


def _hot_keys(sample_keys: KeySampler, key: Column, limit: int) -> Lookup:
    """Return each ``_key`` that needs multiple ``_tasks``. An estimate suffices, as it only affects partitioning."""
    fraction = min(1.0, _SAMPLED_KEYS_PER_TASK / limit)
    grouped_sample = sample_keys(fraction).groupBy(key.alias("_key"))
    return Lookup.of(
        grouped_sample.agg(ceil(count("*") / fraction / limit).alias("_tasks")).where(
            "_tasks > 1"
        )
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample_keys: KeySampler | None = None,
    is_bucketed: bool = False,
    join: JoinFunction | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `facts` across as many tasks as its row count requires.

    Hot keys are detected from a sample of `facts`. If the join keys are expensive to compute, pass `sample_keys` to
    sample before the expensive steps. Set `is_bucketed` if the lookup is bucketed by `on`: only its hot key rows are
    then shuffled, and they are joined separately at the cost of an extra scan of both tables. Pass `join` to replace
    the default sort-merge join.
    """
    join = join or (lambda left, right, keys: left.join(right.hint("merge"), keys, how))
    on, sample_keys = list(on), sample_keys or (
        lambda fraction: facts.select(*on).sample(fraction, seed=0)
    )
    # Compare keys by hash so that null is treated like any other key. A collision only salts one extra key.
    key_hash = xxhash64(*(col(name).try_cast(dict(facts.dtypes)[name]) for name in on))
    hot_keys = _hot_keys(sample_keys, key_hash, get_rows_per_task(facts))
    if hot_keys.is_empty:
        return join(facts, lookup, on)
    # If there are too many hot keys to broadcast, use a shuffle join and let AQE split the skewed partitions.
    hot_keys_df = (
        broadcast(hot_keys.rows) if hot_keys.is_small else hot_keys.rows.hint("merge")
    )
    facts, lookup = facts.withColumn("_key", key_hash), lookup.withColumn(
        "_key", key_hash
    )
    n_tasks = coalesce("_tasks", lit(1))

    # Salt by row values and partition id, which are stable across task retries, unlike row position or a random number.
    atomic_columns = (
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    )
    salt = pmod(xxhash64(spark_partition_id(), *atomic_columns), n_tasks)
    join_type = "inner" if is_bucketed else "left"
    salted_facts = facts.join(hot_keys_df, "_key", join_type).withColumn("_salt", salt)
    replicated_lookup = lookup.join(hot_keys_df, "_key", join_type).withColumn(
        "_salt", explode(sequence(lit(0), n_tasks - 1))
    )
    salted_facts, replicated_lookup = (
        side.drop("_key", "_tasks") for side in (salted_facts, replicated_lookup)
    )
    joined = join(salted_facts, replicated_lookup, [*on, "_salt"]).drop("_salt")
    if not is_bucketed:
        return joined
    unsalted_facts = facts.join(hot_keys_df, "_key", "left_anti").drop("_key")
    return joined.unionByName(join(unsalted_facts, lookup.drop("_key"), on))


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over `by` but without shuffling a whole group to one task.

    Null keys form their own group, and an empty `by` aggregates over the whole table. `df` is read twice.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if not by:
        totals = df.agg(*agg_exprs)
        totals_row = totals.first()
        return df.withColumns(
            {
                field.name: lit(totals_row[field.name]).cast(field.dataType)
                for field in totals.schema
            }
        )
    keyed = df.withColumn("_group", struct(*by))
    return (
        Lookup.of(keyed.groupBy("_group").agg(*agg_exprs))
        .join(keyed, ["_group"])
        .drop("_group")
    )
