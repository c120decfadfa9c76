"""URL filtering with allowlists and blocklists of any size, stored as memory-mapped arrays of sorted digests.

A rule is a host followed by a path, such as ``example.com/en/``. It matches URLs on that host or its subdomains whose
path starts with the rule's path.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from roofatlas import storage
from roofatlas.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from roofatlas.llm.frames import bind_once
from roofatlas.operators.computed import with_computed_columns
from roofatlas.scratch import materialize_with_metrics
from roofatlas.sinks.named_files import write_named_files

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ARROW_MAGIC = b"ARROW1"


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest(rule: Column) -> Column:
    return xxhash64(rule)


@dataclass(frozen=True)
class RuleIndex:
    """A sharded rule index with one Arrow file per shard, each sorted by the rules' 64-bit xxHash digests.

    `label_counts` and `path_lengths` list the values that occur in the rules, so only host suffixes and path prefixes
    of those sizes need to be looked up.
    """

    folder: str
    shard_files: list[str | None]
    label_counts: list[int]
    path_lengths: list[int]
    longest_host: int

    @property
    def is_mounted(self) -> bool:
        """Whether the files can be memory-mapped in place. Otherwise, Spark copies them to each executor."""
        return self.folder.startswith("file:")

    def candidates(self, host: Column, path: Column) -> Column:
        """Return the candidate rules for a URL, sorted by total length and then host length, both descending."""
        suffixes = array(
            *(substring_index(host, ".", -n) for n in self.label_counts)
        ).cast("array<string>")
        suffixes = F.filter(
            array_distinct(suffixes), lambda suffix: length(suffix) <= self.longest_host
        )
        prefix_lengths = F.filter(
            lit(self.path_lengths).cast("array<int>"), lambda n: n <= length(path)
        )

        def build_candidate(suffix: Column, n: Column) -> Column:
            sort_keys = (length(suffix) + n).alias("length"), length(suffix).alias(
                "host_length"
            )
            return struct(*sort_keys, concat(suffix, left(path, n)).alias("rule"))

        nested = transform(
            suffixes,
            lambda suffix: transform(
                prefix_lengths, lambda n: build_candidate(suffix, n)
            ),
        )
        return sort_array(flatten(nested), asc=False)["rule"]

    def probe(self, digests: np.ndarray, candidates: pa.Array) -> pa.Array:
        """Return whether each candidate is a block rule, or null if no rule matches both its digest and its text."""
        is_rule, is_blocked = np.zeros((2, len(digests)), bool)
        shards = digests % len(self.shard_files)
        for shard in np.unique(shards):
            if not (name := self.shard_files[shard]):
                continue
            path = (
                storage.strip_scheme_and_host(f"{self.folder}/{name}")
                if self.is_mounted
                else SparkFiles.get(name)
            )
            with pa.memory_map(path) as mapped_file:
                batch, indices = pa.ipc.open_file(mapped_file).get_batch(
                    0
                ), np.flatnonzero(shards == shard)
                keys = batch["digest"].to_numpy()
                low, high = (
                    np.searchsorted(keys, digests[indices], side)
                    for side in ("left", "right")
                )
                indices, hits = np.repeat(indices, high - low), batch.take(
                    concat_ranges(low, high - low)
                )
                is_match = pc.equal(hits["rule"], candidates.take(indices)).to_numpy(
                    zero_copy_only=False
                )
                is_rule[indices[is_match]] = True
                is_blocked[indices[is_match]] = hits["blocks"].to_numpy(
                    zero_copy_only=False
                )[is_match]
        return pa.array(is_blocked, mask=~is_rule)


def _write_shards(rules: DataFrame, folder: str, n_shards: int) -> list[str | None]:
    """Write one Arrow file per shard and return the file names, with None for empty shards."""
    build_id = uuid.uuid4().hex
    file_names = [f"rules-{build_id}-{shard}.arrow" for shard in range(n_shards)]

    def serialize_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, list[pa.Buffer]]]:
        if batch_list := list(batches):
            rows = pa.concat_batches(batch_list)
            name = file_names[rows["shard"][0].as_py()]
            batch = rows.drop_columns("shard")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write(batch)
            yield name, [sink.getvalue()]

    rule = concat("host", "path")
    hashed_df = rules.select(
        _digest(rule).alias("digest"), rule.alias("rule"), "blocks"
    )
    sharded_df = hashed_df.withColumn(
        "shard", pmod("digest", lit(n_shards)).cast("int")
    )
    sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "digest"
    )
    write_named_files(sorted_df, folder, serialize_shard, last_byte=_ARROW_MAGIC[-1:])
    non_empty_shards = {
        shard for (shard,) in sharded_df.select("shard").distinct().collect()
    }
    return [
        name if shard in non_empty_shards else None
        for shard, name in enumerate(file_names)
    ]


def build_rule_index(
    rules: DataFrame, folder: str, rules_per_shard: int = 2_000_000
) -> RuleIndex:
    """Build an index in `folder` from the ``host``, ``path`` and ``verdict`` of `rules`, using one task per shard.

    A null path is treated as empty and matches every path. If a rule appears with both verdicts, block takes
    precedence. Rules are dropped if they have no host, have a verdict other than allow or block, or cannot match any
    URL. Empty input produces an empty index.
    """
    folder = storage.shared(rules.sparkSession, folder)
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_matchable = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    valid_df = rules.where(is_matchable & col("verdict").isin(ALLOW, BLOCK))
    is_blocked = bool_or(col("verdict") == BLOCK).alias("blocks")
    deduped_df, stats = materialize_with_metrics(
        valid_df.groupBy(host.alias("host"), path.alias("path")).agg(is_blocked),
        n_rules=count("*"),
        label_counts=sort_array(collect_set(size(split("host", r"\.")))),
        path_lengths=sort_array(collect_set(length("path"))),
        longest_host=coalesce(F.max(length("host")), lit(0)),
    )
    manifest = {
        "shard_files": _write_shards(
            deduped_df, folder, stats.pop("n_rules") // rules_per_shard + 1
        ),
        **stats,
    }
    storage.write_json(f"{folder}/manifest.json", manifest)
    return RuleIndex(folder, **manifest)


def open_rule_index(spark: SparkSession, folder: str) -> RuleIndex:
    """Load the most recently built index from `folder`."""
    folder = storage.qualify_path(spark, folder)
    return RuleIndex(folder, **json.loads(storage.read_text(f"{folder}/manifest.json")))


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and that rule's ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties between rules of equal
    length go to the longer host. If no rule matches, the rule is null and the verdict is `default`.

    Each input row produces exactly one output row, even for very long or duplicate URLs, and no shuffle is needed.
    Existing columns with any of the four output names are replaced.
    """
    if not index.is_mounted:
        for name in filter(None, index.shard_files):
            pages.sparkSession.sparkContext.addFile(f"{index.folder}/{name}")

    @arrow_udf("array<boolean>")
    def probe_rules(digests: pa.Array, candidates: pa.Array) -> pa.Array:
        block_flags = index.probe(digests.flatten().to_numpy(), candidates.flatten())
        return to_list_array(
            block_flags, lengths_to_offsets(candidates.value_lengths().to_numpy())
        )

    def resolve_verdict(block_flags: Column) -> Column:
        match_index = (
            array_position(
                transform(block_flags, lambda flag: flag.isNotNull()), True
            ).cast("int")
            - 1
        )
        verdict = (
            when(match_index < 0, default)
            .when(get(block_flags, match_index), BLOCK)
            .otherwise(ALLOW)
        )
        return struct(
            get("candidates", match_index).alias("rule"), verdict.alias("verdict")
        )

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    base_df = pages.drop("host", "path", "rule", "verdict")
    parsed_df = base_df.select(
        struct("*").alias("row"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    candidates_df = with_computed_columns(
        parsed_df, candidates=index.candidates(col("host"), col("path"))
    )
    probed_df = candidates_df.withColumn(
        "answers", probe_rules(transform("candidates", _digest), "candidates")
    )
    resolved_df = probed_df.withColumn(
        "decision", bind_once(col("answers"), resolve_verdict)
    )
    return resolved_df.select("row.*", "host", "path", "decision.*")
