"""Cluster near-duplicate documents using BagMinHash signatures, LSH banding and exact verification.

Each document is represented as a bag (multiset) of lowercased word shingles. Two documents share an edge if the
weighted Jaccard similarity of their bags reaches the threshold, and a class is a connected component of that graph.

1. Documents with identical bags are collapsed into one *node*.
2. Nodes whose signatures match in a band share a bucket, and each is verified against that bucket's pivot.
3. The few buckets whose non-pivot nodes still span multiple classes are resolved exactly with prefix filtering.

Only verified edges are used, bucket sizes are not capped, and no bucket is expanded into all its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    xxhash64,
)

from roofatlas.llm.arrays import (
    apply_in_slices,
    to_list_array,
    owners,
    concat_ranges,
    rebatch_by_bytes,
    run_offsets,
)
from roofatlas.llm.bag_minhash import compute_band_keys, compute_signatures
from roofatlas.llm.frames import with_document_key
from roofatlas.llm.words import GOLDEN_GAMMA, CASE_INSENSITIVE, Words
from roofatlas.operators.components import find_component_representatives
from roofatlas.operators.computed import with_computed_columns
from roofatlas.operators.lookup import Lookup, salted_join, with_group_aggregates
from roofatlas.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Prevents floating-point rounding from tightening a bound.
_EPSILON = 1e-6
# Probes per element in the first pass over the unresolved nodes, and the growth factor for each later pass.
_FIRST_PROBES, _PROBE_GROWTH = 16, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH parameters. With the defaults, a pair at the threshold shares no bucket with probability ~3e-6."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 5


def _sorted_shingles(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingles sorted within each text, the text offsets, and the offsets of runs of equal shingles."""
    shingles, _, offsets = Words.of(texts, CASE_INSENSITIVE).shingles(length)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    return shingles, offsets, run_offsets(shingles, owners(offsets))


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets, runs = _sorted_shingles(texts, similarity.shingle_words)
    signature_size = similarity.n_bands * similarity.band_size
    signatures = compute_signatures(
        owners(offsets)[runs[:-1]],
        shingles[runs[:-1]],
        np.diff(runs),
        len(texts),
        signature_size,
    )
    buckets = to_list_array(
        compute_band_keys(signatures, similarity.n_bands).ravel(),
        np.arange(len(offsets)) * similarity.n_bands,
    )
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [digests, np.diff(offsets), buckets], ["digest", "weight", "buckets"]
    )


def _sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``key`` with its bag's ``digest``, total ``weight`` and LSH ``buckets``."""

    @arrow_udf("digest binary, weight long, buckets array<long>")
    def sketch(column: pa.Array) -> pa.Array:
        return apply_in_slices(partial(_compute_sketches, similarity), column)

    return texts.select("key", sketch("text").alias("sketch")).select("key", "sketch.*")


def _build_shingle_bags(texts: DataFrame, length: int) -> DataFrame:
    """Return each ``node`` with its ``bag`` as a set. Repeated shingles are numbered to preserve multiset overlap."""

    def encode_as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, offsets, runs = _sorted_shingles(batch["text"], length)
            elements = (
                shingles
                + concat_ranges(0, np.diff(runs)).view(np.uint64) * GOLDEN_GAMMA
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "bag": to_list_array(elements.view(np.int64), offsets),
                }
            )

    return (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(encode_as_sets, "node long, bag array<long>")
    )


def _assign_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Return each non-pivot ``node`` of each ``bucket`` with the bucket's ``pivot``.

    Half of the buckets pick their lowest-weight node, which is the most similar to nodes that only share a common
    passage. The rest pick at random, so their pivot is likely to be in their largest cluster of duplicates.
    """
    entries = nodes.select(
        "node",
        "weight",
        xxhash64("digest").alias("chance"),
        explode("buckets").alias("bucket"),
    )
    rank = shiftleft(col("weight") * pmod("bucket", lit(2)), 32) + shiftrightunsigned(
        "chance", 32
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), min_by("node", rank).alias("pivot")
    )
    return (
        Lookup.of(buckets.where("n > 1").drop("n"))
        .join(entries.drop("chance"), ["bucket"])
        .where("node != pivot")
    )


def _build_pivot_pairs(
    members: DataFrame, candidates: Lookup, threshold: float
) -> DataFrame:
    """Return the distinct pairs of node ``a`` and pivot ``b`` whose weight ratio reaches the threshold."""
    pairs = members.groupBy(least("node", "pivot"), greatest("node", "pivot")).agg(
        min_by("node", "pivot").alias("a"),
        min_by("weight", "pivot").alias("own"),
        F.min("pivot").alias("node"),
    )
    passes_size_filter = least("own", "weight") / greatest("own", "weight") >= threshold
    return (
        candidates.join(pairs, ["node"])
        .where(passes_size_filter)
        .select("a", col("node").alias("b"))
    )


def _verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Keep the materialized (``a``, ``b``) pairs whose Jaccard similarity reaches `threshold`. ``b`` may be skewed."""
    bags_a, bags_b = (
        bags.select("node", "bag").toDF(side, f"bag_{side}") for side in "ab"
    )
    with_a = pairs.join(bags_a.hint("merge"), "a")
    joined = salted_join(
        with_a,
        bags_b,
        ["b"],
        sample_keys=lambda fraction: pairs.sample(fraction, seed=0),
    )
    with_overlap = with_computed_columns(
        joined, shared=size(array_intersect("bag_a", "bag_b"))
    )
    union_size = size("bag_a").cast("long") + size("bag_b") - col("shared")
    return with_overlap.where(col("shared") / union_size >= threshold).select(
        *pairs.columns
    )


def _relabel_classes(rows: DataFrame, representatives: Lookup) -> DataFrame:
    """Replace each ``class`` with its component representative, if it has one."""
    joined = representatives.renamed("class", "leader").join(rows, ["class"], "left")
    return joined.withColumn("class", coalesce("leader", "class")).select(*rows.columns)


def _build_prefix_index(unresolved: DataFrame, threshold: float) -> DataFrame:
    """Index each node's prefix: the elements that could be the rarest it shares with a similar node of another class.

    Starting from such an element, at most ``rest`` elements can overlap, which bounds a match's weight by ``reach``.
    """
    weight = size("bag").alias("weight")
    elements = (
        unresolved.select("node", "class", weight, "bag")
        .withColumn("element", explode("bag"))
        .drop("bag")
    )
    is_mixed = (F.min("class") != F.max("class")).alias("is_mixed")
    mixed_elements = (
        elements.groupBy("element")
        .agg(F.count("*").alias("n"), is_mixed)
        .where("is_mixed")
        .drop("is_mixed")
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("n"), "element")
    )
    ranked = salted_join(elements, materialize(mixed_elements), ["element"]).withColumn(
        "rest", max_overlap + _EPSILON
    )
    max_match_weight = floor(
        col("rest") * (1 + threshold) / threshold - col("weight")
    ).alias("reach")
    in_prefix = col("rest") >= threshold * col("weight")
    return ranked.where(in_prefix).select(
        "element", "node", "class", "weight", max_match_weight
    )


def _select_probes(entries: DataFrame, n_probes: int) -> DataFrame:
    """Keep entries that can still match, flagging about `n_probes` per element and those outside its largest class."""
    bounds = F.min("weight").alias("weight"), F.max("reach").alias("reach")
    class_stats = entries.groupBy("element", "class").agg(
        F.count("*").alias("n"), *bounds
    )
    element_stats = class_stats.groupBy("element").agg(
        max_by("class", "n").alias("largest"),
        F.count("*").alias("n_classes"),
        F.sum("n").alias("n_nodes"),
        F.min("weight").alias("least_weight"),
        F.max("reach").alias("most_reach"),
    )
    joined = Lookup.of(
        element_stats.where("n_classes > 1 and least_weight <= most_reach")
    ).join(entries, ["element"])
    is_outside = col("class") != col("largest")
    is_probe = pmod(xxhash64("node"), lit(1 << 40)) / (1 << 40) < n_probes / col(
        "n_nodes"
    )
    viable = joined.where("reach >= least_weight and weight <= most_reach")
    return viable.select(
        *entries.columns, is_outside.alias("is_outside"), is_probe.alias("is_probe")
    )


def _build_probe_pairs(entries: DataFrame) -> DataFrame:
    """Pair each probe with the nodes of other classes that share one of its elements and satisfy the weight bounds."""
    columns = ["element", "node", "class", "weight", "reach"]
    probes = (
        entries.where("is_probe")
        .select(columns)
        .toDF("element", "b", "class_b", "weight_b", "reach_b")
    )
    targets = entries.select(*columns, "is_probe").toDF(
        "element", "a", "class_a", "weight_a", "reach_a", "is_probe"
    )
    pairs = (
        Lookup.of(probes)
        .join(targets, ["element"])
        .where("class_a != class_b and (a < b or not is_probe)")
    )
    return (
        pairs.where("weight_a <= reach_b and weight_b <= reach_a")
        .select("a", "b", "class_a", "class_b")
        .distinct()
    )


def _merge_linked_classes(
    classes: DataFrame, unresolved: DataFrame, threshold: float
) -> DataFrame:
    """Merge classes connected by an edge among the materialized `unresolved` rows (``node``, ``class``, ``bag``).

    Each probe is compared with all its candidate matches and then removed from the index. Classes are merged after each
    pass, so a large cluster absorbs its remaining nodes after only a few of its members have been used as probes.
    """
    entries = materialize(_build_prefix_index(unresolved, threshold))
    for n_passes in count():
        flagged, metrics = materialize_with_metrics(
            _select_probes(entries, _FIRST_PROBES * _PROBE_GROWTH**n_passes),
            waiting=count_if(col("is_outside") & ~col("is_probe")),
            probes=count_if("is_probe"),
        )
        entries = flagged.where("not is_probe").select(*entries.columns)
        if metrics["probes"]:
            edges = _verified(
                materialize(_build_probe_pairs(flagged)), unresolved, threshold
            )
            edges, n_edges = materialize_with_count(
                edges.select("class_a", "class_b").toDF("a", "b")
            )
            if n_edges:
                representatives = find_component_representatives(edges)
                classes = _relabel_classes(classes, representatives)
                entries = _relabel_classes(entries, representatives)
        if not metrics["waiting"]:
            return classes


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``key``, ``digest`` and ``class`` of each node that shares a bucket with another node."""
    members = materialize(_assign_bucket_pivots(nodes))
    paired_nodes = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidates = Lookup.of(nodes.drop("buckets").join(paired_nodes, "node"))
    bags = materialize(
        _build_shingle_bags(candidates.join(texts, ["key"]), similarity.shingle_words)
    )
    pairs = materialize(_build_pivot_pairs(members, candidates, similarity.threshold))
    representatives = find_component_representatives(
        materialize(_verified(pairs, bags, similarity.threshold))
    )
    classes, members = (
        _relabel_classes(df.withColumn("class", col("node")), representatives)
        for df in (candidates.rows, members)
    )

    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("class") != F.max("class")).alias("is_mixed"))
        .where("is_mixed")
    )
    unresolved = (
        Lookup.of(mixed_buckets.select("bucket"))
        .join(members, ["bucket"], "semi")
        .select("node", "class")
        .distinct()
    )
    return _merge_linked_classes(
        classes,
        materialize(Lookup.of(unresolved).join(bags, ["node"])),
        similarity.threshold,
    )


def _assign_representatives(
    docs: DataFrame, similarity: SimilarityConfig, how: str
) -> DataFrame:
    """Return each row's ``key`` and the minimum key of its class as ``keeper``. An inner join skips most singletons."""
    texts = with_document_key(docs.select("doc_id", "text")).select("key", "row.text")
    sketches = materialize(_sketch_texts(texts, similarity))
    min_aggs = (F.min(name).alias(name) for name in ("key", "weight", "buckets"))
    bags = sketches.groupBy("digest").agg(
        *min_aggs, (F.count("*") > 1).alias("has_copies")
    )
    # The generated node ids are nondeterministic, so materialize them before anything depends on them.
    nodes = materialize(bags.withColumn("node", monotonically_increasing_id()))
    clustered = with_group_aggregates(
        _cluster_nodes(nodes, texts, similarity), ["class"], keeper=F.min("key")
    )
    representatives = clustered.select("digest", "keeper").union(
        nodes.where("has_copies").select("digest", "key")
    )
    representatives = Lookup.of(
        representatives.groupBy("digest").agg(F.min("keeper").alias("keeper"))
    )
    rows = representatives.join(sketches.select("key", "digest"), ["digest"], how)
    return rows.select("key", coalesce("keeper", "key").alias("keeper"))


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the minimum id in its near-duplicate class as ``class_id``.

    Texts are split on ASCII whitespace. A text shorter than one shingle forms a single shingle, and long texts are not
    truncated. All texts without words, including nulls, form one class. Each input row produces one output row and is
    classified by its own text, even if its id is duplicated or null; ``class_id`` is null only if every id in the class
    is null. An empty input produces an empty result, and other columns are ignored.
    """
    return _assign_representatives(docs, similarity, "left").select(
        "key.doc_id", col("keeper.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id from each of the `near_duplicate_classes`.

    All columns are preserved, regardless of their names.
    """
    is_representative = (col("key") == col("keeper")).alias("stays")
    key_counts = (
        _assign_representatives(docs, similarity, "inner")
        .groupBy("key", is_representative)
        .count()
    )
    affected_keys = Lookup.of(key_counts.where("count > 1 or not stays").drop("count"))
    deduplicated = affected_keys.join(with_document_key(docs), ["key"], "anti")
    repeated_keys = Lookup.of_stored(affected_keys.rows.where("stays"))
    if not repeated_keys.is_empty:
        deduplicated = deduplicated.union(
            repeated_keys.join(with_document_key(docs), ["key"], "semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")
