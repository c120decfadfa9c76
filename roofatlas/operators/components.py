"""Connected components of an undirected graph of any size and diameter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from roofatlas.operators.lookup import Lookup, with_group_aggregates
from roofatlas.scratch import materialize, materialize_with_count


def _select_representatives(edges: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Select each node's representative (``leader``): the node with the smallest hash of itself and its neighbours."""
    node_pairs = array(
        *(
            struct(col(x).alias("node"), col(y).alias("other"))
            for x in "ab"
            for y in "ab"
        )
    )
    adjacency_df = edges.select(*by, inline(node_pairs))
    return adjacency_df.groupBy(*by, "node").agg(
        min_by("other", xxhash64(lit(seed), "other")).alias("leader")
    )


def _contract_edges(
    edges: DataFrame, representatives: Lookup, by: list[str]
) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = representatives.join(
            edges.withColumnRenamed(endpoint, "node"), [*by, "node"]
        ).drop("node")
        edges = edges.withColumnRenamed("leader", endpoint)
    return (
        edges.where("a != b")
        .select(*by, least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _resolve_representatives(mappings: Sequence[Lookup], by: list[str]) -> Lookup:
    """Resolve each node's final representative. The mappings shrink quickly, so most are joined in a single pass."""
    resolved_df = mappings[0].rows
    for mapping in mappings[1:]:
        joined_df = mapping.renamed(*by, "leader", "next").join(
            resolved_df, [*by, "leader"], "left"
        )
        resolved_df = joined_df.select(
            *by, "node", coalesce("next", "leader").alias("leader")
        )
        resolved_df = resolved_df if mapping.is_small else materialize(resolved_df)
    return Lookup.of(resolved_df) if mappings[1:] else mappings[0]


def find_component_representatives(edges: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Map each ``node`` in the materialized `edges` (columns ``a`` and ``b``) to its component's ``leader``.

    Nodes are 64-bit integers, and each `by` group is a separate graph. The graph is contracted until no edges remain,
    by merging nodes into randomly chosen neighbours (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each new random ordering removes a constant fraction of the nodes, even in a long chain; using
    each ordering twice also collapses a star graph of any size.
    """
    by, mappings, has_edges = list(by), [], True
    while has_edges:
        mappings.append(
            Lookup.of(_select_representatives(edges, by, seed=len(mappings) // 2))
        )
        edges, has_edges = materialize_with_count(
            _contract_edges(edges, mappings[-1], by)
        )
    return _resolve_representatives(mappings, by)


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``component``, the smallest node id in each row's component. See `find_component_representatives`."""
    representatives = find_component_representatives(
        materialize(edges.select(*by, "a", "b")), by
    ).rows
    labels = with_group_aggregates(
        representatives, [*by, "leader"], component=F.min("node")
    )
    labels = Lookup.of(labels.select(*by, col("node").alias(node_col), "component"))
    return labels.join(nodes, [*by, node_col], "left").withColumn(
        "component", coalesce("component", node_col)
    )
