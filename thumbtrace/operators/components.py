"""Connected components by graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` that has an edge `(a, b)` to another node with its `component`, the smallest reachable node.

    Each iteration merges every node into the minimum of itself and its neighbours, until no edges remain. Ordering by
    value collapses stars and cliques immediately. Every third iteration orders by hash instead, which shrinks any graph
    by a constant factor, so even a long chain converges in O(log n) iterations. Each iteration is one aggregation and
    two lookup joins, and never collects a node's neighbours.
    """
    mappings = []
    edges, edge_count = scratch.keep_counted(_normalize_edges(edges))
    while edge_count:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        min_by_hash = F.min(struct(xxhash64(lit(len(mappings)), "other"), "other"))[
            "other"
        ]
        representative = min_by_hash if len(mappings) % 3 == 2 else F.min("other")
        mapping = scratch.keep(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        edges, edge_count = scratch.keep_counted(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        mappings.append(mapping)

    # Compose the mappings in reverse so each join is only as large as the graph was at that iteration.
    components = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    if len(mappings) < 2:
        return components.select("node", "component")
    # After a hash-ordered iteration, a component's label may not be its smallest node, so relabel it.
    components = scratch.keep(components)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_safe_join(components, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `mapping`, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr("component AS _merged", f"node AS {column}")
    return (
        skew_safe_join(df, lookup, column)
        .withColumn(column, coalesce("_merged", column))
        .drop("_merged")
    )
