"""Connected components of an edge DataFrame, computed by iterative graph contraction."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.operators.joins import lookup_join
from tabsift.runtime import stage

# A fixed node ordering contracts star graphs within two steps; periodic reordering shortens long chains.
STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its component ``label``, given edges between columns ``a`` and ``b``.

    Each iteration merges every node into the lowest-ordered of itself and its neighbours, then relabels the edges.
    With random orderings this converges in O(log n) iterations (Bögeholz, Brand and Todor, 2020). An iteration
    is one aggregation with map-side combine and two salted joins, so no task collects a node's adjacency list.
    """
    mappings = []
    edges = _stage_distinct_edges(edges)
    while not mappings or not edges.isEmpty():
        order = len(mappings) // STEPS_PER_ORDER
        min_endpoint = F.least(_node_priority("a", order), _node_priority("b", order))
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        mappings.append(
            stage(candidates.groupBy("node").agg(F.min("first")["node"].alias("label")))
        )
        edges = _stage_distinct_edges(
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = stage(relabel(mapping, "label", labels))
    return labels


def relabel(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``col_name`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(col_name), F.col("label").alias("_label")
    )
    return (
        lookup_join(df, lookup, col_name, "left")
        .withColumn(col_name, F.coalesce("_label", col_name))
        .drop("_label")
    )


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per node, to its component's minimum node, so a task never emits all pairs."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _node_priority(col_name: str, order: int) -> Column:
    sort_key = F.xxhash64(col_name, F.lit(order)) if order else F.lit(0)
    return F.struct(sort_key.alias("ticket"), F.col(col_name).alias("node"))


def _stage_distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return stage(
        non_loop_edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()
    )
