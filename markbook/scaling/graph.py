"""Iterative graph operations implemented with joins and aggregations."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.scaling.joins import SaltedTable
from markbook.scaling.scratch import materialize, materialize_with_metrics

_EDGES_PER_TASK = 20_000


class WeightedEdges:
    """Reusable weighted edges, defined by SQL expressions over a checkpointed table.

    High-degree sources are salted once; high-degree targets rely on map-side aggregation.
    """

    def __init__(
        self, df: DataFrame, source: str, target: str, weight: str, offset: str = "0D"
    ) -> None:
        edges = df.selectExpr(source, target, weight, offset)
        self._links = SaltedTable(
            edges.toDF("source", "target", "weight", "offset"), ["source"]
        )

    def push(self, node_values: DataFrame) -> DataFrame:
        """Propagate a ``value`` per ``node``, summing ``offset + weight * value`` per target."""
        return (
            self._links.join(node_values.selectExpr("node AS source", "value"))
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("sum(offset + weight * value) AS value"))
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that occurs in the edges ``(a, b)`` with its ``component``.

    Uses randomized contraction: each iteration merges every node into its first neighbour, itself
    included, in a new pseudo-random order. The graph shrinks by a constant fraction per iteration
    regardless of its diameter, so the iteration count is logarithmic (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The partition count shrinks with the graph.
    """
    mappings = []
    edges = edges.where("a != b").distinct()
    for seed in count():
        edges, (edge_count,) = materialize_with_metrics(edges, "count(*)")
        if not edge_count:
            break
        num_partitions = math.ceil(edge_count / _EDGES_PER_TASK)
        edges = edges.coalesce(num_partitions)
        mapping = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
            .groupBy("node")
            .agg(F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component"))
            .coalesce(num_partitions)
        )
        mappings.append(mapping)
        edges = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .where("a != b")
            .distinct()
            .coalesce(num_partitions)
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
    return labels
