"""Connected components by graph contraction, with an iteration count logarithmic in the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.operators.joins import lookup
from unstick.sources.workspace import materialize


def with_component(df: DataFrame, node: str, link: str) -> DataFrame:
    """Add `component`, the representative node of the row's connected component.

    `node` values are connected when they share a `link` value. A null link adds no edge, and a null node gets a
    null component. `df` is read three times, so materialize it if it is expensive to compute.
    """
    # Connect each node to one anchor per link to keep the edge count linear; all pairs would be quadratic.
    anchors = df.groupBy(link).agg(
        F.min(node).alias("anchor"), F.max(node).alias("other")
    )
    anchor_edges = lookup(df, anchors.filter("anchor <> other"), [link], "inner")
    labels = _label_nodes(
        anchor_edges.selectExpr(f"{node} AS a", "anchor AS b"), seed=0
    )
    return relabel(df.withColumn("component", F.col(node)), "component", labels)


def _label_nodes(edges: DataFrame, seed: int) -> DataFrame | None:
    """Return component labels as (node, label) for all non-isolated nodes, or None if there are none."""
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.isEmpty():
        return None
    labels = materialize(merge_neighbours(edges, seed))
    contracted = relabel(relabel(edges, "a", labels), "b", labels)
    return relabel(labels, "label", _label_nodes(contracted, seed + 1))


def merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-ranked neighbour, or with that neighbour's lowest if it ranks lower.

    A star contracts in one iteration and a path shrinks to about a third. Nodes are ranked by a hash reseeded
    on each iteration, because consecutive ids along a path would shorten it by only two nodes at a time.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    rank = F.expr(
        f"named_struct('hash', xxhash64({seed}, neighbour), 'node', neighbour)"
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(F.min(rank).alias("near"))
    second_hops = min_neighbours.selectExpr("node AS neighbour", "near AS far")
    two_hop_paths = lookup(
        min_neighbours.withColumn("neighbour", F.col("near.node")),
        second_hops,
        ["neighbour"],
    )
    return two_hop_paths.selectExpr("node", "least(near, far).node AS label")


def relabel(df: DataFrame, column: str, labels: DataFrame | None) -> DataFrame:
    """Map the nodes in `column` through the (node, label) table, leaving unlabelled nodes unchanged."""
    if labels is None:
        return df
    labelled = lookup(
        df, labels.selectExpr(f"node AS {column}", "label AS _label"), [column]
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
