"""Connected components of a similarity graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unstick.operators.components import merge_neighbours, relabel
from unstick.sources.workspace import materialize


def connected_components(
    edges: DataFrame, max_task_edges: int, seed: int = 0
) -> DataFrame:
    """Return (node, label) for each node in an edge list (a, b) of long ids. Nodes in a component share a label.

    Each iteration uses joins to contract the graph by a constant factor. Once at most `max_task_edges` edges
    remain, a single task finishes in memory, as further iterations would only add overhead.
    """
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= max_task_edges:
        return materialize(
            edges.coalesce(1).mapInArrow(_label_in_memory, "node long, label long")
        )
    labels = materialize(merge_neighbours(edges, seed))
    contracted_edges = relabel(relabel(edges, "a", labels), "b", labels)
    return materialize(
        relabel(
            labels,
            "label",
            connected_components(contracted_edges, max_task_edges, seed + 1),
        )
    )


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: attach each edge's higher root to the lower and compress paths until convergence."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints].reshape(2, -1))[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})
