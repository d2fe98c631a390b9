"""Distributed computation of a graph's connected components from its edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.rows import checkpoint_rows, checkpoint_step

# Task output schema: one row per node for which the task found an edge.
LINK_SUMMARY_SCHEMA = "node bigint, parent bigint, links bigint"


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``num_nodes - 1``, using union-find."""
    roots = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def summarise_links(
    ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce a task's edges, given as indices into ``ids``, to one row per linked node.

    The output preserves connectivity, and ``links`` is the sum of the ``weights`` of a node's neighbours.
    """
    degrees = np.bincount(left, weights[right], len(ids)) + np.bincount(
        right, weights[left], len(ids)
    )
    summary = {
        "node": ids,
        "parent": ids[_find_roots(len(ids), left, right)],
        "links": degrees.astype(np.int64),
    }
    return pa.table(summary).filter(degrees > 0)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["node"], batch["parent"]]) for batch in batches]:
        ids, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        parents = ids[_find_roots(len(ids), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": ids, "parent": parents}).filter(ids != parents)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Repartition edges by node and contract each partition-local component to a star rooted at its smallest node."""
    return checkpoint_rows(
        edges.repartition("node").mapInArrow(
            _contract_partition, "node bigint, parent bigint"
        )
    )


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    edges = stars.union(stars.select("parent", "parent"))
    return (
        edges.groupBy("node")
        .agg(F.expr("min(parent) < max(parent) AS torn"))
        .filter("torn")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has the columns ``node`` and ``parent``. Each iteration contracts the partitions and applies pointer
    jumping, so paths shrink geometrically. Rows are never grouped by component, which avoids skew from large ones.
    """

    def run_until_converged() -> DataFrame:
        stars = _contract_edges(
            edges.select("node", "parent").filter("node != parent").distinct()
        )
        while not _has_converged(stars):
            min_parents = checkpoint_rows(
                stars.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
            )
            jumped = stars.join(min_parents, "parent", "left").selectExpr(
                "node", "coalesce(grandparent, parent) AS parent"
            )
            stars = _contract_edges(jumped.distinct())
        return stars.distinct().withColumnRenamed("parent", "component")

    return checkpoint_step(edges.sparkSession, run_until_converged)
