"""Cover trees and dual-tree maximum inner product search for a single block of vectors (Curtin and Ram, 2014)."""

from functools import cached_property

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Cap the branching factor because, in high dimensions, nearly all points are at least half a radius apart.
_MOST_CHILDREN = 8

# Keep leaves large enough to be scored efficiently with a single matrix multiplication.
QUERY_LEAF_ROWS = 64
DATA_LEAF_ROWS = 256


def covering_net(
    points: np.ndarray, seed_idx: int, scale: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-point sampling until all points are within ``scale`` of one, up to ``max_centres``.

    Returns the centre indices and each point's nearest-centre label. The distance between any two centres is at least
    the largest distance from a point to its assigned centre.
    """
    centre_indices = [seed_idx]
    labels = np.zeros(len(points), np.intp)
    min_distances = np.linalg.norm(points - points[seed_idx], axis=1)
    while len(centre_indices) < max_centres and min_distances.max() > scale:
        centre_indices.append(int(min_distances.argmax()))
        distances = np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        labels[distances < min_distances] = len(centre_indices) - 1
        min_distances = np.minimum(min_distances, distances)
    return centre_indices, labels


class Node:
    """A cover tree node with a bounding ball centred on one of its points. Children are built lazily."""

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        members: np.ndarray | None = None,
        centre_idx: int = 0,
    ):
        self._points = points
        self._leaf_rows = leaf_size
        self._centre_place = centre_idx
        self.members = np.arange(len(points)) if members is None else members
        self.centre = points[centre_idx]
        self.radius = np.linalg.norm(points[self.members] - self.centre, axis=1).max()

    @cached_property
    def children(self) -> list["Node"]:
        """Child nodes covering this node's points at the next scale. The first child shares this node's centre."""
        if len(self.members) <= self._leaf_rows:
            return []
        if self.radius == 0:
            halves = np.array_split(self.members, 2)
            return [
                Node(self._points, self._leaf_rows, half, half[0]) for half in halves
            ]
        seed_idx = int(np.searchsorted(self.members, self._centre_place))
        centre_indices, labels = covering_net(
            self._points[self.members], seed_idx, self.radius / 2, _MOST_CHILDREN
        )
        return [
            Node(
                self._points,
                self._leaf_rows,
                self.members[labels == label],
                self.members[centre_idx],
            )
            for label, centre_idx in enumerate(centre_indices)
        ]

    def leaves(self) -> list["Node"]:
        """Return the leaf nodes of this subtree."""
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children)
        return [node for node in nodes if not node.children]

    def best_possible(
        self, centres: np.ndarray, radii: np.ndarray | float
    ) -> np.ndarray:
        """Return an upper bound on the inner product between this node's points and any point in each given ball.

        The bound includes a margin for floating-point rounding error.
        """
        centre_norm = np.linalg.norm(self.centre)
        other_norms = np.linalg.norm(centres, axis=-1)
        norm_bound = (centre_norm + self.radius) * (other_norms + radii)
        return np.maximum(
            centres @ self.centre
            + norm_bound
            - centre_norm * other_norms
            + 1e-9 * norm_bound,
            float(LOWEST),
        )


def exact_scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued float64 vectors, clamped to the int64 range."""
    if np.abs(queries).sum(axis=1).max() * np.abs(data).max() < 2**53:
        return (queries @ data.T).astype(np.int64)
    to_python_int = np.vectorize(int, otypes=[object])
    return np.clip(
        to_python_int(queries) @ to_python_int(data).T, LOWEST, HIGHEST
    ).astype(np.int64)


def dual_tree_search(
    queries: np.ndarray,
    data: np.ndarray,
    k: int,
    thresholds: np.ndarray,
    excluded_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top ``k`` data rows for each query that score at or above its threshold.

    Returns query indices, data indices and scores, with ties broken by the lower data index. ``excluded_idx`` holds the
    index of a data row to skip for each query, or -1 for none. A node pair is pruned when its upper bound is below the
    lowest threshold in the query node. Each threshold rises to its query's kth-best score as matches are found.
    """
    thresholds = thresholds.copy()
    top_scores = np.full((len(queries), k), LOWEST)
    top_indices = np.full((len(queries), k), len(data))

    def update_top_k(query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        scores = exact_scores(queries[query_idx], data[data_idx])
        rows, cols = np.nonzero(
            (scores >= thresholds[query_idx, None])
            & (data_idx != excluded_idx[query_idx, None])
        )
        all_query_idx = np.concatenate([query_idx.repeat(k), query_idx[rows]])
        all_scores = np.concatenate([top_scores[query_idx].ravel(), scores[rows, cols]])
        all_data_idx = np.concatenate([top_indices[query_idx].ravel(), data_idx[cols]])
        order = np.lexsort((all_data_idx, ~all_scores, all_query_idx))
        top_k = order[
            np.searchsorted(all_query_idx[order], query_idx)[:, None] + np.arange(k)
        ]
        top_scores[query_idx], top_indices[query_idx] = (
            all_scores[top_k],
            all_data_idx[top_k],
        )
        thresholds[query_idx] = np.maximum(
            thresholds[query_idx], top_scores[query_idx, -1]
        )

    stack = [(Node(queries, QUERY_LEAF_ROWS), Node(data, DATA_LEAF_ROWS))]
    while stack:
        query_node, data_node = stack.pop()
        if (
            query_node.best_possible(data_node.centre, data_node.radius)
            < thresholds[query_node.members].min()
        ):
            continue
        if query_node.children and (
            query_node.radius > data_node.radius or not data_node.children
        ):
            stack.extend((child, data_node) for child in query_node.children)
        elif data_node.children:
            children_by_score = sorted(
                data_node.children, key=lambda child: child.centre @ query_node.centre
            )
            stack.extend((query_node, child) for child in children_by_score)
        elif (
            active := data_node.best_possible(queries[query_node.members], 0)
            >= thresholds[query_node.members]
        ).any():
            update_top_k(query_node.members[active], data_node.members)
    has_match = top_indices < len(data)
    return np.nonzero(has_match)[0], top_indices[has_match], top_scores[has_match]
