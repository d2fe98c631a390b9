"""Gradient boosting steps that run on a single shard of the training data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from barcast.ml.examples import Batch, uniform
from barcast.ml.losses import sigmoid
from barcast.ml.splits import SEED

# Number of quantile bins per feature that a shard uses for split candidates.
BINS = 64

# Minimum sum of hessians in a child node. Under squared error, this equals one row.
MIN_CHILD_WEIGHT = 1.0

# Splits within this factor of the best score are tied and the first is chosen, so rounding cannot affect the choice.
_TIE_TOLERANCE_FACTOR = 1 - 1e-10

# Approximate limit on split evaluations per batch of trees. Each result takes one bit.
_MAX_SPLIT_EVALS_PER_BATCH = 2**23


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. The objective is log loss if ``is_classifier``, otherwise squared error."""

    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    row_sample: float = 1.0
    column_sample: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    is_classifier: bool = False

    def base(self, mean_label: float) -> float:
        """Return the base margin, before any tree is added."""
        positive_rate = np.clip(mean_label, 1e-6, 1 - 1e-6)
        return float(
            np.log(positive_rate / (1 - positive_rate))
            if self.is_classifier
            else mean_label
        )

    def _pull(self, sums: np.ndarray) -> np.ndarray:
        return (
            sums.real - np.minimum(np.maximum(sums.real, -self.l1), self.l1)
            if self.l1
            else sums.real
        )

    def leaves(self, sums: np.ndarray) -> np.ndarray:
        """Return leaf values (regularised Newton steps) from gradient (real) and hessian (imaginary) sums."""
        return -self.learning_rate * self._pull(sums) / (sums.imag + max(self.l2, 1e-9))

    def worth(self, sums: np.ndarray) -> np.ndarray:
        """Score the loss reduction achieved by the leaf values for these sums."""
        return self._pull(sums) ** 2 / (sums.imag + max(self.l2, 1e-9))


class TreeStructure(NamedTuple):
    """A tree's splits in level order. A node without a split has an infinite threshold."""

    inputs: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def unsplit(cls, depth: int) -> TreeStructure:
        """Create a tree with no splits, which routes every row to its first leaf."""
        return cls(np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf))

    def route(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index of each sample in a matrix of shape ``(n_features, n_samples)``."""
        offsets = self.inputs * columns.shape[1]
        row_indices = np.arange(columns.shape[1])
        nodes = 1 + (columns[self.inputs[0]] > self.thresholds[0])
        for _ in range(len(self.inputs).bit_length() - 1):
            goes_right = columns.take(
                offsets.take(nodes) + row_indices
            ) > self.thresholds.take(nodes)
            nodes += nodes + 1 + goes_right
        return nodes - len(self.inputs)


def predict_leaf_indices(
    features: np.ndarray, thresholds: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return leaf indices for a batch of trees, equivalent to calling :meth:`TreeStructure.route` on each.

    Each distinct split is evaluated once over all rows, then the trees are traversed using the bit-packed results.
    """
    split_bits = np.zeros((*features.shape, (columns.shape[1] + 7) // 8), np.uint8)
    for feature in np.unique(features):
        unique_thresholds, inverse = np.unique(
            thresholds[features == feature], return_inverse=True
        )
        split_bits[features == feature] = np.packbits(
            columns[feature] > unique_thresholds[:, None], axis=1
        )[inverse]
    decisions = []
    leaves = np.zeros(
        (len(features), columns.shape[1]), np.min_scalar_type(features.shape[1])
    )
    for depth in range(features.shape[1].bit_length()):
        level = split_bits[:, 2**depth - 1 : 2 ** (depth + 1) - 1]
        for decision in decisions:
            left, right = np.split(level, 2, axis=1)
            level = left ^ ((left ^ right) & decision)
        decisions.append(level)
        leaves += leaves
        leaves += np.unpackbits(level[:, 0], axis=1, count=columns.shape[1])
    return leaves


def _iter_leaf_indices(
    features: np.ndarray, thresholds: np.ndarray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows' leaf indices for each tree, evaluating trees in batches to limit memory use."""
    batch_size = max(
        1, _MAX_SPLIT_EVALS_PER_BATCH // max(columns.shape[1] * features.shape[-1], 1)
    )
    for start in range(0, len(features), batch_size):
        yield from predict_leaf_indices(
            features[start : start + batch_size],
            thresholds[start : start + batch_size],
            columns,
        )


class BoostedModel(NamedTuple):
    """A base margin and an ensemble of trees, stored as one array row per tree."""

    base: float
    inputs: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(
        cls, base_margin: float, trees: Sequence[tuple[TreeStructure, np.ndarray]]
    ) -> BoostedModel:
        """Build a model from pairs of tree structure and leaf values."""
        return cls(
            base_margin,
            *map(
                np.array,
                zip(
                    *((*tree, leaf_values) for tree, leaf_values in trees), strict=True
                ),
            ),
        )

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the raw prediction for each row (log-odds for a classifier)."""
        columns = np.ascontiguousarray(inputs.T)
        margins = np.full(len(inputs), self.base)
        if len(inputs):
            for leaf_values, leaves in zip(
                self.leaves,
                _iter_leaf_indices(self.inputs, self.thresholds, columns),
                strict=True,
            ):
                margins += leaf_values.take(leaves)
        return margins

    def to_json(self) -> dict:
        """Serialise the model to a dict of plain Python values."""
        return {
            name: np.asarray(value).tolist() for name, value in self._asdict().items()
        }

    @classmethod
    def from_json(cls, data: dict) -> BoostedModel:
        """Deserialise a model from the output of :meth:`to_json`."""
        return cls(data["base"], *(np.array(data[name]) for name in cls._fields[1:]))


def _find_best_splits(params: BoostingParams, histograms: np.ndarray) -> np.ndarray:
    """Return each node's flat (feature, bin) index with the highest regularised gain, or -1 if no gain is positive."""
    stride = histograms[0].size
    is_candidate = histograms.imag != 0
    is_candidate[:, -1, -1] = True
    candidates = np.flatnonzero(is_candidate)
    cumulative = np.cumsum(histograms, axis=2, out=histograms)
    bounds = np.searchsorted(candidates, np.arange(0, histograms.size + 1, stride))
    totals = cumulative[:, -1, -1]
    starts = bounds[:-1]
    counts = bounds[1:] - bounds[:-1]
    left = cumulative.take(candidates)
    right = totals.repeat(counts) - left
    scores = params.worth(left) + params.worth(right)
    scores *= np.minimum(left.imag, right.imag) >= MIN_CHILD_WEIGHT
    cutoffs = np.maximum.reduceat(scores, starts) * _TIE_TOLERANCE_FACTOR
    best = np.flatnonzero(scores >= cutoffs.repeat(counts))
    return np.where(
        cutoffs > params.worth(totals),
        candidates[best[np.searchsorted(best, starts)]] % stride,
        -1,
    )


class Shard(NamedTuple):
    """A random subset of the training rows, stored by feature and binned by the shard's own quantiles."""

    draws: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    edges: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, batch: Batch) -> Shard:
        """Bin a training batch into a shard that can be reused across fits."""
        columns = np.ascontiguousarray(batch.inputs.T)
        quantiles = np.quantile(
            columns, np.arange(1, BINS) / BINS, axis=1, method="lower"
        )
        edges = np.column_stack([quantiles.T, np.full(len(columns), np.inf)])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, columns, strict=True)],
            np.uint8,
        )
        return cls(batch.draws, batch.labels, columns, edges, bins)

    def sampled(self, tree_index: int, fraction: float) -> np.ndarray:
        """Return a boolean mask of the rows sampled for a tree."""
        return (
            uniform(self.draws, np.random.default_rng([SEED, tree_index, 1])) < fraction
        )

    def derivatives(
        self, params: BoostingParams, tree_index: int, margins: np.ndarray
    ) -> np.ndarray:
        """Return each row's gradient (real) and hessian (imaginary) as a complex number, or 0 for unsampled rows."""
        preds = sigmoid(margins) if params.is_classifier else margins
        grad_hess = np.empty(len(margins), complex)
        grad_hess.real, grad_hess.imag = preds - self.labels, (
            preds * (1 - preds) if params.is_classifier else 1
        )
        if params.row_sample < 1:
            grad_hess *= self.sampled(tree_index, params.row_sample)
        return grad_hess

    def step(
        self,
        params: BoostingParams,
        tree: TreeStructure,
        grad_hess: np.ndarray,
        margins: np.ndarray,
    ) -> np.ndarray:
        """Return gradient and hessian sums per leaf, and update ``margins`` in place with shard-local leaf values."""
        leaves = tree.route(self.columns)
        sums = np.zeros(2**params.depth, complex)
        np.add.at(sums, leaves, grad_hess)
        margins += params.leaves(sums).take(leaves)
        return sums

    def steps(
        self,
        params: BoostingParams,
        first_tree: int,
        splits: tuple,
        margins: np.ndarray,
        sample_fn: Callable,
    ) -> np.ndarray:
        """Run the equivalent of :meth:`step` for each tree in the stacked ``splits``, numbered from ``first_tree``.

        ``sample_fn`` replaces :meth:`sampled` so that row samples can be shared across fits.
        """
        n_leaves = 2**params.depth
        sums = np.zeros((len(splits[0]), n_leaves), complex)
        for tree_index, (tree_sums, leaf_ids) in enumerate(
            zip(sums, _iter_leaf_indices(*splits, self.columns), strict=True),
            first_tree,
        ):
            # Offset unsampled rows into a duplicate set of leaves, which updates their margins but not the sums.
            if params.row_sample < 1:
                leaf_ids = leaf_ids + ~sample_fn(
                    tree_index, params.row_sample
                ) * np.min_scalar_type(2 * n_leaves - 1).type(n_leaves)
            leaves = leaf_ids.astype(np.intp)
            preds = sigmoid(margins) if params.is_classifier else margins
            tree_sums.real = np.bincount(leaves, preds - self.labels, n_leaves)[
                :n_leaves
            ]
            tree_sums.imag = np.bincount(
                leaves, preds * (1 - preds) if params.is_classifier else None, n_leaves
            )[:n_leaves]
            margins += np.concatenate([params.leaves(tree_sums)] * 2).take(
                leaves, mode="clip"
            )
        return sums

    def _best_shape(
        self, params: BoostingParams, tree_index: int, grad_hess: np.ndarray
    ) -> TreeStructure:
        """Build a tree from the splits with the highest regularised gain on this shard, using its sampled features."""
        shuffled = np.random.default_rng([SEED, tree_index]).permutation(
            len(self.columns)
        )
        features = np.sort(
            shuffled[: max(1, int(params.column_sample * len(shuffled)))]
        )
        sampled_rows = np.flatnonzero(grad_hess.imag)
        edges = self.edges[features]
        stride = len(features) * BINS
        # Flat (node, feature, bin) histogram indices for each row. Rows in finished nodes share a dummy histogram.
        cells = (
            self.bins[features].take(sampled_rows, axis=1)
            + BINS * np.arange(len(features))[:, None]
        )
        weights = np.tile(grad_hess.take(sampled_rows), len(features))
        rows = np.arange(len(sampled_rows))

        tree = TreeStructure.unsplit(params.depth)
        active_nodes = np.zeros(1, np.int64)
        slots = np.zeros(len(sampled_rows), np.int64)
        for _ in range(params.depth):
            histograms = np.zeros((len(active_nodes) + 1, len(features), BINS), complex)
            np.add.at(histograms.ravel(), cells.ravel(), weights)
            best = _find_best_splits(params, histograms)
            has_split = best >= 0
            has_split[-1] = False
            parents = active_nodes[has_split[:-1]]
            tree.inputs[parents], tree.thresholds[parents] = features[
                best[has_split] // BINS
            ], edges.take(best[has_split])

            goes_right = (
                cells.take((best // BINS * len(rows)).take(slots) + rows)
                > best.take(slots) + slots * stride
            )
            child_slots = np.where(
                has_split.repeat(2),
                np.cumsum(has_split.repeat(2)) - 1,
                2 * len(parents),
            )
            next_slots = child_slots.take(2 * slots + goes_right)
            active_nodes = (2 * parents[:, None] + (1, 2)).ravel()
            cells += (next_slots - slots) * stride
            slots = next_slots
        return tree

    def grow(
        self, params: BoostingParams, tree_indices: range, margins: np.ndarray
    ) -> Iterator[tuple[TreeStructure, np.ndarray]]:
        """Continue boosting from ``margins`` on this shard only, yielding each tree's structure and leaf sums."""
        for tree_index in tree_indices:
            grad_hess = self.derivatives(params, tree_index, margins)
            tree = self._best_shape(params, tree_index, grad_hess)
            yield tree, self.step(params, tree, grad_hess, margins)

    def boost(self, params: BoostingParams) -> BoostedModel:
        """Fit a complete model when this is the only shard, so no sums need to be aggregated across shards."""
        base_margin = params.base(self.labels.mean())
        trees = self.grow(
            params, range(params.trees), np.full(len(self.labels), base_margin)
        )
        return BoostedModel.of(
            base_margin, [(tree, params.leaves(sums)) for tree, sums in trees]
        )
