"""Test that tree learners match recursive reference implementations, regardless of partitioning."""

import pickle

import numpy as np
import pytest

from barcast.cluster.limits import TREE_TASK_ROWS
from barcast.ml import classifiers
from barcast.ml.examples import Batch
from barcast.ml.losses import sigmoid
from barcast.ml.trees.boosting_steps import BoostingParams, TreeStructure, Shard
from tests.support import make_examples, to_pandas


def make_nonlinear_dataset(count, seed=0):
    """Generate inputs with tied values, a constant column and duplicate rows, plus nonlinear labels."""
    rng = np.random.default_rng(seed)
    inputs = np.column_stack(
        [rng.normal(size=(count, 2)), rng.integers(4, size=count), np.ones(count)]
    )
    inputs[-10:] = inputs[0]
    return inputs, 3 * np.abs(inputs[:, 0]) + inputs[:, 1] * inputs[:, 2] + rng.normal(
        0, 0.3, count
    )


def brute_force_best_split(inputs, thresholds, mask, score):
    """Return the gain and left-child row mask of the best split, found by exhaustive search."""
    left_masks = [
        mask & (values <= edge)
        for values, edges in zip(inputs.T, thresholds, strict=True)
        for edge in edges
    ]
    return max(
        (
            (score(left) + score(mask & ~left) - score(mask), left)
            for left in left_masks
        ),
        key=lambda x: x[0],
    )


def reference_boosted_tree(inputs, edges, gradient, hessian, params):
    def soft_threshold(mask):
        return np.sign(gradient @ mask) * max(abs(gradient @ mask) - params.l1, 0)

    def score_node(mask):
        return (
            soft_threshold(mask) ** 2 / (hessian @ mask + params.l2)
            if hessian @ mask >= 1
            else -np.inf
        )

    def grow_tree(mask, depth):
        gain, left = (
            brute_force_best_split(inputs, edges, mask, score_node)
            if depth < params.depth
            else (0, None)
        )
        if gain > 1e-9:
            return grow_tree(left, depth + 1) + grow_tree(mask & ~left, depth + 1)
        return mask * -soft_threshold(mask) / (hessian @ mask + params.l2)

    return params.learning_rate * grow_tree(np.ones(len(inputs), bool), 0)


@pytest.mark.parametrize("is_classifier", [False, True])
def test_boosting_matches_regularised_newton_steps(is_classifier):
    inputs, labels = make_nonlinear_dataset(300)
    labels = sigmoid(labels - 2) if is_classifier else labels
    params = BoostingParams(
        trees=4, depth=3, learning_rate=0.5, l1=0.5, l2=1.5, is_classifier=is_classifier
    )
    shard = Shard.of(
        Batch(
            np.arange(300),
            np.arange(300, dtype=np.uint64),
            np.ones(300),
            labels,
            inputs,
        )
    )

    margins = np.full(
        300,
        np.log(labels.mean() / (1 - labels.mean())) if is_classifier else labels.mean(),
    )
    for _ in range(params.trees):
        predictions = sigmoid(margins) if is_classifier else margins
        hessian = predictions * (1 - predictions) if is_classifier else np.ones(300)
        margins = margins + reference_boosted_tree(
            inputs, shard.edges, predictions - labels, hessian, params
        )
    np.testing.assert_allclose(shard.boost(params).margins(inputs), margins)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, *make_nonlinear_dataset(1500), np.arange(1500) % 4)


def test_identical_inputs_exceeding_task_limit_form_one_leaf(spark, set_limit):
    set_limit(TREE_TASK_ROWS, 50)
    inputs = np.concatenate([np.zeros(300), np.arange(1.0, 101)])[:, None]
    labels = np.concatenate([np.arange(300) % 2, np.ones(100)]).astype(np.int32)
    actual = to_pandas(
        classifiers.tree_classifier(
            make_examples(spark, inputs, labels, np.ones(400, int))
        ),
        "bar_id",
    )
    assert list(actual.up_probability) == [0.5] * 300 + [1] * 100
    assert list(actual.prediction) == [0] * 300 + [1] * 100


@pytest.mark.parametrize(("depth", "rows"), [(1, 1), (5, 301), (9, 1003), (3, 0)])
def test_ensemble_scoring_exactly_matches_per_tree_scoring(depth, rows):
    inputs, labels = make_nonlinear_dataset(1003)
    shard = Shard.of(
        Batch(
            np.arange(1003),
            np.arange(1003, dtype=np.uint64),
            np.ones(1003),
            labels,
            inputs,
        )
    )
    model = shard.boost(BoostingParams(trees=20, depth=depth))
    test_inputs = inputs[:rows].copy()
    test_inputs[5:6], test_inputs[6:7] = np.nan, np.inf
    expected = np.full(rows, model.base)
    for *splits, leaf_values in zip(*model[1:], strict=True):
        expected += leaf_values[
            TreeStructure(*splits).route(np.ascontiguousarray(test_inputs.T))
        ]
    np.testing.assert_array_equal(model.margins(test_inputs), expected)
