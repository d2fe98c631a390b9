"""Test linear and kernel models against brute-force reference solutions."""

import json

import numpy as np
import pytest

from barcast.cluster.limits import KERNEL_LANDMARKS
from barcast.ml import classifiers, margins
from barcast.ml.linear import Scaler, least_squares
from barcast.ml.losses import HINGE_LOSS
from barcast.ml.margins import (
    Basis,
    MarginFit,
    MarginModel,
    fit_margin_model,
    fit_margin_models,
)
from barcast.ml.search import all_settings, search_svms
from barcast.operators.metrics import regression_metric_columns
from tests.support import make_examples, logistic_probabilities, to_pandas, z_scores


def make_holdout_folds(num_rows):
    return (np.arange(num_rows) % 5 > 0).astype(int)


def make_collinear_inputs(num_rows):
    """Generate a feature matrix with a collinear column, a constant column and an extreme outlier."""
    independent = np.random.default_rng(0).normal(size=(num_rows, 3))
    independent[7, 2] = 80
    return np.column_stack(
        [independent, 1000 * independent[:, 0], np.full(num_rows, 0.1)]
    )


def make_noisy_labels(features):
    return (
        features[:, 0]
        - features[:, 1]
        + np.random.default_rng(1).normal(size=len(features))
        > 0.3
    ).astype(np.int32)


@pytest.mark.parametrize("scaled", [True, False])
def test_least_squares_returns_minimum_norm_solution(spark, scaled):
    features = make_collinear_inputs(60)
    is_train = make_holdout_folds(60) > 0
    labels = features[:, :3] @ [2, -1, 0.5] + np.sin(np.arange(60))
    # Break collinearity in the test rows so that solutions with equal training error predict differently.
    features[~is_train, 3:] += 50
    examples = make_examples(spark, features, labels, make_holdout_folds(60))
    prediction = least_squares(examples.inputs, examples.moments(), scaled=scaled)

    design_matrix = (
        z_scores(features, is_train)
        if scaled
        else features - features[is_train].mean(axis=0)
    )
    label_mean = labels[is_train].mean()
    expected = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix[is_train], labels[is_train] - label_mean, rcond=1e-10
        )[0]
        + label_mean
    )
    np.testing.assert_allclose(
        to_pandas(examples.rows.withColumn("p", prediction), "bar_id").p,
        expected,
        atol=1e-7,
    )


def test_logistic_regression_converges_to_optimum(spark):
    features = make_collinear_inputs(300)
    labels = make_noisy_labels(features)
    actual = to_pandas(
        classifiers.logistic_classifier(
            make_examples(spark, features, labels, make_holdout_folds(300))
        ),
        "bar_id",
    )
    np.testing.assert_allclose(
        actual.up_probability,
        logistic_probabilities(features, labels, make_holdout_folds(300) > 0),
        atol=1e-3,
    )


@pytest.mark.parametrize("separable", [False, True])
def test_linear_svm_objective_is_within_one_percent_of_optimum(spark, separable):
    features = make_collinear_inputs(300)
    is_train = make_holdout_folds(300) > 0
    labels = (
        (features[:, 0] > 0).astype(np.int32)
        if separable
        else make_noisy_labels(features)
    )
    model = fit_margin_model(
        make_examples(spark, features, labels, make_holdout_folds(300)), HINGE_LOSS
    )

    signed_features = (
        np.column_stack([z_scores(features, is_train), np.ones(300)])
        * (2 * labels - 1)[:, None]
    )[is_train]
    penalty = np.diag([1.0] * 5 + [0.0])
    reference_weights = np.zeros(6)
    for _ in range(3000):
        distance = np.maximum(np.abs(1 - signed_features @ reference_weights), 1e-8)
        reference_weights = np.linalg.solve(
            2 * penalty + (signed_features.T / distance) @ signed_features,
            signed_features.T @ (1 + 1 / distance),
        )

    def objective(weights):
        return (
            weights @ penalty @ weights / 2
            + np.maximum(1 - signed_features @ weights, 0).sum()
        )

    assert objective(model.weights) <= 1.01 * objective(reference_weights)


def test_only_rbf_kernel_separates_concentric_classes(spark):
    features = np.random.default_rng(2).normal(size=(600, 2))
    features[300:330] = features[0]
    labels = (np.hypot(*features.T) > 1.2).astype(np.int32)
    examples = make_examples(spark, features, labels, np.arange(600) % 4)
    search = search_svms(
        examples,
        all_settings({"c": [10.0], "gamma": [1.0, 0.5], "kernel": ["linear", "rbf"]}),
    )
    assert search.fold_scores[0] == search.fold_scores[2]
    assert max(search.fold_scores[0]) < 0.75

    actual = to_pandas(
        classifiers.predict_from_margin(examples.rows, search.model), "bar_id"
    )
    assert (actual.prediction == actual.y)[actual.fold == 0].mean() > 0.95
    assert actual.margin[300:330].nunique() == 1
    restored_model = MarginModel.from_json(
        json.loads(json.dumps(search.model.to_json()))
    )
    np.testing.assert_array_equal(restored_model.margins(features), actual.margin)


def test_holdout_rows_do_not_leak_into_training(spark):
    features = make_collinear_inputs(200)
    labels = make_noisy_labels(features)
    is_test = make_holdout_folds(200) == 0
    corrupted_data = np.where(is_test[:, None], 1e6, features), np.where(
        is_test, 1 - labels, labels
    )
    baseline_model, corrupted_model = (
        fit_margin_model(
            make_examples(spark, *data, make_holdout_folds(200)), HINGE_LOSS, gamma=0.1
        )
        for data in ((features, labels), corrupted_data)
    )
    np.testing.assert_allclose(
        baseline_model.margins(features), corrupted_model.margins(features), atol=1e-6
    )


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize(
    "classifier", [classifiers.logistic_classifier, classifiers.naive_bayes_classifier]
)
def test_single_training_class_is_predicted_with_probability_one(
    spark, classifier, label
):
    labels = np.where(make_holdout_folds(20) > 0, label, 1 - label).astype(np.int32)
    scored_df = classifier(
        make_examples(spark, make_collinear_inputs(20), labels, make_holdout_folds(20))
    )
    assert scored_df.select("up_probability", "prediction").distinct().collect() == [
        (label, label)
    ]


def test_kernel_landmark_count_is_configurable(spark, set_limit):
    features = np.random.default_rng(0).normal(size=(200, 2))
    examples = make_examples(
        spark, features, (features[:, 0] > 0).astype(np.int32), make_holdout_folds(200)
    )
    set_limit(KERNEL_LANDMARKS, 9)
    assert len(fit_margin_model(examples, HINGE_LOSS, gamma=1.0).basis.landmarks) == 9


def test_naive_bayes_assigns_extreme_outliers_to_higher_variance_class(spark):
    features = np.array(
        [[-9, 1], [9, 1], [-1, 1], [1, 1], [1e160, 1], [-1.7e308, 1.7e308], [0, 1]]
    )
    examples = make_examples(
        spark,
        features,
        np.int32([0, 0, 1, 1, 0, 0, 0]),
        np.array([1, 1, 1, 1, 0, 0, 0]),
    )
    actual = to_pandas(classifiers.naive_bayes_classifier(examples), "bar_id")[4:]
    assert (list(actual.up_probability), list(actual.prediction)) == (
        [0, 0, pytest.approx(0.9)],
        [0, 0, 1],
    )


def test_kernels_reuse_exponentials_when_gammas_differ_by_factor_of_ten(monkeypatch):
    features = make_collinear_inputs(2_500)[:, :3]
    exp_call_sizes = []
    original_exp = np.exp
    scaler = Scaler(("a", "b", "c"), features.mean(axis=0), features.std(axis=0))
    kernels = [
        Basis(scaler, gamma, scaler.apply(features[:20]))
        for gamma in (1.0, 0.001, 0.1, 3.0, 0.01)
    ]
    bases, actual = [*kernels, Basis(scaler)], {}
    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "exp",
            lambda values, out: exp_call_sizes.append(values.size)
            or original_exp(values, out=out),
        )
        for basis, design_matrix, scratch_buffer in margins._expand_bases(
            bases, features
        ):
            actual[basis] = design_matrix.copy()
            scratch_buffer.fill(np.nan)
    assert sum(exp_call_sizes) == 2 * 21 * len(features)
    for basis in bases:
        np.testing.assert_allclose(actual[basis], basis.expand(features), rtol=1e-10)


def test_batched_fit_matches_standalone_fit(spark, set_limit):
    set_limit(KERNEL_LANDMARKS, 12)
    features = make_collinear_inputs(200)
    examples = make_examples(
        spark, features, make_noisy_labels(features), make_holdout_folds(200)
    )
    fit_configs = [
        MarginFit(HINGE_LOSS, (1,), c, gamma)
        for gamma in (None, 0.1, 1.0)
        for c in (1.0, 2.0)
    ]
    batched_models, [standalone_model] = fit_margin_models(
        examples, fit_configs
    ), fit_margin_models(examples, fit_configs[-1:])
    np.testing.assert_allclose(
        batched_models[-1].margins(features),
        standalone_model.margins(features),
        atol=1e-8,
    )
