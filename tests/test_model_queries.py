"""Test model queries on synthetic market data using brute-force references and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from barcast.cluster.limits import BOOSTING_SHARD_ROWS, NEIGHBOUR_CELL_ROWS
from barcast.columns import CLASSIFICATION_INPUTS, REGRESSION_INPUTS
from barcast.jobs import symbol_models
from barcast.ml.trees.boosting_steps import BoostingParams
from barcast.plans import datasets, datasets_sql, direction_models, features_sql
from tests.support import logistic_probabilities, run_sql, to_pandas, z_scores


@pytest.fixture(scope="module")
def rows(market_dir):
    """Return feature rows with split and fold assignments, computed by the reference SQL."""
    sql = f"""
        SELECT * FROM ({features_sql.BUILD_FEATURES})
        JOIN ({datasets_sql.RANDOM_SPLIT}) USING (bar_id, symbol, timestamp)
        JOIN ({datasets_sql.CROSS_VALIDATION_FOLDS}) USING (bar_id, target_movement) ORDER BY bar_id
    """
    return (
        run_sql(sql, market_dir)
        .to_pandas()
        .assign(is_train=lambda df: df.split == "train")
    )


def input_matrix(df, columns=CLASSIFICATION_INPUTS):
    return df[list(columns)].to_numpy(float)


def standardise_inputs(df, columns=CLASSIFICATION_INPUTS):
    return z_scores(input_matrix(df, columns), df.is_train)


def least_squares_predictions(inputs, labels, is_train):
    centred = inputs - inputs[is_train].mean(axis=0)
    label_mean = labels[is_train].mean()
    return (
        centred @ np.linalg.lstsq(centred[is_train], labels[is_train] - label_mean)[0]
        + label_mean
    )


def assign_periods(df):
    time_rank = df.timestamp.rank(method="dense").to_numpy()
    return np.maximum(5 - (time_rank.max() - time_rank) // (time_rank.max() // 6), 0)


def majority_share(labels):
    return max(labels.mean(), 1 - labels.mean())


def nearest_train_labels(df):
    scaled = standardise_inputs(df)
    distances = np.linalg.norm(
        scaled[~df.is_train][:, None] - scaled[df.is_train], axis=2
    )
    return df.target_movement[df.is_train].to_numpy()[
        distances.argsort(axis=1, kind="stable")[:, :100]
    ]


def bayes_posterior(df, is_train):
    scaled = z_scores(input_matrix(df), is_train)
    log_joint = []
    for label in (0, 1):
        samples = scaled[is_train & (df.target_movement == label)]
        var = samples.var(axis=0) + 1e-9
        log_joint.append(
            np.log(len(samples))
            - (np.log(var) + (scaled - samples.mean(axis=0)) ** 2 / var).sum(1) / 2
        )
    return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def test_naive_bayes_matches_reference_posterior(spark, market_dir, rows):
    actual = to_pandas(
        direction_models.naive_bayes_classifier(spark, market_dir), "bar_id"
    )
    np.testing.assert_allclose(
        actual.up_probability, bayes_posterior(rows, rows.is_train), atol=1e-7
    )


@pytest.mark.parametrize(
    "name",
    [
        "forest_classifier",
        "linear_svm_classifier",
        "rbf_svm_classifier",
        "boosted_classifier",
    ],
)
def test_classifier_beats_majority_baseline_on_test_split(
    spark, market_dir, rows, name
):
    actual = to_pandas(getattr(direction_models, name)(spark, market_dir), "bar_id")
    assert list(actual.split) == list(rows.split)
    test_df = actual[actual.split == "test"]
    assert (test_df.prediction == test_df.target_movement).mean() > majority_share(
        test_df.target_movement
    ) + 0.02


def test_knn_queries_match_brute_force(spark, market_dir, rows):
    votes = nearest_train_labels(rows).cumsum(axis=1)
    labels = rows.target_movement[~rows.is_train].to_numpy()
    correct_counts = ((2 * votes > np.arange(1, 101)) == labels[:, None]).sum(axis=0)
    assert list(
        to_pandas(direction_models.knn_sweep(spark, market_dir), "k").correct_rows
    ) == list(correct_counts)
    predictions = to_pandas(
        direction_models.knn_classifier(spark, market_dir), "bar_id"
    )
    assert set(predictions.k) == {correct_counts.argmax() + 1}
    assert list(predictions.up_votes) == list(votes[:, correct_counts.argmax()])


def test_approximate_neighbours_have_high_recall(spark, market_dir, rows, set_limit):
    set_limit(NEIGHBOUR_CELL_ROWS, 150)
    scaled = standardise_inputs(rows)
    exact_distances = np.sort(
        np.linalg.norm(scaled[~rows.is_train][:, None] - scaled[rows.is_train], axis=2),
        axis=1,
    )
    actual = to_pandas(
        datasets.approx_neighbours(spark, market_dir), "bar_id", "neighbour_rank"
    )
    assert (
        actual.distance.to_numpy().reshape(len(exact_distances), 100)
        <= exact_distances[:, [99]] + 1e-9
    ).mean() >= 0.9


def test_audit_detects_label_leakage(spark, market_dir, rows):
    causal = run_sql(
        f"{features_sql.CAUSAL_FEATURES} ORDER BY bar_id", market_dir
    ).to_pandas()
    by_mode = {
        "forward": rows[rows.bar_id.isin(causal.bar_id)],
        "trailing": causal[causal.bar_id.isin(rows.bar_id)],
    }
    labels = by_mode["forward"].target_movement.to_numpy()
    periods = assign_periods(by_mode["forward"])
    audit = to_pandas(
        direction_models.label_leak_audit(spark, market_dir), "return_mode", "fold"
    )
    assert len(audit) == 10
    for row in audit.itertuples():
        is_train = periods < row.fold
        is_test = periods == row.fold
        predictions = (
            logistic_probabilities(
                input_matrix(by_mode[row.return_mode]), labels, is_train
            )
            > 0.5
        )
        assert (row.train_rows, row.test_rows) == (is_train.sum(), is_test.sum())
        assert row.majority_share == pytest.approx(majority_share(labels[is_test]))
        assert row.accuracy == pytest.approx(
            (predictions == labels)[is_test].mean(), abs=0.01
        )
    mean_accuracy = audit.groupby("return_mode").accuracy.mean()
    assert mean_accuracy["forward"] > mean_accuracy["trailing"] + 0.03


def test_svm_search_samples_ten_candidates_and_tests_only_the_best(spark, market_dir):
    results = to_pandas(direction_models.svm_search(spark, market_dir), "candidate")
    assert len(results.drop_duplicates(["c", "gamma", "kernel"])) == 10
    assert_single_best_candidate(results, "accuracy", folds=3)
    assert results.test_accuracy.max() > 0.55


def test_multi_shard_symbols_trained_together_get_independent_models(
    spark, market_dir, rows, tmp_path, set_limit
):
    features = datasets.read_training_table(spark, market_dir)
    params = BoostingParams(trees=2, depth=2)
    set_limit(BOOSTING_SHARD_ROWS, 200)
    symbol_models.train_symbol_models(
        features.where("symbol = 'BUSY-QD'"), str(tmp_path / "alone"), params
    )
    symbol_models.train_symbol_models(features, str(tmp_path / "all"), params)

    model = symbol_models.load_symbol_model(spark, str(tmp_path / "alone"), "BUSY-QD")
    actual = to_pandas(
        symbol_models.predict_by_symbol(features, str(tmp_path / "all"), ("bar_id",)),
        "bar_id",
    )
    is_busy = rows.symbol == "BUSY-QD"
    np.testing.assert_allclose(
        actual.prediction[is_busy],
        model.margins(input_matrix(rows[is_busy], REGRESSION_INPUTS)),
    )
    with pytest.raises(KeyError, match="MID-QD"):
        symbol_models.load_symbol_model(spark, str(tmp_path / "alone"), "MID-QD")


def assert_single_best_candidate(results, metric, folds):
    scores = np.stack(results[f"fold_{metric}"])
    assert scores.shape == (len(results), folds)
    np.testing.assert_allclose(results[f"mean_{metric}"], scores.mean(axis=1))
    assert results[results.is_best][f"mean_{metric}"].tolist() == [
        results[f"mean_{metric}"].max()
    ]
    assert list(results[f"test_{metric}"].notna()) == list(results.is_best)
