"""Test medians, correlations, reports and calibration, including degenerate inputs."""

import numpy as np
import pytest

from barcast.cluster.limits import BLOCK_ROWS, BROADCAST_ROWS
from barcast.cluster.results import create_small_df
from barcast.cluster.scratch import materialize
from barcast.ml import calibration
from barcast.ml.calibration import fit_sigmoids
from barcast.ml.losses import sigmoid
from barcast.operators.correlation import correlation_matrix, compute_correlations
from barcast.operators.metrics import classification_report
from barcast.operators.profile import table_profile
from barcast.plans import exploration, grading
from barcast.sources.tables import read_usable_bars
from tests.support import assert_same_rows, table, to_pandas


def test_approximate_median_is_within_rank_error(spark, market_dir):
    bars = to_pandas(read_usable_bars(spark, market_dir), "bar_id")
    for symbol, count, median in exploration.approx_median_range(
        spark, market_dir
    ).collect():
        ranges = (bars.high - bars.low)[bars.symbol == symbol]
        assert count == len(ranges)
        assert max((ranges < median).sum(), (ranges > median).sum()) <= 0.501 * count


def test_correlation_is_null_for_constant_columns_and_single_rows(spark):
    df = spark.range(6).selectExpr(
        "id > 0 AS key",
        "id * 1e-20 AS tiny",
        "-id AS falling",
        "1e6 + id * 1e-9 AS flat",
    )
    columns = ["tiny", "falling", "flat"]
    grouped_df = compute_correlations(df, columns, columns, ["key"])
    assert grouped_df.where("NOT key AND correlation IS NOT NULL").isEmpty()
    matrix_df = correlation_matrix(df.where("key"), columns)
    assert_same_rows(matrix_df, grouped_df.where("key").drop("key"))
    correlations = {(a, b): value for a, b, _, value in matrix_df.collect()}
    assert (correlations["tiny", "falling"], correlations["tiny", "tiny"]) == (
        pytest.approx(-1),
        1,
    )
    assert correlations["flat", "flat"] is correlations["tiny", "flat"] is None


def test_empty_table_profile_has_zero_counts(spark):
    profile = table_profile(table(spark, "price_bars", [])).collect()
    assert [(row.position, row.row_count, row.missing_count) for row in profile] == [
        (n, 0, 0) for n in range(1, 10)
    ]


def test_unpredicted_class_has_zero_precision(spark):
    df = create_small_df(
        spark,
        [("m", 1, 1), ("m", 1, 1), ("m", 1, 1), ("m", 0, 1)],
        "model string, truth int, call int",
    )
    report = to_pandas(classification_report(df, "truth", "call", ["model"]), "label")
    assert list(report.label) == ["0", "1", "macro avg", "weighted avg"]
    np.testing.assert_allclose(report.precision, [0, 0.75, 0.375, 0.5625])
    assert list(report.support) == [1, 3, 4, 4]


def assert_platt_optimal(scores):
    """Assert that each Platt fit minimises cross-entropy: residuals have zero mean and are orthogonal to the margin."""
    for _, group in scores.groupby("model"):
        n_pos = group.target_movement.sum()
        targets = np.where(
            group.target_movement == 1,
            (n_pos + 1) / (n_pos + 2),
            1 / (len(group) - n_pos + 2),
        )
        residuals = sigmoid(group.slope * group.margin + group.intercept) - targets
        assert abs(residuals.mean()) < 1e-8
        assert abs((residuals * group.margin).mean()) < 1e-8 * group.margin.abs().max()


def test_logged_margins_are_calibrated_per_model(spark, market_dir):
    scores = to_pandas(grading.calibrate_margin(spark, market_dir), "forecast_id")
    assert_platt_optimal(scores)
    assert (scores[scores.model == "bull"].slope == 0).all()
    np.testing.assert_allclose(
        scores.up_probability, sigmoid(scores.slope * scores.margin + scores.intercept)
    )


def test_calibration_handles_separation_outliers_and_too_many_models_to_broadcast(
    spark, set_limit
):
    set_limit(BROADCAST_ROWS, 1)
    set_limit(BLOCK_ROWS, 100)
    rows = [("separated", 1e6 + i, int(i > 280)) for i in range(300)] + [
        ("single", 2.0, 1)
    ]
    rows += [("outlier", i % 7 - 3.0, int(i % 7 > 2 + i % 2)) for i in range(60)]
    rows.append(("outlier", 900.0, 1))
    scores = materialize(
        create_small_df(spark, rows, "model string, margin double, target_movement int")
    )
    assert_platt_optimal(
        to_pandas(scores.join(fit_sigmoids(scores, "model"), "model"), "model")
    )


def test_calibration_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_STEPS", 1)
    rows = [("slow", 1.0, 1), ("slow", -1.0, 0)]
    scores = create_small_df(
        spark, rows, "model string, margin double, target_movement int"
    )
    with pytest.raises(ArithmeticError, match="slow"):
        fit_sigmoids(scores, "model")
