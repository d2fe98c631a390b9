"""Test the production price model for large tables against MLlib's ``GBTRegressor``."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor

from barcast.cluster.limits import MLLIB_BOOSTING_ROWS
from barcast.ml.mllib import apply_pipeline, fit_price_pipeline
from tests.support import make_examples, to_pandas


def predictions(model, examples):
    return to_pandas(
        apply_pipeline(model, examples.rows), "bar_id"
    ).prediction.to_numpy()


def test_binned_boosting_matches_mllib_and_saves_with_scaler(
    spark, set_limit, monkeypatch, tmp_path
):
    # Use more rows than MLlib samples for binning, and include tied values and a constant feature.
    rng, num_rows = np.random.default_rng(0), 30_000
    features = np.column_stack(
        [
            rng.normal(size=(num_rows, 3)),
            rng.integers(4, size=num_rows),
            np.ones(num_rows),
        ]
    )
    labels = (
        3 * np.abs(features[:, 0])
        + features[:, 1] * features[:, 3]
        + rng.normal(0, 0.3, num_rows)
    )
    examples = make_examples(spark, features, labels, np.sign(np.arange(num_rows) % 5))
    expected = predictions(fit_price_pipeline(examples, 6), examples)

    set_limit(MLLIB_BOOSTING_ROWS, 1)
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *_: pytest.fail("a large table was boosted row by row"),
    )
    model = fit_price_pipeline(examples, 6)
    actual = predictions(model, examples)
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    model.save(str(tmp_path / "model"))
    np.testing.assert_array_equal(
        predictions(PipelineModel.load(str(tmp_path / "model")), examples), actual
    )
