"""Helpers for building small test inputs and comparing results."""

import contextlib
import io
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from barcast.cluster import files
from barcast.cluster.results import create_small_df
from barcast.cluster.scratch import materialize
from barcast.ml.examples import Examples
from barcast.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)
CORPUS_TABLES = ("documents", "embeddings", "pages")


def random_walk(length: int, seed: int = 0, start: float = 100.0) -> np.ndarray:
    """Generate closing prices, rounded to cents so that some values repeat."""
    return np.round(
        start * np.exp(np.cumsum(np.random.default_rng(seed).normal(0, 0.004, length))),
        2,
    )


def make_bar_rows(
    symbol: str, closes: Iterable[float], first_id: int = 1, start: datetime = START
) -> list[tuple]:
    """Build hourly ``price_bars`` rows from closing prices, with ``loaded_at`` set to each bar's close time."""
    rows = []
    for i, close in enumerate(map(float, closes)):
        timestamp = start + i * HOUR
        price_offset = (i * 7 % 5 + 1) / 10
        ohlcv = (
            close + price_offset - 0.3,
            close + 2 * price_offset,
            close - price_offset,
            close,
            10.0 + i * 3 % 11,
        )
        rows.append((first_id + i, symbol, timestamp, *ohlcv, timestamp + HOUR))
    return rows


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named market table."""
    return create_small_df(spark, rows, SCHEMAS[name])


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)


def run_sql(
    sql: str, data_dir: Path | str | None = None, **tables: DataFrame
) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` or the given DataFrames."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            if path.stem in (*SCHEMAS, *CORPUS_TABLES):
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def _is_floating_type(data_type: pa.DataType) -> bool:
    return (
        _is_floating_type(data_type.value_type)
        if pa.types.is_list(data_type)
        else pa.types.is_floating(data_type)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not _is_floating_type(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if _is_floating_type(actual_col.type):
            np.testing.assert_allclose(
                np.asarray(actual_col),
                np.asarray(expected_col),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def make_examples(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> Examples:
    """Build materialized examples from a feature matrix. Row ``i`` has ID ``i``, and fold 0 is the test set."""
    feature_names = tuple(f"x{i}" for i in range(features.shape[1]))
    columns = {
        "bar_id": np.arange(len(labels)),
        "fold": folds.astype(np.int32),
        "y": labels,
    }
    df = spark.createDataFrame(
        pa.table(columns | dict(zip(feature_names, features.T, strict=True)))
    )
    return Examples(
        materialize(df.repartition(3)),
        feature_names,
        "y",
        tuple(range(1, max(folds.max(), 1) + 1)),
    )


def z_scores(features: np.ndarray, is_train: np.ndarray) -> np.ndarray:
    """Standardize features using the training set's mean and standard deviation."""
    train = features[is_train]
    return (features - train.mean(axis=0)) / np.where(
        np.ptp(train, axis=0) > 0, train.std(axis=0), 1
    )


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Return the coefficient of determination."""
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def logistic_probabilities(
    features: np.ndarray, labels: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Return probabilities from L2-regularized logistic regression on z-scores, fitted with damped Newton steps."""
    design_matrix = np.column_stack(
        [z_scores(features, is_train), np.ones(len(features))]
    )
    train = design_matrix[is_train]
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(len(penalty))
    for _ in range(80):
        probs = 1 / (1 + np.exp(-train @ weights))
        gradient = penalty @ weights + train.T @ (probs - labels[is_train])
        weights -= 0.5 * np.linalg.solve(
            penalty + (train.T * probs * (1 - probs)) @ train, gradient
        )
    return 1 / (1 + np.exp(-np.clip(design_matrix @ weights, -700, 700)))


def physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextlib.contextmanager
def interrupted(monkeypatch, table_name):
    """Simulate a job failure after a table's new files are written but before they are published."""
    original_publish = files.publish_json

    def failing_publish(spark, path, content):
        if f"/{table_name}/" in path:
            raise OSError("interrupted")
        original_publish(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(files, "publish_json", failing_publish)
        yield
