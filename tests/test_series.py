"""Test that splitting long series into blocks preserves results and bounds partition size."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.cluster import skew
from barcast.cluster.limits import BLOCK_ROWS, BROADCAST_ROWS
from barcast.cluster.results import create_small_df
from barcast.cluster.scratch import materialize
from barcast.cluster.skew import join_summary
from barcast.operators import series as series_module
from barcast.operators.series import INDEX, Series, number_rows
from tests.support import HOUR, START, assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def rows(spark):
    """Return two long series and a short one. Half the rows of the longest share a timestamp."""
    rng = np.random.default_rng(1)
    lengths = {"long": 600, "other": 130, "short": 7}
    records = [
        (
            symbol,
            START + min(i, 300) * HOUR,
            float(rng.integers(1000)) if i % 170 == 3 else None,
        )
        for symbol, length in lengths.items()
        for i in range(length)
    ]
    with_ids = [
        (int(bar_id), *row)
        for bar_id, row in zip(rng.permutation(len(records)), records, strict=True)
    ]
    return materialize(
        create_small_df(
            spark,
            with_ids,
            "bar_id bigint, symbol string, timestamp timestamp_ntz, x double",
        )
    )


@pytest.mark.parametrize(
    ("block_rows", "max_heavy_keys"), [(10_000, 1000), (50, 1000), (2, 1000), (50, 1)]
)
def test_windows_and_running_values_span_block_boundaries(
    rows, set_limit, monkeypatch, block_rows, max_heavy_keys
):
    set_limit(BLOCK_ROWS, block_rows)
    for module in (skew, series_module):
        monkeypatch.setattr(module, "MAX_HEAVY_KEYS", max_heavy_keys)
    series = Series.arrange(rows, before=5, after=3)
    columns = {
        "back": series.lag("bar_id", 5),
        "ahead": series.lead("bar_id", 3),
        "top": "x",
        "held": "x",
    }
    result_df = (
        series.with_columns(columns)
        .with_running_max("top")
        .with_forward_fill("held")
        .rows()
    )

    actual = to_pandas(result_df, "symbol", "timestamp", "bar_id")
    by_symbol = actual.groupby("symbol")
    assert len(actual) == rows.count()
    np.testing.assert_array_equal(actual[INDEX], by_symbol.cumcount() + 1)
    np.testing.assert_array_equal(actual.back, by_symbol.bar_id.shift(5))
    np.testing.assert_array_equal(actual.ahead, by_symbol.bar_id.shift(-3))
    np.testing.assert_array_equal(actual.held, by_symbol.x.ffill())
    np.testing.assert_array_equal(actual.top, by_symbol.held.cummax())


def test_block_size_is_bounded_with_duplicate_timestamps(rows, set_limit):
    set_limit(BLOCK_ROWS, 50)
    series = Series.arrange(rows, before=5, after=3)
    assert (
        series.frame.groupBy(*series.partition).count().agg(F.max("count")).first()[0]
        == 50 + 5 + 3
    )


@pytest.mark.parametrize(("broadcast_rows", "ranged_rows"), [(2, 730), (1, 737)])
def test_short_series_skip_range_shuffle_when_heavy_keys_can_be_broadcast(
    rows, set_limit, monkeypatch, broadcast_rows, ranged_rows
):
    expected = number_rows(rows)
    number_by_range_spy = Mock(wraps=series_module._number_by_range)
    set_limit(BLOCK_ROWS, 50)
    set_limit(BROADCAST_ROWS, broadcast_rows)
    for module in (skew, series_module):
        monkeypatch.setattr(module, "MAX_HEAVY_KEYS", 1)
    monkeypatch.setattr(series_module, "_number_by_range", number_by_range_spy)
    assert_same_rows(number_rows(rows), expected)
    assert number_by_range_spy.call_args.args[0].count() == ranged_rows


def test_window_exceeding_block_overlap_raises(rows):
    series = Series.arrange(rows, before=2, all_short=True)
    for invalid_call in (
        lambda: series.lag("x", 3),
        lambda: series.lead("x"),
        lambda: series.trailing("max(x)", 4),
    ):
        with pytest.raises(ValueError, match="reach"):
            invalid_call()


def test_large_summary_join_preserves_heavy_and_null_keys(spark, set_limit):
    set_limit(BLOCK_ROWS, 20)
    set_limit(BROADCAST_ROWS, 3)
    skewed_df = spark.range(200).selectExpr(
        "id", "CASE WHEN id < 80 THEN 0 WHEN id >= 120 THEN id % 10 END AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key", "left")
    assert_same_rows(
        joined_df, skewed_df.join(skewed_df.groupBy("key").count(), "key", "left")
    )
