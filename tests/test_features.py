"""Test features against hand-computed values and pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from barcast.cluster.limits import BLOCK_ROWS
from barcast.columns import DERIVED_COLUMNS, FEATURES
from barcast.operators import indicators
from barcast.operators.features import (
    IS_COMPLETE_COL,
    build_features,
    causal_features,
    cold_start_features,
    derive_features,
)
from barcast.operators.indicators import STATE_COL
from barcast.operators.rolling import ReturnDirection
from barcast.sources.tables import read_usable_bars
from tests.support import HOUR, START, make_bar_rows, random_walk, table, to_pandas


def make_bars(spark, *bar_series):
    return table(
        spark, "price_bars", [row for series in bar_series for row in series]
    ).drop("loaded_at")


def test_indicators_match_hand_computed_values(spark):
    indicators_by_name = {
        "adjusted": indicators.ema_adjusted(3),
        "recursive": indicators.ema_recursive(3),
        "rsi": indicators.rsi(3),
        "macd": indicators.macd(2, 3),
    }
    bars_df = make_bars(spark, make_bar_rows("A", [10, 12, 11, 15, 14, 18]))
    actual = to_pandas(
        indicators.add_indicators(bars_df, indicators_by_name), "bar_id"
    )[list(indicators_by_name)]
    expected = [
        [10, 11.333333, 11.142857, 13.2, 13.612903, 15.841270],
        [np.nan, np.nan, 11, 13, 13.5, 15.75],
        [np.nan, np.nan, 57.142857, 88.0, 69.291339, 86.505190],
        [np.nan, np.nan, 0.111111, 0.703704, 0.401235, 0.883745],
    ]
    np.testing.assert_allclose(actual.T, expected, atol=1e-6)


@pytest.mark.parametrize("block_rows", [100_000, 700])
def test_indicators_match_pandas_across_blocks_and_long_trading_halt(
    spark, set_limit, block_rows
):
    set_limit(BLOCK_ROWS, block_rows)
    prices = random_walk(4000)
    prices[1020] = 1e7
    closes = pd.Series(
        np.concatenate([prices[:2500], np.full(3000, prices[2499]), prices[2500:]])
    )
    actual = to_pandas(
        derive_features(make_bars(spark, make_bar_rows("A", closes))).drop(STATE_COL),
        "bar_id",
    )

    def recursive_ema(values, **ewm_kwargs):
        return values.ewm(adjust=False, **ewm_kwargs).mean()

    changes = closes.diff().fillna(0)
    avg_gain, avg_loss = (
        recursive_ema(deltas.clip(lower=0), alpha=1 / 14)
        for deltas in (changes, -changes)
    )
    np.testing.assert_allclose(actual.ema_10, closes.ewm(span=10).mean(), rtol=1e-12)
    np.testing.assert_allclose(actual.ema_30, closes.ewm(span=30).mean(), rtol=1e-12)
    np.testing.assert_allclose(
        actual.macd[25:],
        (recursive_ema(closes, span=12) - recursive_ema(closes, span=26))[25:],
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual.rsi[13:],
        (100 * avg_gain / (avg_gain + avg_loss))[13:],
        rtol=0,
        atol=1e-9,
    )


def test_rsi_stays_constant_when_gains_and_losses_underflow_during_halt(
    spark, set_limit
):
    set_limit(BLOCK_ROWS, 3000)
    bars_df = make_bars(
        spark, make_bar_rows("A", [*random_walk(30), *[101.0] * 11_000])
    )
    halt_rsi = to_pandas(
        indicators.add_indicators(bars_df, {"rsi": indicators.rsi()}), "bar_id"
    ).rsi[30:]
    assert halt_rsi.nunique(dropna=False) == 1
    assert 0 < halt_rsi.iloc[0] < 100


def test_constant_series_features_have_no_rounding_error(spark):
    row = build_features(make_bars(spark, make_bar_rows("A", [0.1] * 35))).first()
    assert (row.rsi, row.macd, row.rolling_std_close, row.target_movement) == (
        100,
        0,
        0,
        0,
    )
    assert (row.ema_10, row.ema_30) == (0.1, 0.1)


def test_warm_up_and_missing_label_drop_26_bars(spark):
    bars_df = make_bars(
        spark,
        *(
            make_bar_rows(str(n), random_walk(n), first_id=1000 * n)
            for n in (1, 25, 26, 27, 100)
        ),
    )
    assert dict(build_features(bars_df).groupBy("symbol").count().collect()) == {
        "27": 1,
        "100": 74,
    }
    assert dict(causal_features(bars_df).groupBy("symbol").count().collect()) == {
        "26": 1,
        "27": 2,
        "100": 75,
    }


@pytest.mark.parametrize("returns", ReturnDirection)
def test_row_is_complete_iff_no_feature_is_null(spark, market_dir, returns):
    features_pdf = to_pandas(
        derive_features(read_usable_bars(spark, market_dir), returns=returns).drop(
            STATE_COL
        ),
        "bar_id",
    )
    required_cols = DERIVED_COLUMNS if returns == ReturnDirection.FORWARD else FEATURES
    assert list(features_pdf[IS_COMPLETE_COL]) == list(
        features_pdf[list(required_cols)].notna().all(axis=1)
    )


def test_causal_features_have_no_lookahead_bias(spark):
    rows = make_bar_rows("A", random_walk(60))
    extended_df = causal_features(
        make_bars(spark, rows, make_bar_rows("A", [1e6, 0.0], 61, START + 60 * HOUR))
    )
    assert sorted(extended_df.where("bar_id <= 60").collect()) == sorted(
        causal_features(make_bars(spark, rows)).collect()
    )


def test_cold_start_features_impute_history_from_current_bar(spark):
    scenario_df = table(
        spark,
        "scenario_bars",
        [(1, None, START + 6 * HOUR, 2000.0, 2040.0, 1990.0, 2010.0, 7.0)],
    )
    row = cold_start_features(scenario_df).first()
    assert (
        row.price_change,
        row.vol_1h,
        row.hour,
        row.dayofweek,
        row.rsi,
        row.macd,
    ) == (10, 50, 6, 0, 100, 0)
    assert (row.bb_low, row.ema_30, row.rolling_max_6h, row.volume_lag_1) == (
        2010,
        2010,
        2040,
        7,
    )
    assert row.price_volatility_interaction == pytest.approx(50.25)
