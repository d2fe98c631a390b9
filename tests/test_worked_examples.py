"""Test queries on small synthetic datasets against hand-computed results."""

import math

import pytest

from barcast.plans import exploration, grading, ingest
from barcast.sources.tables import table_path
from tests.support import HOUR, START, table


def hour(offset):
    return START + offset * HOUR


# Columns: bar_id, symbol, timestamp, open, high, low, close, volume.
BARS = [
    (1, "A", hour(0), 10.0, 19.0, 10.0, 10.0, 1.0),
    (2, "A", hour(1), 13.0, 13.0, 12.0, 12.0, 1.0),
    (3, "A", hour(1), 13.0, 13.0, 12.0, 12.0, 1.0),
    (4, "A", hour(2), 12.0, 13.0, 11.0, math.nan, 1.0),
    (5, "A", hour(4), 10.0, 13.0, 10.0, 11.0, 2.0),
    (6, "A", hour(5), 15.0, 20.0, 15.0, 20.0, 3.0),
]
UPTREND_BARS = [
    (100 + n, "UP", hour(n), 99.5 + n, 101.0 + n, 99.0 + n, 100.0 + n, 1.0)
    for n in range(29)
]
FORECASTS = [
    (1, 0, 11.0, 1),
    (2, 1, math.nan, -1),
    (3, 4, 21.0, 1),
    (4, 4, 20.0, None),
    (5, 5, 1.0, 1),
    (6, 2, 1.0, 1),
]
TRADES = [
    (2, "A", hour(0), 5.0, 1.0, True),
    (1, "A", hour(0), 4.0, 2.0, False),
    (1, "A", hour(0), 4.0, 2.0, False),
    (3, "A", hour(0.9), 3.0, 0.0, None),
    (4, "A", hour(0.95), None, 1.0, True),
    (5, "A", hour(1), 7.0, 2.0, False),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    tables = {
        "price_bars": [(*bar, hour(99)) for bar in BARS + UPTREND_BARS],
        "forecast_log": [
            (key, "m", "A", hour(t), price, direction, 0.0, hour(t))
            for key, t, price, direction in FORECASTS
        ],
        "trade_ticks": [(*trade, hour(9)) for trade in TRADES],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(table_path(data_dir, name))
    return lambda query, condition="symbol = 'A'": sorted(
        map(tuple, query(spark, data_dir).filter(condition).collect())
    )


def test_trades_are_resampled_to_hourly_bars(run):
    assert run(ingest.resample_trades) == [
        ("A", hour(0), 4, 5, 3, 3, 3, 13, 3, 1, 5),
        ("A", hour(1), 7, 7, 7, 7, 2, 14, 1, 0, 0),
    ]


def test_forecasts_are_evaluated_against_next_valid_bar(run):
    assert run(grading.grade_forecasts) == [
        (1, "m", "A", hour(0), hour(1), 12, 1, 1, 1, 0),
        (2, "m", "A", hour(1), hour(4), 11, None, 0, 0, 1),
        (3, "m", "A", hour(4), hour(5), 20, -1, 1, 1, 1),
        (4, "m", "A", hour(4), hour(5), 20, 0, None, 1, 1),
    ]
    assert run(grading.direction_accuracy) == [("m", "A", 3, 1, 1 / 3, 2 / 3)]


def test_persistence_baseline_lags_uptrend_by_one_step(run):
    reversion, persistence = run(grading.baseline_backtest, "true")
    assert persistence == ("persistence", "UP", 3, 1, 1, pytest.approx(-0.5), 1)
    assert reversion[-1] == 0


def test_duplicates_and_gaps_are_counted(run):
    assert run(exploration.duplicate_count) == [("A", 6, 5, 1)]
    assert run(exploration.series_continuity) == [
        ("A", 5, 1, hour(0), hour(5), 1, 1, 3 * 3600)
    ]


def test_volatility_regime_compares_next_range_with_median(run):
    regimes = [row[3:] for row in run(exploration.volatility_regime)]
    assert regimes == [(1, 2, 0), (1, 2, 0), (3, 2, 1), (5, 2, 1), (None, 2, 0)]


def test_pairwise_density_bins_close_and_volume(run):
    bins = run(exploration.pairwise_density, "symbol = 'A' AND y_column = 'volume'")
    assert [row[3:] for row in bins] == [(1, 1, 1), (6, 26, 1), (11, 1, 2), (50, 50, 1)]
