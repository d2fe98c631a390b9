"""A small market dataset for tests. All symbols, prices and malformed records are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import numpy as np

from tests.support import HOUR, START

NAN, INF = float("nan"), float("inf")
HEADER = "timestamp,open,high,low,close,volume"


def _make_series(symbol: str, base_price: float, length: int, seed: int) -> list[list]:
    """Generate bars whose range and volume correlate with price level, so a price model has a signal to learn."""
    rng = np.random.default_rng(seed)
    closes = base_price * np.exp(np.cumsum(rng.normal(0, 0.006, length + 1)))
    wick_factors = 1 + rng.uniform(0.001, 0.004, (2, length))
    opens = closes[:-1] * (1 + rng.normal(0, 0.002, length))
    closes = closes[1:]
    highs = np.maximum(opens, closes) * wick_factors[0]
    lows = np.minimum(opens, closes) / wick_factors[1]
    volumes = rng.uniform(1, 2, length) * 1e4 / base_price
    hour_offsets = np.cumsum(1 + (rng.random(length) < 0.02)).tolist()
    timestamps = (START + timedelta(days=55, hours=offset) for offset in hour_offsets)
    ohlcv_rows = (
        np.column_stack([opens, highs, lows, closes, volumes]).round(4).tolist()
    )
    return [
        [symbol, timestamp, *ohlcv, timestamp + HOUR]
        for timestamp, ohlcv in zip(timestamps, ohlcv_rows, strict=True)
    ]


def _make_price_bars() -> list[list]:
    lengths = {
        "BUSY-QD": 700,
        "MID-QD": 400,
        "LOW-QD": 300,
        "mid-qd ": 100,
        "A27": 27,
        "A26": 26,
        "ONE": 1,
    }
    base_prices = (2000.0, 150.0, 3.0, 40.0, 9.0, 9.0, 1.0)
    bars = [
        bar
        for seed, symbol in enumerate(lengths)
        for bar in _make_series(symbol, base_prices[seed], lengths[symbol], seed)
    ]
    anomalies = {
        40: (0, None),
        90: (1, None),
        140: (5, NAN),
        190: (6, INF),
        240: (3, None),
        290: (2, 0.0),
        800: (5, 0.0),
    }
    for row_index, (field_index, value) in (
        anomalies | {850: (4, 0.0), 900: (6, -1.0), 950: (3, 140.0)}
    ).items():
        bars[row_index][field_index] = value
    for bar in bars[1150:1190]:
        bar[2:6] = [3.0] * 4
    for bar in bars[20::61]:
        bar[7] += 70 * HOUR
    duplicates = [[*bar[:7], bar[7] + HOUR] for bar in bars[33::97]]
    corrections = [
        [*bar[:5], bar[5] * 1.001, bar[6], bar[7] + 300 * HOUR] for bar in bars[55::131]
    ]
    rows = bars + duplicates + corrections
    return [
        [bar_id, *rows[row_index]]
        for bar_id, row_index in enumerate(
            np.random.default_rng(0).permutation(len(rows))
        )
    ]


def make_export_csv(bars: Iterable[Sequence]) -> str:
    """Format ``(symbol, timestamp, open, high, low, close, volume, ...)`` rows as a valid CSV export."""
    return (
        "\n".join(
            [
                HEADER,
                *(
                    f"{bar[1]:%Y:%m:%d %H:%M:%S},{','.join(map(str, bar[2:7]))}"
                    for bar in bars
                ),
            ]
        )
        + "\n"
    )


def make_kline(
    open_time: datetime, ohlcv: Sequence = (1.0, 2.0, 0.5, 1.5, 9.0)
) -> list:
    """Build a bar in the exchange's 12-field kline format."""
    epoch_ms = (open_time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    return [
        epoch_ms,
        *map(str, ohlcv),
        epoch_ms + 3_599_999,
        "100.5",
        7,
        "4.0",
        "40.25",
        "0",
    ]


def _make_bar_files(bars: list[list]) -> list[list]:
    contents = [
        make_export_csv(bars[:60]),
        make_export_csv(bars[119:49:-1]).replace("\n", "\r\n")
        + "2024-03-01 00:00:00,1,1,1,1,1\r\n",
        "\ufeff"
        + make_export_csv(bars[120:150])
        + "2024:3:9 1:00:00,1,NA,1,1,1\n1,2\n",
        make_export_csv(bars[:5]).title(),
        "<html>not ready</html>",
        HEADER,
        "",
        None,
    ]
    return [
        [file_id, "FEED-QD", START + (7 * file_id % 5) * HOUR, text]
        for file_id, text in enumerate(contents)
    ]


def _make_kline_polls(bars: list[list]) -> list[list]:
    polls = []
    for end in (105, 106, 130, 190, 200):
        klines = [make_kline(bar[1], bar[2:7]) for bar in bars[end - 100 : end]]
        klines[0][5] = klines[90][5] = str(end)
        polls.append(["FEED-QD", bars[end - 1][1] + HOUR / 2, json.dumps(klines)])
    klines_with_null = [make_kline(START + hours * HOUR) for hours in range(3)]
    klines_with_null[2][4] = None
    bad_payloads = (
        json.dumps(klines_with_null),
        None,
        "[]",
        '{"code":-1}',
        polls[0][2][:-40],
        json.dumps([klines_with_null[0][:11]]),
    )
    polls += [
        ["THIN-QD", polls[1][1] + i * HOUR, payload]
        for i, payload in enumerate(bad_payloads)
    ]
    rows = [[poll_id, *poll] for poll_id, poll in enumerate(polls)]
    return rows + rows[:1]


def _make_trade_ticks() -> list[list]:
    rng, trades = np.random.default_rng(5), []
    for trade_id in range(400):
        timestamp = START + timedelta(days=68, minutes=15 * int(rng.integers(200)))
        price = round(50 + rng.normal(), 2)
        quantity = float(rng.integers(4))
        delay = timedelta(hours=30 if trade_id % 17 == 0 else 0, seconds=1)
        symbol = "AB"[trade_id % 9 == 0]
        taker_buy = (True, False, None)[trade_id % 3]
        trades.append(
            [trade_id, symbol, timestamp, price, quantity, taker_buy, timestamp + delay]
        )
    trades[3][3], trades[4][3], trades[5][4] = None, NAN, None
    return trades + trades[::23]


def _make_forecast_log(bars: list[list]) -> list[list]:
    rng, forecasts = np.random.default_rng(6), []
    for _, symbol, timestamp, *_, close, _, _ in [
        bar for bar in bars[:150] if bar[1] and bar[2]
    ]:
        margin = rng.normal()
        forecasts.append(
            [
                "coin",
                symbol,
                timestamp,
                close * (1 + margin / 100),
                1 if margin > 0 else -1,
                margin,
                timestamp + HOUR,
            ]
        )
        forecasts.append(
            ["bull", symbol, timestamp, close, 1, 0.5, timestamp + 90 * HOUR]
        )
    (
        forecasts[0][3],
        forecasts[2][3],
        forecasts[4][4],
        forecasts[6][5],
        forecasts[8][2],
    ) = (None, NAN, None, None, START)
    return [
        [forecast_id, *row]
        for forecast_id, row in enumerate(forecasts + forecasts[10:14])
    ]


def _make_scenario_bars() -> list[list]:
    baseline = (2000.0, 2040.0, 1990.0, 2010.0, 7.0)
    scenarios = (
        baseline,
        baseline,
        (1.0, 0.5, 2.0, 1.0, 0.0),
        (0.0, *baseline[1:]),
        (*baseline[:4], NAN),
        (None, *baseline[1:]),
    )
    return [
        [scenario_id, ("BUSY-QD", None)[scenario_id % 2], START + 6 * HOUR, *bar]
        for scenario_id, bar in enumerate(scenarios)
    ]


def make_synthetic_market() -> dict[str, list[list]]:
    """Generate all six tables, with nulls, NaNs, zeros, trading halts, duplicates, corrections and late arrivals."""
    bars = _make_price_bars()
    feed_bars = _make_series("FEED-QD", 70.0, 200, seed=9)
    return {
        "price_bars": bars,
        "bar_files": _make_bar_files(feed_bars),
        "kline_polls": _make_kline_polls(feed_bars),
        "trade_ticks": _make_trade_ticks(),
        "forecast_log": _make_forecast_log(bars),
        "scenario_bars": _make_scenario_bars(),
    }
