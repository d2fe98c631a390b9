"""Rolling statistics over a fixed number of bars. Each is null until its window is full."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame

from barcast.functions.candles import BAR_RANGE, increase_indicator
from barcast.functions.formulas import Formulas
from barcast.operators.series import INDEX, Series

CLOSE_BARS = 5
STAT_BARS = 6
BAND_BARS = 20


class ReturnDirection(StrEnum):
    """Whether ``return_1h`` is a forward or a trailing return.

    A forward return leaks the direction label through its sign, so models that use it score well offline but cannot
    score the latest bar. A trailing return has no look-ahead.
    """

    FORWARD = "forward"
    TRAILING = "trailing"


def rolling(series: Series, agg_expr: str, window_size: int) -> str:
    """Build a trailing-window expression for an aggregate such as ``avg(close)``. Inputs must not contain nulls."""
    return (
        f"if({INDEX} >= {window_size}, {series.trailing(agg_expr, window_size)}, null)"
    )


def close_stats(series: Series) -> Formulas:
    """Build expressions for the close's five-bar mean and sample standard deviation, and its six-bar max and min."""
    return {
        "rolling_mean_close": rolling(series, "avg(close)", CLOSE_BARS),
        "rolling_std_close": rolling(series, "stddev_samp(close)", CLOSE_BARS),
        "rolling_max_6h": rolling(series, "max(close)", STAT_BARS),
        "rolling_min_6h": rolling(series, "min(close)", STAT_BARS),
    }


def range_stats(series: Series) -> Formulas:
    """Build expressions for the mean, sample standard deviation, max and min of the last six bars' ranges."""
    return {
        "vol_mean_6h": rolling(series, f"avg({BAR_RANGE})", STAT_BARS),
        "vol_std_6h": rolling(series, f"stddev_samp({BAR_RANGE})", STAT_BARS),
        "vol_max_6h": rolling(series, f"max({BAR_RANGE})", STAT_BARS),
        "vol_min_6h": rolling(series, f"min({BAR_RANGE})", STAT_BARS),
    }


def bar_return(series: Series, direction: ReturnDirection) -> str:
    """Build an expression for the one-bar forward or trailing return, which is null if the starting close is 0."""
    if ReturnDirection(direction) is ReturnDirection.FORWARD:
        return f"try_divide({series.lead('close')}, close) - 1"
    return f"try_divide(close, {series.lag('close')}) - 1"


def return_stats(
    series: Series, return_col: str = "return_1h", prefix: str = "return"
) -> Formulas:
    """Build expressions for the mean and sample standard deviation of the last six returns; null if any is missing."""
    count, mean, stddev = (
        series.trailing(f"{agg}({return_col})", STAT_BARS)
        for agg in ("count", "avg", "stddev_samp")
    )
    return {
        f"{prefix}_mean_6h": f"if({count} = {STAT_BARS}, {mean}, null)",
        f"{prefix}_std_6h": f"if({count} = {STAT_BARS}, {stddev}, null)",
    }


def with_forward_and_trailing_returns(bars: DataFrame) -> DataFrame:
    """Add both forward and trailing returns, each with its rolling mean and standard deviation."""
    series = Series.arrange(bars, before=STAT_BARS, after=1)
    returns = {
        "return_1h": bar_return(series, ReturnDirection.FORWARD),
        "trailing_return_1h": bar_return(series, ReturnDirection.TRAILING),
    }
    stats = return_stats(series) | return_stats(
        series, "trailing_return_1h", prefix="trailing"
    )
    return series.with_columns(returns).with_columns(stats).rows().drop(INDEX)


def bollinger_bands(
    series: Series, window_size: int = BAND_BARS, n_std: float = 2.0
) -> Formulas:
    """Build expressions for the close's moving average plus and minus ``n_std`` population standard deviations."""
    mean = rolling(series, "avg(close)", window_size)
    stddev = rolling(series, "stddev_pop(close)", window_size)
    return {
        "bb_high": f"{mean} + {n_std}D * {stddev}",
        "bb_low": f"{mean} - {n_std}D * {stddev}",
    }


def lags(
    series: Series, columns: Sequence[str] = ("close", "volume"), offset: int = 1
) -> Formulas:
    """Build expressions for ``columns`` lagged by ``offset`` bars."""
    return {f"{name}_lag_{offset}": series.lag(name, offset) for name in columns}


def labels(series: Series) -> Formulas:
    """Build labels for the next close and whether it is higher. The last bar has none and counts as not higher."""
    next_close = series.lead("close")
    return {
        "target_close": next_close,
        "target_movement": increase_indicator("close", next_close),
    }
