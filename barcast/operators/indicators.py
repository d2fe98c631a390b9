"""Exponential indicators (EMA, MACD, RSI) as plain window expressions.

Each is built from decayed sums ``s[t] = decay * s[t-1] + impulse[t]`` of changes in the close. Spark has no recursive
window, but ``s[t] * decay**-t`` is an ordinary running sum. To avoid overflow, the sum restarts with each fixed-size
block of bars and carries over the previous block's total. Blocks are long enough that anything older has a weight
below ``NEGLIGIBLE_WEIGHT``, far below double precision.

Using price changes instead of closes keeps flat series exact: their averages equal the close and their MACD is 0.
"""

import math
from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from barcast.operators.series import INDEX, Series

NEGLIGIBLE_WEIGHT = 1e-24

# The full indicator state at a bar. If it is set on a series' first row, computation resumes from that state.
STATE_COL = "memory"

# The number of bars seen so far in a series, capped where it no longer affects any value.
AGE_COL = "_age"

# The close minus the previous close; 0 on a series' first bar.
_CHANGE_COL = "_change"


class DecayedSum(NamedTuple):
    """A running sum of the ``impulse`` expression, in which earlier terms are multiplied by ``decay`` at each bar."""

    name: str
    impulse: str
    decay: float

    @property
    def reach(self) -> int:
        """Bars until an impulse is negligible, rounded up to a power of four so that similar decays share windows."""
        return 4 ** math.ceil(
            math.log(math.log(NEGLIGIBLE_WEIGHT) / math.log(self.decay), 4)
        )


class Indicator(NamedTuple):
    """An expression over decayed sums that is null before ``first_bar``. If ``held``, its value is forward-filled."""

    sums: tuple[DecayedSum, ...]
    value: str
    first_bar: int = 1
    held: bool = False


def _span_decay(span: int) -> float:
    if span < 2:
        raise ValueError(f"a span must cover at least two bars, got {span}")
    return 1 - 2 / (span + 1)


def _close_minus_ema(span: int) -> DecayedSum:
    """Return the decayed sum that equals the close minus its recursive EMA."""
    decay = _span_decay(span)
    return DecayedSum(f"_lead_{span}", f"{_CHANGE_COL} * {decay}D", decay)


def ema_recursive(span: int) -> Indicator:
    """Define a recursive EMA, seeded with the first close, with smoothing factor ``2 / (span + 1)``."""
    deviation = _close_minus_ema(span)
    return Indicator((deviation,), f"close - {deviation.name}", first_bar=span)


def ema_adjusted(span: int) -> Indicator:
    """Define an adjusted EMA: the exponentially weighted mean of all closes so far, without initialisation bias."""
    decay = _span_decay(span)
    missing_weight = f"pow({decay}D, {AGE_COL})"
    deviation = DecayedSum(
        f"_weighted_lead_{span}",
        f"{_CHANGE_COL} * ({decay}D - {missing_weight})",
        decay,
    )
    return Indicator((deviation,), f"close - {deviation.name} / (1 - {missing_weight})")


def macd(fast: int = 12, slow: int = 26) -> Indicator:
    """Define MACD: the fast recursive EMA minus the slow one."""
    fast_deviation = _close_minus_ema(fast)
    slow_deviation = _close_minus_ema(slow)
    return Indicator(
        (fast_deviation, slow_deviation),
        f"{slow_deviation.name} - {fast_deviation.name}",
        first_bar=slow,
    )


def rsi(period: int = 14) -> Indicator:
    """Define Wilder's RSI: smoothed gains as a percentage of smoothed absolute changes, or 100 with no losses.

    An unchanged close decays gains and losses equally, so the RSI is forward-filled through a trading halt of any
    length instead of being recomputed from two sums that approach zero.
    """
    decay = _span_decay(2 * period - 1)
    gain = DecayedSum(f"_gain_{period}", f"greatest({_CHANGE_COL}, 0D)", decay)
    loss = DecayedSum(f"_loss_{period}", f"greatest(-{_CHANGE_COL}, 0D)", decay)
    rsi_expr = f"if({loss.name} = 0, 100D, 100 - 100 / (1 + {gain.name} / {loss.name}))"
    return Indicator(
        (gain, loss),
        f"if({_CHANGE_COL} != 0 OR {AGE_COL} = 1, {rsi_expr}, null)",
        first_bar=period,
        held=True,
    )


def required_lookback(indicators: Iterable[Indicator]) -> int:
    """Return the number of preceding bars that ``Series.arrange`` must provide for these indicators."""
    return max(decayed.reach for indicator in indicators for decayed in indicator.sums)


def _with_decayed_sums(
    series: Series, sums: list[DecayedSum], block_size: int
) -> Series:
    """Add decayed sums that share a block size, in two window passes over the same sort."""
    block_col = f"_stretch_{block_size}"
    offset = f"(({INDEX} - 1) % {block_size})"
    scale_cols = {decay: f"{name}_growth" for name, _, decay in sums}
    scale_exprs = {
        name: f"pow({decay}D, -{offset})" for decay, name in scale_cols.items()
    }
    series = replace(
        series.with_columns(
            {block_col: f"({INDEX} - 1) DIV {block_size}"} | scale_exprs
        ),
        order=(block_col, INDEX),
    )

    block_window = f"PARTITION BY {', '.join(series.partition)}, {block_col} ORDER BY {INDEX} ROWS UNBOUNDED PRECEDING"
    scaled_sums = {
        name: f"sum(({impulse}) * {scale_cols[decay]}) OVER ({block_window})"
        for name, impulse, decay in sums
    }

    def unscale(name: str, decay: float) -> str:
        preceding_window = (
            f"{series.window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        prev_block_total = f"last(if({offset} = {block_size - 1}, {name}, null), true) OVER ({preceding_window})"
        return f"({name} + coalesce({prev_block_total}, 0D) * {decay**block_size}D) / {scale_cols[decay]}"

    return series.with_columns(scaled_sums).with_columns(
        {name: unscale(name, decay) for name, _, decay in sums}
    )


def with_indicators(series: Series, indicators: dict[str, Indicator]) -> Series:
    """Add the named indicators of the close, plus the ``STATE_COL`` from which a later run can resume."""
    lookback = required_lookback(indicators.values())
    has_state = STATE_COL in series.frame.columns
    series.require_reach(before=lookback)

    def seed_from_state(name: str, default: str) -> str:
        return (
            f"coalesce(if({INDEX} = 1, {STATE_COL}.{name}, null), {default})"
            if has_state
            else default
        )

    initial_age = (
        series.so_far(f"first({seed_from_state(AGE_COL, '1')})") if has_state else "1"
    )
    series = series.with_columns(
        {_CHANGE_COL: f"coalesce(close - {series.lag('close')}, 0D)"}
    )
    series = series.with_columns(
        {AGE_COL: f"least({INDEX} - 1 + {initial_age}, {lookback})"}
    )

    sums = {
        name: DecayedSum(name, seed_from_state(name, impulse), decay)
        for indicator in indicators.values()
        for name, impulse, decay in indicator.sums
    }
    for block_size in sorted({decayed.reach for decayed in sums.values()}):
        series = _with_decayed_sums(
            series,
            [decayed for decayed in sums.values() if decayed.reach == block_size],
            block_size,
        )

    ffill_exprs = {
        name: seed_from_state(name, indicator.value)
        for name, indicator in indicators.items()
        if indicator.held
    }
    series = series.with_columns(
        {name: indicator.value for name, indicator in indicators.items()} | ffill_exprs
    )
    for name in ffill_exprs:
        series = series.with_forward_fill(name)
    masked_exprs = {
        name: f"if({AGE_COL} >= {indicator.first_bar}, {name}, null)"
        for name, indicator in indicators.items()
    }
    return series.with_columns(
        {STATE_COL: f"struct({', '.join([AGE_COL, *sums, *ffill_exprs])})"}
        | masked_exprs
    )


def add_indicators(
    bars: DataFrame, indicators: dict[str, Indicator], *, all_short: bool = False
) -> DataFrame:
    """Add ``INDEX`` and the named indicators to valid bars."""
    series = Series.arrange(
        bars, before=required_lookback(indicators.values()), all_short=all_short
    )
    return (
        with_indicators(series, indicators)
        .rows()
        .select(*bars.columns, INDEX, *indicators)
    )
