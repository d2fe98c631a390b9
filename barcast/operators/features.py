"""Per-bar model features. Batch jobs, incremental refreshes and streams all share this definition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barcast.columns import BAR_ORDER, BAR_VALUES, DERIVED_COLUMNS, FEATURES, LABELS
from barcast.functions.calendar import CALENDAR_FEATURES
from barcast.functions.candles import CANDLE_FEATURES
from barcast.functions.formulas import all_finite, none_null, with_formulas
from barcast.operators import rolling
from barcast.operators.indicators import (
    AGE_COL,
    STATE_COL,
    ema_adjusted,
    macd,
    required_lookback,
    rsi,
    with_indicators,
)
from barcast.operators.rolling import BAND_BARS, ReturnDirection
from barcast.operators.series import BucketSpec, Series

# The exponential indicators used as features, and the first bar at which all of them are non-null.
MODEL_INDICATORS = {
    "rsi": rsi(14),
    "macd": macd(12, 26),
    "ema_10": ema_adjusted(10),
    "ema_30": ema_adjusted(30),
}
FIRST_COMPLETE_BAR = max(indicator.first_bar for indicator in MODEL_INDICATORS.values())

# Flags rows with no null features.
IS_COMPLETE_COL = "is_complete"

# To extend a series, prepend this many of its preceding bars, including their ``STATE_COL``, to the new ones.
CONTEXT_BARS = BAND_BARS - 1

# Validation status of a manually entered bar. Only 'ok' bars can be scored.
COLD_START_STATUS = f"""CASE
    WHEN NOT {all_finite(BAR_VALUES)} THEN 'missing_value'
    WHEN open = 0 OR low = 0 THEN 'zero_divisor'
    ELSE 'ok'
END"""

# Feature defaults for a bar with no history, assuming the market was flat at its close.
_COLD_START_DEFAULTS = {
    **dict.fromkeys(
        ["rolling_std_close", "vol_mean_6h", "vol_std_6h", "vol_max_6h", "vol_min_6h"],
        "0D",
    ),
    **dict.fromkeys(["return_mean_6h", "return_std_6h", "macd"], "0D"),
    **dict.fromkeys(
        ["rolling_mean_close", "close_lag_1", "bb_high", "bb_low", "ema_10", "ema_30"],
        "close",
    ),
    "rolling_max_6h": "high",
    "rolling_min_6h": "low",
    "volume_lag_1": "volume",
    "rsi": "100D",
}


def derive_features(
    bars: DataFrame,
    key: str = "symbol",
    order: Sequence[str] = BAR_ORDER,
    *,
    returns: ReturnDirection = ReturnDirection.FORWARD,
    all_short: bool = False,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Add the 34 feature and label columns, ``IS_COMPLETE_COL`` and ``STATE_COL`` to valid bars, keeping all rows."""
    lookback = required_lookback(MODEL_INDICATORS.values())
    series = Series.arrange(
        bars, key, order, before=lookback, after=1, all_short=all_short, buckets=buckets
    )
    series = series.with_columns({"return_1h": rolling.bar_return(series, returns)})
    # The indicators take several passes, so compute them first, while the rows are still narrow.
    series = with_indicators(series, MODEL_INDICATORS)
    series = series.with_columns(
        rolling.close_stats(series)
        | rolling.range_stats(series)
        | rolling.return_stats(series)
        | rolling.bollinger_bands(series)
        | rolling.lags(series)
        | rolling.labels(series)
    )
    features_df = with_formulas(series.rows(), CANDLE_FEATURES | CALENDAR_FEATURES)

    # Checking only the sources of nulls lets Spark prune any feature that the caller does not select.
    is_complete = f"{AGE_COL} >= {FIRST_COMPLETE_BAR} AND {none_null(['volatility', 'high_low_ratio', 'return_mean_6h'])}"
    input_cols = (name for name in bars.columns if name != STATE_COL)
    return features_df.selectExpr(
        *input_cols, *DERIVED_COLUMNS, f"{is_complete} AS {IS_COMPLETE_COL}", STATE_COL
    )


def build_features(
    bars: DataFrame,
    key: str = "symbol",
    order: Sequence[str] = BAR_ORDER,
    *,
    all_short: bool = False,
) -> DataFrame:
    """Add features and labels to valid bars, using forward returns, and drop incomplete rows.

    Each series loses its first 25 bars (warm-up) and its last bar (no label).
    """
    return (
        derive_features(bars, key, order, all_short=all_short)
        .filter(IS_COMPLETE_COL)
        .drop(IS_COMPLETE_COL, STATE_COL)
    )


def causal_features(
    bars: DataFrame,
    key: str = "symbol",
    order: Sequence[str] = BAR_ORDER,
    *,
    labelled: bool = False,
    all_short: bool = False,
) -> DataFrame:
    """Add features with no look-ahead to valid bars and drop incomplete rows.

    If ``labelled``, include the training labels and drop the latest bar, which has no label yet.
    """
    features_df = derive_features(
        bars, key, order, returns=ReturnDirection.TRAILING, all_short=all_short
    )
    complete_df = features_df.filter(IS_COMPLETE_COL).drop(IS_COMPLETE_COL, STATE_COL)
    return (
        complete_df.filter("target_close IS NOT NULL")
        if labelled
        else complete_df.drop(*LABELS)
    )


def cold_start_features(bars: DataFrame) -> DataFrame:
    """Filter manually entered bars to those that can be scored and add features, with defaults in place of history."""
    formulas = CANDLE_FEATURES | CALENDAR_FEATURES | _COLD_START_DEFAULTS
    ordered_formulas = {name: formulas[name] for name in FEATURES if name in formulas}
    return with_formulas(bars.filter(f"{COLD_START_STATUS} = 'ok'"), ordered_formulas)
