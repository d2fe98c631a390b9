"""Validation and feature expressions for a single OHLCV bar."""

from barcast.columns import BAR_VALUES
from barcast.functions.formulas import all_finite, none_null

_HAS_BAR_KEY = none_null(["symbol", "timestamp"])

# A valid bar has a symbol, a timestamp and finite OHLCV values. Inconsistent bars, such as high < low, still pass.
IS_VALID_BAR = f"({_HAS_BAR_KEY} AND {all_finite(BAR_VALUES)})"

INVALID_REASON = f"""CASE
    WHEN NOT {_HAS_BAR_KEY} THEN 'missing_key'
    WHEN NOT {none_null(BAR_VALUES)} THEN 'missing_value'
    WHEN NOT {all_finite(BAR_VALUES)} THEN 'non_finite_value'
END"""

BAR_RANGE = "(high - low)"

# Candle body and range features. "vol" refers to the price range, not the volume. Division by zero returns null.
CANDLE_FEATURES = {
    "price_change": "close - open",
    "close_open_diff": "close - open",
    "vol_1h": BAR_RANGE,
    "volatility": f"try_divide({BAR_RANGE}, open)",
    "high_low_ratio": "try_divide(high, low)",
    "price_volatility_interaction": f"close * try_divide({BAR_RANGE}, open)",
}


def increase_indicator(before: str, after: str) -> str:
    """Build a SQL expression that is 1 if ``after`` exceeds ``before`` and 0 otherwise, including ties and nulls."""
    return f"if({after} > {before}, 1, 0)"
