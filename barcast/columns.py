"""Names and order of the bar, feature and model-input columns."""

BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_ID_COLUMNS = ("bar_id", "symbol", "timestamp")

# Bars with duplicate timestamps remain separate rows in a series, with bar_id as the tiebreaker.
BAR_ORDER = ("timestamp", "bar_id")

LABELS = ("target_close", "target_movement")

# The derived columns of the feature table, in schema order.
DERIVED_COLUMNS = tuple("""
    price_change volatility high_low_ratio close_open_diff
    rolling_mean_close rolling_std_close rolling_max_6h rolling_min_6h
    target_close target_movement
    vol_1h vol_mean_6h vol_std_6h vol_max_6h vol_min_6h
    return_1h return_mean_6h return_std_6h
    hour dayofweek day hour_sin hour_cos day_sin day_cos
    rsi macd bb_high bb_low ema_10 ema_30
    close_lag_1 volume_lag_1 price_volatility_interaction
    """.split())

FEATURES = tuple(name for name in DERIVED_COLUMNS if name not in LABELS)

# Inputs to the next-close regressors, in the order the models expect.
REGRESSION_INPUTS = tuple("""
    volume price_change rolling_std_close vol_1h vol_mean_6h vol_std_6h vol_max_6h vol_min_6h
    hour dayofweek day rsi high_low_ratio hour_sin hour_cos day_sin day_cos
    """.split())

# Inputs to the direction classifiers, in the order the models expect.
CLASSIFICATION_INPUTS = tuple("""
    volume price_change volatility rolling_mean_close rolling_std_close
    vol_mean_6h vol_std_6h vol_max_6h vol_min_6h return_mean_6h return_std_6h
    hour dayofweek day rsi macd bb_high bb_low ema_10 ema_30
    high_low_ratio close_open_diff close_lag_1 volume_lag_1 rolling_max_6h rolling_min_6h
    price_volatility_interaction hour_sin hour_cos day_sin day_cos
    """.split())

MODEL_INPUTS = tuple(dict.fromkeys(REGRESSION_INPUTS + CLASSIFICATION_INPUTS))

# A bar's source file and line in the CSV exports.
EXPORT_LINE_KEY = ("file_id", "line_no")


def row_key(columns: list[str]) -> tuple[str, ...]:
    """Return a table's stable unique key: file and line for CSV exports, otherwise ``bar_id``."""
    return EXPORT_LINE_KEY if "file_id" in columns else ("bar_id",)


def identity_columns(columns: list[str]) -> tuple[str, ...]:
    """Return the identifier columns to include in per-bar results."""
    return tuple(dict.fromkeys((*BAR_ID_COLUMNS, *row_key(columns))))
