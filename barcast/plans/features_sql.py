"""DuckDB SQL for the feature queries. Exponentially weighted indicators are computed with a recursive CTE."""

from barcast.columns import (
    CLASSIFICATION_INPUTS,
    DERIVED_COLUMNS,
    FEATURES,
    REGRESSION_INPUTS,
)

IS_USABLE = """coalesce(symbol IS NOT NULL AND timestamp IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume), false)"""

USABLE_BARS = f"SELECT * FROM price_bars WHERE {IS_USABLE}"

VALUES = "open, high, low, close, volume"

_CANDLE = """close - open AS price_change, close - open AS close_open_diff, high - low AS vol_1h,
    (high - low) / nullif(open, 0) AS volatility, high / nullif(low, 0) AS high_low_ratio,
    close * ((high - low) / nullif(open, 0)) AS price_volatility_interaction"""

_CALENDAR = """hour(timestamp)::INT AS hour, (isodow(timestamp) - 1)::INT AS dayofweek, day(timestamp)::INT AS day,
    sin(2 * pi() * hour(timestamp) / 24) AS hour_sin, cos(2 * pi() * hour(timestamp) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(timestamp) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(timestamp) - 1) / 7) AS day_cos"""


def derived_rows_sql(
    bars_sql: str,
    order_by: str = "timestamp, bar_id",
    key: str = "symbol",
    *,
    causal: bool = False,
) -> str:
    """Build SQL that adds the per-series row number ``n`` and all derived columns to each row of ``bars_sql``."""
    close_ratio = (
        "close / nullif(lag(close) OVER w, 0)"
        if causal
        else "lead(close) OVER w / nullif(close, 0)"
    )
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, {key} AS series, row_number() OVER w AS n, {close_ratio} - 1 AS return_1h, {_CANDLE}, {_CALENDAR}
    FROM ({bars_sql}) WINDOW w AS (PARTITION BY {key} ORDER BY {order_by})
),
smoothed(series, n, last_close, avg_10, avg_12, avg_26, avg_30, sum_10, weight_10, sum_30, weight_30, gain, loss) AS (
    SELECT series, n, close, close, close, close, close, close, 1e0, close, 1e0, 0e0, 0e0 FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.series, b.n, close,
        avg_10 + (close - avg_10) * 2 / 11, avg_12 + (close - avg_12) * 2 / 13,
        avg_26 + (close - avg_26) * 2 / 27, avg_30 + (close - avg_30) * 2 / 31,
        sum_10 * 9 / 11 + close, weight_10 * 9 / 11 + 1, sum_30 * 29 / 31 + close, weight_30 * 29 / 31 + 1,
        (gain * 13 + greatest(close - last_close, 0)) / 14, (loss * 13 + greatest(last_close - close, 0)) / 14
    FROM smoothed s JOIN numbered b ON b.series = s.series AND b.n = s.n + 1
)
SELECT numbered.*,
    if(n >= 5, avg(close) OVER w5, NULL) AS rolling_mean_close,
    if(n >= 5, stddev_samp(close) OVER w5, NULL) AS rolling_std_close,
    if(n >= 6, max(close) OVER w6, NULL) AS rolling_max_6h,
    if(n >= 6, min(close) OVER w6, NULL) AS rolling_min_6h,
    lead(close) OVER w AS target_close,
    if(lead(close) OVER w > close, 1, 0) AS target_movement,
    if(n >= 6, avg(vol_1h) OVER w6, NULL) AS vol_mean_6h,
    if(n >= 6, stddev_samp(vol_1h) OVER w6, NULL) AS vol_std_6h,
    if(n >= 6, max(vol_1h) OVER w6, NULL) AS vol_max_6h,
    if(n >= 6, min(vol_1h) OVER w6, NULL) AS vol_min_6h,
    if(count(return_1h) OVER w6 = 6, avg(return_1h) OVER w6, NULL) AS return_mean_6h,
    if(count(return_1h) OVER w6 = 6, stddev_samp(return_1h) OVER w6, NULL) AS return_std_6h,
    CASE WHEN n < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END AS rsi,
    if(n >= 26, avg_12 - avg_26, NULL) AS macd,
    if(n >= 20, avg(close) OVER w20 + 2 * stddev_pop(close) OVER w20, NULL) AS bb_high,
    if(n >= 20, avg(close) OVER w20 - 2 * stddev_pop(close) OVER w20, NULL) AS bb_low,
    sum_10 / weight_10 AS ema_10,
    sum_30 / weight_30 AS ema_30,
    if(n >= 10, avg_10, NULL) AS ema_recursive_10,
    if(n >= 30, avg_30, NULL) AS ema_recursive_30,
    lag(close) OVER w AS close_lag_1,
    lag(volume) OVER w AS volume_lag_1
FROM numbered JOIN smoothed USING (series, n)
WINDOW w AS (PARTITION BY series ORDER BY n),
    w5 AS (PARTITION BY series ORDER BY n ROWS 4 PRECEDING),
    w6 AS (PARTITION BY series ORDER BY n ROWS 5 PRECEDING),
    w20 AS (PARTITION BY series ORDER BY n ROWS 19 PRECEDING)
"""


def feature_rows_sql(
    bars_sql: str,
    id_columns: str,
    order_by: str = "timestamp, bar_id",
    key: str = "symbol",
    *,
    causal: bool = False,
) -> str:
    """Build SQL that selects ``id_columns``, OHLCV values and features, dropping rows with any null feature."""
    feature_columns = FEATURES if causal else DERIVED_COLUMNS
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in feature_columns)
    derived_sql = derived_rows_sql(bars_sql, order_by, key, causal=causal)
    return f"SELECT {id_columns}, {VALUES}, {', '.join(feature_columns)} FROM ({derived_sql}) WHERE {not_null_filter}"


ALL_DERIVED = derived_rows_sql(USABLE_BARS)


def _series_columns_sql(columns: str) -> str:
    return f"SELECT bar_id, symbol, timestamp, {columns} FROM ({ALL_DERIVED})"


BUILD_FEATURES = feature_rows_sql(USABLE_BARS, "bar_id, symbol, timestamp")
CAUSAL_FEATURES = feature_rows_sql(
    USABLE_BARS, "bar_id, symbol, timestamp", causal=True
)
CANDLE_FEATURES = f"SELECT bar_id, symbol, timestamp, {_CANDLE} FROM ({USABLE_BARS})"
CALENDAR_FEATURES = f"SELECT bar_id, symbol, timestamp, {_CALENDAR} FROM price_bars WHERE timestamp IS NOT NULL"
ROLLING_CLOSE_STATS = _series_columns_sql(
    "rolling_mean_close, rolling_std_close, rolling_max_6h, rolling_min_6h"
)
ROLLING_RANGE_STATS = _series_columns_sql(
    "vol_1h, vol_mean_6h, vol_std_6h, vol_max_6h, vol_min_6h"
)
LAGS_AND_LABELS = _series_columns_sql(
    "close_lag_1, volume_lag_1, target_close, target_movement"
)
BOLLINGER_BANDS = _series_columns_sql("bb_high, bb_low")
EMA_ADJUSTED = _series_columns_sql("ema_10, ema_30")
EMA_RECURSIVE = _series_columns_sql("ema_recursive_10, ema_recursive_30")
RELATIVE_STRENGTH_INDEX = _series_columns_sql("rsi")
MACD_LINE = _series_columns_sql("macd")

ROLLING_RETURN_STATS = f"""
SELECT bar_id, symbol, timestamp, return_1h, return_mean_6h, return_std_6h,
    lag(return_1h) OVER w AS trailing_return_1h,
    lag(return_mean_6h) OVER w AS trailing_mean_6h,
    lag(return_std_6h) OVER w AS trailing_std_6h
FROM ({ALL_DERIVED}) WINDOW w AS (PARTITION BY symbol ORDER BY n)
"""

MODEL_INPUTS = f"""
SELECT bar_id, [{", ".join(REGRESSION_INPUTS)}]::DOUBLE[] AS regression_inputs, target_close,
    [{", ".join(CLASSIFICATION_INPUTS)}]::DOUBLE[] AS classification_inputs, target_movement
FROM ({BUILD_FEATURES})
"""

COLD_START_FEATURES = f"""
SELECT scenario_id, volume, price_change, volatility, high_low_ratio, close_open_diff,
    close AS rolling_mean_close, 0e0 AS rolling_std_close, high AS rolling_max_6h, low AS rolling_min_6h,
    vol_1h, 0e0 AS vol_mean_6h, 0e0 AS vol_std_6h, 0e0 AS vol_max_6h, 0e0 AS vol_min_6h,
    0e0 AS return_mean_6h, 0e0 AS return_std_6h, hour, dayofweek, day, hour_sin, hour_cos, day_sin, day_cos,
    1e2 AS rsi, 0e0 AS macd, close AS bb_high, close AS bb_low, close AS ema_10, close AS ema_30,
    close AS close_lag_1, volume AS volume_lag_1, price_volatility_interaction
FROM (SELECT *, {_CANDLE}, {_CALENDAR} FROM scenario_bars)
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
    AND open != 0 AND low != 0
"""

NEWEST_BARS = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, bar_id DESC)::INT AS recency
FROM ({USABLE_BARS}) QUALIFY recency <= 100
"""

LIVE_FEATURE_DRIFT = f"""
SELECT whole.symbol, bar_id, whole.n AS bars, whole.rsi AS rsi_full, live.rsi AS rsi_live,
    whole.macd AS macd_full, live.macd AS macd_live, whole.ema_10 AS ema_10_full, live.ema_10 AS ema_10_live,
    whole.ema_30 AS ema_30_full, live.ema_30 AS ema_30_live
FROM ({ALL_DERIVED}) whole JOIN ({derived_rows_sql(NEWEST_BARS)}) live USING (bar_id)
WHERE recency = 1 AND whole.n >= 26
"""
