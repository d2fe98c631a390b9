"""DuckDB reference SQL for the chart and preview queries."""

from barcast.plans.features_sql import (
    BUILD_FEATURES,
    NEWEST_BARS,
    USABLE_BARS,
    VALUES,
    feature_rows_sql,
)
from barcast.plans.ingest_sql import COMPLETE_KLINES

_SERIES_WINDOW = "PARTITION BY symbol ORDER BY timestamp, bar_id"

SORT_BARS = f"SELECT bar_id, symbol, timestamp, row_number() OVER ({_SERIES_WINDOW}) AS bar_index, close FROM ({USABLE_BARS})"

FIRST_FEATURE_ROWS = f"""
SELECT bar_id, symbol, timestamp, (row_number() OVER ({_SERIES_WINDOW}) - 1)::INT AS position,
    * EXCLUDE (bar_id, symbol, timestamp)
FROM ({BUILD_FEATURES}) QUALIFY position < 5
"""

LATEST_BARS = (
    f"SELECT bar_id, symbol, timestamp, recency, {VALUES} FROM ({NEWEST_BARS})"
)

PREVIOUS_BARS = (
    f"SELECT bar_id, symbol, timestamp, {VALUES} FROM ({NEWEST_BARS}) WHERE recency = 2"
)

HISTORY_WINDOWS = f"""
SELECT bar_id, symbol, timestamp, row_number() OVER ({_SERIES_WINDOW}) - 1 AS position,
    min(timestamp) OVER recent AS first_time, list(close) OVER recent AS closes
FROM ({BUILD_FEATURES}) WINDOW recent AS ({_SERIES_WINDOW} ROWS 24 PRECEDING) QUALIFY position >= 25
"""

LIVE_CHART = f"""
SELECT poll_id, position, symbol, timestamp, close, bb_high, bb_low, ema_10, ema_30
FROM ({feature_rows_sql(COMPLETE_KLINES, "poll_id, position, symbol, timestamp", "position", "poll_id")})
"""
