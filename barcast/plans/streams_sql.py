"""DuckDB SQL for the expected final output of the streaming jobs."""

from barcast.plans.features_sql import USABLE_BARS, VALUES, feature_rows_sql
from barcast.plans.ingest_sql import (
    COMPLETE_KLINES,
    DEDUPLICATED_LINES,
    RESAMPLE_TRADES,
)

STREAM_BAR_FILES = DEDUPLICATED_LINES

STREAM_CLOSED_BARS = f"""
SELECT symbol, timestamp, {VALUES}, close_time, poll_id, fetched_at FROM ({COMPLETE_KLINES}) WHERE is_closed
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY fetched_at, poll_id, position) = 1
"""

STREAM_LATEST_BAR = f"""
SELECT symbol, timestamp, {VALUES}, is_closed, poll_id, fetched_at FROM ({COMPLETE_KLINES})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY (timestamp, fetched_at, poll_id, position) DESC) = 1
"""

STREAM_TRADE_BARS = (
    f"SELECT symbol, timestamp, {VALUES}, number_of_trades FROM ({RESAMPLE_TRADES})"
)


def in_order_rows_sql(bars: str, arrival_order: str) -> str:
    """Build SQL that keeps rows of ``bars`` whose timestamp exceeds that of every earlier arrival for the symbol."""
    preceding_window = f"PARTITION BY symbol ORDER BY {arrival_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"SELECT * FROM ({bars}) QUALIFY coalesce(timestamp > max(timestamp) OVER ({preceding_window}), true)"


STREAM_FEATURES = feature_rows_sql(
    in_order_rows_sql(USABLE_BARS, "loaded_at, timestamp, bar_id"),
    "bar_id, symbol, timestamp",
    causal=True,
)

STREAM_FORECAST_GRADING = f"""
SELECT forecast_id, bar_id, model, f.symbol, f.timestamp, close AS actual_close,
    if(isfinite(price), close - price, NULL) AS residual, (close > open)::INT AS actual_movement,
    (movement = 1) = (close > open) AS correct
FROM forecast_log f JOIN ({USABLE_BARS}) b ON b.symbol = f.symbol AND b.timestamp = f.timestamp + INTERVAL 1 HOUR
"""
