"""Drift between live indicators, computed from recent bars only, and the full-history ones used in training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.features import MODEL_INDICATORS
from barcast.operators.indicators import add_indicators
from barcast.operators.selection import LIVE_BARS, latest_rows
from barcast.operators.series import INDEX


def compute_indicator_drift(bars: DataFrame, lookback: int = LIVE_BARS) -> DataFrame:
    """Return each warmed-up series' latest indicators, from both its full history and its last ``lookback`` bars."""
    full, live = (
        {f"{name}_{suffix}": indicator for name, indicator in MODEL_INDICATORS.items()}
        for suffix in ("full", "live")
    )
    recent_df = latest_rows(
        add_indicators(bars, full).withColumnRenamed(INDEX, "bars"), lookback
    )
    latest_df = add_indicators(recent_df, live, all_short=True).filter(
        (F.col("recency") == 1) & F.isnotnull("macd_full")
    )
    return latest_df.select(
        "symbol",
        "bar_id",
        "bars",
        *(name for pair in zip(full, live, strict=True) for name in pair),
    )
