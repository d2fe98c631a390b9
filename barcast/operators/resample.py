"""Resample individual trades into OHLCV bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.formulas import aggregate, all_finite
from barcast.functions.times import interval_start

# Every field supports partial aggregation, so even the busiest hour is reduced map-side before the shuffle.
BAR_FIELDS = {
    "open": "min_by(price, struct(traded_at, trade_id))",
    "high": "max(price)",
    "low": "min(price)",
    "close": "max_by(price, struct(traded_at, trade_id))",
    "volume": "sum(quantity)",
    "quote_asset_volume": "sum(price * quantity)",
    "number_of_trades": "count(*)",
    "taker_buy_base_asset_volume": "sum(if(taker_buy, quantity, 0D))",
    "taker_buy_quote_asset_volume": "sum(if(taker_buy, price * quantity, 0D))",
}


def clean_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a finite price and quantity, and deduplicate them. Redelivered trades are exact duplicates."""
    valid_trades = trades.filter(all_finite(["price", "quantity"]))
    return valid_trades.select(
        "trade_id", "symbol", "traded_at", "price", "quantity", "taker_buy"
    ).distinct()


def resample_bars(trades: DataFrame, minutes: int = 60) -> DataFrame:
    """Aggregate the output of :func:`clean_trades` into one bar per symbol and non-empty, clock-aligned interval."""
    bucketed_trades = trades.withColumn(
        "timestamp", interval_start(F.col("traded_at"), minutes)
    )
    return aggregate(bucketed_trades, ["symbol", "timestamp"], BAR_FIELDS)
