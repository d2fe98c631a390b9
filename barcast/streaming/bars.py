"""Streaming jobs that build bar tables from CSV exports, polls and trades.

These jobs use no watermark because late data must never be dropped. Unbounded state is kept in Parquet tables rather
than Spark's state store, and each micro-batch reads only the days it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.cluster.scratch import materialize
from barcast.cluster.skew import first_per_key
from barcast.columns import BAR_VALUES
from barcast.functions.times import interval_start
from barcast.jobs.history import BAR_KEY, bar_table
from barcast.jobs.intake import take_in_exports, take_in_polls
from barcast.operators.resample import clean_trades, resample_bars
from barcast.sources.exports import DELIVERY_ORDER, get_complete_bars, read_exports
from barcast.sources.klines import POLL_ORDER, complete_klines
from barcast.sources.stored import KeyedTable, Ledger
from barcast.sources.tables import stream_table
from barcast.streaming.runner import start_stream


def start_export_stream(
    spark: SparkSession, input_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest version of each exported bar and quarantines malformed files and lines."""

    def process_batch(exports: DataFrame, batch: int) -> None:
        bar_table(spark, folder).upsert(
            get_complete_bars(take_in_exports(exports, folder, batch)), DELIVERY_ORDER
        )

    return start_stream(
        read_exports(spark, input_dir, streaming=True), process_batch, folder, every
    )


def closed_bar_table(spark: SparkSession, folder: str) -> Ledger:
    """Return the table of closed bars emitted by the stream writing to ``folder``."""
    return Ledger(spark, f"{folder}/closed_bars")


def emit_closed_bars(
    spark: SparkSession, polls: DataFrame, folder: str, batch: int
) -> DataFrame:
    """Append and return closed bars not emitted by an earlier batch, keeping the first polled version of each."""
    klines = complete_klines(take_in_polls(polls, folder, batch)).filter("is_closed")
    bars = first_per_key(
        klines.select(*BAR_KEY, *BAR_VALUES, "close_time", *POLL_ORDER),
        BAR_KEY,
        POLL_ORDER,
    )
    bars = materialize(
        bars.select(*BAR_KEY, *BAR_VALUES, "close_time", "poll_id", "fetched_at")
    )
    bar_ledger = closed_bar_table(spark, folder)
    new_bars = materialize(
        bars.join(
            bar_ledger.before(batch, bars.select(*BAR_KEY)), list(BAR_KEY), "anti"
        )
    )
    bar_ledger.write(new_bars, batch)
    return new_bars


def start_closed_bar_stream(
    spark: SparkSession, poll_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each closed bar exactly once, deduplicating across overlapping polls."""

    def process_batch(polls: DataFrame, batch: int) -> None:
        emit_closed_bars(spark, polls, folder, batch)

    return start_stream(
        stream_table(spark, poll_dir, "kline_polls"), process_batch, folder, every
    )


def latest_bar_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the latest-bar table under ``folder``, keyed by symbol."""
    return KeyedTable(spark, f"{folder}/board", ("symbol",))


def start_board_stream(
    spark: SparkSession, poll_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest version of each symbol's most recent bar, whether open or closed."""
    columns = (*BAR_KEY, *BAR_VALUES, "is_closed", "poll_id", "fetched_at", "position")

    def process_batch(polls: DataFrame, batch: int) -> None:
        klines = complete_klines(take_in_polls(polls, folder, batch))
        latest_bar_table(spark, folder).upsert(
            klines.select(*columns), order=("timestamp", *POLL_ORDER)
        )

    return start_stream(
        stream_table(spark, poll_dir, "kline_polls"), process_batch, folder, every
    )


def start_trade_stream(
    spark: SparkSession, trade_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates deduplicated trades into an hourly bar table, recomputing bars for late trades."""
    trade_ledger = Ledger(spark, f"{folder}/trades")

    def process_batch(raw_trades: DataFrame, batch: int) -> None:
        trades = materialize(
            clean_trades(raw_trades).withColumn(
                "timestamp", interval_start(F.col("traded_at"))
            )
        )
        existing_trades = trade_ledger.before(batch, trades)
        new_trades = materialize(trades.join(existing_trades, "trade_id", "anti"))
        trade_ledger.write(new_trades, batch)
        affected_trades = existing_trades.join(
            new_trades.select(*BAR_KEY).distinct(), list(BAR_KEY), "semi"
        ).unionByName(new_trades)
        bar_table(spark, folder).replace(materialize(resample_bars(affected_trades)))

    return start_stream(
        stream_table(spark, trade_dir, "trade_ticks"), process_batch, folder, every
    )
