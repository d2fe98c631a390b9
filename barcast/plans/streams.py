"""Queries that replay recorded tables through a streaming job, with restarts, and return its persisted output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.cluster.scratch import create_scratch_folder
from barcast.columns import BAR_VALUES
from barcast.jobs.history import BAR_KEY, bar_table
from barcast.operators.rolling import ReturnDirection
from barcast.plans.forecasts import saved_models
from barcast.sources.tables import read_table, table_path
from barcast.streaming import bars, features, grading
from barcast.streaming.runner import RecordedFeed, replay

# Arrival timestamp column for each recorded table.
ARRIVALS = {
    "bar_files": "delivered_at",
    "kline_polls": "fetched_at",
    "trade_ticks": "received_at",
    "price_bars": "loaded_at",
    "forecast_log": "issued_at",
}


def _replay_tables(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *tables: str
) -> str:
    """Replay tables through ``start(spark, *landing_dirs, output_dir)`` and return the output directory."""
    landing_root = create_scratch_folder(spark, "landing")
    output_dir = create_scratch_folder(spark, "stream")
    feeds = [
        RecordedFeed(
            read_table(spark, data_dir, name),
            ARRIVALS[name],
            table_path(landing_root, name),
        )
        for name in tables
    ]
    replay(
        feeds, lambda: start(spark, *(feed.landing_dir for feed in feeds), output_dir)
    )
    return output_dir


def stream_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive and return the latest bar for each symbol and timestamp."""
    output_dir = _replay_tables(spark, data_dir, bars.start_export_stream, "bar_files")
    return (
        bar_table(spark, output_dir)
        .read()
        .select(*BAR_KEY, "file_id", "line_no", *BAR_VALUES)
    )


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed bars, deduplicated across overlapping live polls."""
    output_dir = _replay_tables(
        spark, data_dir, bars.start_closed_bar_stream, "kline_polls"
    )
    return bars.closed_bar_table(spark, output_dir).read()


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest bar and when it was last updated."""
    output_dir = _replay_tables(spark, data_dir, bars.start_board_stream, "kline_polls")
    return bars.latest_bar_table(spark, output_dir).read().drop("position")


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a trade stream into hourly bars, handling duplicate and late-arriving trades."""
    output_dir = _replay_tables(spark, data_dir, bars.start_trade_stream, "trade_ticks")
    return (
        bar_table(spark, output_dir)
        .read()
        .select(*BAR_KEY, *BAR_VALUES, "number_of_trades")
    )


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update causal features as bars arrive, preserving each series' full-history state across restarts."""
    output_dir = _replay_tables(
        spark, data_dir, features.start_feature_stream, "price_bars"
    )
    return features.streamed_feature_table(spark, output_dir).read()


def stream_live_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one price and direction forecast per closed bar in the live polls."""
    models_dir = saved_models(spark, data_dir, ReturnDirection.TRAILING)

    def start_query(
        session: SparkSession, poll_dir: str, output_dir: str
    ) -> StreamingQuery:
        return features.start_forecast_stream(session, poll_dir, models_dir, output_dir)

    return features.streamed_forecast_table(
        spark, _replay_tables(spark, data_dir, start_query, "kline_polls")
    ).read()


def stream_forecast_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged forecast as soon as the next hour's bar arrives."""
    output_dir = _replay_tables(
        spark, data_dir, grading.start_grading_stream, "forecast_log", "price_bars"
    )
    return grading.graded_table(spark, output_dir).read()
