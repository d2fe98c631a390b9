"""Queries for price charts and data previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster.scratch import materialize
from barcast.columns import BAR_ID_COLUMNS, BAR_VALUES, DERIVED_COLUMNS
from barcast.operators import selection
from barcast.operators.features import build_features
from barcast.operators.series import INDEX, number_rows
from barcast.sources.klines import complete_klines, parse_polls
from barcast.sources.tables import read_table, read_usable_bars


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close price and its 1-based index within its series."""
    numbered_df = number_rows(
        read_usable_bars(spark, data_dir).select(*BAR_ID_COLUMNS, "close")
    )
    return numbered_df.select(*BAR_ID_COLUMNS, F.col(INDEX).alias("bar_index"), "close")


def first_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five complete feature rows for each symbol."""
    head_df = selection.head_rows(build_features(read_usable_bars(spark, data_dir)))
    return head_df.select(*BAR_ID_COLUMNS, "position", *BAR_VALUES, *DERIVED_COLUMNS)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 bars of each series."""
    return selection.latest_rows(read_usable_bars(spark, data_dir)).select(
        *BAR_ID_COLUMNS, "recency", *BAR_VALUES
    )


def previous_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second-to-last bar of each series, which is the latest bar with a known outcome."""
    return selection.nth_latest(read_usable_bars(spark, data_dir), 2)


def history_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing window of 25 close prices ending at each replay position."""
    closes_df = materialize(
        build_features(read_usable_bars(spark, data_dir)).select(
            *BAR_ID_COLUMNS, "close"
        )
    )
    return selection.history_windows(closes_df).drop("close")


def live_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data (close, Bollinger Bands and EMAs) from features computed independently for each poll."""
    klines_df = complete_klines(
        materialize(parse_polls(read_table(spark, data_dir, "kline_polls")))
    )
    features_df = build_features(klines_df, "poll_id", ("position",), all_short=True)
    chart_columns = ("close", "bb_high", "bb_low", "ema_10", "ema_30")
    return features_df.select(
        "poll_id", "position", "symbol", "timestamp", *chart_columns
    )
