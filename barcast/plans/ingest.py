"""Ingestion queries that build bars and persisted tables from CSV exports, polls, trades and incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from barcast.cluster.scratch import materialize, create_scratch_folder
from barcast.columns import BAR_VALUES
from barcast.jobs import history, prepare, refresh
from barcast.jobs.intake import take_in_exports, take_in_polls
from barcast.operators.features import build_features
from barcast.operators.resample import clean_trades, resample_bars
from barcast.sources import exports, klines
from barcast.sources.tables import read_table, table_path
from barcast.streaming.runner import split_into_loads


def read_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV exports into typed bars, quarantining malformed files and lines."""
    files = exports.read_exports(spark, table_path(data_dir, "bar_files"))
    return exports.get_accepted_bars(
        take_in_exports(files, create_scratch_folder(spark, "exports"))
    ).drop("delivered_at")


def validate_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV export's validation status and first rejected line."""
    return exports.summarise_file_validation(
        exports.parse_lines(read_table(spark, data_dir, "bar_files"))
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from all CSV exports, write it as CSV with a header and read it back."""
    return prepare.prepare_features(
        spark,
        table_path(data_dir, "bar_files"),
        create_scratch_folder(spark, "prepared"),
    )


def decode_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid polls into typed klines, quarantining invalid polls."""
    return klines.kline_rows(
        take_in_polls(
            read_table(spark, data_dir, "kline_polls"),
            create_scratch_folder(spark, "polls"),
        )
    )


def validate_kline_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll response's validation status, including the reason for any rejection."""
    return klines.poll_verdicts(
        klines.parse_polls(read_table(spark, data_dir, "kline_polls"))
    )


def resample_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trade ticks into hourly bars with the fields that the exchange reports."""
    return resample_bars(clean_trades(read_table(spark, data_dir, "trade_ticks")))


def trades_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-ready hourly features directly from trade ticks."""
    bars = materialize(
        resample_trades(spark, data_dir).select("symbol", "timestamp", *BAR_VALUES)
    )
    return build_features(bars, order=("timestamp",))


def upsert_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load of raw bars into the bar history table and return the final table."""
    output_dir = create_scratch_folder(spark, "history")
    for load_id, load in enumerate(
        split_into_loads(read_table(spark, data_dir, "price_bars"), "loaded_at")
    ):
        history.upsert_bars(load, output_dir, load_id)
    return history.bar_table(spark, output_dir).read()


def merge_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge closed bars from live polls into the history loaded from CSV exports and return the result."""
    output_dir = create_scratch_folder(spark, "merged")
    history.merge_exports(read_table(spark, data_dir, "bar_files"), output_dir)
    history.merge_polls(read_table(spark, data_dir, "kline_polls"), output_dir)
    return history.read_merged_history(spark, output_dir)


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table with each load of raw bars and return the final table."""
    output_dir = create_scratch_folder(spark, "refreshed")
    for load_id, load in enumerate(
        split_into_loads(read_table(spark, data_dir, "price_bars"), "loaded_at")
    ):
        refresh.refresh_features(load, output_dir, load_id)
    return refresh.feature_table(spark, output_dir).read()
