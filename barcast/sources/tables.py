"""Schemas and readers for the six market tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from barcast.functions.candles import IS_VALID_BAR

_BAR_SCHEMA = "symbol string, timestamp timestamp_ntz, open double, high double, low double, close double, volume double"

SCHEMAS = {
    "price_bars": f"bar_id bigint, {_BAR_SCHEMA}, loaded_at timestamp_ntz",
    "scenario_bars": f"scenario_id bigint, {_BAR_SCHEMA}",
    "bar_files": "file_id bigint, symbol string, delivered_at timestamp_ntz, content string",
    "kline_polls": "poll_id bigint, symbol string, fetched_at timestamp_ntz, payload string",
    "trade_ticks": (
        "trade_id bigint, symbol string, traded_at timestamp_ntz, price double, quantity double, taker_buy boolean, "
        "received_at timestamp_ntz"
    ),
    "forecast_log": (
        "forecast_id bigint, model string, symbol string, timestamp timestamp_ntz, price double, movement int, "
        "margin double, issued_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def scan_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the named market table's schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a market table from ``data_dir``."""
    return scan_table(spark, table_path(data_dir, table_name), table_name)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts old files. By default Spark skips any over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the named market table's schema."""
    return file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(landing_dir)


def read_usable_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``price_bars``, dropping bars with a null, NaN or infinite value."""
    return (
        read_table(spark, data_dir, "price_bars").filter(IS_VALID_BAR).drop("loaded_at")
    )
