"""Streaming query that grades each logged forecast as soon as the next hour's bar is available.

Either side can arrive first and arbitrarily late, so a stream-stream join could never evict its state. Instead, both
sides are persisted in a ledger, and each micro-batch is joined against only the ledger dates it covers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.cluster.scratch import materialize
from barcast.functions.candles import IS_VALID_BAR, increase_indicator
from barcast.functions.formulas import with_formulas
from barcast.operators.grading import LOGGED_MOVEMENT, LOGGED_RESIDUAL
from barcast.sources.stored import AppendTable, Ledger
from barcast.sources.tables import stream_table
from barcast.streaming.runner import start_stream


def graded_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of graded forecast-bar pairs written by the stream in ``folder``."""
    return AppendTable(spark, f"{folder}/graded")


def _union_events(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Union forecasts and valid bars, keyed by ``actual_time``, the timestamp of the outcome bar."""
    forecast_events = forecasts.selectExpr(
        "symbol",
        "timestamp + INTERVAL 1 HOUR AS actual_time",
        "forecast_id",
        "model",
        "timestamp",
        "price",
        "movement",
    )
    outcome_exprs = {
        "actual_time": "timestamp",
        "actual_close": "close",
        "actual_movement": increase_indicator("open", "close"),
    }
    bar_events = with_formulas(bars.filter(IS_VALID_BAR), outcome_exprs).select(
        "symbol", "bar_id", *outcome_exprs
    )
    return forecast_events.unionByName(bar_events, allowMissingColumns=True)


def _grade_events(forecast_events: DataFrame, bar_events: DataFrame) -> DataFrame:
    outcome_cols = ("bar_id", "actual_close", "actual_movement")
    forecasts = forecast_events.filter(F.isnotnull("forecast_id")).drop(*outcome_cols)
    bars = bar_events.filter(F.isnotnull("bar_id")).select(
        "symbol", "actual_time", *outcome_cols
    )
    return forecasts.join(bars, ["symbol", "actual_time"]).selectExpr(
        "forecast_id",
        "bar_id",
        "model",
        "symbol",
        "timestamp",
        "actual_close",
        f"{LOGGED_RESIDUAL} AS residual",
        "actual_movement",
        f"{LOGGED_MOVEMENT} = actual_movement AS correct",
    )


def start_grading_stream(
    spark: SparkSession,
    forecast_dir: str,
    bar_dir: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that joins forecasts to valid bars one hour later and appends each graded pair exactly once."""
    ledger = Ledger(spark, f"{folder}/events", time="actual_time")

    def process_batch(events: DataFrame, batch: int) -> None:
        new_df = materialize(events.filter("actual_time IS NOT NULL"))
        history_df = ledger.before(batch, new_df)
        ledger.write(new_df, batch)
        graded_table(spark, folder).write(
            _grade_events(new_df, history_df.union(new_df)).union(
                _grade_events(history_df, new_df)
            ),
            batch,
        )

    source_streams = stream_table(spark, forecast_dir, "forecast_log"), stream_table(
        spark, bar_dir, "price_bars"
    )
    return start_stream(_union_events(*source_streams), process_batch, folder, every)
