"""Streaming queries that incrementally compute causal features and forecasts as bars arrive.

The state of a series holds its latest bars and the indicator state. Each micro-batch prepends that state to the new
bars and runs the batch feature plan. This prevents training-serving skew, and a backlog for one hot symbol is split
into blocks like any long series.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.cluster.scratch import materialize
from barcast.columns import FEATURES
from barcast.functions.candles import IS_VALID_BAR
from barcast.jobs.intake import quarantine, unusable_bars
from barcast.ml.bundle import FORECAST_COLUMNS, load_models
from barcast.operators.features import IS_COMPLETE_COL, CONTEXT_BARS, derive_features
from barcast.operators.indicators import STATE_COL
from barcast.operators.rolling import ReturnDirection
from barcast.operators.selection import latest_rows
from barcast.operators.series import INDEX, Series
from barcast.sources.stored import AppendTable, StateTable
from barcast.sources.tables import stream_table
from barcast.streaming.bars import emit_closed_bars
from barcast.streaming.runner import start_stream


def _flag_late_bars(df: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Set ``reason`` on each new bar whose timestamp is at or before the latest one already seen for its symbol."""
    series = Series.arrange(df, order=("is_new", *arrival), before=1)
    series = series.with_columns(
        {"newest_seen": series.lag("timestamp")}
    ).with_running_max("newest_seen")
    reason = """CASE
        WHEN is_new AND timestamp = newest_seen THEN 'repeated'
        WHEN is_new AND timestamp < newest_seen THEN 'late'
    END"""
    return series.with_columns({"reason": reason}).rows().drop("newest_seen", INDEX)


def extend_series(
    spark: SparkSession,
    bars: DataFrame,
    arrival: Sequence[str],
    folder: str,
    batch: int,
) -> tuple[DataFrame, DataFrame]:
    """Update the series state with a micro-batch of valid bars. Return the new feature rows and the skipped bars."""
    state_table = StateTable(spark, f"{folder}/state")
    symbols = bars.select("symbol").distinct()
    if batch > 0 and not state_table.exists():
        raise FileNotFoundError(
            f"the stream cannot resume without its state in {state_table.path}"
        )
    input_df = bars.withColumn("is_new", F.lit(True))
    inactive_dfs = []
    if (state := state_table.before(batch, bars)) is not None:
        active_df = state.join(symbols, "symbol", "semi").withColumn(
            "is_new", F.lit(False)
        )
        input_df = active_df.unionByName(input_df, allowMissingColumns=True)
        inactive_dfs = [state.join(symbols, "symbol", "anti")]
    flagged_df = materialize(_flag_late_bars(input_df, arrival))
    accepted_df = flagged_df.filter(F.col("reason").isNull()).drop("reason")
    # The state needs only the indicators, so the wide feature rows are computed once, when written to the sink.
    derived_df = derive_features(
        accepted_df, order=("timestamp",), returns=ReturnDirection.TRAILING
    )

    latest_df = latest_rows(
        derived_df.select(*bars.columns, STATE_COL), CONTEXT_BARS, order=("timestamp",)
    )
    state_table.write(
        materialize(
            reduce(DataFrame.unionByName, inactive_dfs, latest_df.drop("recency"))
        ),
        batch,
    )
    features = derived_df.filter(F.col("is_new") & F.col(IS_COMPLETE_COL)).select(
        *bars.columns, *FEATURES
    )
    return features, flagged_df.filter(F.col("reason").isNotNull()).select(
        *bars.columns, "reason"
    )


def streamed_feature_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the feature output table of the stream in ``folder``."""
    return AppendTable(spark, f"{folder}/features")


def start_feature_stream(
    spark: SparkSession, bar_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each bar's causal features to the feature table.

    The output is append-only, so late, duplicate and corrected bars are quarantined along with invalid ones.
    """

    def process_batch(bars: DataFrame, batch: int) -> None:
        arrival = ("loaded_at", "timestamp", "bar_id")
        features, skipped_bars = extend_series(
            spark, bars.filter(IS_VALID_BAR), arrival, folder, batch
        )
        quarantine(spark, folder, "bars").write(
            skipped_bars.unionByName(unusable_bars(bars)), batch
        )
        streamed_feature_table(spark, folder).write(features.drop("loaded_at"), batch)

    return start_stream(
        stream_table(spark, bar_dir, "price_bars"), process_batch, folder, every
    )


def streamed_forecast_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the forecast output table of the stream in ``folder``."""
    return AppendTable(spark, f"{folder}/forecasts")


def start_forecast_stream(
    spark: SparkSession,
    poll_dir: str,
    models_dir: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that reads overlapping polls and appends one forecast per closed bar to the forecast table.

    Models trained on forward returns are rejected because the next bar is not available at inference time.
    """
    models = load_models(spark, models_dir, returns=ReturnDirection.TRAILING)

    def process_batch(polls: DataFrame, batch: int) -> None:
        bars = emit_closed_bars(spark, polls, folder, batch)
        features, skipped_bars = extend_series(
            spark, bars, ("fetched_at", "poll_id", "timestamp"), folder, batch
        )
        quarantine(spark, folder, "bars").write(skipped_bars, batch)
        output_cols = (
            "symbol",
            "timestamp",
            "close",
            "rsi",
            "macd",
            "return_mean_6h",
            *FORECAST_COLUMNS,
        )
        streamed_forecast_table(spark, folder).write(
            models.forecast(features).select(*output_cols), batch
        )

    return start_stream(
        stream_table(spark, poll_dir, "kline_polls"), process_batch, folder, every
    )
