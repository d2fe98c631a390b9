"""Queries for the full feature table and for individual feature groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster.passes import as_array
from barcast.columns import BAR_ID_COLUMNS, CLASSIFICATION_INPUTS, REGRESSION_INPUTS
from barcast.functions.calendar import CALENDAR_FEATURES
from barcast.functions.candles import BAR_RANGE, CANDLE_FEATURES
from barcast.functions.formulas import Formulas, with_formulas
from barcast.operators import features, indicators, rolling
from barcast.operators.drift import compute_indicator_drift
from barcast.operators.series import Series
from barcast.sources.tables import read_table, read_usable_bars


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model-ready feature table, keeping only bars with all 34 feature and label columns populated."""
    return features.build_features(read_usable_bars(spark, data_dir))


def causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features without lookahead, so the latest bar can be scored without data leakage."""
    return features.causal_features(read_usable_bars(spark, data_dir))


def cold_start_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs for the manually entered bars that can be scored."""
    scenarios_df = read_table(spark, data_dir, "scenario_bars")
    return features.cold_start_features(scenarios_df).drop(
        "symbol", "timestamp", "open", "high", "low", "close"
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered input arrays and labels of both models for each feature row."""
    return build_features(spark, data_dir).select(
        "bar_id",
        as_array(REGRESSION_INPUTS).alias("regression_inputs"),
        "target_close",
        as_array(CLASSIFICATION_INPUTS).alias("classification_inputs"),
        "target_movement",
    )


def candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candle body and range of each valid bar."""
    return with_formulas(read_usable_bars(spark, data_dir), CANDLE_FEATURES).select(
        *BAR_ID_COLUMNS, *CANDLE_FEATURES
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, weekday and day of month, with cyclical encodings, for bars with a non-null timestamp."""
    bars_df = (
        read_table(spark, data_dir, "price_bars")
        .select(*BAR_ID_COLUMNS)
        .filter(F.isnotnull("timestamp"))
    )
    return with_formulas(bars_df, CALENDAR_FEATURES)


def _select_with_bar_identity(series: Series, formulas: Formulas) -> DataFrame:
    return series.with_columns(formulas).rows().select(*BAR_ID_COLUMNS, *formulas)


def rolling_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, minimum and maximum of the close price for each series."""
    series = Series.arrange(
        read_usable_bars(spark, data_dir), before=rolling.STAT_BARS - 1
    )
    return _select_with_bar_identity(series, rolling.close_stats(series))


def rolling_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's range and its six-bar rolling statistics within the series."""
    series = Series.arrange(
        read_usable_bars(spark, data_dir), before=rolling.STAT_BARS - 1
    )
    return _select_with_bar_identity(
        series, {"vol_1h": BAR_RANGE} | rolling.range_stats(series)
    )


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward and trailing returns with their six-bar rolling means and standard deviations."""
    forward_columns = ("return_1h", "return_mean_6h", "return_std_6h")
    trailing_columns = ("trailing_return_1h", "trailing_mean_6h", "trailing_std_6h")
    return rolling.with_forward_and_trailing_returns(
        read_usable_bars(spark, data_dir)
    ).select(*BAR_ID_COLUMNS, *forward_columns, *trailing_columns)


def lags_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag features (previous close and volume) and labels (next close and direction) for each bar."""
    series = Series.arrange(read_usable_bars(spark, data_dir), before=1, after=1)
    return _select_with_bar_identity(
        series, rolling.lags(series) | rolling.labels(series)
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper and lower 20-bar Bollinger Bands for each series."""
    series = Series.arrange(
        read_usable_bars(spark, data_dir), before=rolling.BAND_BARS - 1
    )
    return _select_with_bar_identity(series, rolling.bollinger_bands(series))


def _compute_indicators(
    spark: SparkSession, data_dir: str, **named: indicators.Indicator
) -> DataFrame:
    closes_df = read_usable_bars(spark, data_dir).select(*BAR_ID_COLUMNS, "close")
    return indicators.add_indicators(closes_df, named).select(*BAR_ID_COLUMNS, *named)


def ema_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted (weight-normalised) EMAs of the close price, as used by the models."""
    return _compute_indicators(
        spark,
        data_dir,
        ema_10=indicators.ema_adjusted(10),
        ema_30=indicators.ema_adjusted(30),
    )


def ema_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive EMAs of the close price, as used by the technical indicators."""
    ema_indicators = {
        f"ema_recursive_{span}": indicators.ema_recursive(span) for span in (10, 30)
    }
    return _compute_indicators(spark, data_dir, **ema_indicators)


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) for each series."""
    return _compute_indicators(spark, data_dir, rsi=indicators.rsi())


def macd_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average convergence/divergence (MACD) line for each series."""
    return _compute_indicators(spark, data_dir, macd=indicators.macd())


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' latest indicators computed from its full history with those from a 100-bar live batch."""
    return compute_indicator_drift(
        read_usable_bars(spark, data_dir).select(*BAR_ID_COLUMNS, "close")
    )
