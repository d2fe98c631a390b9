"""Queries that evaluate logged forecasts and heuristic baselines against subsequent bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster.scratch import materialize
from barcast.cluster.skew import join_summary
from barcast.functions.formulas import all_finite
from barcast.functions.text import forecast_text
from barcast.ml.calibration import fit_sigmoids, up_probability
from barcast.operators import grading, metrics
from barcast.operators.distributions import histogram
from barcast.operators.features import build_features
from barcast.sources.tables import read_table, read_usable_bars


def _load_graded_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.grade_forecasts(
        read_table(spark, data_dir, "forecast_log"), read_usable_bars(spark, data_dir)
    )


def grade_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged forecast to the next bar, adding its residual and close-to-close and open-to-close direction."""
    outcome_columns = (
        "actual_time",
        "actual_close",
        "residual",
        "predicted_movement",
        "target_movement",
        "actual_movement",
    )
    return _load_graded_forecasts(spark, data_dir).select(
        "forecast_id", "model", "symbol", "timestamp", *outcome_columns
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price error metrics per model and symbol."""
    price_forecasts = _load_graded_forecasts(spark, data_dir).filter(
        F.isnotnull("residual")
    )
    metric_columns = metrics.regression_metric_columns("actual_close")
    return price_forecasts.groupBy("model", "symbol").agg(
        F.count("*").alias("forecasts"), *metric_columns
    )


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close and open-to-close directional accuracy per model and symbol."""
    return grading.direction_accuracy(
        _load_graded_forecasts(spark, data_dir), ("model", "symbol")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and direction, with macro and weighted averages."""
    direction_forecasts = _load_graded_forecasts(spark, data_dir).filter(
        F.isnotnull("predicted_movement")
    )
    return metrics.classification_report(
        direction_forecasts, "target_movement", "predicted_movement", ["model"]
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's price residuals in 50 equal-width bins."""
    residuals = materialize(
        _load_graded_forecasts(spark, data_dir).select("model", "residual")
    )
    return histogram(residuals, "residual", "model").withColumnRenamed(
        "count", "forecasts"
    )


def calibrate_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's logged margins into probabilities that the next close is higher."""
    graded = _load_graded_forecasts(spark, data_dir).filter(all_finite(["margin"]))
    scores = materialize(
        graded.select("forecast_id", "model", "margin", "target_movement")
    )
    probability = up_probability(
        F.col("margin"), F.col("slope"), F.col("intercept")
    ).alias("up_probability")
    calibrated = join_summary(scores, fit_sigmoids(scores, "model"), "model")
    return calibrated.select(*scores.columns, "slope", "intercept", probability)


def format_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged forecast's price and direction for display."""
    text_columns = forecast_text(F.col("price"), F.col("movement"))
    return (
        read_table(spark, data_dir, "forecast_log")
        .withColumns(text_columns)
        .select("forecast_id", *text_columns)
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mean-reversion and persistence baselines per symbol, as a benchmark for trained models."""
    return grading.baseline_scores(
        build_features(read_usable_bars(spark, data_dir))
    ).drop("mse")
