"""Command-line interface. Each command's arguments come from its function signature; tables are Parquet paths."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.cluster.session import get_session
from barcast.functions.candles import IS_VALID_BAR
from barcast.jobs import exploration, forecast, history, model_study
from barcast.jobs.prepare import read_exported_bars, prepare_features
from barcast.jobs.price_study import BOOSTING_CANDIDATES
from barcast.jobs.refresh import refresh_features
from barcast.jobs.train import train_models, build_training_table
from barcast.ml.mllib import PRICE_TREES
from barcast.ml.search import BOOSTING_SPACE, draw_settings
from barcast.ml.splits import with_split
from barcast.operators.features import build_features
from barcast.operators.rolling import ReturnDirection
from barcast.plans.catalog import QUERIES
from barcast.sources.exports import read_exports
from barcast.sources.feature_files import write_features
from barcast.sources.tables import scan_table
from barcast.streaming import bars as bar_streams
from barcast.streaming.features import start_feature_stream, start_forecast_stream
from barcast.streaming.grading import start_grading_stream


def prepare(
    spark: SparkSession, exports: str, output_dir: str, file_format: str = "csv"
) -> None:
    """Build and save the feature table from CSV bar exports."""
    prepare_features(spark, exports, output_dir, file_format)


def features(
    spark: SparkSession, bars: str, output_dir: str, file_format: str = "parquet"
) -> None:
    """Build and save the feature table from a table of raw bars."""
    valid_bars = (
        scan_table(spark, bars, "price_bars").filter(IS_VALID_BAR).drop("loaded_at")
    )
    write_features(build_features(valid_bars), output_dir, file_format)


def upsert(spark: SparkSession, bars: str, folder: str, load_id: int) -> None:
    """Upsert a batch of raw bars into the stored bar history."""
    history.upsert_bars(scan_table(spark, bars, "price_bars"), folder, load_id)


def refresh(spark: SparkSession, bars: str, folder: str, load_id: int) -> None:
    """Update the stored feature table with a batch of raw bars."""
    refresh_features(scan_table(spark, bars, "price_bars"), folder, load_id)


def merge(
    spark: SparkSession, folder: str, load_id: int, exports: str = "", polls: str = ""
) -> None:
    """Merge CSV exports, closed bars from live polls, or both into one history."""
    if exports:
        history.merge_exports(read_exports(spark, exports), folder, load_id)
    if polls:
        history.merge_polls(scan_table(spark, polls, "kline_polls"), folder, load_id)


def _read_raw_bars(
    spark: SparkSession, path: str, source: str, folder: str
) -> DataFrame:
    if source not in ("table", "exports"):
        raise SystemExit(f"unknown source {source}; choose from: table, exports")
    return (
        read_exported_bars(spark, path, folder)
        if source == "exports"
        else scan_table(spark, path, "price_bars")
    )


def explore(
    spark: SparkSession, bars: str, report_dir: str, source: str = "table"
) -> None:
    """Write profile, distribution and correlation tables for raw bars (or CSV exports with --source exports)."""
    exploration.explore(
        _read_raw_bars(spark, bars, source, report_dir), report_dir
    ).show(truncate=False)


def study(
    spark: SparkSession, bars: str, report_dir: str, source: str = "table"
) -> None:
    """Compare and tune all models on raw bars (or CSV exports with --source exports) and print the best ones."""
    model_study.run_study(
        _read_raw_bars(spark, bars, source, report_dir), report_dir
    ).show(truncate=False)


def tune_price(
    spark: SparkSession,
    bars: str,
    report_dir: str,
    source: str = "table",
    candidates: int = BOOSTING_CANDIDATES,
) -> None:
    """Tune the price model and save the candidate scores and the best model's test predictions and residuals."""
    split_df = with_split(
        build_training_table(_read_raw_bars(spark, bars, source, report_dir))
    )
    model_study.save_price_tuning(
        split_df, report_dir, draw_settings(BOOSTING_SPACE, candidates)
    )


def tune_direction(
    spark: SparkSession, bars: str, report_dir: str, source: str = "table"
) -> None:
    """Run both SVM hyperparameter searches and save their scores and the final model's classification report."""
    model_study.save_svm_tuning(
        with_split(
            build_training_table(_read_raw_bars(spark, bars, source, report_dir))
        ),
        report_dir,
    )


def train(
    spark: SparkSession,
    bars: str,
    models_dir: str,
    source: str = "table",
    returns: str = "forward",
    trees: int = PRICE_TREES,
    tuned: str = "",
) -> None:
    """Train and save the production models, using forward or trailing returns.

    With --source exports, bars is a folder of CSV exports. With --tuned, the price model uses the best
    hyperparameters from the given tune-price or study report folder.
    """
    tuned_params = model_study.tuned_settings(spark, tuned) if tuned else None
    train_models(
        _read_raw_bars(spark, bars, source, models_dir),
        models_dir,
        ReturnDirection(returns),
        trees,
        tuned_params,
    )


def score(spark: SparkSession, models_dir: str, features_dir: str, output: str) -> None:
    """Generate a forecast for every row of a saved feature table."""
    forecast.score_bars(spark, models_dir, features_dir).write.parquet(output)


def backtest(
    spark: SparkSession, models_dir: str, features_dir: str, output: str
) -> None:
    """Backtest the models on a saved feature table, marking each forecast as correct or incorrect."""
    forecast.backtest(spark, models_dir, features_dir).write.parquet(output)


def live(spark: SparkSession, polls: str, models_dir: str, folder: str) -> None:
    """Generate a forecast for each ingested poll using only that poll's bars."""
    forecasts = forecast.forecast_polls(
        scan_table(spark, polls, "kline_polls"), models_dir, folder
    )
    forecasts.write.parquet(f"{folder}/forecasts")


def latest(spark: SparkSession, bars: str, models_dir: str, output: str) -> None:
    """Forecast each symbol's next bar with models trained on trailing returns."""
    forecast.forecast_latest(
        scan_table(spark, bars, "price_bars"), models_dir
    ).write.parquet(output)


def scenarios(
    spark: SparkSession, scenario_bars: str, models_dir: str, output: str
) -> None:
    """Generate forecasts for manually entered what-if bars."""
    forecast.score_scenarios(
        scan_table(spark, scenario_bars, "scenario_bars"), models_dir
    ).write.parquet(output)


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a named query over a folder of market tables and save the result or print its first rows."""
    if name not in QUERIES:
        raise SystemExit(
            f"unknown query {name}; choose from: {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


COMMANDS = {
    "query": query,
    "prepare": prepare,
    "features": features,
    "upsert": upsert,
    "refresh": refresh,
    "merge": merge,
    "explore": explore,
    "study": study,
    "tune-price": tune_price,
    "tune-direction": tune_direction,
    "train": train,
    "score": score,
    "backtest": backtest,
    "live": live,
    "latest": latest,
    "scenarios": scenarios,
    "stream-exports": bar_streams.start_export_stream,
    "stream-closed-bars": bar_streams.start_closed_bar_stream,
    "stream-board": bar_streams.start_board_stream,
    "stream-trades": bar_streams.start_trade_stream,
    "stream-features": start_feature_stream,
    "stream-forecasts": start_forecast_stream,
    "stream-grading": start_grading_stream,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barcast", description="Price-bar analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            arg_type = int if parameter.annotation is int else str
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Streaming commands block until they catch up or, with ``--every``, until they are stopped."""
    arguments = vars(_build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    result = command(SparkSession.getActiveSession() or get_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
