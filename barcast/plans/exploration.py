"""Queries that profile the bars and their features."""

from pyspark.sql import DataFrame, SparkSession

from barcast.cluster.scratch import create_scratch_folder
from barcast.columns import DERIVED_COLUMNS
from barcast.functions.candles import BAR_RANGE
from barcast.functions.formulas import with_formulas
from barcast.jobs import exploration
from barcast.operators import distributions, profile
from barcast.operators.features import build_features, derive_features
from barcast.sources.tables import read_table, read_usable_bars


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploration job and return the size of each of its nine output tables."""
    return exploration.explore(
        read_table(spark, data_dir, "price_bars"),
        create_scratch_folder(spark, "exploration"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the present and missing value counts for each column of the raw bar table."""
    return profile.table_profile(read_table(spark, data_dir, "price_bars"))


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each derived column caused by warm-up periods, missing labels and division by zero."""
    return profile.count_nulls(
        derive_features(read_usable_bars(spark, data_dir)), DERIVED_COLUMNS
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per symbol that duplicate all values of an earlier bar."""
    return exploration.count_duplicate_bars(read_table(spark, data_dir, "price_bars"))


def series_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps, duplicate timestamps and invalid rows per symbol, where six bars may not span six hours."""
    return profile.series_continuity(read_table(spark, data_dir, "price_bars"))


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether the next bar's range exceeds the median range of its series."""
    bars_df = read_usable_bars(spark, data_dir).drop("open", "close", "volume")
    return distributions.volatility_regime(bars_df).select(*exploration.REGIME_COLUMNS)


def exact_median_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median bar range for each series."""
    ranges_df = with_formulas(read_usable_bars(spark, data_dir), {"vol_1h": BAR_RANGE})
    return distributions.exact_median(ranges_df, "vol_1h").withColumnRenamed(
        "median", "median_range"
    )


def approx_median_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median bar range for each series in a single pass."""
    ranges_df = with_formulas(read_usable_bars(spark, data_dir), {"vol_1h": BAR_RANGE})
    return distributions.approx_median(ranges_df, "vol_1h").toDF(
        "symbol", "bars", "median_range"
    )


def close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of close prices per symbol, using 50 equal-width bins."""
    return exploration.close_histogram(read_usable_bars(spark, data_dir))


def pairwise_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise joint distributions of close, volume, high and low per symbol."""
    return exploration.price_volume_density(read_usable_bars(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all numeric features and labels across all symbols."""
    return exploration.market_correlations(
        exploration.build_exploration_table(read_usable_bars(spark, data_dir))
    )


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of prices, volume and basic features per symbol."""
    return exploration.symbol_correlations(
        build_features(read_usable_bars(spark, data_dir))
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each of the 27 candidate features with both labels, per symbol."""
    return exploration.target_correlation(
        build_features(read_usable_bars(spark, data_dir))
    )
