"""Queries that split and scale the feature table and analyse its structure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster.scratch import materialize
from barcast.cluster.tasks import run_in_parallel
from barcast.columns import BAR_ID_COLUMNS, MODEL_INPUTS
from barcast.jobs.train import build_training_table
from barcast.ml import splits, structure
from barcast.ml.examples import Examples
from barcast.ml.neighbours import nearest_neighbours
from barcast.operators.features import build_features
from barcast.sources.tables import read_table, read_usable_bars

# Target recall for the approximate nearest-neighbour search: 90%, plus a margin for sampling error.
NEIGHBOUR_RECALL = 0.95


def read_training_table(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Load the model inputs and labels for all feature rows."""
    return build_training_table(
        read_table(spark, data_dir, "price_bars"), inputs=inputs
    )


def read_split(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Load the model inputs and labels for all feature rows, with a random train/test ``split`` column."""
    return splits.with_split(read_training_table(spark, data_dir, inputs))


def _load_labelled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_features(read_usable_bars(spark, data_dir)).select(
            *BAR_ID_COLUMNS, "target_movement"
        )
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 80/20 train/test split of the feature rows."""
    ranked_df = splits.with_shuffle_rank(
        splits.with_split(_load_labelled_bars(spark, data_dir)), "shuffle_rank"
    )
    return ranked_df.select(*BAR_ID_COLUMNS, "shuffle_rank", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 train/test split stratified by direction label."""
    split_df = splits.with_split(
        _load_labelled_bars(spark, data_dir), by="target_movement"
    )
    ranked_df = splits.with_shuffle_rank(split_df, "class_rank", by="target_movement")
    return ranked_df.select("bar_id", "target_movement", "class_rank", "split")


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-fold and stratified k-fold assignments used for cross-validation and hyperparameter search."""
    split_df = splits.with_split(_load_labelled_bars(spark, data_dir))
    fold_columns = run_in_parallel(
        spark,
        lambda: splits.fold_number(split_df, 5).alias("fold"),
        lambda: splits.train_fold_number(split_df, 5).alias("train_fold"),
        lambda: splits.train_fold_number(split_df, 3, by="target_movement").alias(
            "stratified_fold_3"
        ),
        lambda: splits.train_fold_number(split_df, 5, by="target_movement").alias(
            "stratified_fold_5"
        ),
    )
    return split_df.select("bar_id", "target_movement", *fold_columns)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five expanding-window folds, each training on past data and testing on the following period."""
    return splits.time_series_folds(
        _load_labelled_bars(spark, data_dir).select(*BAR_ID_COLUMNS)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale both models' inputs to z-scores fitted on the training set only. Return no rows if that set is empty."""
    split_df = read_split(spark, data_dir)
    price_examples = Examples.for_price(split_df)
    direction_examples = Examples.for_direction(split_df)
    return split_df.filter(F.lit(price_examples.moments().count > 0)).select(
        "bar_id",
        "split",
        price_examples.scaler().scaled().alias("regression_scaled"),
        direction_examples.scaler().scaled().alias("classification_scaled"),
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the scaled training rows onto the first two principal components, keeping the direction label."""
    return structure.pca_projection(Examples.for_direction(read_split(spark, data_dir)))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares of the scaled training rows for 1 to 10 clusters."""
    return structure.kmeans_elbow(Examples.for_direction(read_split(spark, data_dir)))


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test bar's approximate 100 nearest neighbours in the training set by searching only nearby cells."""
    neighbours_df = nearest_neighbours(
        Examples.for_direction(read_split(spark, data_dir)), recall=NEIGHBOUR_RECALL
    )
    neighbour_movement = F.col("neighbour_label").alias("neighbour_movement")
    return neighbours_df.select(
        "bar_id", "neighbour_rank", "neighbour_id", neighbour_movement, "distance"
    )
