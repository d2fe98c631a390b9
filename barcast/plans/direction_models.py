"""Queries that fit, compare and tune price direction (up/down) classifiers."""

from pyspark.sql import DataFrame, SparkSession

from barcast.cluster.scratch import create_scratch_folder
from barcast.jobs import direction_study, train, validation
from barcast.jobs.model_study import save_svm_tuning
from barcast.ml import classifiers
from barcast.ml.examples import Examples
from barcast.ml.neighbours import neighbour_votes, sweep_neighbour_counts
from barcast.plans.datasets import read_split, read_training_table
from barcast.sources.tables import read_table

_LABELLED = ("bar_id", "split", "target_movement")
_WITH_PROBABILITY = (*_LABELLED, "up_probability", "prediction")
_WITH_MARGIN = (*_LABELLED, "margin", "prediction")


def _load_examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.for_direction(read_split(spark, data_dir))


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row's direction by a vote of its k nearest training rows, using the best k."""
    return classifiers.knn_classifier(_load_examples(spark, data_dir))


def knn_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-nearest-neighbour accuracy for each k from 1 to 100."""
    return sweep_neighbour_counts(neighbour_votes(_load_examples(spark, data_dir)))


def naive_bayes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict direction with Gaussian naive Bayes."""
    return classifiers.naive_bayes_classifier(_load_examples(spark, data_dir)).select(
        *_WITH_PROBABILITY
    )


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict direction with a single fully grown decision tree."""
    return classifiers.tree_classifier(_load_examples(spark, data_dir)).select(
        *_LABELLED, "prediction"
    )


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict direction with a random forest of 100 trees of depth 10."""
    return classifiers.forest_classifier(_load_examples(spark, data_dir)).select(
        *_WITH_PROBABILITY
    )


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict direction and its probability with regularised logistic regression."""
    return classifiers.logistic_classifier(_load_examples(spark, data_dir)).select(
        *_WITH_PROBABILITY
    )


def linear_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict direction with a linear support vector machine (SVM)."""
    return classifiers.svm_classifier(_load_examples(spark, data_dir)).select(
        *_WITH_MARGIN
    )


def rbf_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict direction with an RBF-kernel SVM."""
    return classifiers.svm_classifier(
        _load_examples(spark, data_dir), c=200.0, gamma=0.01
    ).select(*_WITH_MARGIN)


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict direction with gradient-boosted trees."""
    return classifiers.boosted_classifier(_load_examples(spark, data_dir)).select(
        *_WITH_PROBABILITY
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold CV scores for all 54 random forest configurations, with the refitted best model's test accuracy."""
    return direction_study.tune_forest(read_split(spark, data_dir)).scores


def svm_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the random search over SVM hyperparameters that selects the production direction model."""
    examples = train.production_direction_examples(read_training_table(spark, data_dir))
    return direction_study.svm_scores(examples, train.search_direction_model(examples))


def svm_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from the initial and final SVM searches, and save the final best model's classification report."""
    return save_svm_tuning(
        read_split(spark, data_dir), create_scratch_folder(spark, "svm-search")
    ).scores


def svm_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final best SVM's hyperparameters and its per-class precision, recall and F1 on the test set."""
    return direction_study.final_svm_report(
        direction_study.tune_svm(read_split(spark, data_dir), "final")
    )


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic regression accuracy using shuffled five-fold cross-validation on the full feature table."""
    return validation.cross_validate_logistic(read_training_table(spark, data_dir))


def classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy of seven classifiers on the same hold-out split."""
    split_df = read_split(spark, data_dir)
    forest_tuning = direction_study.tune_forest(split_df)
    svm_tuning = direction_study.tune_svm(split_df, "first")
    return direction_study.classifier_leaderboard(
        Examples.for_direction(split_df), forest_tuning, svm_tuning
    )


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much direction accuracy is due to label leakage from forward returns."""
    return validation.audit_label_leak(read_table(spark, data_dir, "price_bars"))
