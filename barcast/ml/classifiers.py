"""Price direction (up/down) classifiers. Each fits on the training rows and adds a ``prediction`` of 1 or 0."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.ml.bayes import naive_bayes
from barcast.ml.calibration import up_probability
from barcast.ml.examples import Examples
from barcast.ml.losses import HINGE_LOSS, LOG_LOSS
from barcast.ml.margins import MarginModel, fit_margin_model
from barcast.ml.neighbours import neighbour_votes, sweep_neighbour_counts
from barcast.ml.trees.boosting import boosted_margin
from barcast.ml.trees.boosting_steps import BoostingParams
from barcast.ml.trees.forest import Cut, with_forest_prediction

STANDARD_FOREST = Cut(trees=100, depth=10)
STANDARD_BOOSTING = BoostingParams(
    trees=200, depth=5, learning_rate=0.01, l1=0.5, l2=1.5, is_classifier=True
)


def _predict_from_probability(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", (F.col("up_probability") > 0.5).cast("int"))


def _predict_from_log_odds(df: DataFrame, log_odds: Column) -> DataFrame:
    return _predict_from_probability(
        df.withColumn("up_probability", up_probability(log_odds))
    )


def predict_from_margin(df: DataFrame, model: MarginModel) -> DataFrame:
    """Add a fitted model's ``margin`` and a ``prediction`` based on its sign."""
    return df.withColumn("margin", model.column()).withColumn(
        "prediction", (F.col("margin") > 0).cast("int")
    )


def naive_bayes_classifier(examples: Examples) -> DataFrame:
    """Classify with Gaussian naive Bayes."""
    return _predict_from_probability(naive_bayes(examples))


def inputs_per_split(max_features: str, examples: Examples) -> int:
    """Return the number of features to consider per split. ``max_features`` is ``sqrt``, ``log2`` or ``all``."""
    return max(
        1,
        int(
            {"sqrt": math.sqrt, "log2": math.log2, "all": float}[max_features](
                len(examples.inputs)
            )
        ),
    )


def tree_classifier(examples: Examples) -> DataFrame:
    """Classify with a single, fully grown decision tree."""
    return forest_classifier(examples, Cut(trees=1), "all", bootstrap=False)


def forest_classifier(
    examples: Examples,
    params: Cut = STANDARD_FOREST,
    max_features: str = "sqrt",
    *,
    bootstrap: bool = True
) -> DataFrame:
    """Classify with a random forest."""
    mtry = inputs_per_split(max_features, examples)
    return _predict_from_probability(
        with_forest_prediction(
            examples, "up_probability", params, mtry, bootstrap=bootstrap
        )
    )


def logistic_classifier(examples: Examples, c: float = 1.0) -> DataFrame:
    """Classify with L2-regularised logistic regression."""
    return _predict_from_log_odds(
        examples.rows, fit_margin_model(examples, LOG_LOSS, c).column()
    )


def svm_classifier(
    examples: Examples, c: float = 1.0, gamma: float | None = None
) -> DataFrame:
    """Classify with a support vector machine, using an RBF kernel if ``gamma`` is set and a linear one otherwise."""
    return predict_from_margin(
        examples.rows, fit_margin_model(examples, HINGE_LOSS, c, gamma)
    )


def boosted_classifier(
    examples: Examples, params: BoostingParams = STANDARD_BOOSTING
) -> DataFrame:
    """Classify with gradient-boosted trees whose leaf values are regularised."""
    return _predict_from_log_odds(examples.rows, boosted_margin(examples, params))


def knn_classifier(examples: Examples) -> DataFrame:
    """Return only the test rows, classified by k-nearest neighbours with the best ``k``. One search covers every k."""
    votes = neighbour_votes(examples)
    best_k = sweep_neighbour_counts(votes).filter("is_best").select("k")
    return (
        votes.join(F.broadcast(best_k), "k")
        .select(*votes.columns)
        .withColumnRenamed("label", examples.label)
    )
