"""Train the production models from raw bars and save them."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.cluster.scratch import materialize
from barcast.cluster.tasks import run_in_parallel
from barcast.columns import LABELS, MODEL_INPUTS, identity_columns, row_key
from barcast.functions.candles import IS_VALID_BAR
from barcast.ml.bundle import ModelBundle, load_models, save_models
from barcast.ml.calibration import fit_sigmoids
from barcast.ml.examples import Examples
from barcast.ml.margins import MarginModel
from barcast.ml.mllib import PRICE_TREES, fit_price_pipeline
from barcast.ml.search import SVM_SPACE, SvmSearch, draw_settings, search_svms
from barcast.ml.splits import KEY_PREFIX, key_prefix, with_split
from barcast.ml.trees.boosting import BoostingFit, fit_boosted
from barcast.ml.trees.boosting_steps import BoostedModel, BoostingParams
from barcast.operators.features import build_features, causal_features
from barcast.operators.rolling import ReturnDirection

SVM_CANDIDATES = 10
SVM_FOLDS = 3


def build_training_table(
    bars: DataFrame,
    returns: ReturnDirection = ReturnDirection.FORWARD,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Build model inputs, labels and ``KEY_PREFIX`` from raw bars, materialized for reuse across training passes."""
    valid_df = bars.filter(IS_VALID_BAR)
    features = (
        build_features(valid_df)
        if returns == ReturnDirection.FORWARD
        else causal_features(valid_df, labelled=True)
    )
    training_df = features.selectExpr(*identity_columns(bars.columns), *inputs, *LABELS)
    return materialize(training_df.withColumn(KEY_PREFIX, key_prefix(training_df)))


def production_direction_examples(features: DataFrame) -> Examples:
    """Build the train/test split and cross-validation folds for the direction model, both stratified by label."""
    return Examples.for_direction(
        with_split(features, by="target_movement"), SVM_FOLDS, stratified=True
    )


def search_direction_model(examples: Examples) -> SvmSearch:
    """Run a random hyperparameter search to select the production direction model."""
    return search_svms(examples, draw_settings(SVM_SPACE, SVM_CANDIDATES))


def _fit_direction(examples: Examples) -> tuple[MarginModel, float, float]:
    """Return the best classifier and the slope and intercept of a sigmoid calibrated on out-of-fold margins."""
    search = search_direction_model(examples)
    margin = F.coalesce(
        *(
            F.when(F.col("fold") == fold, model.column())
            for fold, model in search.fold_models.items()
        )
    )
    out_of_fold = examples.train_rows().select(
        F.lit("svm").alias("model"), margin.alias("margin"), examples.label
    )
    sigmoid = fit_sigmoids(materialize(out_of_fold), "model").first()
    return search.model, sigmoid.slope, sigmoid.intercept


def _fit_price(
    examples: Examples, trees: int, tuned_params: BoostingParams | None
) -> PipelineModel | BoostedModel:
    if tuned_params is None:
        return fit_price_pipeline(examples, trees)
    return fit_boosted(examples, [BoostingFit(tuned_params, examples.train_folds)])[0]


def train_models(
    bars: DataFrame,
    models_dir: str,
    returns: ReturnDirection = ReturnDirection.FORWARD,
    trees: int = PRICE_TREES,
    tuned_params: BoostingParams | None = None,
) -> DataFrame:
    """Train both production models on raw bars pooled across symbols, and save them in ``models_dir``.

    If ``tuned_params`` from a hyperparameter search are given, the price model is fitted exactly as in that search.
    Returns the feature rows with their ``price_split`` and ``direction_split`` assignments.
    """
    spark = bars.sparkSession
    split_df = with_split(build_training_table(bars, returns))
    direction = production_direction_examples(
        split_df.withColumnRenamed("split", "price_split")
    )
    if not direction.moments().count:
        raise ValueError("the bars give too few feature rows to train on")
    price_model, direction_model = run_in_parallel(
        spark,
        lambda: _fit_price(Examples.for_price(split_df), trees, tuned_params),
        lambda: _fit_direction(direction),
    )
    save_models(
        spark,
        ModelBundle(price_model, *direction_model, ReturnDirection(returns)),
        models_dir,
    )
    return direction.rows.drop("fold", KEY_PREFIX).withColumnRenamed(
        "split", "direction_split"
    )


def train_and_score(
    bars: DataFrame, models_dir: str, trees: int = PRICE_TREES
) -> DataFrame:
    """Train and save the models, then reload them and score every feature row."""
    features = train_models(bars, models_dir, trees=trees)
    prediction_cols = (
        "predicted_close",
        "margin",
        "predicted_movement",
        "up_probability",
    )
    scored = load_models(bars.sparkSession, models_dir).score(features)
    metadata_cols = (
        *row_key(bars.columns),
        "symbol",
        "timestamp",
        "price_split",
        "direction_split",
    )
    return scored.select(*metadata_cols, *LABELS, *prediction_cols)
