"""MLlib training pipelines for the production price model and other estimators."""

import json
from typing import Self

from pyspark.ml import Pipeline, PipelineModel, Predictor, Transformer
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.cluster.limits import MLLIB_BOOSTING_ROWS
from barcast.cluster.passes import apply_matrix_udf, to_matrix
from barcast.ml.examples import Examples
from barcast.ml.splits import SEED
from barcast.ml.trees.binned_boosting import bin_edges, boost_binned
from barcast.ml.trees.boosting_steps import BoostedModel

PRICE_TREES = 100

_ASSEMBLED, _SCALED = "_inputs", "_scaled"

# Use the small size for up to 64 partitions. Beyond that, partitions grow to the large size before more are added.
_SMALL_PARTITION_ROWS = 50_000
_LARGE_PARTITION_ROWS = 1_000_000

# MLlib computes bin edges from a sample of about this many rows, using a seed that it derives from ``SEED``.
_EDGE_ROWS, _EDGE_SEED = 10_000, 444_206_279


def _repartition_deterministically(train_df: DataFrame) -> DataFrame:
    """Repartition and sort by ``bar_id`` so that the layout depends only on the data.

    MLlib samples per partition, so this is required to fit the same model on any cluster.
    """
    row_count = train_df.count()
    num_partitions = 2 + max(
        min(row_count // _SMALL_PARTITION_ROWS, 62), row_count // _LARGE_PARTITION_ROWS
    )
    return train_df.repartition(num_partitions, "bar_id").sortWithinPartitions("bar_id")


def _train_rows(examples: Examples) -> DataFrame:
    return examples.train_rows().select("bar_id", *examples.inputs, examples.label)


def _scaling_stages(examples: Examples) -> list:
    return [
        VectorAssembler(inputCols=list(examples.inputs), outputCol=_ASSEMBLED),
        StandardScaler(inputCol=_ASSEMBLED, outputCol=_SCALED, withMean=True),
    ]


def fit_pipeline(examples: Examples, estimator: Predictor) -> PipelineModel:
    """Fit a pipeline of vector assembler, scaler and MLlib estimator on the training set."""
    stages = [
        *_scaling_stages(examples),
        estimator.copy().setFeaturesCol(_SCALED).setLabelCol(examples.label),
    ]
    return Pipeline(stages=stages).fit(
        _repartition_deterministically(_train_rows(examples))
    )


def apply_pipeline(
    model: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column using a model from :func:`fit_pipeline`."""
    return model.transform(df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Final pipeline stage that applies boosted trees to the scaled features and adds a ``prediction`` column."""

    def __init__(self) -> None:
        super().__init__()
        self.trees = Param(self, "trees", "the trees as JSON")

    @classmethod
    def of(cls, model: BoostedModel) -> Self:
        """Wrap a fitted model in a persistable pipeline stage."""
        stage = cls()
        stage.set(stage.trees, json.dumps(model.to_json()))
        return stage

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = BoostedModel.from_json(json.loads(self.getOrDefault(self.trees)))
        return dataset.withColumn(
            "prediction", apply_matrix_udf(model.margins, vector_to_array(_SCALED))
        )


def _sample_binning_rows(train_df: DataFrame, fraction: float) -> DataFrame:
    """Sample the rows that MLlib uses to compute bin edges. Only the JVM sampler reproduces that exact sample."""
    spark = train_df.sparkSession
    ids_jdf = _repartition_deterministically(train_df.select("bar_id"))._jdf
    sampled_jdf = ids_jdf.sparkSession().createDataFrame(
        ids_jdf.javaRDD().sample(False, fraction, _EDGE_SEED), ids_jdf.schema()
    )
    return train_df.join(F.broadcast(DataFrame(sampled_jdf, spark)), "bar_id", "semi")


def _fit_binned(
    examples: Examples, booster: GBTRegressor, row_count: int
) -> PipelineModel:
    """Fit the equivalent of :func:`fit_pipeline` for a booster, avoiding MLlib's per-row object overhead in each pass."""
    train_df = _train_rows(examples)
    fraction = min(_EDGE_ROWS / row_count, 1.0)
    scaling_model = Pipeline(stages=_scaling_stages(examples)).fit(
        _repartition_deterministically(train_df)
    )
    columns = vector_to_array(_SCALED).alias("inputs"), F.col(examples.label).cast(
        "double"
    ).alias("label")
    sample = to_matrix(
        scaling_model.transform(_sample_binning_rows(train_df, fraction))
        .select(*columns)
        .toArrow()["inputs"]
    )
    params = booster.getMaxIter(), booster.getMaxDepth(), booster.getStepSize()
    model = boost_binned(
        scaling_model.transform(train_df).select(*columns),
        row_count,
        bin_edges(sample, fraction * row_count),
        *params,
    )
    return PipelineModel([*scaling_model.stages, BoostedTrees.of(model)])


def fit_price_pipeline(
    examples: Examples, num_trees: int = PRICE_TREES
) -> PipelineModel:
    """Fit the production price model: gradient-boosted trees with squared error loss."""
    booster = GBTRegressor(maxIter=num_trees, maxDepth=5, stepSize=0.1, seed=SEED)
    if (row_count := examples.train_rows().count()) > MLLIB_BOOSTING_ROWS.of(
        examples.rows
    ):
        return _fit_binned(examples, booster, row_count)
    return fit_pipeline(examples, booster)
