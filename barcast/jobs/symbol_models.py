"""Train and apply per-symbol gradient-boosted price models, stored as one table row per symbol."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster import files
from barcast.cluster.limits import BLOCK_ROWS, BOOSTING_SHARD_ROWS
from barcast.cluster.passes import as_array, to_matrix
from barcast.cluster.results import create_small_df
from barcast.cluster.scratch import materialize, create_scratch_folder, scratch_scope
from barcast.cluster.skew import join_sized_summary, join_summary
from barcast.cluster.tasks import map_in_parallel, target_partition_count
from barcast.columns import REGRESSION_INPUTS
from barcast.ml.examples import Batch, Examples
from barcast.ml.splits import TEST_SHARE, shuffle_key
from barcast.ml.trees.boosting import Team, boost_teams
from barcast.ml.trees.boosting_steps import BoostedModel, BoostingParams, Shard
from barcast.operators.series import INDEX, LENGTH, number_rows

MODEL_SCHEMA = (
    "symbol string, base double, inputs array<array<bigint>>, thresholds array<array<double>>, "
    "leaves array<array<double>>"
)

# Approximate number of multi-shard symbols trained in the same passes. Limits how many models are in memory at once.
SYMBOLS_PER_BATCH = 2_000


def with_symbol_split(features: DataFrame) -> DataFrame:
    """Add a ``split`` column that holds out ``TEST_SHARE`` of each symbol's rows. Single-row symbols are dropped."""
    numbered = number_rows(
        features.withColumn("_shuffled", shuffle_key(features)),
        "symbol",
        ("_shuffled", "bar_id"),
    )
    is_test = (F.col(INDEX) - 1) * TEST_SHARE.denominator < F.col(
        LENGTH
    ) * TEST_SHARE.numerator
    split = F.when(is_test, "test").otherwise("train").alias("split")
    return numbered.filter(F.col(LENGTH) > 1).select(*features.columns, split)


def _table_path(models_dir: str) -> str:
    return f"{models_dir}/symbol_models"


def _fit_symbol_batch(
    design: DataFrame, symbol_stats: DataFrame, settings: BoostingParams
) -> DataFrame:
    """Fit and materialize the models for one batch of symbols. Each training pass aggregates by symbol."""
    spark = design.sparkSession
    symbols = symbol_stats.orderBy("symbol").collect()
    group_ids = create_small_df(
        spark,
        [(row.symbol, i) for i, row in enumerate(symbols)],
        "symbol string, team int",
    )
    groups = [Team(row.size, row.mean_label, [settings]) for row in symbols]
    models = (
        boost_teams(design.join(F.broadcast(group_ids), "symbol"), groups)
        if groups
        else []
    )
    records = [
        {"symbol": row.symbol} | model.to_json()
        for row, [model] in zip(symbols, models, strict=True)
    ]
    return materialize(create_small_df(spark, records, MODEL_SCHEMA))


@scratch_scope()
def train_symbol_models(
    train: DataFrame, models_dir: str, settings: BoostingParams | None = None
) -> None:
    """Fit one model per symbol from stored feature rows and save the models, overwriting any existing ones.

    No task holds more than one shard of a symbol. Single-shard symbols need no distributed passes and fit in parallel.
    """
    spark, settings = train.sparkSession, settings or BoostingParams()
    design = Examples(
        train.withColumn("fold", F.lit(1)), REGRESSION_INPUTS, "target_close"
    ).design((1,), "symbol")
    stats = materialize(
        design.groupBy("symbol").agg(
            F.count("*").alias("size"), F.avg("label").alias("mean_label")
        )
    )
    is_sharded = F.col("size") > BOOSTING_SHARD_ROWS.of(train)
    symbol_count, sharded_count = stats.agg(
        F.count("*"), F.count_if(is_sharded)
    ).first()
    design_with_stats = join_sized_summary(design, stats, symbol_count, "symbol")

    def fit_single_shard(rows: pa.Table) -> pa.Table:
        model = Shard.of(Batch.of(rows).in_id_order()).boost(settings)
        return pa.Table.from_pylist(
            [{"symbol": rows["symbol"][0].as_py()} | model.to_json()]
        )

    single_shard_df = design_with_stats.filter(~is_sharded).repartition(
        target_partition_count(design), "symbol"
    )
    models = [
        single_shard_df.groupBy("symbol").applyInArrow(fit_single_shard, MODEL_SCHEMA)
    ]
    if num_batches := math.ceil(sharded_count / SYMBOLS_PER_BATCH):
        batch_col = F.pmod(F.xxhash64("symbol"), F.lit(num_batches))
        path = f"{create_scratch_folder(spark, 'symbols')}/rows"
        design_with_stats.filter(is_sharded).withColumn(
            "wave", batch_col
        ).write.partitionBy("wave").parquet(path)
        staged_df = spark.read.parquet(path)

        def fit_batch(batch_id: int) -> DataFrame:
            batch_stats = stats.filter(is_sharded & (batch_col == batch_id))
            return _fit_symbol_batch(
                staged_df.filter(F.col("wave") == batch_id), batch_stats, settings
            )

        models += map_in_parallel(spark, fit_batch, range(num_batches), at_once=2)
    reduce(DataFrame.union, models).write.mode("overwrite").parquet(
        _table_path(models_dir)
    )


def _read_models(spark: SparkSession, models_dir: str) -> DataFrame:
    files.require_paths(spark, _table_path(models_dir))
    return spark.read.schema(MODEL_SCHEMA).parquet(_table_path(models_dir))


def load_symbol_model(
    spark: SparkSession, models_dir: str, symbol: str
) -> BoostedModel:
    """Load the saved model for ``symbol``."""
    record = _read_models(spark, models_dir).filter(F.col("symbol") == symbol).first()
    if record is None:
        raise KeyError(f"{models_dir} holds no model for {symbol!r}")
    return BoostedModel.from_json(record.asDict())


def predict_by_symbol(
    features: DataFrame, models_dir: str, keep_cols: tuple[str, ...]
) -> DataFrame:
    """Return ``keep_cols`` and a ``prediction`` for each row whose symbol has a saved model.

    Each symbol's rows are salted into groups of bounded size, and its model is replicated per group, not per row.
    """
    df = features.select(
        *dict.fromkeys((*keep_cols, "symbol", "bar_id")),
        as_array(REGRESSION_INPUTS).alias("values"),
    )
    salt_counts = df.groupBy("symbol").agg(
        F.ceil(F.count("*") / BLOCK_ROWS.of(df)).alias("lanes")
    )
    salted = join_summary(df, salt_counts, "symbol").withColumn(
        "lane", F.pmod(F.xxhash64("bar_id"), F.col("lanes"))
    )
    models = _read_models(features.sparkSession, models_dir).join(salt_counts, "symbol")
    replicas = models.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )

    def predict(group: pa.Table, model_table: pa.Table) -> pa.Table:
        if not len(group) or not len(model_table):
            return pa.table({})
        predictions = BoostedModel.from_json(model_table.to_pylist()[0]).margins(
            to_matrix(group["values"])
        )
        return group.select(keep_cols).append_column(
            "prediction", pa.array(predictions)
        )

    schema = f"{features.select(*keep_cols).schema.toDDL()}, prediction double"
    return (
        salted.groupBy("symbol", "lane")
        .cogroup(replicas.groupBy("symbol", "lane"))
        .applyInArrow(predict, schema)
    )
