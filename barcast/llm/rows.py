"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.cluster.limits import BROADCAST_ROWS
from barcast.cluster.scratch import (
    freeing_shuffles,
    create_scratch_folder,
    scratch_scope,
)


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unnest_columns(nested: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested in ``row`` and add ``columns``, replacing any with the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return nested.select(row.alias("row")).select("row.*")


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast row limit. Assumes narrow rows.

    Runs a count unless ``row_count`` provides an upper bound.
    """
    is_small = (df.count() if row_count is None else row_count) <= BROADCAST_ROWS.of(df)
    return F.broadcast(df) if is_small else df


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with freeing_shuffles(spark):
        df.write.option("parquet.block.size", 16 << 20).parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, which survives executor loss, and free its upstream shuffle files."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "corpus"))


def checkpoint_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``step`` and delete the intermediate tables it wrote."""
    folder = create_scratch_folder(spark, "corpus")
    with scratch_scope():
        return _write_and_reload(step(), folder)


def with_running_total(
    df: DataFrame, group_col: str, order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` within each group, and ``total``, the group's sum.

    Rows are range-partitioned and each partition is offset by the totals of the preceding ones, so even a very large
    group is distributed across tasks. The group column must not be null.
    """
    partitioned = checkpoint_rows(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(group_col, "_range").agg(
        F.sum(weight).alias("_weight")
    )
    group_window = Window.partitionBy(group_col)
    offsets = partition_totals.select(
        group_col,
        "_range",
        (
            F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
        ).alias("_offset"),
        F.sum("_weight").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = F.col("_offset") + F.sum(weight).over(running_window) - weight
    return (
        partitioned.join(offsets, [group_col, "_range"])
        .withColumn("before", preceding_sum)
        .drop("_range", "_offset")
    )
