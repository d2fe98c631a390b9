"""Forecast evaluation metrics. Each metric is an aggregate, so it works with any grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_residual(
    df: DataFrame, label_col: str = "target_close", prediction_col: str = "prediction"
) -> DataFrame:
    """Add ``residual``: the actual value minus the predicted one."""
    return df.withColumn("residual", F.col(label_col) - F.col(prediction_col))


def regression_metric_columns(
    label_col: str = "target_close", residual_col: str = "residual"
) -> list[Column]:
    """Return aggregate columns for ``mae``, ``mse``, ``rmse`` and ``r2``.

    ``r2`` is the fraction of the label variance explained by the predictions. It may be negative, and it is null if
    the labels are constant.
    """
    mse = F.avg(F.col(residual_col) * F.col(residual_col))
    r2 = F.when(
        F.max(label_col) > F.min(label_col), 1 - F.try_divide(mse, F.var_pop(label_col))
    )
    return [
        F.avg(F.abs(residual_col)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    ]


def share(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows that meet a condition."""
    return F.avg(condition.cast("int"))


def accuracy(
    label_col: str = "target_movement", prediction_col: str = "prediction"
) -> Column:
    """Return an aggregate for the fraction of correctly classified rows."""
    return share(F.col(label_col) == F.col(prediction_col))


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's per-class precision, recall, F1 and support, plus macro and weighted averages. 0/0 is 0."""
    confusion_df = df.groupBy(
        *keys,
        F.col(label_col).alias("actual"),
        F.col(prediction_col).alias("predicted"),
    ).count()
    exploded_df = confusion_df.withColumn(
        "label", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    is_actual = F.col("label") == F.col("actual")
    is_predicted = F.col("label") == F.col("predicted")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    tp = count_where(is_actual & is_predicted)
    support = count_where(is_actual)
    n_predicted = count_where(is_predicted)
    scores = {
        "precision": (tp, n_predicted),
        "recall": (tp, support),
        "f1": (2 * tp, n_predicted + support),
    }
    per_class_df = exploded_df.groupBy(*keys, "label").agg(
        *(
            F.coalesce(F.try_divide(*ratio), F.lit(0.0)).alias(name)
            for name, ratio in scores.items()
        ),
        support.alias("support"),
        tp.alias("hits"),
    )
    window = Window.partitionBy(*keys)
    per_class_df = per_class_df.withColumn(
        "accuracy", F.sum("hits").over(window) / F.sum("support").over(window)
    )

    # Each class contributes to its own report row and, with different weights, to the macro and weighted averages.
    stack_expr = "stack(3, string(label), 1L, 'macro avg', 1L, 'weighted avg', support) AS (label, weight)"
    weighted_df = per_class_df.selectExpr(
        *keys, *scores, "support", "accuracy", stack_expr
    )
    return weighted_df.groupBy(*keys, "label").agg(
        *(
            (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
            for name in scores
        ),
        F.sum("support").alias("support"),
        F.max("accuracy").alias("accuracy"),
    )
