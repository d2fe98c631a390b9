"""Gaussian naive Bayes, fitted from the moments of the two classes and applied as a column expression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.ml.calibration import up_probability
from barcast.ml.examples import Examples
from barcast.operators.moments import grouped_moments

# Variance smoothing, added to the within-class variance of every z-score.
VARIANCE_FLOOR = 1e-9

_MAX_SCORE = 1e300


def naive_bayes(examples: Examples) -> DataFrame:
    """Add ``up_probability`` from Gaussian naive Bayes on the z-scores. Even extreme outliers do not produce NaN."""
    label_stats = examples.label_summary()
    scaler = examples.scaler()
    if not label_stats.variation:
        return examples.rows.withColumn("up_probability", F.lit(label_stats.mean))
    class_moments = grouped_moments(
        examples.train_rows(), examples.inputs, F.col(examples.label)
    )
    means = np.array([scaler.apply(class_moments[label].mean) for label in (0, 1)])
    variances = np.array(
        [
            np.diag(class_moments[label].scatter) / class_moments[label].count
            for label in (0, 1)
        ]
    )
    inv_std = (variances / scaler.scale**2 + VARIANCE_FLOOR) ** -0.5
    constant = (
        np.log(class_moments[1].count / class_moments[0].count)
        + np.log(inv_std[1] / inv_std[0]).sum()
    )

    # Each difference of squares factors into two linear terms in the z-score. Both are divided by the row's largest
    # absolute z-score, so the sum is finite and only the final rescaling can overflow, to a correctly signed infinity.
    def build_linear_term(index: int, sign: int) -> str:
        slope, offset = (
            float(coefs[0, index] + sign * coefs[1, index])
            for coefs in (inv_std, inv_std * means)
        )
        return f"((_z{index} * {slope}D - {offset}D) / _reach)"

    z_scores = {
        f"_z{index}": F.expr(f"least(greatest({term}, -{_MAX_SCORE}D), {_MAX_SCORE}D)")
        for index, term in enumerate(scaler.terms())
    }
    max_abs_z = F.expr(
        f"greatest(1D, {', '.join(f'abs({name})' for name in z_scores)})"
    )
    scaled_sum = F.expr(
        " + ".join(
            f"{build_linear_term(i, -1)} * {build_linear_term(i, 1)}"
            for i in range(len(z_scores))
        )
    )
    log_odds = scaled_sum / 2 * F.col("_reach") * F.col("_reach") + float(constant)
    standardised = examples.rows.withColumns(z_scores).withColumn("_reach", max_abs_z)
    return standardised.select(
        *examples.rows.columns, up_probability(log_odds).alias("up_probability")
    )
