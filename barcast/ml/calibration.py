"""Platt scaling: calibration of raw margins into probabilities (Platt, 1999)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.cluster.scratch import checkpoint
from barcast.cluster.skew import join_sized_summary
from barcast.functions.formulas import aggregate

MAX_STEPS = 100

# Newton's method has converged when the expected decrease in mean cross-entropy falls below this.
TOLERANCE = 1e-13


def up_probability(
    margin: Column, slope: Column | float = 1.0, intercept: Column | float = 0.0
) -> Column:
    """Return the sigmoid of ``slope * margin + intercept``."""
    return 1 / (1 + F.exp(-(slope * margin + intercept)))


def _initial_state(df: DataFrame, key: str) -> DataFrame:
    """Initialise each key with smoothed targets and a zero-slope sigmoid ``a * z + b`` of standardised margin ``z``."""
    summary = df.groupBy(key).agg(
        F.count_if(F.col("label") == 1).alias("ups"),
        F.count_if(F.col("label") == 0).alias("downs"),
        F.avg("margin").alias("centre"),
        F.when(
            F.max("margin") > F.min("margin"),
            F.try_divide(F.lit(1), F.stddev_pop("margin")),
        ).alias("unit"),
    )
    return summary.selectExpr(
        key,
        "struct((ups + 1) / (ups + 2) AS up, 1 / (downs + 2) AS down, centre, coalesce(unit, 0D) AS unit) AS fixed",
        "struct(0D AS a, ln((ups + 1) / (downs + 1)) AS b) AS trial",
        "struct(0D AS a, 0D AS b, double('inf') AS loss) AS best",
        "false AS settled",
    )


def _newton_step(
    df: DataFrame, state: DataFrame, key_count: int, key: str
) -> DataFrame:
    """Take a Newton step from each key's trial point if it is the best so far, else backtrack halfway to the best."""
    scored = join_sized_summary(df, state, key_count, key).selectExpr(
        *state.columns,
        "(margin - fixed.centre) * fixed.unit AS z",
        "if(label = 1, fixed.up, fixed.down) AS target",
        "trial.a * z + trial.b AS score",
        "1 / (1 + exp(-score)) AS p",
    )
    loss_and_derivatives = {
        "loss": "greatest(score, 0) + log1p(exp(-abs(score))) - target * score",
        "ga": "(p - target) * z",
        "gb": "p - target",
        "haa": "p * (1 - p) * z * z + 1e-12",
        "hab": "p * (1 - p) * z",
        "hbb": "p * (1 - p) + 1e-12",
    }
    means = aggregate(
        scored,
        state.columns,
        {name: f"avg({term})" for name, term in loss_and_derivatives.items()},
    )
    updates = means.selectExpr(
        "*",
        "(hab * gb - hbb * ga) / (haa * hbb - hab * hab) AS da",
        "(hab * ga - haa * gb) / (haa * hbb - hab * hab) AS db",
        f"-(ga * da + gb * db) < {TOLERANCE} AS is_flat",
        "is_flat OR loss <= best.loss AS is_better",
    )
    step_expr = "struct(trial.a + da AS a, trial.b + db AS b)"
    backtrack_expr = "struct((trial.a + best.a) / 2 AS a, (trial.b + best.b) / 2 AS b)"
    return updates.selectExpr(
        key,
        "fixed",
        f"if(is_better, {step_expr}, {backtrack_expr}) AS trial",
        "if(is_better, struct(trial.a AS a, trial.b AS b, loss), best) AS best",
        "is_flat AS settled",
    )


def fit_sigmoids(
    df: DataFrame, key: str, margin: str = "margin", label: str = "target_movement"
) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` of :func:`up_probability` for each key of a materialised DataFrame.

    The fit minimises cross-entropy against smoothed labels, so the parameters stay finite even when the margin
    perfectly separates the classes. All keys are fitted together, with one aggregation per iteration. Raises
    ``ArithmeticError`` if any fit has not converged after ``MAX_STEPS``.
    """
    scored = df.select(key, F.col(margin).alias("margin"), F.col(label).alias("label"))
    state = checkpoint(_initial_state(scored, key))
    key_count = state.count()
    for _ in range(MAX_STEPS):
        state = checkpoint(_newton_step(scored, state, key_count, key))
        if (unconverged := state.filter(~F.col("settled")).select(key).first()) is None:
            return state.selectExpr(
                key,
                "trial.a * fixed.unit AS slope",
                "trial.b - slope * fixed.centre AS intercept",
            )
    raise ArithmeticError(
        f"the sigmoid of {key} {unconverged[key]!r} has not settled after {MAX_STEPS} steps"
    )
