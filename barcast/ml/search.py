"""Cross-validated hyperparameter search. The test set is never used for model selection."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, product
from statistics import fmean
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.ml.classifiers import inputs_per_split
from barcast.ml.examples import Examples, Folds
from barcast.ml.losses import HINGE_LOSS
from barcast.ml.margins import (
    MarginFit,
    MarginModel,
    fit_margin_models,
    fold_accuracies,
)
from barcast.ml.splits import SEED
from barcast.ml.trees.boosting import BoostingFit, held_out_r2
from barcast.ml.trees.boosting_steps import BoostingParams
from barcast.ml.trees.crowns import Forest
from barcast.ml.trees.forest import Cut, forest_predictions
from barcast.operators.metrics import share

Setting = dict[str, Any]

# Hyperparameter search spaces.
BOOSTING_SPACE = {
    "trees": (100, 200, 300),
    "depth": (3, 5, 7),
    "learning_rate": (0.1, 0.01, 0.001),
    "row_sample": (0.6, 0.8, 1.0),
    "column_sample": (0.6, 0.8, 1.0),
    "l1": (0.0, 0.1, 0.5),
    "l2": (1.0, 1.5, 2.0),
}
FOREST_SPACE = {
    "trees": (50, 100, 200),
    "depth": (0, 5, 10),
    "inputs_per_split": ("sqrt", "log2"),
    "leaf_cap": (0, 5, 10),
}
SVM_SPACE = {
    "c": (1.0, 10.0, 50.0, 100.0),
    "gamma": (1.0, 0.1, 0.01, 0.001),
    "kernel": ("linear", "rbf"),
}
SVM_FIRST_SPACE = {"c": (1.0, 10.0), "gamma": (0.1, 0.01), "kernel": ("linear",)}
SVM_FINAL_SPACE = {
    "c": (199.0, 200.0, 201.0),
    "gamma": (0.1, 0.01),
    "kernel": ("linear", "rbf"),
}


def all_settings(space: dict[str, Sequence]) -> list[Setting]:
    """Return every hyperparameter combination in a search space."""
    return [
        dict(zip(space, values, strict=True)) for values in product(*space.values())
    ]


def draw_settings(
    space: dict[str, Sequence], count: int, seed: int = SEED
) -> list[Setting]:
    """Sample up to ``count`` hyperparameter combinations without replacement."""
    param_grid = all_settings(space)
    return [
        param_grid[index]
        for index in np.random.default_rng(seed).permutation(len(param_grid))[:count]
    ]


def mean_score(scores: Iterable[float | None]) -> float | None:
    """Return the mean score, ignoring folds that could not be scored."""
    valid_scores = [score for score in scores if score is not None]
    return fmean(valid_scores) if valid_scores else None


@dataclass(frozen=True)
class Search:
    """Search candidates and their per-fold scores, with ``None`` for folds that could not be scored."""

    candidates: Sequence[Setting]
    fold_scores: Sequence[Sequence[float | None]]

    @property
    def best(self) -> int:
        """The index of the first candidate with the highest mean score."""
        return int(
            np.argmax(
                [
                    -math.inf if mean is None else mean
                    for mean in map(mean_score, self.fold_scores)
                ]
            )
        )

    @property
    def winner(self) -> Setting:
        """The hyperparameters of the best candidate."""
        return self.candidates[self.best]

    def records(self, metric: str, **test_scores: float | None) -> list[dict]:
        """Return one record per candidate. The best candidate's record also includes its test scores."""
        records = []
        for candidate_id, (params, scores) in enumerate(
            zip(self.candidates, self.fold_scores, strict=True), start=1
        ):
            summary = {
                f"fold_{metric}": list(scores),
                f"mean_{metric}": mean_score(scores),
                "is_best": False,
            }
            records.append({"candidate": candidate_id} | params | summary)
        records[self.best] |= {"is_best": True} | {
            f"test_{name}": score for name, score in test_scores.items()
        }
        return records


class TuningResult(NamedTuple):
    """Output of a tuning job: the search ``scores`` and the test rows scored by the refitted best model (``tested``)."""

    scores: DataFrame
    tested: DataFrame


def _group_by_candidate(results: Sequence, examples: Examples) -> list[tuple]:
    """Group a flat sequence of results, ordered by candidate and then by fold, into one tuple per candidate."""
    return list(batched(results, len(examples.train_folds)))


def search_boosting(examples: Examples, candidates: Sequence[Setting]) -> Search:
    """Cross-validate boosted regressors on the training folds, scoring by R2."""
    trials = product(candidates, examples.train_folds)
    fits = [
        BoostingFit(BoostingParams(**params), examples.without(fold), fold)
        for params, fold in trials
    ]
    return Search(
        candidates, _group_by_candidate(held_out_r2(examples, fits), examples)
    )


def forest_size_limits(params: Setting) -> Cut:
    """Extract the tree count, depth and leaf limits from forest hyperparameters."""
    return Cut(params["trees"], params["depth"], params["leaf_cap"])


def search_forests(examples: Examples, candidates: Sequence[Setting]) -> Search:
    """Cross-validate forest classifiers on the training folds, scoring by accuracy.

    Candidates that differ only in their size limits are truncations of the same forest, which is trained once per fold.
    """
    size_limits = sorted({forest_size_limits(params) for params in candidates})
    trials = list(
        product(
            sorted({params["inputs_per_split"] for params in candidates}),
            examples.train_folds,
        )
    )
    forests = [
        Forest(examples.without(fold), (fold,), inputs_per_split(strategy, examples))
        for strategy, fold in trials
    ]
    predictions_df = forest_predictions(examples, forests, size_limits).select(
        "*", F.posexplode("predictions").alias("cut", "share")
    )
    accuracy_df = predictions_df.groupBy("forest", "cut").agg(
        share((F.col("share") > 0.5) == (F.col("label") == 1))
    )
    accuracies = {
        (*trials[forest_index], size_limits[limit_index]): accuracy
        for forest_index, limit_index, accuracy in accuracy_df.collect()
    }
    scores = [
        accuracies.get((params["inputs_per_split"], fold, forest_size_limits(params)))
        for params, fold in product(candidates, examples.train_folds)
    ]
    return Search(candidates, _group_by_candidate(scores, examples))


@dataclass(frozen=True)
class SvmSearch(Search):
    """Search results with the best model refitted on the full training set, plus its fit for each held-out fold."""

    model: MarginModel
    fold_models: dict[int, MarginModel]


def _svm_fit_spec(params: Setting, folds: Folds) -> MarginFit:
    return MarginFit(
        HINGE_LOSS,
        folds,
        params["c"],
        {"linear": None, "rbf": params["gamma"]}[params["kernel"]],
    )


def search_svms(examples: Examples, candidates: Sequence[Setting]) -> SvmSearch:
    """Cross-validate SVM classifiers by accuracy, with a separate scaler per fold, and refit the best candidate."""
    trials = list(product(candidates, examples.train_folds))
    models = fit_margin_models(
        examples,
        [_svm_fit_spec(params, examples.without(fold)) for params, fold in trials],
    )
    scores = fold_accuracies(examples, models, [fold for _, fold in trials])
    search = Search(candidates, _group_by_candidate(scores, examples))
    [best_model] = fit_margin_models(
        examples, [_svm_fit_spec(search.winner, examples.train_folds)]
    )
    fold_models = dict(
        zip(
            examples.train_folds,
            _group_by_candidate(models, examples)[search.best],
            strict=True,
        )
    )
    return SvmSearch(candidates, search.fold_scores, best_model, fold_models)
