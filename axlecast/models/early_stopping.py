"""Early stopping for boosting, based on held-out average precision.

MLlib can only stop on its own loss, has no patience setting, and cannot resume a fitted model. Instead, a batch
of trees is trained and all its stages are scored in one pass. A larger model is trained only if early stopping
has not triggered. With the same seed it starts with the same trees, so those stages are not rescored.
On a binned training set, where trees are expensive, they are not retrained either.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from axlecast.models.binned import ROUNDS_PER_BATCH, is_binned
from axlecast.models.boosting import (
    BoostedTrees,
    IncrementalTrees,
    BoostingParams,
    fit,
    prepare_evaluation_set,
    prepare_training_set,
)
from axlecast.operators.ranking import average_precision_from_cumulative
from axlecast.scratch import collect_and_release

PATIENCE = 5
# Round budgets to try before max_rounds. Most fits stop within the first budget.
_BUDGETS = (32, 64, 160)
# Small datasets have noisy curves and stop early, so try a smaller budget first. This does not affect the result.
_FEW_EXAMPLES, _SHORT_BUDGET = 5_000, 14
# Minimum evaluation interval for resumable fits, and the rounds without improvement that prompt an earlier check.
_MIN_STRIDE, _STALLED_ROUNDS = 12, 2


class CrossValidationFold(NamedTuple):
    """One horizon's training rows, split so that one fold is held out for validation."""

    training: DataFrame
    fitted: DataFrame
    held_out: DataFrame
    judging: DataFrame | None = None

    @classmethod
    def of(cls, examples: DataFrame, fold: int) -> CrossValidationFold:
        fit_df = examples.where(col("fold") != fold)
        held_out_df = examples.where(col("fold") == fold)
        training_df = prepare_training_set(fit_df)
        return cls(
            training_df,
            fit_df,
            held_out_df,
            prepare_evaluation_set(training_df, held_out_df),
        )

    @property
    def held_out_to_rank(self) -> DataFrame:
        return self.held_out if self.judging is None else self.judging

    @property
    def fitted_to_rank(self) -> DataFrame:
        return (
            self.training
            if self.judging is not None and is_binned(self.training)
            else self.fitted
        )


class EarlyStoppingResult(NamedTuple):
    """The model at the best round, and the held-out average precision of each round up to the stopping round."""

    trees: BoostedTrees
    curve: list[float]

    @property
    def best_ap(self) -> float:
        return max(self.curve)


def find_best_round(curve: Sequence[float]) -> int:
    """Return the earliest round (1-based) with the highest score."""
    return curve.index(max(curve)) + 1


def find_stopping_round(curve: Sequence[float], patience: int = PATIENCE) -> int | None:
    """Return the first round that completes ``patience`` rounds without improvement, or None if there is none."""
    return next(
        (
            round_no
            for round_no in range(1, len(curve) + 1)
            if round_no - find_best_round(curve[:round_no]) >= patience
        ),
        None,
    )


def precision_by_round(
    trees: BoostedTrees, examples: DataFrame, first_round: int = 1
) -> list[float]:
    """Return the unweighted average precision on the examples after each round, starting at ``first_round``."""
    ap_df = average_precision_from_cumulative(
        trees.steps_by_round(examples, first_round), ["round_no"]
    )
    ap_by_round = {
        row.round_no: row.average_precision for row in collect_and_release(ap_df)
    }
    # Round so that floating-point noise from summation order is not mistaken for an improvement.
    return [
        round(ap_by_round.get(round_no, 0.0), 12)
        for round_no in range(first_round, trees.rounds + 1)
    ]


def compute_final_average_precision(trees: BoostedTrees, examples: DataFrame) -> float:
    """Return the unweighted average precision after the final round, which needs only one row per example."""
    return precision_by_round(trees, examples, trees.rounds)[0]


def continue_training(
    fold: CrossValidationFold,
    settings: BoostingParams,
    rounds: int,
    previous_result: EarlyStoppingResult | None = None,
) -> EarlyStoppingResult:
    """Continue training up to ``rounds`` trees, or until early stopping triggers."""
    curve = previous_result.curve if previous_result else []
    if len(curve) >= rounds or find_stopping_round(curve):
        return previous_result
    can_resume = previous_result and isinstance(previous_result.trees, IncrementalTrees)
    trees = (
        previous_result.trees.continued(rounds)
        if can_resume
        else fit(fold.training, settings, rounds)
    )
    curve = curve + precision_by_round(
        trees, fold.held_out_to_rank, first_round=len(curve) + 1
    )
    curve = curve[: find_stopping_round(curve)]
    return EarlyStoppingResult(trees.truncated(find_best_round(curve)), curve)


def fit_with_early_stopping(
    fold: CrossValidationFold,
    settings: BoostingParams,
    result: EarlyStoppingResult | None = None,
) -> EarlyStoppingResult:
    """Train until held-out average precision has not improved for ``PATIENCE`` rounds, and keep the best round."""
    if is_binned(fold.training):
        while not result or (
            len(result.curve) < settings.max_rounds
            and not find_stopping_round(result.curve)
        ):
            result = continue_training(
                fold,
                settings,
                min(
                    _next_evaluation_round(result.curve if result else []),
                    settings.max_rounds,
                ),
                result,
            )
        return result
    budgets = (
        (_SHORT_BUDGET, *_BUDGETS)
        if fold.training.count() < _FEW_EXAMPLES
        else _BUDGETS
    )
    for budget in sorted([*budgets, settings.max_rounds]):
        result = continue_training(
            fold, settings, min(budget, settings.max_rounds), result
        )
    return result


def _next_evaluation_round(curve: Sequence[float]) -> int:
    """Return the next round at which to evaluate. This affects how many trees are wasted, but not the result."""
    if curve and len(curve) - find_best_round(curve) >= _STALLED_ROUNDS:
        return find_best_round(curve) + PATIENCE
    return len(curve) + min(max(_MIN_STRIDE, len(curve) // 4), ROUNDS_PER_BATCH)
