"""Evaluate, tune and track models with Spark."""

from foldbook.operators.evaluation import Evaluation
from foldbook.tracking.artifacts import load_model, log_model
from foldbook.tracking.callback import BoostingCallback
from foldbook.tracking.evaluator import TrackedEvaluator, log_evaluation
from foldbook.tracking.tracker import Run, RunAttributes, Tracker
from foldbook.tuning.search import SearchSpec, TrackedSearch, Trial
from foldbook.tuning.strategies import (
    SearchResult,
    cross_validate,
    hold_out,
    successive_halving,
)
from foldbook.tuning.validators import (
    TrackedCrossValidator,
    TrackedTrainValidationSplit,
    Tracking,
)

__all__ = [
    "BoostingCallback",
    "Evaluation",
    "Run",
    "RunAttributes",
    "SearchResult",
    "SearchSpec",
    "TrackedCrossValidator",
    "TrackedEvaluator",
    "TrackedSearch",
    "TrackedTrainValidationSplit",
    "Tracker",
    "Tracking",
    "Trial",
    "cross_validate",
    "hold_out",
    "load_model",
    "log_evaluation",
    "log_model",
    "successive_halving",
]
