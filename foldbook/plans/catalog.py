"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from foldbook.plans import (
    curves,
    evaluation,
    folds,
    live,
    runs,
    searches,
    training,
    tuning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (evaluation, folds, tuning, training, runs, searches, curves, live)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
