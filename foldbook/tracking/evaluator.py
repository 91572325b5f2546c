"""Evaluate predictions and log all metrics and evaluator parameters for each run."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.concurrency import run_concurrently
from foldbook.functions.metric_keys import EVAL_PREFIX
from foldbook.operators.evaluation import (
    Evaluation,
    ForeignEvaluation,
    resolve_evaluation,
)
from foldbook.operators.params import EVALUATOR
from foldbook.sources.tables import STAGES_TYPE
from foldbook.sources.workspace import cached
from foldbook.tracking.stages import stage_record
from foldbook.tracking.tracker import Run, Tracker


class LoggedEvaluation(NamedTuple):
    """An evaluation's stored ``metrics``, and each run's primary metric (``own_metric``) with its direction."""

    metrics: DataFrame
    own_metric: DataFrame


def evaluator_stages(
    evaluation: Evaluation | ForeignEvaluation,
) -> list[dict[str, Any]]:
    """Return an evaluation's settings as a parameter dump, using Spark ML parameter names."""
    evaluator_class, params = evaluation.spark_params()
    return [stage_record(evaluator_class, evaluator_class.__name__, params)]


def log_evaluation(
    tracker: Tracker,
    evaluation: Evaluation,
    predictions: DataFrame,
    *,
    source: str = "predictions",
    load: str | None = None,
) -> LoggedEvaluation:
    """Evaluate every ``run_id`` in ``predictions`` in one job and store the results.

    Invalid rows go to the quarantine table for ``source``. ``load`` identifies this batch of predictions:
    retrying with the same name and settings is idempotent and performs only the uncommitted writes.
    """
    load = f"{load or uuid.uuid4().hex} {evaluation!r}"
    metrics_df = evaluation.metrics(predictions, ["run_id"])
    run_concurrently(
        tracker.spark,
        lambda: tracker.log_metrics(metrics_df, load),
        lambda: tracker.quarantine(source, evaluation.rejected(predictions), load),
    )
    logged_df = tracker.metric_log.read_load(load).select(
        "run_id", "metric_key", "metric_value"
    )
    stages = F.from_json(F.lit(json.dumps(evaluator_stages(evaluation))), STAGES_TYPE)
    run_ids_df = logged_df.filter(
        F.col("metric_key") == evaluation.prefix + evaluation.default_metric
    ).select("run_id")
    tracker.log_params(
        run_ids_df.withColumns({"kind": F.lit(EVALUATOR), "stages": stages}), load
    )
    return LoggedEvaluation(logged_df, evaluation.own_metric(logged_df, ["run_id"]))


class TrackedEvaluator(Evaluator):
    """Drop-in wrapper for a Spark ML evaluator that logs all metrics of its family to ``run`` on each call.

    ``evaluate`` returns the wrapped evaluator's primary metric, or NaN if it is undefined for the data.
    ``labels`` limits the per-class metrics; by default the classes are inferred from each dataset.
    Invalid rows are quarantined, together with the ``row_keys`` that identify them.
    For an evaluator with custom evaluation logic, only the value it returns is logged.
    """

    def __init__(
        self,
        evaluator: Evaluator,
        run: Run,
        *,
        prefix: str = EVAL_PREFIX,
        labels: Sequence[float] = (),
        row_keys: Sequence[str] = (),
    ):
        super().__init__()
        self.evaluator = evaluator
        self.run = run
        self.prefix = prefix
        self.labels = tuple(labels)
        self.row_keys = tuple(row_keys)

    def _evaluate(self, dataset: DataFrame) -> float:
        evaluation = resolve_evaluation(
            self.evaluator, prefix=self.prefix, labels=self.labels
        )
        if isinstance(evaluation, ForeignEvaluation):
            value = self.evaluator.evaluate(dataset)
            self.run.log({evaluation.metric_key: value})
            self.run.log_stages(EVALUATOR, evaluator_stages(evaluation))
            return value
        unused_cols = set(dataset.columns) - {*self.row_keys, *evaluation.columns}
        with cached(
            dataset.drop(*unused_cols).withColumn("run_id", F.lit(self.run.run_id))
        ) as predictions:
            result = log_evaluation(
                self.run.tracker, evaluation, predictions, source=self.uid
            )
        metric_row = result.own_metric.first()
        return math.nan if metric_row is None else metric_row["metric_value"]

    def isLargerBetter(self) -> bool:
        """Return whether the wrapped evaluator's metric should be maximized."""
        return self.evaluator.isLargerBetter()

    def rejected_rows(self) -> DataFrame:
        """Return the rows quarantined by this evaluator, each with its rejection ``reason``."""
        return self.run.tracker.quarantine_table(self.uid).read()

    def copy(self, extra: Mapping | None = None) -> TrackedEvaluator:
        """Return a copy with the ``extra`` params applied to the wrapped evaluator."""
        clone = super().copy()
        clone.evaluator = self.evaluator.copy(extra)
        return clone
