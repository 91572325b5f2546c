"""Batch scoring with logged models."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.tracking.tracker import Tracker
from foldbook.tuning.trainer import SCORING, ScoringRequest, apply_all


def score_with_latest_models(
    tracker: Tracker, run_ids: Collection[str], df: DataFrame
) -> DataFrame:
    """Score every row once per run using that run's latest model, skipping runs with no logged model.

    Adds ``run_id``, ``artifact_name`` and ``artifact_count``, which includes the run's earlier models. Models that
    differ only in their predictor share one scan, and scoring needs no shuffle. At least one run must have a model.
    """
    latest_df = (
        tracker.artifacts.read()
        .filter(F.col("run_id").isin(*run_ids))
        .groupBy("run_id")
        .agg(
            F.expr("max_by(artifact_name, seq) AS artifact_name"),
            F.expr("count(*) AS artifact_count"),
            F.expr("max_by(saved_path, seq) AS saved_path"),
        )
    )
    artifacts = sorted(latest_df.collect())
    if not artifacts:
        raise KeyError(f"none of the runs {sorted(run_ids)} has logged a model")
    models = [
        DefaultParamsReader.loadParamsInstance(artifact.saved_path, tracker.spark)
        for artifact in artifacts
    ]
    predictions = apply_all(
        df,
        {
            index: ScoringRequest(model, frozenset())
            for index, model in enumerate(models)
        },
    )
    metadata_cols = {
        name: F.get(F.lit([artifact[name] for artifact in artifacts]), SCORING).cast(
            dtype
        )
        for name, dtype in latest_df.drop("saved_path").dtypes
    }
    return predictions.withColumns(metadata_cols).drop(SCORING)
