"""Log and load fitted models as run artifacts."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.concurrency import run_concurrently
from foldbook.operators.params import MODEL, model_artifacts
from foldbook.operators.relational import latest_per_key
from foldbook.sources.files import exists
from foldbook.sources.tables import create_local_df
from foldbook.tracking.stages import describe_stages
from foldbook.tracking.tracker import Run, Tracker, with_log_metadata

_MAX_CONCURRENT_SAVES = 8


def log_model(
    run: Run, model: Transformer | None = None, path: str | None = None
) -> str:
    """Log a model, with each stage's class, uid and parameters, as the run's artifact and return its path.

    Without ``path``, the model is saved under the tracker's root, which is accessible to all executors. It
    replaces the run's previous model only after the save completes, and the previous files are retained, so
    an interruption never leaves the run without a model. With ``path``, the model must already be saved there,
    and is loaded from it unless ``model`` is provided. That directory is not modified.
    """
    if path is None:
        if model is None:
            raise ValueError("give a model, or the path where one is saved")
        return log_models(run.tracker, {run.run_id: model})[run.run_id]
    if not exists(run.tracker.spark, f"{path}/metadata"):
        raise FileNotFoundError(f"no Spark ML model is saved at {path}")
    model = model or DefaultParamsReader.loadParamsInstance(path, run.tracker.spark)
    return log_models(run.tracker, {run.run_id: model}, {run.run_id: path})[run.run_id]


def log_models(
    tracker: Tracker,
    models: Mapping[str, Transformer],
    paths: Mapping[str, str] | None = None,
) -> Mapping[str, str]:
    """Log several models, keyed by run ID, in a single write to the artifact table. See ``log_model``."""
    if paths is None:
        paths = {
            run_id: f"{tracker.root}/models/{uuid.uuid4().hex}" for run_id in models
        }
        save_tasks = [
            partial(model.save, paths[run_id]) for run_id, model in models.items()
        ]
        run_concurrently(tracker.spark, *save_tasks, limit=_MAX_CONCURRENT_SAVES)
    dumps = [
        {
            "run_id": run_id,
            "kind": MODEL,
            "stages": describe_stages(model),
            "saved_path": paths[run_id],
        }
        for run_id, model in models.items()
    ]
    tracker.artifacts.append(
        model_artifacts(
            with_log_metadata(
                create_local_df(tracker.spark, dumps, tracker.param_dumps.schema)
            )
        )
    )
    return paths


def current_artifact(run: Run) -> DataFrame:
    """Return the artifact row for the run's most recently logged model, if any."""
    return latest_per_key(
        run.tracker.artifacts.read().filter(F.col("run_id") == run.run_id), ["run_id"]
    )


def load_model(run: Run) -> Transformer:
    """Load the run's most recently logged model."""
    artifact = current_artifact(run).select("saved_path").first()
    if artifact is None:
        raise KeyError(f"run {run.run_id!r} has logged no model")
    return DefaultParamsReader.loadParamsInstance(
        artifact["saved_path"], run.tracker.spark
    )


def metadata_json() -> Column:
    """Serialize an artifact's ``stages`` as a JSON array of ``{"class", "uid", "params"}`` objects."""
    params_expr = "map_from_arrays(stage.params.name, transform(stage.params.setting, text -> try_parse_json(text)))"
    stage_expr = f"named_struct('class', stage.class_name, 'uid', stage.uid, 'params', {params_expr})"
    return F.expr(f"to_json(transform(stages, stage -> {stage_expr}))")
