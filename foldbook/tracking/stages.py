"""Serialize Spark ML objects to the ``stages`` schema used in parameter dumps."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Matrix, Vector
from pyspark.ml.param import Params


def serialize_param_value(value: Any) -> str:
    """Serialize a parameter value as strict JSON, converting unsupported values to strings."""
    return json.dumps(_to_jsonable(value), ensure_ascii=False)


def _to_jsonable(value: Any) -> Any:
    if isinstance(value, (Vector, Matrix)):
        value = value.toArray()
    if isinstance(value, (np.ndarray, np.generic)):
        value = value.tolist()
    if isinstance(value, Mapping):
        return {str(key): _to_jsonable(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_jsonable(item) for item in value]
    is_number = isinstance(value, int) or (
        isinstance(value, float) and math.isfinite(value)
    )
    return value if value is None or is_number else str(value)


def stage_record(
    stage_class: type, uid: str, params: Mapping[str, Any]
) -> dict[str, Any]:
    """Build one element of the ``stages`` array."""
    return {
        "class_name": f"{stage_class.__module__}.{stage_class.__name__}",
        "uid": uid,
        "params": [
            {"name": name, "setting": serialize_param_value(params[name])}
            for name in sorted(params)
        ],
    }


def describe_explicit_params(value: Any) -> Any:
    """Recursively describe a Spark ML object's class and explicitly set params in a form stable across processes."""
    if isinstance(value, Params):
        explicit_params = [param for param in value.params if value.isSet(param)]
        return {
            type(value).__name__: {
                param.name: describe_explicit_params(value.getOrDefault(param))
                for param in explicit_params
            }
        }
    return (
        [describe_explicit_params(item) for item in value]
        if isinstance(value, (list, tuple))
        else value
    )


def flatten_stages(model: Params) -> list[Params]:
    """Recursively flatten a pipeline model into its ordered stages. Treat any other object as a single stage."""
    if isinstance(model, PipelineModel):
        return [
            leaf_stage for stage in model.stages for leaf_stage in flatten_stages(stage)
        ]
    return [model]


def describe_stages(model: Params) -> list[dict[str, Any]]:
    """Return the class, UID and parameters of each stage of a model or evaluator."""
    return [
        stage_record(
            type(stage),
            stage.uid,
            {param.name: value for param, value in stage.extractParamMap().items()},
        )
        for stage in flatten_stages(model)
    ]
