"""Transformations on parameter dumps: the stages of a fitted model or evaluator, as logged to a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.operators.relational import latest_per_key

MODEL, EVALUATOR = "model", "evaluator"

# A model artifact's name is this prefix followed by the run ID.
ARTIFACT_PREFIX = "spark-pipeline-"

_OWNER = "substring_index(stage.uid, '_', 1)"
_ENTRY_POSITION = ("stage_index", "param_index")


def has_saved_path() -> Column:
    """Return a predicate matching model dumps with a non-blank ``saved_path``."""
    return (F.col("kind") == MODEL) & (F.trim("saved_path") != "")


def latest_models(dumps: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from each run's latest model dump.

    The derived columns ``stage_count``, ``model_class`` and ``params_by_stage`` can also be selected.
    """
    models = dumps.filter(F.col("kind") == MODEL).selectExpr(
        "*",
        "array_size(stages.class_name) AS stage_count",
        "try_element_at(stages.class_name, -1) AS model_class",
        "stages.params AS params_by_stage",
    )
    return latest_per_key(models.select("run_id", "seq", *columns), ["run_id"])


def param_entries(dumps: DataFrame, **stage_exprs: str) -> DataFrame:
    """Explode dumps into one row per parameter.

    Adds ``stage_index``, ``class_name``, ``uid``, ``param_index``, ``param_name`` and ``setting``.
    ``stage_exprs`` defines extra columns as SQL that may reference ``stages``, ``stage`` and ``stage_index``.
    """
    passthrough_cols = [name for name in dumps.columns if name != "stages"]
    stages = dumps.selectExpr(
        "*", "posexplode(stages) AS (stage_index, stage)"
    ).selectExpr(
        *passthrough_cols,
        "stage_index",
        "stage.*",
        *[f"{sql} AS {name}" for name, sql in stage_exprs.items()],
    )
    return (
        stages.selectExpr("*", "posexplode(params) AS (param_index, param)")
        .selectExpr("*", "param.name AS param_name", "param.setting AS setting")
        .drop("params", "param")
    )


def _config_updates(dumps: DataFrame, key_prefix_sql: str) -> DataFrame:
    """Return one config update per parameter, excluding evaluator metric parameters since all metrics are logged."""
    return (
        param_entries(
            dumps.select("run_id", "seq", "kind", "stages"), owner=key_prefix_sql
        )
        .filter(f"NOT (kind = '{EVALUATOR}' AND contains(param_name, 'metric'))")
        .selectExpr(
            "run_id",
            "concat(owner, '.', param_name) AS config_key",
            "setting",
            "seq AS last_seq",
            *_ENTRY_POSITION,
        )
        .filter("config_key IS NOT NULL")
    )


def flatten_run_config(dumps: DataFrame) -> DataFrame:
    """Flatten dumps into the latest ``setting`` per run and ``config_key``.

    Keys have the form ``<prefix>.<param_name>``, where the prefix is the stage's uid up to its first
    underscore. Stages of the same class therefore share keys, and the later stage takes precedence.
    """
    updates = _config_updates(dumps, _OWNER)
    return latest_per_key(
        updates, ["run_id", "config_key"], ["last_seq", *_ENTRY_POSITION]
    ).drop(*_ENTRY_POSITION)


def flatten_numbered_config(dumps: DataFrame) -> DataFrame:
    """Flatten dumps like ``flatten_run_config``, but number repeated stages of a class, e.g. ``Class#2``.

    Expects one dump per run and kind. Keys are then unique, so no shuffle is needed to deduplicate them.
    """
    same_class_stages = f"filter(slice(stages, 1, stage_index + 1), other -> substring_index(other.uid, '_', 1) = {_OWNER})"
    numbered_prefix = f"concat({_OWNER}, coalesce(concat('#', nullif(array_size({same_class_stages}), 1)), ''))"
    return _config_updates(dumps, numbered_prefix).drop(*_ENTRY_POSITION)


def stage_params(dumps: DataFrame) -> DataFrame:
    """Return the parameters of each run's latest model, with their stage and parameter indices.

    ``is_shadowed`` is true if a later stage has the same class.
    """
    later_classes = "slice(stages.class_name, stage_index + 2, array_size(stages))"
    entries = param_entries(
        latest_models(dumps, "stages"),
        is_shadowed=f"array_contains({later_classes}, stage.class_name) <=> true",
    )
    return entries.select(
        "run_id",
        "stage_index",
        "param_index",
        "class_name",
        "uid",
        "param_name",
        "setting",
        "is_shadowed",
    )


def model_artifacts(dumps: DataFrame) -> DataFrame:
    """Return one artifact row per saved model dump, deduplicated on ``seq`` and ``run_id``."""
    saved_models = dumps.filter(has_saved_path()).select(
        "seq", "run_id", "saved_path", "stages"
    )
    return saved_models.dropDuplicates(["seq", "run_id"]).select(
        "seq",
        "run_id",
        F.concat(F.lit(ARTIFACT_PREFIX), "run_id").alias("artifact_name"),
        F.lit(MODEL).alias("artifact_type"),
        "saved_path",
        "stages",
    )


def summarize_artifacts(artifacts: DataFrame) -> DataFrame:
    """Replace each artifact's ``stages`` with their class names, uids and total parameter count."""
    return artifacts.selectExpr(
        "* EXCEPT (stages)",
        "stages.class_name AS stage_classes",
        "stages.uid AS stage_uids",
        "aggregate(stages, 0, (count, stage) -> count + coalesce(array_size(stage.params), 0)) AS param_count",
    )
