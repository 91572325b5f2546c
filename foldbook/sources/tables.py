"""Input table schemas and schema-validating readers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldbook.concurrency import run_concurrently

_PREDICTION_FIELDS = "pred_id bigint, run_id string, example_id bigint, segment string, scored_at timestamp"
_ARRAY_LABEL_FIELDS = "label array<double>, prediction array<double>"
_LOG_FIELDS = "seq bigint, run_id string, logged_at timestamp"
_SETTINGS_TYPE = "array<struct<name: string, setting: string>>"
STAGES_TYPE = (
    f"array<struct<class_name: string, uid: string, params: {_SETTINGS_TYPE}>>"
)

SCHEMAS = {
    "regression_preds": f"{_PREDICTION_FIELDS}, label double, prediction double, weight double",
    "binary_preds": f"{_PREDICTION_FIELDS}, label double, score double, weight double",
    "multiclass_preds": (
        f"{_PREDICTION_FIELDS}, label double, prediction double, probability array<double>, weight double"
    ),
    "multilabel_preds": f"{_PREDICTION_FIELDS}, {_ARRAY_LABEL_FIELDS}",
    "ranking_preds": f"{_PREDICTION_FIELDS}, {_ARRAY_LABEL_FIELDS}",
    "training_rows": (
        "row_id bigint, account_id bigint, channel string, "
        "x1 double, x2 double, x3 double, x4 double, x5 double, x6 double, fold int, "
        "y_value double, y_flag double, y_class double, y_tags array<double>"
    ),
    "item_feedback": (
        "feedback_id bigint, user_id bigint, item_id bigint, seen_at timestamp, strength double, fold int"
    ),
    "searches": (
        "search_id bigint, project string, created_at timestamp, eval_family string, metric_name string, "
        "num_folds int, grid array<struct<param: string, choices: array<string>>>, tags array<string>"
    ),
    "run_events": (
        f"{_LOG_FIELDS}, project string, run_role string, search_id bigint, fold int, candidate int, "
        "tags array<string>, notes string, status string"
    ),
    "metric_log": f"{_LOG_FIELDS}, step bigint, metric_key string, metric_value double",
    "param_dumps": f"{_LOG_FIELDS}, kind string, stages {STAGES_TYPE}, saved_path string",
    "boosting_logs": f"{_LOG_FIELDS}, hook string, epoch int, evals string, model_attrs {_SETTINGS_TYPE}",
}


class SchemaError(TypeError):
    """Raised when a required column is missing or has the wrong type."""


_parse_ddl = cache(StructType.fromDDL)


def parse_schema(schema: str | StructType) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    The file schema is validated first, because Spark would read a missing or renamed column as nulls.
    """
    path = table_path(data_dir, name)
    expected_schema = parse_schema(SCHEMAS[name])
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as parameters. Missing fields are null."""
    schema = parse_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)
