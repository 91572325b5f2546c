"""Shared helpers for handling input columns and applying Python UDFs to them.

Operators in this package preserve all input columns and append their output columns. An output column overwrites an
input column with the same name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate input size per Python call. Bounds worker memory regardless of Spark's batch size.
_SLICE_BYTES = 2**22
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def clean_text_column(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, evaluating the struct once per row."""
    temp_col, existing_cols = "_results", {name.lower() for name in df.columns}
    while temp_col in existing_cols:
        temp_col += "_"
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def nest_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``working_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in working_cols.items()],
    )


def unnest_columns(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Reverse ``nest_columns`` and add ``output_cols``, which may reference the working columns."""
    row = F.col("row")
    for name, column in output_cols.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the slice size, unless the session already sets a limit.

    Spark's default suits small rows. With long texts, the JVM and Python buffers use hundreds of megabytes off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Iterate over an Arrow array in consecutive slices of a few megabytes."""
    step = max(1, math.ceil(len(values) / max(values.nbytes // _SLICE_BYTES, 1)))
    return (values.slice(start, step) for start in range(0, len(values), step))


def map_slices(
    func: Callable[[pa.Array], list], result_type: str, column: Column
) -> Column:
    """Apply ``func`` to each slice of ``column`` in an Arrow UDF. ``func`` must return one value per row."""
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch):
                yield pa.array(func(values), arrow_type)

    # The UDF is pure. It is marked nondeterministic only so that a filter on its output does not re-evaluate it.
    return F.arrow_udf(apply_to_slices, spark_type).asNondeterministic()(column)


def map_values(func: Callable[[Any], Any], result_type: str, column: Column) -> Column:
    """Apply ``func`` to each value of ``column``, such as a full text, using ``map_slices``."""
    return map_slices(
        lambda values: [func(value) for value in values.to_pylist()],
        result_type,
        column,
    )


def worker_singleton[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for an object that is lazily created once per Python worker and reused across tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
