"""Test helpers for building input data, injecting failures and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foldbook.sources.tables import SCHEMAS, create_local_df, parse_schema


class Stop(Exception):
    """A simulated failure that interrupts a job."""


def raise_stop_once(monkeypatch, target, method: str) -> None:
    """Patch a method to raise ``Stop`` on its next call only."""
    original = getattr(target, method)

    def restore_and_raise(*_, **__):
        monkeypatch.setattr(target, method, original)
        raise Stop

    monkeypatch.setattr(target, method, restore_and_raise)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_local_df(
        spark,
        [dict(zip(parse_schema(schema).names, row, strict=True)) for row in rows],
        schema,
    )


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def stored_row_counts(root: Path) -> Counter:
    """Count the rows on disk for each table under a tracker's root, including rows not visible to readers."""
    counts = Counter()
    for path in root.rglob("*.parquet"):
        counts[str(path.parents[1].relative_to(root))] += pq.read_metadata(
            path
        ).num_rows
    return counts


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        list(zip(*table.to_pydict().values()))
        if isinstance(table, pa.Table)
        else list(map(tuple, table))
    )


def _sort_key(row: tuple) -> tuple:
    def format_value(value) -> str:
        return str(value.timestamp()) if hasattr(value, "timestamp") else repr(value)

    non_floats = [format_value(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value + 0:.6g}" for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats within ``tolerance`` and treating NaNs as equal."""
    actual, expected = (
        sorted(rows_of(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
