"""Tests for stored tables with repeated, overlapping, late-arriving and failed loads."""

import shutil

import pytest
from pyspark.sql import functions as F

from foldbook.sources.store import KeyedTable, LogTable, TotalsTable
from tests.helpers import assert_same_rows, make_df

SCHEMA = "key string, version bigint, value string"


def test_append_is_idempotent_and_fills_missing_columns_with_null(spark, tmp_path):
    # This directory name would match nothing if it were interpreted as a glob pattern.
    table = LogTable(spark, str(tmp_path / "log [v1]"), SCHEMA)
    assert table.read().count() == 0
    df = make_df(spark, "version int, key string", (1, "a"))
    assert [table.append(df, load_id) for load_id in ("first", "first", "second")] == [
        True,
        False,
        True,
    ]
    assert_same_rows(table.read(), [("a", 1, None)] * 2)
    assert_same_rows(table.read_load("second"), [("a", 1, None)])


def test_overlapping_loads_add_only_new_rows(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), SCHEMA)
    table.append(
        make_df(spark, SCHEMA, ("a", 1, "old"), (None, 1, "old")), new_by=["key"]
    )
    table.append(
        make_df(spark, SCHEMA, (None, 2, "new"), ("b", 2, "new")), new_by=["key"]
    )
    assert_same_rows(table.read(), [("a", 1, "old"), (None, 1, "old"), ("b", 2, "new")])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, SCHEMA, ("0", 1, "old")), "first")
    updates_df = spark.range(4, numPartitions=4).select(
        F.col("id").alias("key"), F.lit("new").alias("value")
    )
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(
            updates_df.filter("key < 3 OR raise_error('executor lost')"), "second"
        )
    assert_same_rows(table.read(), [("0", 1, "old")])

    assert table.upsert(updates_df, "second")
    assert_same_rows(table.read(), [(str(key), None, "new") for key in range(4)])


def test_upsert_keeps_highest_version_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], version="version", max_parts=2
    )
    updates = [
        ("a", 5, None),
        ("a", 1, "late"),
        (None, 1, "first"),
        ("a", 2, "late"),
        (None, 1, "corrected"),
    ]
    for load_id, row in enumerate(updates):
        table.upsert(make_df(spark, SCHEMA, row), str(load_id))

    assert_same_rows(table.read(), [("a", 5, None), (None, 1, "corrected")])
    assert_same_rows(
        table.read(matching=make_df(spark, "key string", (None,))),
        [(None, 1, "corrected")],
    )
    assert table.read_unmerged().count() == 2
    assert not table.upsert(make_df(spark, SCHEMA, ("a", 9, "replayed")), "0")


def test_expired_paths_are_safe_to_delete(spark, tmp_path):
    table = LogTable(spark, str(tmp_path / "full"), "key string")
    for load_ids in ("ab", "c"):
        assert table.expired_paths() == []
        for load_id in load_ids:
            table.append(make_df(spark, "key string", (load_id,)), load_id)
        table.compact()
    expired_dirs = [path.rpartition("/")[2] for path in table.expired_paths()]
    assert len(expired_dirs) == 2

    shutil.copytree(
        table.path, tmp_path / "thinned", ignore=shutil.ignore_patterns(*expired_dirs)
    )
    vacuumed = LogTable(spark, str(tmp_path / "thinned"), "key string")
    assert [
        vacuumed.append(make_df(spark, "key string", (load_id,)), load_id)
        for load_id in "cd"
    ] == [False, True]
    assert_same_rows(vacuumed.read(), [(key,) for key in "abcd"])


def test_totals_count_each_load_once_across_compactions(spark, tmp_path):
    table = TotalsTable(
        spark, str(tmp_path), "key string, total bigint", ["key"], max_parts=2
    )
    for load_id in "abacdb":
        table.add(
            make_df(spark, "key string, total bigint", ("all", 1), (load_id, 1)),
            load_id,
        )
    assert_same_rows(table.read(), [("all", 4), *[(load_id, 1) for load_id in "abcd"]])


def test_key_lookup_skips_most_rows_of_compacted_table(spark, configure, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "search bigint, run bigint, value int", ["search", "run"]
    )
    for num_rows in (200_000, 1):
        table.upsert(
            spark.range(num_rows).selectExpr(
                "id % 20000 AS search", "id AS run", "1 AS value"
            )
        )
    table.compact()

    configure("spark.sql.adaptive.enabled", False)
    matched_df = table.read(matching=make_df(spark, "search bigint", (7,)))
    assert len(matched_df.collect()) == 10
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10 <= scan.metrics().apply("numOutputRows").value() <= 20_000
