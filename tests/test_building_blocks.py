"""Tests comparing the skew-handling operators with the standard joins and window functions they replace."""

import threading
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from foldbook import settings
from foldbook.concurrency import run_concurrently
from foldbook.operators import relational
from foldbook.operators.ordered import LAST, MAX, MIN, SUM, add_running_aggregates
from foldbook.sources.tables import SchemaError, read_table
from foldbook.sources.workspace import (
    cached,
    materialize,
    get_checkpoint_dir,
    ensure_parallelism,
)
from tests.helpers import Stop, assert_same_rows, final_plan, make_df

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame where two thirds of the rows have the key 'hot' and a few have a null key."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 100 > 0 THEN string(id % 100) END AS key",
        "id AS step",
        "IF(id % 7 = 0, NULL, hash(id) % 1000) AS value",
    )


def max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_running_aggregates_match_window_functions(skewed, as_if_huge, keys):
    reducers = {"sum": SUM, "min": MIN, "max": MAX, "last": LAST}
    actual_df = add_running_aggregates(
        skewed.withColumns(dict.fromkeys(reducers, F.col("value"))),
        keys,
        -F.col("step"),
        reducers,
    )

    frame_ends = {
        "before": "1 PRECEDING",
        "so_far": "CURRENT ROW",
        "total": "UNBOUNDED FOLLOWING",
    }
    window = f"PARTITION BY {keys[0] if keys else 'step < 0'} ORDER BY step DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    expected_df = skewed.selectExpr(
        "step",
        *[
            f"{name}(value) {'IGNORE NULLS' if name == 'last' else ''} OVER ({window} {frame_end}) AS {name}_{suffix}"
            for name in reducers
            for suffix, frame_end in frame_ends.items()
        ],
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    assert max_partition_size(actual_df) < NUM_ROWS / 3


def test_running_aggregates_support_high_shuffle_partition_counts(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(settings, "shuffle_partitions", lambda _: 20_000)
    df = spark.range(70_000).withColumn("one", F.lit(1))
    valid_df = add_running_aggregates(df, [], F.col("id"), {"one": SUM}).filter(
        "one_so_far = id + 1 AND one_total = 70000"
    )
    assert valid_df.count() == 70_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_salts_hot_key(spark, skewed, as_if_huge, how):
    lookup_df = make_df(
        spark, "key string, owner int", ("hot", 1), ("3", 2), ("unused", 3)
    )
    assert_same_rows(
        relational.join_lookup(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how),
    )
    assert (
        max_partition_size(relational.join_salted(skewed, lookup_df, "key", how))
        < NUM_ROWS / 3
    )


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = final_plan(
        relational.join_lookup(
            skewed, make_df(spark, "key string, owner int", ("hot", 1)), "key"
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_replicate_rows_distributes_large_count_across_partitions(spark):
    counts_df = make_df(
        spark,
        "name string, times bigint",
        ("huge", 100_000),
        ("one", 1),
        ("none", 0),
        ("null", None),
    )
    replicated_df = relational.replicate_rows(counts_df, F.col("times"), "number")
    stats_df = replicated_df.groupBy("name").agg(
        F.count("*"), F.count_distinct("number"), F.max("number")
    )
    assert_same_rows(
        stats_df.toDF(*"abcd"), [("huge", 100_000, 100_000, 99_999), ("one", 1, 1, 0)]
    )
    assert max_partition_size(replicated_df) < 100_000 / 3


def test_prefilter_applies_only_to_small_key_sets(spark):
    df = spark.range(5000)
    assert [
        relational.prefilter(df, spark.range(size)).count() for size in (0, 3, 2000)
    ] == [0, 3, 5000]


def test_ensure_parallelism_repartitions_only_large_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    large_size = 30_000 * cores
    small_df, single_partition_df, partitioned_df = (
        spark.range(size, numPartitions=n)
        for size, n in ((10, 1), (large_size, 1), (large_size, cores))
    )
    assert (
        ensure_parallelism(small_df) is small_df
        and ensure_parallelism(partitioned_df) is partitioned_df
    )
    assert ensure_parallelism(single_partition_df).rdd.getNumPartitions() == cores


def test_cached_unpersists_on_error_unless_already_cached(spark):
    uncached_df = spark.range(11)
    precached_df = spark.range(12).cache()
    with pytest.raises(Stop), cached(uncached_df), cached(precached_df):
        raise Stop
    assert (
        not uncached_df.storageLevel.useMemory and precached_df.storageLevel.useMemory
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    [path] = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(path).path.startswith(urlparse(checkpoint_dir).path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_raises_after_other_actions_complete(spark):
    has_failed, completed = threading.Event(), []

    def fail():
        has_failed.set()
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, lambda: completed.append(has_failed.wait(10)), fail)
    assert completed == [True]


def test_read_table_rejects_missing_columns_and_type_mismatches(
    spark, small_dir, tmp_path
):
    invalid_df = (
        read_table(spark, small_dir, "metric_log")
        .drop("step")
        .withColumn("seq", F.col("seq").cast("string"))
    )
    invalid_df.write.parquet(str(tmp_path / "metric_log.parquet"))
    with pytest.raises(
        SchemaError,
        match="seq should be bigint but is string; step should be bigint but is missing",
    ):
        read_table(spark, str(tmp_path), "metric_log")
