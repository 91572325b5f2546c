"""Streaming prediction metrics that handle arbitrarily late data."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from foldbook.functions.dates import utc_date
from foldbook.operators.metrics import binary, multiclass, ranking, regression
from foldbook.operators.metrics.common import filter_valid_weighted
from foldbook.operators.metrics.score_summary import (
    SUM_COLUMNS,
    roc_auc,
    downsample_points,
)
from foldbook.sources.store import KeyedTable
from foldbook.streaming.monitor import AggregateMonitor

_BLOCK_BITS = 16


class DailyErrors(AggregateMonitor):
    """Tracks regression errors per run and UTC day, deduplicating by ``pred_id`` with no time limit."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "run_id string, scored_on date, row_count bigint, weight_sum double, mse double, mae double, rmse double"
        self.table = KeyedTable(
            spark, f"{folder}/daily_errors", schema, ["run_id", "scored_on"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_weighted(stream_df, regression.verdict()).select(
            "pred_id",
            "run_id",
            utc_date("scored_at").alias("scored_on"),
            "label",
            "prediction",
            "weight",
        )
        return regression.aggregate_errors(
            _deduplicate_by_key(valid_df, "pred_id"), self.table.keys
        )


def _deduplicate_by_key(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate by an integer key. State is a compressed bitmap per block of consecutive keys, not a row per key."""
    columns = stream_df.columns
    block_size = 2**_BLOCK_BITS

    def deduplicate(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap = (
            zlib.decompress(state.get[0]) if state.exists else bytes(block_size // 8)
        )
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        for batch in batches:
            offsets, first_indices = np.unique(
                batch[key_col].to_numpy() % block_size, return_index=True
            )
            yield batch.iloc[first_indices[seen[offsets] == 0]][columns]
            seen[offsets] = 1
        state.update((zlib.compress(np.packbits(seen)),))

    blocks = stream_df.withColumn("block", F.shiftright(key_col, _BLOCK_BITS)).groupBy(
        "block"
    )
    return blocks.applyInPandasWithState(
        deduplicate,
        stream_df.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


class SlidingRankingQuality(AggregateMonitor):
    """Tracks precision and recall at ``k`` per run, over ``days``-day sliding windows starting each UTC midnight."""

    def __init__(self, spark: SparkSession, folder: str, *, k: int = 10, days: int = 7):
        super().__init__(spark, folder)
        self.k, self.days = k, days
        schema = f"run_id string, first_day date, row_count bigint, precision_at_{k} double, recall_at_{k} double"
        self.table = KeyedTable(
            spark, f"{folder}/ranking_windows", schema, ["run_id", "first_day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hit_counts_df = ranking.find_hit_positions(
            stream_df, ["run_id", "scored_at"], self.k
        ).select(
            "run_id",
            "relevant",
            utc_date("scored_at").alias("day"),
            F.array_size("hits").alias("hit_count"),
        )
        return (
            hit_counts_df.withColumn("age", F.explode(F.lit(list(range(self.days)))))
            .groupBy("run_id", F.date_sub("day", "age").alias("first_day"))
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr(f"avg(hit_count) / {self.k} AS precision_at_{self.k}"),
                F.expr(
                    f"avg(coalesce(try_divide(hit_count, relevant), 0)) AS recall_at_{self.k}"
                ),
            )
        )


class RunningClassMetrics(AggregateMonitor):
    """Tracks per-class precision, recall and F1, plus overall accuracy, for each multiclass run.

    Each run also has a rollup row with a null label, whose recall equals the run's accuracy. A batch therefore
    updates only the classes it contains and their runs' rollup rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "run_id string, label double, true_weight double, "
            "label_precision double, label_recall double, label_f1 double"
        )
        self.table = KeyedTable(
            spark, f"{folder}/class_metrics", schema, ["run_id", "label"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        weights_expr = "stack(3, label, weight, correct, 0D, prediction, 0D, 0D, weight, NULL, weight, correct, weight)"
        return (
            filter_valid_weighted(stream_df, multiclass.verdict())
            .withColumn("correct", F.expr("IF(label = prediction, weight, 0)"))
            .selectExpr("run_id", f"{weights_expr} AS (class, actual, hit, predicted)")
            .groupBy("run_id", F.col("class").alias("label"))
            .agg(
                F.expr("sum(actual) AS true_weight"),
                F.expr(
                    "coalesce(try_divide(sum(hit), sum(predicted)), 0) AS label_precision"
                ),
                F.expr("try_divide(sum(hit), sum(actual)) AS label_recall"),
                F.expr("2 * sum(hit) / (sum(actual) + sum(predicted)) AS label_f1"),
            )
        )

    def read(self) -> DataFrame:
        accuracy = F.expr(
            "max(IF(label IS NULL, label_recall, NULL)) OVER (PARTITION BY run_id)"
        )
        return (
            self.table.read()
            .withColumn("run_accuracy", accuracy)
            .where("label IS NOT NULL AND true_weight > 0")
        )


class RunningRocArea(AggregateMonitor):
    """Estimates ROC AUC per binary run from a score summary of up to roughly ``size`` points in the state store.

    The result is exact for runs with at most ``size`` distinct scores. Each task pre-aggregates its own rows,
    so even a heavily skewed run shuffles little data to the task that holds its state.
    """

    def __init__(self, spark: SparkSession, folder: str, *, size: int = 4000):
        super().__init__(spark, folder)
        self.size = size
        schema = "run_id string, row_count bigint, positive_weight double, negative_weight double, area_under_roc double"
        self.table = KeyedTable(spark, f"{folder}/roc_areas", schema, ["run_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        size = self.size
        columns = ["score", *SUM_COLUMNS]
        output_cols = self.table.schema.names

        def update_summary(
            key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            stored_points = np.frombuffer(
                state.get[0] if state.exists else b""
            ).reshape(-1, len(columns))
            summary = pd.DataFrame(stored_points, columns=columns)
            for batch in batches:
                summary = downsample_points(
                    pd.DataFrame(np.vstack([summary, batch[columns]]), columns=columns),
                    [],
                    size,
                )
            state.update((summary.to_numpy().tobytes(),))
            pos_weight, neg_weight, row_count = summary[SUM_COLUMNS].sum()
            yield pd.DataFrame(
                [(*key, int(row_count), pos_weight, neg_weight, roc_auc(summary))],
                columns=output_cols,
            )

        return (
            binary.score_summaries(stream_df, ["run_id"], size)
            .groupBy("run_id")
            .applyInPandasWithState(
                update_summary,
                self.table.schema,
                "summary binary",
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
