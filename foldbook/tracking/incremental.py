"""Multilabel metrics updated incrementally from batch loads of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.operators.metrics import multilabel
from foldbook.sources.store import LogTable, TotalsTable
from foldbook.sources.tables import create_local_df

_COUNTS_SCHEMA = (
    "run_id string, label double, true_count bigint, predicted_count bigint, correct_count bigint, "
    "row_count bigint, loads bigint"
)


class RunningMultilabelMetrics:
    """Stores additive counts per run and class, so earlier predictions are never reprocessed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tallies = TotalsTable(
            spark, f"{folder}/multilabel_tallies", _COUNTS_SCHEMA, ["run_id", "label"]
        )
        self._contents = LogTable(
            spark,
            f"{folder}/multilabel_loads",
            "row_count bigint, checksum decimal(38, 0)",
        )

    def add(self, predictions: DataFrame, load: str) -> bool:
        """Merge a load of predictions. Return False if already merged; raise if its name is reused for other data."""
        checksum = "sum(CAST(xxhash64(run_id, array_size(label), label, prediction) AS decimal(28, 0))) AS checksum"
        fingerprint = predictions.selectExpr("count(*) AS row_count", checksum).first()
        fingerprint_df = create_local_df(
            predictions.sparkSession, [fingerprint.asDict()], self._contents.schema
        )
        if (
            not self._contents.append(fingerprint_df, load)
            and self._contents.read_load(load).first() != fingerprint
        ):
            raise ValueError(
                f"the load {load!r} was offered before with other rows; new rows need a new name"
            )
        if self._tallies.has(load):
            return False
        return self._tallies.add(
            multilabel.multilabel_counts(predictions, ["run_id"]).withColumn(
                "loads", F.lit(1)
            ),
            load,
        )

    def read(self) -> DataFrame:
        """Return micro-averaged metrics per run, equivalent to evaluating all loads at once."""
        load_count = F.max("loads").cast("int").alias("load_count")
        return multilabel.micro_averaged_metrics(
            self._tallies.read(), ["run_id"], load_count
        )
