"""Tests for the Evaluation API and the records persisted by logged evaluations."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from foldbook import Evaluation, TrackedEvaluator, log_evaluation
from foldbook.sources.tables import SchemaError
from tests.helpers import Stop, assert_same_rows, make_df, raise_stop_once

REGRESSION_SCHEMA = "run_id string, label double, prediction double"


@pytest.mark.parametrize(
    "arguments",
    [
        {"family": "clustering"},
        {"family": "regression", "metric_name": "f1"},
        {"family": "ranking", "weight_col": "weight"},
        {"family": "ranking", "k": 0},
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Evaluation(**arguments)


@pytest.mark.parametrize(
    ("evaluation", "schema"),
    [
        (Evaluation("regression"), "label string, prediction double"),
        (Evaluation("regression"), "label double"),
        (Evaluation("multilabel"), "label double, prediction double"),
        (Evaluation("ranking"), "label array<string>, prediction array<string>"),
        (Evaluation("multiclass", "logLoss"), "label double, prediction double"),
    ],
)
def test_missing_or_mistyped_columns_raise_schema_error(spark, evaluation, schema):
    with pytest.raises(SchemaError):
        evaluation.metrics(make_df(spark, schema))


def test_supports_custom_column_names_prefix_and_group_keys(spark):
    df = make_df(
        spark, "weight string, `y.true` int, guess float", ("a", 1, 4.0), (None, 2, 2.0)
    )
    evaluation = Evaluation(
        "regression", label_col="y.true", prediction_col="guess", prefix="test/"
    )
    metrics = evaluation.metrics(df, ["weight"], only=["mae"]).select(
        "weight", "metric_key", "metric_value"
    )
    assert_same_rows(metrics, [("a", "test/mae", 3.0), (None, "test/mae", 0.0)])


def test_item_ids_beyond_53_bits_remain_distinct(spark):
    df = make_df(
        spark,
        "label array<bigint>, prediction array<bigint>",
        ([2**60], [2**60 + 1, 2**60]),
    )
    assert Evaluation("ranking").score(df).first().metric_value == 0.5


def test_multilabel_accepts_integer_labels(spark):
    df = make_df(spark, "label array<int>, prediction array<double>", ([0, 2], [-0.0]))
    metrics = Evaluation("multilabel").metrics(df, only=["recallByLabel", "recall"])
    expected = [
        ("eval/recallByLabel:0.0", 1.0),
        ("eval/recallByLabel:2.0", 0.0),
        ("eval/recall", 0.5),
    ]
    assert_same_rows(metrics.select("metric_key", "metric_value"), expected)


def test_log_evaluation_persists_metrics_config_and_rejected_rows(spark, tracker):
    df = make_df(
        spark,
        REGRESSION_SCHEMA,
        ("a", 1, 3),
        ("a", None, 3),
        ("b", 2, 2),
        ("c", 2, math.nan),
    )
    result = log_evaluation(tracker, Evaluation("regression"), df)

    assert_same_rows(
        result.own_metric, [("a", "rmse", 2.0, False), ("b", "rmse", 0.0, False)]
    )
    assert tracker.metric_log.read().count() == 2 * 5
    rejected_df = (
        tracker.quarantine_table("predictions").read().select("run_id", "reason")
    )
    assert_same_rows(rejected_df, [("a", "missing_label"), ("c", "not_finite")])
    expected_config = {
        "labelCol": '"label"',
        "predictionCol": '"prediction"',
        "throughOrigin": "false",
    }
    assert_same_rows(
        tracker.config.read().drop("last_seq"),
        [
            (run_id, f"RegressionEvaluator.{key}", value)
            for run_id in "ab"
            for key, value in expected_config.items()
        ],
    )


def test_retrying_interrupted_evaluation_is_idempotent(spark, tracker, monkeypatch):
    df = make_df(spark, REGRESSION_SCHEMA, ("a", 1, 3), ("a", None, 3))
    raise_stop_once(monkeypatch, tracker.config, "upsert")
    with pytest.raises(Stop):
        log_evaluation(tracker, Evaluation("regression"), df, load="monday")
    for _ in range(2):
        log_evaluation(tracker, Evaluation("regression"), df, load="monday")

    tables = (
        tracker.metric_log,
        tracker.quarantine_table("predictions"),
        tracker.param_dumps,
        tracker.config,
    )
    assert [table.read().count() for table in tables] == [5, 1, 1, 3]


def test_tracked_evaluator_infers_classes_per_dataset(spark, tracker):
    run = tracker.start_run()
    evaluator = TrackedEvaluator(
        MulticlassClassificationEvaluator(metricName="recallByLabel", metricLabel=1),
        run,
    )
    schema = "label double, prediction double"

    assert evaluator.evaluate(make_df(spark, schema, (1, 1), (1, 0))) == 0.5
    assert math.isnan(evaluator.evaluate(make_df(spark, schema, (2, 2))))
    recalls = (
        run.metrics()
        .filter("metric_key LIKE 'eval/recallByLabel%'")
        .select("metric_key", "metric_value")
    )
    assert_same_rows(
        recalls, [("eval/recallByLabel:1.0", 0.5), ("eval/recallByLabel:2.0", 1.0)]
    )


def test_tracked_evaluator_uses_overridden_metric(spark, tracker):
    class DoubledErrorEvaluator(RegressionEvaluator):
        def _evaluate(self, dataset) -> float:
            return 2 * super()._evaluate(dataset)

    run = tracker.start_run()
    assert (
        TrackedEvaluator(DoubledErrorEvaluator(), run).evaluate(
            make_df(spark, REGRESSION_SCHEMA, ("a", 1, 4))
        )
        == 6
    )
    assert_same_rows(
        run.metrics().select("metric_key", "metric_value"), [("eval/rmse", 6.0)]
    )


def test_tracked_evaluator_accepts_param_overrides_and_keeps_input_cached(
    spark, tracker
):
    wrapped = RegressionEvaluator()
    evaluator = TrackedEvaluator(
        wrapped, tracker.start_run(), prefix="train/", row_keys=["id"]
    )
    df = make_df(
        spark, "id int, label double, prediction double", (1, 1, 4), (2, None, 0)
    ).cache()

    assert evaluator.evaluate(df, {wrapped.metricName: "mse"}) == 9
    assert wrapped.getMetricName() == "rmse" and not evaluator.isLargerBetter()
    assert_same_rows(
        evaluator.rejected_rows().select("id", "reason"), [(2, "missing_label")]
    )
    assert df.storageLevel.useMemory
