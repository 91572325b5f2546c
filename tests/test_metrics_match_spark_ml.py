"""Compare every metric with Spark ML's evaluators, which are called once per metric and class."""

import math
import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    MultilabelClassificationEvaluator,
    RankingEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.linalg import Vectors

from foldbook import Evaluation
from foldbook.operators.evaluation import FAMILIES
from tests.helpers import assert_same_rows

rng = random.Random(5)


def weight() -> float:
    return rng.choice([0.5, 1.0, 7.0])


def random_probabilities(num_classes: int):
    raw = [rng.random() for _ in range(num_classes)]
    return Vectors.dense([value / sum(raw) for value in raw])


def items(max_size: int, min_size: int = 0) -> list[float]:
    return [
        float(item)
        for item in rng.sample(range(max_size + 2), rng.randint(min_size, max_size))
    ]


REGRESSION_COLUMNS = ["label", "prediction", "weight"]
BINARY_COLUMNS = ["label", "rawPrediction", "weight"]
MULTICLASS_COLUMNS = ["label", "prediction", "probability", "weight"]
ARRAY_LABEL_SCHEMA = "label array<double>, prediction array<double>"

REGRESSION_ROWS = [
    (value := rng.gauss(50, 9), value + rng.gauss(1, 3), weight()) for _ in range(200)
]
TIED_SCORE_ROWS = [
    (label := float(rng.random() < 0.3), round(rng.gauss(label, 1), 1), weight())
    for _ in range(200)
]
# Class 2 is never predicted, and class 3 never appears as a label.
MULTICLASS_ROWS = [
    (
        rng.choice([0.0, 1.0, 2.0]),
        rng.choice([0.0, 1.0, 3.0]),
        random_probabilities(4),
        weight(),
    )
    for _ in range(200)
]

CASES = {
    "regression": (RegressionEvaluator, {}, REGRESSION_ROWS, REGRESSION_COLUMNS),
    "weighted regression": (
        RegressionEvaluator,
        {"weightCol": "weight"},
        REGRESSION_ROWS,
        REGRESSION_COLUMNS,
    ),
    "regression through the origin": (
        RegressionEvaluator,
        {"throughOrigin": True},
        REGRESSION_ROWS,
        REGRESSION_COLUMNS,
    ),
    "constant labels": (
        RegressionEvaluator,
        {},
        [(3.0, 1.0, 1.0), (3.0, 4.0, 1.0)],
        REGRESSION_COLUMNS,
    ),
    "one perfect row": (RegressionEvaluator, {}, [(3.0, 3.0, 1.0)], REGRESSION_COLUMNS),
    "tied scores": (
        BinaryClassificationEvaluator,
        {"numBins": 0, "weightCol": "weight"},
        TIED_SCORE_ROWS,
        BINARY_COLUMNS,
    ),
    "score vectors": (
        BinaryClassificationEvaluator,
        {},
        [
            (label, Vectors.dense(-score, score), 1.0)
            for label, score, _ in TIED_SCORE_ROWS
        ],
        BINARY_COLUMNS,
    ),
    "no positives": (
        BinaryClassificationEvaluator,
        {},
        [(0.0, 0.2, 1.0), (0.0, 0.7, 1.0)],
        BINARY_COLUMNS,
    ),
    "no negatives": (
        BinaryClassificationEvaluator,
        {},
        [(1.0, 0.2, 1.0), (1.0, 0.7, 1.0)],
        BINARY_COLUMNS,
    ),
    "multiclass": (
        MulticlassClassificationEvaluator,
        {"weightCol": "weight", "beta": 2.0},
        MULTICLASS_ROWS,
        MULTICLASS_COLUMNS,
    ),
    "one class and a chance of zero": (
        MulticlassClassificationEvaluator,
        {},
        [
            (0.0, 0.0, Vectors.dense(0, 1), 1.0),
            (0.0, 0.0, Vectors.sparse(2, {0: 1}), 1.0),
        ],
        MULTICLASS_COLUMNS,
    ),
    "multilabel": (
        MultilabelClassificationEvaluator,
        {},
        [(items(2, 1), items(3)) for _ in range(200)],
        ARRAY_LABEL_SCHEMA,
    ),
    "empty and reordered tags": (
        MultilabelClassificationEvaluator,
        {},
        [([0.0, 1.0], [1.0, 0.0]), ([], []), ([2.0], [2.0]), ([1.0], [])],
        ARRAY_LABEL_SCHEMA,
    ),
    "ranking": (
        RankingEvaluator,
        {},
        [(items(14), items(18)) for _ in range(200)],
        ARRAY_LABEL_SCHEMA,
    ),
    "short and repeating rankings": (
        RankingEvaluator,
        {"k": 3},
        [
            ([1.0, 2.0], [1.0]),
            ([1.0, 2.0], [1.0, 1.0, 2.0]),
            ([1.0], []),
            ([], [1.0]),
            ([1.0, 1.0], [1.0, 3.0]),
        ],
        ARRAY_LABEL_SCHEMA,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_all_metrics_match_spark_ml(spark, case):
    evaluator_class, params, rows, schema = CASES[case]
    evaluator = evaluator_class(**params)
    predictions = spark.createDataFrame(rows, schema).coalesce(2).cache()
    evaluation = Evaluation.from_spark(evaluator)

    def compute_spark_metric(metric: str, label: float | None = None) -> float:
        label_params = {} if label is None else {evaluator.metricLabel: label}
        return evaluator.evaluate(
            predictions, {evaluator.metricName: metric, **label_params}
        )

    expected = (
        [("k", float(evaluator.getK()))] if evaluation.family == "ranking" else []
    )
    for metric in FAMILIES[evaluation.family].module.METRICS:
        if metric.endswith("ByLabel"):
            labels = {
                label
                for row in rows
                for label in (row[0] if isinstance(row[0], list) else [row[0]])
            }
            expected += [
                (f"eval/{metric}:{label}", compute_spark_metric(metric, label))
                for label in labels
            ]
        else:
            expected.append((f"eval/{metric}", compute_spark_metric(metric)))
    assert_same_rows(
        evaluation.metrics(predictions).select("metric_key", "metric_value"), expected
    )


def test_defaults_and_directions_match_spark_ml_for_all_38_metrics(spark):
    metric_count = 0
    for name, family in FAMILIES.items():
        assert Evaluation(name).metric_name == family.spark_evaluator().getMetricName()
        for metric in family.module.METRICS:
            assert (
                Evaluation(name, metric).larger_better
                == family.spark_evaluator(metricName=metric).isLargerBetter()
            )
            metric_count += 1
    assert metric_count == 38


def test_r_squared_is_numerically_stable_with_large_offset(spark):
    evaluation = Evaluation("regression", "r2", weight_col="weight")
    shifted_rows = [
        (label + 1e9, prediction + 1e9, row_weight)
        for label, prediction, row_weight in REGRESSION_ROWS
    ]
    baseline, shifted = (
        evaluation.score(spark.createDataFrame(rows, REGRESSION_COLUMNS)).first()
        for rows in (REGRESSION_ROWS, shifted_rows)
    )
    assert math.isclose(baseline.metric_value, shifted.metric_value, rel_tol=1e-6)
