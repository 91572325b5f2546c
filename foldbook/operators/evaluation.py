"""Common entry point for all five metric families."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from types import ModuleType
from typing import Any, NamedTuple

from pyspark.ml import evaluation as spark_evaluation
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType

from foldbook.functions.metric_keys import (
    EVAL_PREFIX,
    LOWER_IS_BETTER,
    ROW_COUNT,
    metric_key,
)
from foldbook.operators.metrics import (
    binary,
    multiclass,
    multilabel,
    ranking,
    regression,
)
from foldbook.operators.metrics.common import VALID
from foldbook.operators.relational import with_pushdown_barrier
from foldbook.sources.tables import SchemaError, create_local_df
from foldbook.sources.workspace import materialize


class MetricFamily(NamedTuple):
    """The metrics module, Spark ML evaluator and applicable settings for one type of prediction task."""

    module: ModuleType
    spark_evaluator: type
    columns: tuple[str, ...]
    options: tuple[str, ...] = ()


FAMILIES = {
    "regression": MetricFamily(
        regression,
        spark_evaluation.RegressionEvaluator,
        ("label_col", "prediction_col", "weight_col"),
        ("through_origin",),
    ),
    "binary": MetricFamily(
        binary,
        spark_evaluation.BinaryClassificationEvaluator,
        ("label_col", "score_col", "weight_col"),
    ),
    "multiclass": MetricFamily(
        multiclass,
        spark_evaluation.MulticlassClassificationEvaluator,
        ("label_col", "prediction_col", "probability_col", "weight_col"),
        ("beta", "eps"),
    ),
    "multilabel": MetricFamily(
        multilabel,
        spark_evaluation.MultilabelClassificationEvaluator,
        ("label_col", "prediction_col"),
    ),
    "ranking": MetricFamily(
        ranking,
        spark_evaluation.RankingEvaluator,
        ("label_col", "prediction_col"),
        ("k",),
    ),
}

# Maps each setting to its Spark ML evaluator parameter name.
_SPARK_PARAMS = {
    "metric_name": "metricName",
    "metric_label": "metricLabel",
    "label_col": "labelCol",
    "prediction_col": "predictionCol",
    "score_col": "rawPredictionCol",
    "probability_col": "probabilityCol",
    "weight_col": "weightCol",
    "through_origin": "throughOrigin",
    "beta": "beta",
    "eps": "eps",
    "k": "k",
}


@dataclass(frozen=True)
class Evaluation:
    """Configuration for evaluating a DataFrame of predictions.

    Attributes:
        family: ``regression``, ``binary``, ``multiclass``, ``multilabel`` or ``ranking``.
        metric_name: the metric used for model selection; the family's default if omitted.
        metric_label: the class that ``metric_name`` refers to, if it is a per-class metric.
        score_col: the binary classifier's score column: numeric, or a vector or array read at index 1.
        probability_col: a vector or array column of class probabilities. Required for ``logLoss``.
        weight_col: the weight column. Rows are unweighted if it is omitted or null.
        prefix: the metric key prefix.
        labels: the classes to report per-class metrics for; all observed classes if omitted.
        through_origin: whether to measure R squared against 0 instead of the mean label.
        beta: the weight of recall in multiclass F measures.
        eps: probabilities are clipped to ``[eps, 1 - eps]`` in ``logLoss``.
        k: the cutoff for ranking metrics.
        logged_params: extra parameters to log with the settings, such as a Spark ML evaluator's full param map.
    """

    family: str
    metric_name: str | None = None
    metric_label: float = 0.0
    label_col: str = "label"
    prediction_col: str = "prediction"
    score_col: str = "score"
    probability_col: str = "probability"
    weight_col: str | None = None
    prefix: str = EVAL_PREFIX
    labels: Sequence[float] = ()
    through_origin: bool = False
    beta: float = 1.0
    eps: float = 1e-15
    k: int = 10
    logged_params: Mapping[str, Any] = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(
                f"unknown family {self.family!r}; choose from {', '.join(FAMILIES)}"
            )
        object.__setattr__(
            self,
            "metric_name",
            self._known_metric(self.metric_name or self.default_metric),
        )
        if self.weight_col and "weight_col" not in self._family.columns:
            raise ValueError(f"{self.family} metrics take no weights")
        if not (self.k >= 1 and self.beta > 0 and 0 < self.eps < 0.5):
            raise ValueError(
                "k must be at least 1, beta above 0, and eps between 0 and 0.5"
            )

    @classmethod
    def from_spark(
        cls, evaluator: spark_evaluation.Evaluator, **overrides: Any
    ) -> Evaluation:
        """Create an evaluation from a Spark ML evaluator. Curves are exact regardless of its ``numBins``."""
        for name, family in FAMILIES.items():
            if isinstance(evaluator, family.spark_evaluator):
                params = {
                    param.name: value
                    for param, value in evaluator.extractParamMap().items()
                }
                settings = {
                    setting: params[param]
                    for setting, param in _SPARK_PARAMS.items()
                    if param in params
                }
                return cls(name, **{**settings, "logged_params": params, **overrides})
        raise ValueError(
            f"{type(evaluator).__name__} belongs to no known family of metrics"
        )

    @property
    def _family(self) -> MetricFamily:
        return FAMILIES[self.family]

    @property
    def default_metric(self) -> str:
        """The default metric of this family's Spark ML evaluator. Every group has a row for it."""
        return self._family.module.METRICS[0]

    @property
    def columns(self) -> list[str]:
        """The names of the columns that this evaluation reads."""
        return [
            name for setting in self._family.columns if (name := getattr(self, setting))
        ]

    @property
    def larger_better(self) -> bool:
        """Whether a larger value of ``metric_name`` is better."""
        return self.metric_name not in LOWER_IS_BETTER

    @property
    def selection_metric(self) -> str:
        """``metric_name`` with its class if it has one, such as ``recallByLabel:1.0``."""
        is_per_class = self.metric_name.endswith("ByLabel")
        return (
            f"{self.metric_name}:{float(self.metric_label)}"
            if is_per_class
            else self.metric_name
        )

    @property
    def metric_key(self) -> str:
        """The key under which ``metric_name`` is logged."""
        return self.prefix + self.selection_metric

    def spark_params(self) -> tuple[type, dict[str, Any]]:
        """Return the matching Spark ML evaluator class and this evaluation's settings as Spark ML parameters."""
        fields = ("metric_name", *self._family.columns, *self._family.options)
        if self.metric_name.endswith("ByLabel"):
            fields += ("metric_label",)
        params = {
            **self.logged_params,
            **{_SPARK_PARAMS[setting]: getattr(self, setting) for setting in fields},
        }
        return self._family.spark_evaluator, {
            name: value for name, value in params.items() if value is not None
        }

    def with_verdict(self, predictions: DataFrame) -> DataFrame:
        """Add a ``verdict`` column holding 'valid' or the row's first validation failure."""
        standardized = predictions.select(
            F.struct("*").alias("original"), *self._standard_columns(predictions)
        )
        return standardized.select(
            "original.*", self._family.module.verdict().alias("verdict")
        )

    def rejected(self, predictions: DataFrame) -> DataFrame:
        """Return the invalid rows excluded from the metrics, each with a ``reason``."""
        validated = self.with_verdict(predictions)
        return validated.filter(F.col("verdict") != VALID).withColumnRenamed(
            "verdict", "reason"
        )

    def metrics(
        self,
        predictions: DataFrame,
        by: Sequence[str] = (),
        *,
        only: Sequence[str] = (),
        count_rows: bool = False,
        from_model: bool = False,
    ) -> DataFrame:
        """Compute all of the family's metrics, or those listed in ``only``, for each group with a valid row.

        Output rows are ``(*by, metric, label, metric_key, metric_value)``. ``count_rows`` adds the number of
        valid rows under the key ``row_count``. Set ``from_model`` if the predictions are computed rather
        than read from a table, so the model scores each row only once. Binary curves read their scores
        more than once, so in that case the scores are first materialized to the shared directory.
        """
        names = [
            *map(self._known_metric, only or self._family.module.METRICS),
            *([ROW_COUNT] if count_rows else []),
        ]
        # Alias the grouping columns to avoid name collisions with each family's own columns.
        group_aliases = {f"group_{index}": name for index, name in enumerate(by)}
        standardized = predictions.select(
            *[F.col(name).alias(alias) for alias, name in group_aliases.items()],
            *self._standard_columns(predictions),
        )
        if from_model:
            standardized = with_pushdown_barrier(
                standardized, *standardized.columns[len(group_aliases) :]
            )
            if self.family == "binary":
                standardized = materialize(standardized, "scores")
        options = {name: getattr(self, name) for name in self._family.options}
        rows = self._family.module.metrics(
            standardized, list(group_aliases), names, **options
        )
        if self.labels:
            is_selection_metric = (F.col("metric") == self.metric_name) & (
                F.col("label") == self.metric_label
            )
            rows = rows.filter(
                F.isnull("label")
                | F.col("label").isin(*map(float, self.labels))
                | is_selection_metric
            )
        return rows.select(
            *[F.col(alias).alias(name) for alias, name in group_aliases.items()],
            "metric",
            "label",
            metric_key(self.prefix, F.col("metric"), F.col("label")).alias(
                "metric_key"
            ),
            F.col("value").alias("metric_value"),
        )

    def own_metric(self, metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Filter metric rows to the selection metric, as ``(*by, metric_name, metric_value, larger_better)``."""
        return metrics.filter(F.col("metric_key") == self.metric_key).select(
            *by,
            F.lit(self.selection_metric).alias("metric_name"),
            "metric_value",
            F.lit(self.larger_better).alias("larger_better"),
        )

    def score(
        self,
        predictions: DataFrame,
        by: Sequence[str] = (),
        *,
        from_model: bool = False,
    ) -> DataFrame:
        """Compute ``metric_name`` for each group, along with whether larger values are better."""
        return self.own_metric(
            self.metrics(
                predictions, by, only=[self.metric_name], from_model=from_model
            ),
            by,
        )

    def _known_metric(self, name: str) -> str:
        supported_metrics = self._family.module.METRICS
        if name not in supported_metrics:
            raise ValueError(
                f"unknown {self.family} metric {name!r}; choose from {', '.join(supported_metrics)}"
            )
        return name

    def _standard_columns(self, predictions: DataFrame) -> list[Column]:
        """Return the family's columns with standard names and types; unsupported types raise ``SchemaError``."""
        get_column = (
            _numeric_array_column
            if self.family in ("multilabel", "ranking")
            else _numeric_column
        )
        columns = {"label": get_column(predictions, self.label_col)}
        if self.family == "binary":
            columns["score"] = _score_column(predictions, self.score_col)
        else:
            columns["prediction"] = get_column(predictions, self.prediction_col)
        if "weight_col" in self._family.columns:
            columns["weight"] = (
                _numeric_column(predictions, self.weight_col)
                if self.weight_col
                else F.lit(1.0)
            )
        if self.family == "multiclass":
            if (
                self.probability_col in predictions.columns
                or self.metric_name == "logLoss"
            ):
                columns["probability"] = _numeric_array_column(
                    predictions, self.probability_col
                )
        return [column.alias(name) for name, column in columns.items()]


@dataclass(frozen=True)
class ForeignEvaluation:
    """Adapter that lets a search select models with a custom evaluator, which is called once per group."""

    evaluator: spark_evaluation.Evaluator
    prefix: str = EVAL_PREFIX
    family: str = "other"

    @property
    def larger_better(self) -> bool:
        """Whether a larger value of the evaluator's metric is better."""
        return self.evaluator.isLargerBetter()

    @property
    def selection_metric(self) -> str:
        """The evaluator's ``metricName``, or 'metric' if it has none."""
        return self.spark_params()[1].get("metricName", "metric")

    @property
    def metric_key(self) -> str:
        """The key under which the evaluator's result is logged."""
        return self.prefix + self.selection_metric

    def spark_params(self) -> tuple[type, dict[str, Any]]:
        """Return the evaluator's class and parameters."""
        return type(self.evaluator), {
            param.name: value
            for param, value in self.evaluator.extractParamMap().items()
        }

    def metrics(
        self,
        predictions: DataFrame,
        by: Sequence[str],
        *,
        count_rows: bool = False,
        from_model: bool = False,
    ) -> DataFrame:
        """Run the evaluator on each group. Intended for a small number of groups, such as the trials of a batch."""
        [key], rows = by, []
        for group, row_count in predictions.groupBy(key).count().collect():
            values = {
                self.metric_key: self.evaluator.evaluate(
                    predictions.filter(F.col(key) == group)
                )
            }
            if count_rows:
                values[ROW_COUNT] = row_count
            rows += [
                {key: group, "metric_key": name, "metric_value": value}
                for name, value in values.items()
            ]
        schema = f"{key} {dict(predictions.dtypes)[key]}, metric_key string, metric_value double"
        return create_local_df(predictions.sparkSession, rows, schema)


def resolve_evaluation(
    evaluator: spark_evaluation.Evaluator,
    *,
    prefix: str = EVAL_PREFIX,
    labels: Sequence[float] = (),
) -> Evaluation | ForeignEvaluation:
    """Return the evaluation for any evaluator. Subclasses that override ``_evaluate`` are treated as custom."""
    is_standard = type(evaluator)._evaluate is spark_evaluation.JavaEvaluator._evaluate
    if is_standard and any(
        isinstance(evaluator, family.spark_evaluator) for family in FAMILIES.values()
    ):
        return Evaluation.from_spark(evaluator, prefix=prefix, labels=labels)
    return ForeignEvaluation(evaluator, prefix)


def _data_type(rows: DataFrame, name: str) -> DataType:
    if name not in rows.columns:
        raise SchemaError(f"no column {name!r} among {', '.join(rows.columns)}")
    return rows.schema[name].dataType


def _numeric_column(rows: DataFrame, name: str) -> Column:
    data_type = _data_type(rows, name)
    if not isinstance(data_type, NumericType):
        raise SchemaError(
            f"column {name!r} should be a number but is {data_type.simpleString()}"
        )
    return F.col(f"`{name}`").cast("double")


def _numeric_array_column(rows: DataFrame, name: str) -> Column:
    data_type = _data_type(rows, name)
    column = F.col(f"`{name}`")
    if isinstance(data_type, VectorUDT):
        return F.when(column.isNotNull(), vector_to_array(column))
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, NumericType)
    ):
        raise SchemaError(
            f"column {name!r} should be a list of numbers but is {data_type.simpleString()}"
        )
    # Keep integers as bigint: casting to double loses precision, so distinct 64-bit IDs could collide.
    return column.cast(
        "array<bigint>"
        if isinstance(data_type.elementType, IntegralType)
        else "array<double>"
    )


def _score_column(rows: DataFrame, name: str) -> Column:
    if isinstance(_data_type(rows, name), (VectorUDT, ArrayType)):
        return F.get(_numeric_array_column(rows, name), 1).cast("double")
    return _numeric_column(rows, name)
