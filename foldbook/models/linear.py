"""Linear estimators that fit an entire parameter grid at once.

Spark ML rescans the training data for every fold, candidate and iteration. These estimators have the same
objectives as Spark ML's with ``standardization=False``, but all fits share each pass over the data; see
``foldbook.models.linear_training``. They read the numeric ``inputCols`` if set, otherwise the vector
``featuresCol``. Intercepts are never penalised. Training values must be finite, and a row with a
non-finite feature gets a null prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.models.linear_training import (
    LinearTrainer,
    LogisticTrainer,
    RidgeTrainer,
    SoftmaxTrainer,
)
from foldbook.tuning.trainer import FitRequest, ParamMap


class _LinearParams(
    shared.HasInputCols,
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasPredictionCol,
    shared.HasRegParam,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(regParam=0.0)
        self._set(**params)

    def feature_list(self) -> Column:
        """Return the features as an ``array<double>`` column."""
        if self.isSet(self.inputCols):
            return F.expr(
                f"array({', '.join(f'double(`{name}`)' for name in self.getInputCols())})"
            )
        return vector_to_array(F.col(self.getFeaturesCol()))


class LinearModel(_LinearParams, Model):
    """A fitted model that computes its outputs from one or more margins (weighted sums of the features)."""

    weights = Param(
        Params._dummy(),
        "weights",
        "per margin, the intercept and then one coefficient per feature",
        TypeConverters.toListListFloat,
    )

    def getWeights(self) -> list[list[float]]:
        """Return the weights of each margin: the intercept followed by one coefficient per feature."""
        return self.getOrDefault(self.weights)


class _ExpressionModel(LinearModel):
    """A model with few enough weights to compute its outputs as native column expressions."""

    def outputs(self, margin_cols: Sequence[str]) -> dict[str, str]:
        """Map each output column name to a SQL expression over ``margin_cols``."""
        raise NotImplementedError

    def with_outputs(self, df: DataFrame, weights_col: str | None = None) -> DataFrame:
        """Add the output columns, using per-row weights from ``weights_col`` if given, otherwise this model's."""
        weights = self.getWeights()
        feature_cols = [f"_feature{i}" for i in range(len(weights[0]) - 1)]
        margin_cols = [f"_margin{index}" for index in range(len(weights))]

        def build_margin_sql(index: int) -> str:
            weight_exprs = [
                f"{weights_col}[{index}][{i}]" if weights_col else f"{weight!r}D"
                for i, weight in enumerate(weights[index])
            ]
            return " + ".join(
                f"{weight} * {feature}"
                for weight, feature in zip(weight_exprs, ["1", *feature_cols])
            )

        # Replace nulls with NaN so the generated code needs no null checks.
        feature_exprs = [
            f"coalesce(_features[{i}], double('nan')) AS {name}"
            for i, name in enumerate(feature_cols)
        ]
        is_finite = f"abs({' + '.join(margin_cols)}) < double('inf')"
        outputs = {
            name: F.expr(f"IF({is_finite}, {sql}, NULL)")
            for name, sql in self.outputs(margin_cols).items()
        }
        return (
            df.withColumn("_features", self.feature_list())
            .selectExpr("*", *feature_exprs)
            .selectExpr(
                "*",
                *[
                    f"{build_margin_sql(index)} AS {name}"
                    for index, name in enumerate(margin_cols)
                ],
            )
            .withColumns(outputs)
            .drop("_features", *feature_cols, *margin_cols)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_outputs(dataset)


class _LinearEstimator(_LinearParams, Estimator):
    trainer_class: type[LinearTrainer]
    model_class: type[LinearModel]

    def targets(self) -> list[Column]:
        """Return the target columns, one per independent fit within the model."""
        return [F.col(self.getLabelCol())]

    def model_with(self, candidate: ParamMap, **fitted_params: Any) -> LinearModel:
        """Build a model from this estimator's uid and params, the ``candidate`` overrides and ``fitted_params``."""
        params = {
            param.name: value
            for param, value in self.extractParamMap(candidate).items()
        }
        return self.model_class(**params, **fitted_params)._resetUid(self.uid)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[ParamMap]
    ) -> Iterator[tuple[int, LinearModel]]:
        """Fit one model per param map, sharing passes over the data if only regularisation params are tuned."""
        grid = [
            {param: value for param, value in pm.items() if param.parent == self.uid}
            for pm in paramMaps
        ]
        if not self.trainer_class.can_tune(
            {param.name for candidate in grid for param in candidate}
        ):
            return super().fitMultiple(dataset, paramMaps)
        trainer = self.trainer_class(
            self, grid, dataset.withColumn("_fold", F.lit(0)), "_fold"
        )
        return enumerate(
            trainer.fit(
                [
                    FitRequest(candidate, frozenset({0}))
                    for candidate in range(len(grid))
                ]
            )
        )

    def _fit(self, dataset: DataFrame) -> LinearModel:
        [(_, model)] = self.fitMultiple(dataset, [{}])
        return model


class RidgeModel(_ExpressionModel):
    """Adds ``prediction``."""

    def outputs(self, margin_cols: Sequence[str]) -> dict[str, str]:
        return {self.getPredictionCol(): margin_cols[0]}


class RidgeRegressor(_LinearEstimator):
    """Minimises ``mean squared error + regParam / s * sum of squared coefficients``.

    ``s`` is the labels' population standard deviation, as in Spark ML's ``LinearRegression``.
    """

    trainer_class, model_class = RidgeTrainer, RidgeModel


class LogisticModel(_ExpressionModel, shared.HasElasticNetParam):
    """Adds ``score`` (the log odds of label 1), per-class ``probability``, and ``prediction``."""

    def outputs(self, margin_cols: Sequence[str]) -> dict[str, str]:
        [margin] = margin_cols
        return {
            "score": margin,
            "probability": f"array(1 / (1 + exp({margin})), 1 / (1 + exp(-{margin})))",
            self.getPredictionCol(): f"double({margin} > 0)",
        }


class LogisticClassifier(_LinearEstimator, shared.HasElasticNetParam):
    """Minimises ``mean log loss + regParam * penalty`` for labels 0 and 1.

    The penalty mixes L2 (half the sum of squared coefficients) and L1 (the sum of their absolute
    values). ``elasticNetParam`` is the L1 ratio.
    """

    trainer_class, model_class = LogisticTrainer, LogisticModel

    def targets(self) -> list[Column]:
        label = F.col(self.getLabelCol())
        return [
            F.when(label.isin(0, 1), label).otherwise(
                F.raise_error("labels must be 0 or 1")
            )
        ]


class SoftmaxModel(LinearModel, shared.HasElasticNetParam):
    """Adds per-class ``probability`` (0 for classes absent from the training data) and ``prediction``."""

    classes = Param(
        Params._dummy(), "classes", "the class of each margin", TypeConverters.toListInt
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Use a UDF: expressions with a weight per class and feature generate a method too large for the JVM to compile.
        weights = np.array(self.getWeights())
        classes = self.getOrDefault(self.classes)

        @F.arrow_udf("struct<probability: array<double>, prediction: double>")
        def classify(batch: pa.Array) -> pa.Array:
            features = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), weights.shape[1] - 1)
            )
            is_finite = np.isfinite(features).all(axis=1)
            margins = weights[:, :1] + weights[:, 1:] @ np.where(
                is_finite, features.T, 0
            )
            exp_margins = np.zeros((max(classes) + 1, len(batch)))
            exp_margins[classes] = np.exp(margins - margins.max(axis=0))
            offsets = pa.array(np.arange(len(batch) + 1) * len(exp_margins), pa.int32())
            outputs = {
                "probability": pa.ListArray.from_arrays(
                    offsets, (exp_margins / exp_margins.sum(axis=0)).T.ravel()
                ),
                "prediction": pa.array(exp_margins.argmax(axis=0), pa.float64()),
            }
            return pa.StructArray.from_arrays(
                outputs.values(), list(outputs), mask=pa.array(~is_finite)
            )

        outputs = classify(self.feature_list())
        return dataset.withColumns(
            {
                "probability": outputs.probability,
                self.getPredictionCol(): outputs.prediction,
            }
        )


class SoftmaxClassifier(_LinearEstimator, shared.HasElasticNetParam):
    """Multinomial logistic regression for zero-based class labels, with the same penalty as ``LogisticClassifier``."""

    trainer_class, model_class = SoftmaxTrainer, SoftmaxModel

    def targets(self) -> list[Column]:
        label = F.col(self.getLabelCol())
        is_valid_label = (label >= 0) & (label % 1 == 0)
        return [
            F.when(is_valid_label, label).otherwise(
                F.raise_error("labels must be whole numbers from 0")
            )
        ]


class _TaggerParams(shared.HasElasticNetParam):
    tags = Param(
        Params._dummy(), "tags", "the tags to predict", TypeConverters.toListFloat
    )

    def getTags(self) -> list[float]:
        """Return the tags to predict."""
        return self.getOrDefault(self.tags)


class TaggerModel(_ExpressionModel, _TaggerParams):
    """Adds ``prediction``: the tags whose probability is above 0.5."""

    def outputs(self, margin_cols: Sequence[str]) -> dict[str, str]:
        tag_exprs = [
            f"array_repeat({tag!r}D, int({margin} > 0))"
            for tag, margin in zip(self.getTags(), margin_cols)
        ]
        return {self.getPredictionCol(): f"concat({', '.join(tag_exprs)})"}


class Tagger(_LinearEstimator, _TaggerParams):
    """Multilabel classifier with one ``LogisticClassifier`` per tag. The label column holds arrays of tags."""

    trainer_class, model_class = LogisticTrainer, TaggerModel

    def targets(self) -> list[Column]:
        return [F.array_contains(self.getLabelCol(), tag) for tag in self.getTags()]
