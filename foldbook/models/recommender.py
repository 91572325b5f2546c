"""A recommender built on Spark ML's implicit ALS, with output suitable for ranking evaluation.

Feedback rows have a 64-bit ``user_id`` and ``item_id`` and a positive ``strength``. They are aggregated per user
and item before being collected into arrays, so array sizes are bounded by the catalogue, not the interaction count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasRegParam, HasSeed
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook import settings
from foldbook.models.top_items import top_items
from foldbook.operators.relational import join_lookup
from foldbook.sources.workspace import materialize
from foldbook.tuning.trainer import (
    SCORING,
    FitRequest,
    ParamMap,
    ScoringRequest,
    Trainer,
)


class _RecommenderParams(HasMaxIter, HasRegParam, HasSeed):
    factors = Param(
        Params._dummy(),
        "factors",
        "latent factors per user and item",
        TypeConverters.toInt,
    )
    alpha = Param(
        Params._dummy(),
        "alpha",
        "confidence gained per unit of strength",
        TypeConverters.toFloat,
    )
    numBlocks = Param(
        Params._dummy(),
        "numBlocks",
        "blocks of users and of items in a fit",
        TypeConverters.toInt,
    )
    numItems = Param(
        Params._dummy(),
        "numItems",
        "items to recommend to each user",
        TypeConverters.toInt,
    )
    excludeSeen = Param(
        Params._dummy(),
        "excludeSeen",
        "never recommend a user's training items",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            factors=10, alpha=1.0, regParam=0.1, maxIter=10, seed=0, numBlocks=10
        )
        self._setDefault(numItems=10, excludeSeen=True)
        self._set(**params)


def _build_indexed_usage(feedback_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum strength per user and item, and add the 32-bit ``user_number`` and ``item_number`` indices ALS needs.

    Indices are assigned within hash buckets and interleaved across them, which avoids a global sort.
    """
    usage_df = feedback_df.groupBy("user_id", "item_id", *extra_keys).agg(
        F.sum("strength").alias("strength")
    )
    buckets = settings.shuffle_partitions(feedback_df.sparkSession)
    for entity in ("user", "item"):
        bucket = F.pmod(F.xxhash64(f"{entity}_id"), F.lit(buckets))
        index = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy(f"{entity}_id"))
            .cast("long")
            * buckets
            + bucket
        )
        index_df = (
            feedback_df.select(f"{entity}_id")
            .distinct()
            .withColumn(f"{entity}_number", index)
        )
        usage_df = join_lookup(
            usage_df, materialize(index_df, f"{entity}-numbers"), f"{entity}_id"
        )
    return materialize(usage_df, "usage")


def _recommend(
    users: DataFrame, item_factors: DataFrame, usage: DataFrame, k: int
) -> DataFrame:
    """Add a top-``k`` ``prediction`` to ``users`` (see ``top_items``), empty for users who have seen every item."""
    user_count, item_count = usage.agg(
        *map(F.approx_count_distinct, ("user_id", "item_id"))
    ).first()
    items = (
        usage.select("item_id", F.col("item_number").alias("id"))
        .distinct()
        .join(item_factors, "id")
    )
    query_users = users.select("model", "user_id", "features", "seen")
    top_k = top_items(
        query_users, items, k, user_count=user_count, item_count=item_count
    )
    return users.join(top_k, ["model", "user_id"], "left").withColumn(
        "prediction", F.coalesce("prediction", F.array())
    )


class _RecommenderTrainer(Trainer):
    """Aggregates and indexes the feedback once per search, and scores all models in a single query plan."""

    def __init__(
        self,
        estimator: Estimator,
        candidates: Sequence[ParamMap],
        df: DataFrame,
        fold_col: str,
        parallelism: int,
    ):
        super().__init__(
            estimator,
            candidates,
            _build_indexed_usage(df, fold_col),
            fold_col,
            parallelism,
        )
        self._training_folds: WeakKeyDictionary[Transformer, frozenset[int]] = (
            WeakKeyDictionary()
        )

    @classmethod
    def can_tune(cls, param_names: set[str]) -> bool:
        """Allow any param except ``numItems``, which must be the same for models that are scored together."""
        return "numItems" not in param_names

    def fit(self, requests: Sequence[FitRequest]) -> list[Transformer]:
        models = super().fit(requests)
        self._training_folds.update(
            (model, request.folds) for model, request in zip(models, requests)
        )
        return models

    def predict(self, requests: Sequence[ScoringRequest]) -> DataFrame:
        def to_array(folds: Iterable[int]) -> Column:
            return F.lit(sorted(folds)).cast("array<int>")

        def get_fold_items(folds_col: str) -> Column:
            return F.expr(
                f"array_distinct(filter(history, use -> array_contains({folds_col}, use.fold)).item_id)"
            )

        user_factors, item_factors = [], []
        for index, (model, folds, params) in enumerate(requests):
            seen_folds = (
                self._training_folds[model]
                if model.extractParamMap(params)[model.excludeSeen]
                else ()
            )
            columns = {
                "model": F.lit(index),
                "scored_folds": to_array(folds),
                "hidden_folds": to_array(seen_folds),
            }
            user_factors.append(model.als.userFactors.withColumns(columns))
            item_factors.append(model.als.itemFactors.withColumn("model", F.lit(index)))
        users = (
            self.rows.groupBy("user_id", F.col("user_number").alias("id"))
            .agg(
                F.collect_list(
                    F.struct("item_id", F.col(self.fold_col).alias("fold"))
                ).alias("history")
            )
            .join(reduce(DataFrame.union, user_factors), "id")
            .withColumns(
                {
                    "label": get_fold_items("scored_folds"),
                    "seen": get_fold_items("hidden_folds"),
                }
            )
            .filter("array_size(label) > 0")
        )
        k = self.estimator.getOrDefault("numItems")
        recommendations = _recommend(
            users, reduce(DataFrame.union, item_factors), self.rows, k
        )
        return recommendations.select(
            "user_id", "label", "prediction", F.col("model").alias(SCORING)
        )


class Recommender(_RecommenderParams, Estimator):
    """Learns latent factors from the total strength of each user-item pair."""

    trainer_class = _RecommenderTrainer

    def _fit(self, dataset: DataFrame) -> RecommenderModel:
        usage = (
            dataset
            if "user_number" in dataset.columns
            else _build_indexed_usage(dataset)
        )
        als = ALS(
            userCol="user_number",
            itemCol="item_number",
            ratingCol="strength",
            implicitPrefs=True,
            rank=self.getOrDefault(self.factors),
            alpha=self.getOrDefault(self.alpha),
            regParam=self.getRegParam(),
            maxIter=self.getMaxIter(),
            seed=self.getSeed(),
        ).setNumBlocks(self.getOrDefault(self.numBlocks))
        als_model = als.fit(
            usage.groupBy("user_number", "item_number").agg(
                F.sum("strength").alias("strength")
            )
        )
        # Reuse the estimator's uid so that param maps built for the estimator also apply to the model.
        return self._copyValues(RecommenderModel(als_model, usage)._resetUid(self.uid))


class RecommenderModel(_RecommenderParams, Model, MLReadable, MLWritable):
    """Transforms feedback into one row per user, dropping users not seen in training.

    ``label`` lists the user's distinct items in that feedback, and ``prediction`` lists the recommended
    items by descending score.
    """

    def __init__(self, als: ALSModel, usage: DataFrame):
        super().__init__()
        self.als, self.usage = als, usage

    def recommend(self) -> DataFrame:
        """Return the top items for every training user as ``(user_id, prediction)``."""
        seen = (
            F.collect_set("item_id")
            if self.getOrDefault(self.excludeSeen)
            else F.array().cast("array<bigint>")
        )
        user_factors, item_factors = (
            factors.withColumn("model", F.lit(0))
            for factors in (self.als.userFactors, self.als.itemFactors)
        )
        histories = self.usage.groupBy("user_id", F.col("user_number").alias("id")).agg(
            seen.alias("seen")
        )
        users = histories.join(user_factors, "id")
        k = self.getOrDefault(self.numItems)
        return _recommend(users, item_factors, self.usage, k).select(
            "user_id", "prediction"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        items_by_user = (
            dataset.select("user_id", "item_id").distinct().groupBy("user_id")
        )
        return items_by_user.agg(F.collect_list("item_id").alias("label")).join(
            self.recommend(), "user_id"
        )

    def write(self) -> MLWriter:
        """Return a writer that saves the params, the ALS factors and the training usage data."""
        return _RecommenderWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that loads a model saved by ``write``."""
        return _RecommenderReader()


class _RecommenderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.als.save(f"{path}/factors")
        self.instance.usage.write.parquet(f"{path}/usage")


class _RecommenderReader(MLReader):
    def load(self, path: str) -> RecommenderModel:
        model = RecommenderModel(
            ALSModel.load(f"{path}/factors"),
            self.sparkSession.read.parquet(f"{path}/usage"),
        )
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
