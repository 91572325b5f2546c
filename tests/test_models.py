"""Compare the library's estimators with Spark ML and brute-force reference results."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import functions as F

from foldbook import Evaluation, load_model, log_model
from foldbook.models import boosting, newton, recommender, top_items
from foldbook.models.features import build_feature_stages
from foldbook.models.linear import LogisticClassifier, RidgeRegressor, SoftmaxClassifier
from foldbook.tuning.trainer import FitRequest, ScoringRequest, Trainer, create_trainer
from tests.helpers import assert_same_rows, make_df

FEATURES = ["a", "b", "c"]
EXACT_FIT_PARAMS = {"standardization": False, "tol": 1e-12, "maxIter": 300}


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal([0, 3, -1], [1, 2, 0.5], (400, 3)), columns=FEATURES)
    pdf["amount"] = 2 * pdf.a - pdf.b + rng.normal(3, 1.5, len(pdf))
    pdf["flag"], pdf["kind"] = (pdf.amount > 0).astype(float), np.digitize(
        pdf.amount, [-1, 2]
    ).astype(float)
    df = spark.createDataFrame(pdf).coalesce(2)
    return (
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df).cache()
    )


def probabilities(model, df) -> np.ndarray:
    return np.array([list(row.probability) for row in model.transform(df).collect()])


@pytest.mark.parametrize("penalty", [0, 3])
def test_ridge_matches_spark_ml(examples, penalty):
    [weights] = (
        RidgeRegressor(inputCols=FEATURES, labelCol="amount", regParam=penalty)
        .fit(examples)
        .getWeights()
    )
    expected = LinearRegression(
        labelCol="amount", regParam=penalty, **EXACT_FIT_PARAMS
    ).fit(examples)
    assert weights == pytest.approx(
        [expected.intercept, *expected.coefficients], rel=1e-9
    )


@pytest.mark.parametrize("l1_share", [0, 0.5])
@pytest.mark.parametrize(
    ("estimator_class", "label"),
    [(LogisticClassifier, "flag"), (SoftmaxClassifier, "kind")],
)
def test_classifiers_match_spark_ml(examples, estimator_class, label, l1_share):
    params = {"labelCol": label, "regParam": 0.1, "elasticNetParam": l1_share}
    model = estimator_class(**params).fit(examples)
    expected = LogisticRegression(**params, **EXACT_FIT_PARAMS).fit(examples)
    coefficients = np.array(model.getWeights())[:, 1:]
    expected_coefficients = expected.coefficientMatrix.toArray()
    assert coefficients == pytest.approx(expected_coefficients, abs=1e-4)
    assert ((coefficients == 0) == (expected_coefficients == 0)).all()
    assert probabilities(model, examples) == pytest.approx(
        probabilities(expected, examples), abs=1e-4
    )


def test_ridge_fits_without_map_in_arrow(examples, monkeypatch):
    monkeypatch.setattr(type(examples), "mapInArrow", None)
    assert (
        len(
            RidgeRegressor(inputCols=FEATURES, labelCol="amount")
            .fit(examples)
            .getWeights()[0]
        )
        == 4
    )


def test_l1_step_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(newton, "_MAX_SHRINKING_STEPS", 2)
    solver = newton.NewtonFit(np.zeros(2), l2=np.zeros(2), l1=np.full(2, 0.01))
    with pytest.raises(ArithmeticError):
        solver.advance(1.0, np.array([1.0, -1.0]), np.array([[1, 0.99], [0.99, 1]]))


def test_ridge_handles_constant_collinear_and_large_offset_features(examples):
    df = examples.withColumns(
        {"same": F.lit(4.0), "twice": 2 * F.col("a"), "far": F.col("b") + 1e9}
    )
    expected_df, actual_df = (
        RidgeRegressor(inputCols=input_cols, labelCol="amount")
        .fit(df)
        .transform(df)
        .select("prediction")
        for input_cols in (["a", "b"], ["a", "same", "twice", "far"])
    )
    assert actual_df.toPandas().to_numpy() == pytest.approx(
        expected_df.toPandas().to_numpy(), abs=1e-5
    )


def test_softmax_supports_non_contiguous_labels_and_reloading(spark, examples, tracker):
    run = tracker.start_run()
    log_model(
        run,
        SoftmaxClassifier(inputCols=["a"]).fit(
            examples.withColumn("label", F.expr("1 + 2 * flag"))
        ),
    )
    df = make_df(spark, "a double", (-1e6,), (1e6,), (None,), (math.inf,))
    outputs = (
        load_model(run).transform(df).select("probability", "prediction").collect()
    )
    assert outputs == [([0, 1, 0, 0], 1), ([0, 0, 0, 1], 3), (None, None), (None, None)]


def test_fit_rejects_empty_or_invalid_training_data(examples):
    with pytest.raises(ValueError, match="no training rows"):
        RidgeRegressor(labelCol="amount").fit(examples.where("false"))
    with pytest.raises(ValueError, match="finite"):
        RidgeRegressor().fit(
            examples.withColumn("label", F.expr("IF(a > 2, NULL, amount)"))
        )
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        LogisticClassifier(labelCol="kind").fit(examples)


def test_feature_stages_encode_all_categories_and_impute_non_finite_values(spark):
    channel_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN 'null' ELSE string(id) END AS channel"
    train_df = spark.range(1000).selectExpr(
        channel_expr, "IF(id < 10, double('inf'), id % 2) AS x"
    )
    model = Pipeline(stages=build_feature_stages(["x"], "channel", fill_gaps=True)).fit(
        train_df
    )

    df = make_df(
        spark,
        "channel string, x double",
        (None, 0.5),
        ("", None),
        ("null", math.nan),
        ("new", -math.inf),
    )
    vectors = np.array(
        [row.features.toArray() for row in model.transform(df).collect()]
    )
    assert vectors.shape == (4, 1 + 3 + 250)
    assert vectors[:, 0] == pytest.approx(vectors[0, 0])
    assert len(np.unique(vectors[:, 1:], axis=0)) == 4 and not vectors[3, 1:].any()


def test_regression_learning_curves_match_models_with_fewer_rounds(examples):
    gbt = GBTRegressor(labelCol="amount", maxIter=3, maxDepth=2, seed=1)
    model = gbt.fit(examples)
    two_round_model = gbt.fit(examples, {gbt.maxIter: 2})
    curves = boosting.learning_curves(model, examples)
    evaluation = Evaluation("regression", label_col="amount")

    staged_metrics = evaluation.metrics(
        boosting.staged_predictions(model, examples), ["step"], only=list(curves)
    )
    points = [
        (metric, *point)
        for metric, values in curves.items()
        for point in enumerate(values)
    ]
    assert_same_rows(staged_metrics.select("metric", "step", "metric_value"), points)
    for ensemble in (two_round_model, boosting.truncate_ensemble(model, 2)):
        assert evaluation.score(
            ensemble.transform(examples)
        ).first().metric_value == pytest.approx(curves["rmse"][1])


@pytest.mark.parametrize(
    ("losses", "rounds"),
    [
        ([3, 2, 1], None),
        ([3, 3, 3], 3),
        ([3, 4, 2, 2, 5, 1], 5),
        ([3, 4, 2, 4], None),
        ([], None),
    ],
)
def test_early_stopping_triggers_after_two_rounds_without_strict_improvement(
    losses, rounds
):
    assert boosting.find_early_stopping_round(losses, patience=2) == rounds


def test_warm_starting_twice_matches_single_fit(examples, tracker):
    gbt = GBTRegressor(labelCol="amount", maxIter=1, maxDepth=2, stepSize=1e-5, seed=1)
    model, run = gbt.fit(examples), tracker.start_run()
    for _ in range(2):
        log_model(
            run,
            boosting.train_by_rounds(
                run, gbt, examples, {"train": examples}, start=model
            ).model,
        )
        model = load_model(run)
    reference_model = gbt.fit(examples, {gbt.maxIter: 3})
    assert_same_rows(
        *(
            m.transform(examples).select("a", "prediction")
            for m in (model, reference_model)
        )
    )
    assert_same_rows(
        run.metrics().where("metric_key = 'num_boosted_rounds'").select("metric_value"),
        [(2.0,), (3.0,)],
    )


def test_fit_trees_matches_spark_ml_on_large_dataset(spark):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "sin(id) AS x", "sin(id) + cos(3 * id) AS label"
    )
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    gbt = GBTRegressor(maxIter=1)
    actual = boosting.fit_trees(gbt, df)
    expected = gbt.fit(df)
    assert actual.toDebugString == expected.toDebugString


def test_early_stopping_returns_model_from_best_step(examples, tracker, monkeypatch):
    fit_calls = []
    original_fit = RandomForestRegressor._fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda *args: fit_calls.append(1) or original_fit(*args),
    )
    train_df = examples.where("c < -1.3")
    validation_df = examples.where("c >= -1.3")
    gbt = GBTClassifier(labelCol="flag", maxIter=40, maxDepth=3, stepSize=1, seed=1)
    with tracker.start_run() as run:
        result = boosting.train_tracked(
            run, gbt, train_df, {"valid": validation_df}, patience=2
        )
        log_model(run, result.model)

    losses = result.curves["valid"]["logloss"]
    assert (
        result.best_step
        == losses.index(min(losses))
        == len(losses) - 3
        == len(fit_calls) - 3
    )
    reference_model = gbt.fit(train_df, {gbt.maxIter: len(losses)})
    assert losses[:3] == pytest.approx(
        boosting.learning_curves(reference_model, validation_df)["logloss"][:3]
    )
    log_loss = Evaluation("multiclass", "logLoss", label_col="flag").score(
        load_model(run).transform(validation_df)
    )
    assert log_loss.first().metric_value == pytest.approx(min(losses))
    summary_metrics = {
        "num_boosted_rounds": len(losses),
        "best_step": result.best_step,
        "best_loss": min(losses),
    }
    assert_same_rows(
        run.metrics()
        .where("metric_key != 'num_features'")
        .select("metric_key", "step", "metric_value"),
        [("valid/logloss", *point) for point in enumerate(losses)]
        + [(key, None, float(value)) for key, value in summary_metrics.items()],
    )


@pytest.fixture(scope="module")
def feedback(spark):
    """Build user-item interactions with duplicate pairs.

    The first user has seen all items in every fold, and the second has seen all items but one.
    """
    rng = np.random.default_rng(2)
    users = range(2**40, 2**40 + 20)
    items = range(-3, 11)
    pairs = [pair for pair in itertools.product(users[2:], items) if rng.random() < 0.3]
    pairs += [(users[1], item) for item in items[1:]]
    interactions = [(*pair, rng.integers(2)) for pair in 2 * pairs] + list(
        itertools.product(users[:1], items, (0, 1))
    )
    rows = [
        (*interaction, rng.uniform(1, 3))
        for interaction in [*interactions, (7, items[0], 1)]
    ]
    return make_df(
        spark, "user_id bigint, item_id bigint, fold int, strength double", *rows
    )


def test_small_catalog_replication_is_spread_across_partitions(spark):
    replicated_df = top_items.replicate_to_tiles(
        spark.range(400, numPartitions=1), "id", "user_tile", 97
    )
    row_counts = [
        row["count"]
        for row in replicated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(row_counts) == replicated_df.distinct().count() == 400 * 97
        and max(row_counts) < sum(row_counts) / 4
    )


def test_batched_recommender_scoring_matches_individual_scoring(feedback):
    estimator = recommender.Recommender(factors=3, maxIter=2, numBlocks=1, numItems=4)
    trainer = create_trainer(estimator, [{}], feedback, parallelism=2)
    fold_0 = frozenset({0})
    fold_1 = frozenset({1})
    first_fit, second_fit = trainer.fit([FitRequest(0, fold_0), FitRequest(0, fold_1)])
    requests = [
        ScoringRequest(first_fit, fold_1),
        ScoringRequest(second_fit, fold_1, {estimator.excludeSeen: False}),
    ]
    batched_df = trainer.predict(requests)
    individual_df = Trainer.predict(trainer, requests)
    assert_same_rows(
        *(
            df.withColumn("label", F.sort_array("label"))
            for df in (batched_df, individual_df)
        )
    )


@pytest.mark.parametrize("exclude_seen", [True, False])
def test_tiled_recommendations_match_brute_force(
    feedback, tracker, monkeypatch, exclude_seen
):
    monkeypatch.setattr(top_items, "USERS_PER_TILE", 7)
    monkeypatch.setattr(top_items, "ITEMS_PER_TILE", 5)
    monkeypatch.setattr(top_items, "_SCORES_PER_SLAB", 12)
    seen_pairs = set(feedback.select("user_id", "item_id").collect())
    run = tracker.start_run()
    estimator = recommender.Recommender(
        factors=3, maxIter=2, numBlocks=2, numItems=4, excludeSeen=exclude_seen
    )
    log_model(run, estimator.fit(feedback))
    model = load_model(run)

    def get_factors(entity: str, factors_df) -> dict:
        id_mapping_df = model.usage.selectExpr(
            f"{entity}_id", f"{entity}_number AS id"
        ).distinct()
        return {
            entity_id: np.array(vector)
            for _, entity_id, vector in id_mapping_df.join(factors_df, "id").collect()
        }

    user_factors = get_factors("user", model.als.userFactors)
    item_factors = get_factors("item", model.als.itemFactors)
    assert user_factors.keys() == {user for user, _ in seen_pairs}
    expected = []
    for user, vector in user_factors.items():
        candidates = [
            item
            for item in item_factors
            if not (exclude_seen and (user, item) in seen_pairs)
        ]
        expected.append(
            (
                user,
                [
                    item
                    for _, item in sorted(
                        (-vector @ item_factors[i], i) for i in candidates
                    )[:4]
                ],
            )
        )
    assert_same_rows(model.recommend(), expected)
