"""Tests for tracked searches: parity with Spark ML validators, resuming after failure, and invalid input."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import Evaluator, RegressionEvaluator
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import (
    CrossValidator,
    CrossValidatorModel,
    ParamGridBuilder,
    TrainValidationSplit,
)
from pyspark.sql import functions as F

from foldbook import (
    Evaluation,
    SearchSpec,
    TrackedCrossValidator,
    TrackedEvaluator,
    TrackedSearch,
    TrackedTrainValidationSplit,
    Tracking,
    Trial,
    cross_validate,
)
from foldbook.models.linear import RidgeRegressor
from foldbook.models.linear_training import RidgeTrainer
from foldbook.operators import searches
from foldbook.tuning.strategies import sort_candidates_by_metric
from tests.helpers import Stop, assert_same_rows, raise_stop_once


@pytest.fixture(scope="module")
def rows(spark):
    return (
        spark.range(120, numPartitions=2)
        .selectExpr("id", "id / 20 AS x", "int(id % 2) AS fold")
        .withColumn("label", F.expr("x * x + hash(id) % 4"))
        .cache()
    )


def pipeline_params(tune_features: bool = False) -> dict:
    poly = PolynomialExpansion(inputCol="vector", outputCol="features")
    lr = LinearRegression()
    grid_axis = (poly.degree, [1, 2]) if tune_features else (lr.regParam, [5, 0.01])
    return {
        "estimator": Pipeline(
            stages=[VectorAssembler(inputCols=["x"], outputCol="vector"), poly, lr]
        ),
        "estimatorParamMaps": ParamGridBuilder().addGrid(*grid_axis).build(),
        "evaluator": RegressionEvaluator(),
        "seed": 3,
        "parallelism": 4,
        "collectSubModels": True,
    }


def ridge_spec(**overrides) -> SearchSpec:
    ridge = RidgeRegressor(inputCols=["x"])
    grid = ParamGridBuilder().addGrid(ridge.regParam, [50, 0.1]).build()
    return SearchSpec(
        ridge, grid, Evaluation("regression"), **{"num_folds": 2, **overrides}
    )


def coefficients(model) -> list[float]:
    return list(model.stages[-1].coefficients)


@pytest.mark.parametrize(("fold_col", "tune_features"), [("fold", False), ("", True)])
def test_cross_validator_matches_spark_ml(rows, tracker, fold_col, tune_features):
    params = {**pipeline_params(tune_features), "numFolds": 2, "foldCol": fold_col}
    tracked = TrackedCrossValidator(Tracking(tracker), **params).fit(rows)
    native = CrossValidator(**params).fit(rows)

    assert tracked.avgMetrics == pytest.approx(native.avgMetrics)
    assert tracked.stdMetrics == pytest.approx(native.stdMetrics)
    for tracked_model, native_model in zip(
        sum(tracked.subModels, []), sum(native.subModels, []), strict=True
    ):
        assert coefficients(tracked_model) == pytest.approx(coefficients(native_model))
    assert_same_rows(
        *(
            model.transform(rows).select("id", "prediction")
            for model in (tracked, native)
        )
    )


def test_train_validation_split_matches_spark_ml(rows, tracker):
    params = {**pipeline_params(), "trainRatio": 0.6}
    native = TrainValidationSplit(**params).fit(rows)
    params["evaluator"] = TrackedEvaluator(
        params["evaluator"], tracker.start_run(), prefix="holdout/"
    )
    tracked = TrackedTrainValidationSplit(Tracking(tracker), **params).fit(rows)

    assert tracked.validationMetrics == pytest.approx(native.validationMetrics)
    assert coefficients(tracked.bestModel) == pytest.approx(
        coefficients(native.bestModel)
    )
    assert (
        tracked.search.logged_metrics().filter("metric_key = 'holdout/rmse'").count()
        == 2
    )


def test_search_logs_one_run_per_trial_and_tags_refit_as_best(rows, tracker, tmp_path):
    tracking = Tracking(
        tracker,
        project="prices",
        tags=["nightly"],
        candidate_tags={1: ["loose"]},
        row_keys=["id"],
    )
    params = {**pipeline_params(), "collectSubModels": False}
    cv_model = TrackedCrossValidator(tracking, numFolds=3, **params).fit(rows)

    tags = [["nightly"], ["nightly", "loose"]]
    trials = [
        ("trial", fold, candidate, tags[candidate], "eval/r2")
        for fold in range(3)
        for candidate in range(2)
    ]
    metric_keys_df = (
        tracker.metric_log.read()
        .filter("metric_key LIKE '%/r2'")
        .select("run_id", "metric_key")
    )
    runs_df = tracker.runs().filter("status = 'finished' AND project = 'prices'")
    assert_same_rows(
        runs_df.select("run_id", "run_role", "fold", "candidate", "tags")
        .join(metric_keys_df, "run_id")
        .drop("run_id"),
        [*trials, ("refit", None, 1, [*tags[1], "best"], "train/r2")],
    )
    config_df = tracker.config.read().filter(
        F.col("run_id") == cv_model.best_run.run_id
    )
    expected = {"LinearRegression.regParam": "0.01", "PolynomialExpansion.degree": "2"}
    expected["RegressionEvaluator.labelCol"] = '"label"'
    assert (
        expected.items()
        <= dict(config_df.select("config_key", "setting").collect()).items()
    )

    log_dfs = (
        tracker.searches.read(),
        tracker.run_events.read(),
        tracker.metric_log.read(),
    )
    best_df = searches.best_candidates(*log_dfs).select(
        "best_candidate", "avg_metric", "std_metric"
    )
    assert_same_rows(best_df, [(1, cv_model.avgMetrics[1], cv_model.stdMetrics[1])])
    cv_model.save(str(tmp_path / "saved"))
    assert (
        CrossValidatorModel.load(str(tmp_path / "saved")).avgMetrics
        == cv_model.avgMetrics
    )


def test_custom_evaluator_selects_best_model(rows, tracker):
    class MaxAbsError(Evaluator):
        def _evaluate(self, dataset) -> float:
            return dataset.selectExpr("max(abs(label - prediction))").first()[0]

    spec = ridge_spec()
    params = {
        "estimator": spec.estimator,
        "estimatorParamMaps": spec.candidates,
        "numFolds": 2,
        "foldCol": "fold",
    }
    tracked = TrackedCrossValidator(
        Tracking(tracker), evaluator=MaxAbsError(), **params
    ).fit(rows)
    assert tracked.avgMetrics == pytest.approx(
        CrossValidator(evaluator=MaxAbsError(), **params).fit(rows).avgMetrics
    )
    assert tracked.bestModel.getRegParam() == 50


def test_resume_reruns_only_unfinished_trials_without_duplicates(
    rows, tracker, monkeypatch
):
    spec = ridge_spec()
    first_attempt = TrackedSearch(spec, rows, tracker)
    first_attempt.run_trials([Trial(0, 0), Trial(0, 1)])
    raise_stop_once(monkeypatch, tracker.config, "upsert")
    with pytest.raises(Stop):
        first_attempt.run_trials([Trial(1, 0)])
    assert tracker.runs().filter("status = 'failed'").count() == 1

    requested, orig_fit = [], RidgeTrainer.fit
    monkeypatch.setattr(
        RidgeTrainer,
        "fit",
        lambda trainer, fits: requested.extend(fits) or orig_fit(trainer, fits),
    )
    result = cross_validate(TrackedSearch(spec, rows, tracker, first_attempt.search_id))

    assert requested == [(0, {0}), (1, {0}), (1, {0, 1})]
    assert_same_rows(
        tracker.runs().groupBy("status", "attempt").count(),
        [("finished", 1, 2), ("finished", 2, 3)],
    )
    assert (
        tracker.metric_log.read().count() == 5 * 6
        and tracker.param_dumps.read().count() == 5 * 2
    )
    assert result.avg_metrics == pytest.approx(
        cross_validate(TrackedSearch(spec, rows, tracker)).avg_metrics
    )


def test_resume_with_different_spec_raises(rows, tracker):
    search_id = TrackedSearch(ridge_spec(), rows, tracker).search_id
    with pytest.raises(ValueError, match="another num_folds"):
        TrackedSearch(ridge_spec(num_folds=3), rows, tracker, search_id)


def test_rows_with_invalid_fold_are_quarantined_and_empty_fold_raises(rows, tracker):
    invalid_folds_df = rows.withColumn(
        "fold", F.expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE fold END")
    )
    search = TrackedSearch(ridge_spec(), invalid_folds_df, tracker)
    assert search.fold_rows == [59, 59]
    assert_same_rows(
        search.rejected_rows().select("id", "reason"),
        [(0, "missing_fold"), (1, "fold_out_of_range")],
    )
    with pytest.raises(ValueError, match=r"folds \[2\] have no"):
        TrackedSearch(ridge_spec(num_folds=3), rows, tracker)


def test_saved_sub_models_reproduce_trial_metrics(rows, tracker):
    search = TrackedSearch(ridge_spec(), rows, tracker)
    search.save_models(cross_validate(search, collect_sub_models=True).sub_models)
    trial = Trial(fold=1, candidate=0)
    score = search.spec.evaluation.score(
        search.load_model(trial).transform(rows.filter("fold = 1"))
    ).first()
    assert score.metric_value == pytest.approx(search.run_trials([trial])[trial])


def test_sort_candidates_breaks_ties_by_lowest_index_and_ranks_nan_last():
    avg_metrics = {0: math.nan, 1: 2.0, 2: 1.0, 3: 2.0}
    assert sort_candidates_by_metric(avg_metrics, larger_better=True) == [1, 3, 2, 0]
    assert sort_candidates_by_metric(avg_metrics, larger_better=False) == [2, 1, 3, 0]
    with pytest.raises(ValueError):
        sort_candidates_by_metric({0: math.nan}, larger_better=True)
