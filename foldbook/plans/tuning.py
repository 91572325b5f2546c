"""Jobs that tune models on the training rows and the item feedback, tracking every fit."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.functions.folds import (
    TRAINING_SIDE,
    VALIDATION_SIDE,
    assign_fold,
    seeded_uniform,
    assign_split,
)
from foldbook.functions.metric_keys import TEST_PREFIX
from foldbook.functions.numbers import is_finite
from foldbook.models.boosting import learning_curves
from foldbook.models.features import build_feature_stages
from foldbook.models.linear import LogisticClassifier, RidgeRegressor, Tagger
from foldbook.models.recommender import Recommender
from foldbook.operators.evaluation import Evaluation
from foldbook.plans.inputs import (
    FEATURES,
    NUM_FOLDS,
    TAGS,
    has_finite_features,
    has_valid_target,
    read_labelled_rows,
    load_name,
)
from foldbook.sources.tables import read_table
from foldbook.sources.workspace import materialize
from foldbook.tracking.tracker import RunAttributes, Tracker
from foldbook.tuning import reports
from foldbook.tuning.out_of_fold import nested_cross_validate, out_of_fold_predictions
from foldbook.tuning.search import SearchSpec, TrackedSearch, Trial
from foldbook.tuning.strategies import (
    SearchResult,
    cross_validate,
    hold_out,
    log_and_test_best_model,
    successive_halving,
)
from foldbook.tuning.validators import TrackedCrossValidator, Tracking

Penalties = Sequence[float]

SEED = 7
PARALLELISM = 12
RIDGE_PENALTIES = (10, 0.1, 1)
HALVING_PENALTIES = (32, 1, 8, 0.25, 16, 2, 0.5, 4)
# Notes for the refit run of a search that uses per-candidate run attributes.
REFIT_NOTES = "model or pipeline fit on the full dataset with the best hyperparameters found through cross validation"


def _search_id(
    spark: SparkSession, data_dir: str, description: str, table: str = "training_rows"
) -> int:
    """Derive a deterministic ID from the search description and input data, so that a rerun resumes the search."""
    return int(
        hashlib.sha256(
            f"{description} {load_name(spark, data_dir, table)}".encode()
        ).hexdigest()[:13],
        16,
    )


def _open_search(
    job: str,
    spec: SearchSpec,
    df: DataFrame,
    data_dir: str,
    store_dir: str | None,
    table: str = "training_rows",
) -> TrackedSearch:
    search_id = _search_id(
        df.sparkSession, data_dir, f"{job} {spec.definition()}", table
    )
    return TrackedSearch(spec, df, Tracker(df.sparkSession, store_dir), search_id)


def _penalty_search_spec(
    estimator: Estimator, penalties: Penalties, evaluation: Evaluation, **kwargs: Any
) -> SearchSpec:
    return SearchSpec(
        estimator,
        ParamGridBuilder().addGrid(estimator.regParam, penalties).build(),
        evaluation,
        **kwargs,
    )


def _ridge_search_spec(
    penalties: Penalties, metric_name: str = "rmse", **kwargs: Any
) -> SearchSpec:
    evaluation = Evaluation("regression", metric_name, label_col="y_value")
    return _penalty_search_spec(
        RidgeRegressor(inputCols=FEATURES, labelCol="y_value"),
        penalties,
        evaluation,
        **kwargs,
    )


def _candidate_value_column(name: str, values: Sequence[Any]) -> Column:
    return F.get(F.lit(list(values)), "candidate").alias(name)


def _penalty_column(penalties: Penalties) -> Column:
    return _candidate_value_column("penalty", [float(penalty) for penalty in penalties])


def _trial_table(
    search: TrackedSearch, *extra_cols: Column, size_col: str = "validation_rows"
) -> DataFrame:
    return reports.trial_summary(search).select(
        "candidate",
        "fold",
        *extra_cols,
        F.col("row_count").alias(size_col),
        *reports.SCORE_COLUMNS,
    )


def cross_validate_regression(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = RIDGE_PENALTIES,
) -> DataFrame:
    """Tune the ridge penalty by RMSE on user-specified folds, then refit the best candidate."""
    df = read_labelled_rows(spark, data_dir, "y_value")
    search = _open_search(
        "ridge", _ridge_search_spec(penalties), df, data_dir, store_dir
    )
    cross_validate(search)
    return _trial_table(search, _penalty_column(penalties))


def cross_validate_binary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = (1, 0.01, 0.1),
) -> DataFrame:
    """Tune a logistic classifier's penalty by ROC AUC on seeded random folds, then refit the best candidate."""
    classifier = LogisticClassifier(inputCols=FEATURES, labelCol="y_flag")
    spec = _penalty_search_spec(
        classifier, penalties, Evaluation("binary", label_col="y_flag")
    )
    fold = assign_fold(seeded_uniform(["row_id"], SEED), NUM_FOLDS)
    df = read_labelled_rows(spark, data_dir, "y_flag").withColumn("fold", fold)
    search = _open_search("logistic", spec, df, data_dir, store_dir)
    cross_validate(search)
    usable_row_count = F.lit(sum(search.fold_rows)).cast("long").alias("usable_rows")
    return _trial_table(search, _penalty_column(penalties), usable_row_count)


def cross_validate_multiclass_staged(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Tune a multinomial classifier pipeline with imputation, encoding and scaling over a two-parameter grid."""
    classifier = LogisticRegression(labelCol="y_class", family="multinomial", tol=1e-4)
    pipeline = Pipeline(
        stages=[*build_feature_stages(FEATURES, "channel", fill_gaps=True), classifier]
    )
    params = {"penalty": classifier.regParam, "l1_share": classifier.elasticNetParam}
    grid = (
        ParamGridBuilder()
        .addGrid(params["penalty"], [0.3, 0.01])
        .addGrid(params["l1_share"], [0.0, 0.5])
        .build()
    )
    spec = SearchSpec(
        pipeline,
        grid,
        Evaluation("multiclass", label_col="y_class"),
        parallelism=PARALLELISM,
    )
    df = read_table(spark, data_dir, "training_rows").filter(
        has_valid_target("y_class")
    )
    search = _open_search("multinomial", spec, df, data_dir, store_dir)
    cross_validate(search)
    return _trial_table(
        search,
        *[
            _candidate_value_column(name, [param_map[param] for param_map in grid])
            for name, param in params.items()
        ],
    )


def cross_validate_multilabel(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = (0.1, 0.001),
) -> DataFrame:
    """Tune the penalty of a multilabel tagger (one classifier per tag) by micro F1."""
    tagger = Tagger(inputCols=FEATURES, labelCol="y_tags", tags=TAGS)
    spec = _penalty_search_spec(
        tagger,
        penalties,
        Evaluation("multilabel", "microF1Measure", label_col="y_tags"),
    )
    search = _open_search(
        "tagger",
        spec,
        read_labelled_rows(spark, data_dir, "y_tags"),
        data_dir,
        store_dir,
    )
    cross_validate(search)
    return _trial_table(search, _penalty_column(penalties))


def cross_validate_ranking(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    factors: Sequence[int] = (2, 6),
    blocks: int = 4,
) -> DataFrame:
    """Tune a recommender's latent factor count by mean average precision on the top 10 unseen items per user.

    Users and items are each partitioned into ``blocks`` blocks for training; increase it on larger clusters.
    """
    recommender = Recommender(seed=SEED, numBlocks=blocks)
    spec = SearchSpec(
        recommender,
        ParamGridBuilder().addGrid(recommender.factors, factors).build(),
        Evaluation("ranking"),
        parallelism=PARALLELISM,
        train_scoring={recommender.excludeSeen: False},
    )
    feedback_df = (
        read_table(spark, data_dir, "item_feedback")
        .filter(
            F.isnotnull("user_id") & is_finite("strength") & (F.col("strength") > 0)
        )
        .drop("seen_at")
        .distinct()
    )
    search = _open_search(
        "recommender",
        spec,
        materialize(feedback_df, "feedback"),
        data_dir,
        store_dir,
        "item_feedback",
    )
    cross_validate(search)
    return _trial_table(
        search, _candidate_value_column("factors", factors), size_col="validation_users"
    )


def cross_validate_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    depths: Sequence[int] = (2, 4),
) -> DataFrame:
    """Tune a GBT classifier's maximum depth by ROC AUC, logging each trial's learning curve."""
    gbt = GBTClassifier(labelCol="y_flag", maxIter=10, stepSize=0.1, seed=SEED)
    spec = SearchSpec(
        Pipeline(
            stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), gbt]
        ),
        ParamGridBuilder().addGrid(gbt.maxDepth, depths).build(),
        Evaluation("binary", label_col="y_flag", score_col="rawPrediction"),
        parallelism=PARALLELISM,
        learning_curves=learning_curves,
    )
    search = _open_search(
        "boosted trees",
        spec,
        read_labelled_rows(spark, data_dir, "y_flag"),
        data_dir,
        store_dir,
    )
    cross_validate(search)
    return (
        reports.trial_summary(search)
        .join(reports.logged_series(search, "valid/logloss"), "run_id")
        .select(
            "candidate",
            "fold",
            _candidate_value_column("max_depth", depths),
            F.col("row_count").alias("validation_rows"),
            *reports.SCORE_COLUMNS,
            F.col("values").alias("valid_losses"),
        )
    )


def cross_validate_any_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    depths: Sequence[int] = (2, 5),
) -> DataFrame:
    """Tune a decision tree with the generic ``TrackedCrossValidator`` and return its finished runs."""
    tree = DecisionTreeClassifier(labelCol="y_class", seed=SEED)
    search_id = _search_id(spark, data_dir, f"decision tree {list(depths)}")
    validator = TrackedCrossValidator(
        Tracking(Tracker(spark, store_dir), row_keys=["row_id"], search_id=search_id),
        estimator=Pipeline(
            stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), tree]
        ),
        estimatorParamMaps=ParamGridBuilder().addGrid(tree.maxDepth, depths).build(),
        evaluator=MulticlassClassificationEvaluator(
            labelCol="y_class", metricName="accuracy"
        ),
        numFolds=4,
        parallelism=PARALLELISM,
        seed=SEED,
    )
    cv_model = validator.fit(
        read_labelled_rows(spark, data_dir, "y_class").select(
            "row_id", *FEATURES, "y_class"
        )
    )
    return reports.finished_runs(cv_model.search).select(
        "run_role",
        "candidate",
        "fold",
        _candidate_value_column("max_depth", depths),
        "row_count",
        "metric_key",
        "metric_value",
        _candidate_value_column("avg_metric", cv_model.avgMetrics),
        _candidate_value_column("std_metric", cv_model.stdMetrics),
        "tags",
    )


def cross_validate_run_arguments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    degrees: Sequence[int] = (1, 2),
) -> DataFrame:
    """Tune the degree of a polynomial least-squares model, using per-candidate run attributes.

    Returns every finished run with its stored project, name, tags, notes and owner. The refit run inherits the best
    candidate's attributes, except for tags and notes.
    """
    expansion = PolynomialExpansion(inputCol="inputs", outputCol="features")
    regressor = LinearRegression(labelCol="y_value", solver="normal")
    run_attributes = {
        candidate: RunAttributes(
            name=f"model-{candidate}",
            project=f"project-{candidate}",
            tags=["grid", f"tag-{candidate}"],
            notes=f"note-{candidate}",
            config={"owner": f"team-{candidate}"},
        )
        for candidate in range(len(degrees))
    }
    spec = SearchSpec(
        Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="inputs"),
                expansion,
                regressor,
            ]
        ),
        ParamGridBuilder().addGrid(expansion.degree, degrees).build(),
        Evaluation("regression", label_col="y_value"),
        parallelism=2,
        candidate_runs=run_attributes,
        refit_tags=(),
        refit_notes=REFIT_NOTES,
    )
    df = read_labelled_rows(spark, data_dir, "y_value").select(
        "row_id", "fold", *FEATURES, "y_value"
    )
    search = _open_search("polynomial", spec, df, data_dir, store_dir)
    cross_validate(search)
    runs_df = reports.finished_runs(search).join(
        reports.run_arguments(search, "owner"), "run_id"
    )
    return runs_df.select(
        "run_role",
        "candidate",
        "fold",
        "project",
        "run_name",
        "tags",
        "notes",
        "owner",
        "metric_value",
    )


def tune_test_and_log_best(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = (1, 0.01, 0.1),
    positive_weight: float = 3.0,
) -> DataFrame:
    """Tune a class-weighted classifier on folds 1 and 2, log the best model to its run, and test it on fold 0.

    Returns one row with the stored weighted log loss for cross-validation, training and test.
    """
    weight = F.when(F.col("y_flag") == 1, float(positive_weight)).otherwise(1.0)
    df = read_labelled_rows(spark, data_dir, "y_flag").withColumn("weight", weight)
    test_df = df.filter("fold = 0")
    if test_df.isEmpty():
        raise ValueError("fold 0 has no rows to test on")
    # Convergence is slow on unscaled features, and the default tolerance would stop before reaching the minimum.
    classifier = LogisticRegression(
        labelCol="y_flag",
        weightCol="weight",
        family="binomial",
        standardization=False,
        tol=1e-11,
        maxIter=500,
    )
    spec = SearchSpec(
        Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="features"),
                classifier,
            ]
        ),
        ParamGridBuilder().addGrid(classifier.regParam, penalties).build(),
        Evaluation("multiclass", "logLoss", label_col="y_flag", weight_col="weight"),
        num_folds=2,
        fold_col="tuning_fold",
        parallelism=PARALLELISM,
    )
    tuning_df = df.filter("fold IN (1, 2)").withColumn("tuning_fold", F.col("fold") - 1)
    search = _open_search(
        f"logistic weighted {positive_weight}", spec, tuning_df, data_dir, store_dir
    )
    best_run = log_and_test_best_model(search, cross_validate(search), test_df)

    test_loss_df = (
        best_run.metrics()
        .filter(F.col("metric_key") == f"{TEST_PREFIX}logLoss")
        .select("metric_value")
    )
    artifacts_df = search.tracker.artifacts.read().filter(
        F.col("run_id") == best_run.run_id
    )
    best_trial_df = reports.trial_summary(search).filter("is_best AND fold = 0")
    return best_trial_df.select(
        F.lit(sum(search.fold_rows)).cast("long").alias("tuning_rows"),
        test_df.agg(F.count("*")).scalar().alias("test_rows"),
        F.col("candidate").alias("best_candidate"),
        F.col("avg_metric").alias("cv_loss"),
        F.col("train_metric").alias("train_loss"),
        test_loss_df.scalar().alias("test_loss"),
        search.events().agg(F.count_distinct("run_id")).scalar().alias("run_count"),
        artifacts_df.agg(F.count("*")).scalar().alias("artifact_count"),
    )


def train_validation_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = RIDGE_PENALTIES,
) -> DataFrame:
    """Tune the ridge penalty by R-squared on a seeded 75/25 train/validation split, then refit the best candidate."""
    split = assign_split(seeded_uniform(["row_id"], SEED), train_ratio=0.75)
    df = read_labelled_rows(spark, data_dir, "y_value").withColumn("fold", split)
    search = _open_search(
        "ridge split",
        _ridge_search_spec(penalties, "r2", num_folds=2),
        df,
        data_dir,
        store_dir,
    )
    hold_out(search, VALIDATION_SIDE)
    return reports.trial_summary(search).select(
        "candidate",
        _penalty_column(penalties),
        F.lit(sum(search.fold_rows)).cast("long").alias("usable_rows"),
        F.lit(search.fold_rows[TRAINING_SIDE]).cast("long").alias("train_rows"),
        F.col("row_count").alias("validation_rows"),
        "metric_value",
        "is_best",
        "train_metric",
    )


def cross_validate_resume(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = (10, 0.1),
) -> DataFrame:
    """Run a ridge search in two attempts: the first stops after fold 0, the second resumes from the tracking tables."""
    spec = _ridge_search_spec(penalties, "mae")
    df = read_labelled_rows(spark, data_dir, "y_value")
    initial_search = _open_search(
        "ridge in two attempts", spec, df, data_dir, store_dir
    )
    initial_search.run_trials(
        [Trial(0, candidate) for candidate in range(len(spec.candidates))]
    )

    resumed_search = TrackedSearch(
        spec, df, Tracker(spark, initial_search.tracker.root), initial_search.search_id
    )
    cross_validate(resumed_search)
    return reports.finished_runs(resumed_search).select(
        "run_role", "candidate", "fold", "attempt", "metric_value"
    )


def successive_halving_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = HALVING_PENALTIES,
) -> DataFrame:
    """Tune the ridge penalty by successive halving, pruning the worse half of the candidates after each fold."""
    df = read_labelled_rows(spark, data_dir, "y_value")
    search = _open_search(
        "ridge halving", _ridge_search_spec(penalties), df, data_dir, store_dir
    )
    successive_halving(search)
    return reports.candidate_survival(search).select(
        "fold",
        "candidate",
        _penalty_column(penalties),
        F.col("metric_value").alias("rmse"),
        F.col("mean_so_far").alias("avg_rmse"),
        "survives",
    )


def cv_train_validation_gap(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = RIDGE_PENALTIES,
) -> DataFrame:
    """Compare each ridge candidate's training and validation metrics to diagnose underfitting or overfitting."""
    spec = _ridge_search_spec(penalties, log_train_metrics=True)
    df = read_labelled_rows(spark, data_dir, "y_value")
    search = _open_search("ridge on both sides", spec, df, data_dir, store_dir)
    cross_validate(search)
    return reports.train_validation_gaps(search).select(
        "candidate",
        _penalty_column(penalties),
        "metric_name",
        "train_metric",
        "validation_metric",
        "gap",
    )


def cv_out_of_fold_predictions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = RIDGE_PENALTIES,
) -> DataFrame:
    """Store the out-of-fold prediction for every row and ridge candidate."""
    scored_df = out_of_fold_predictions(
        _ridge_search_spec(penalties), read_labelled_rows(spark, data_dir, "y_value")
    )
    output_df = scored_df.select(
        "row_id", "candidate", "fold", F.col("y_value").alias("label"), "prediction"
    )
    load_id = f"{load_name(spark, data_dir, 'training_rows')} {list(penalties)}"
    return Tracker(spark, store_dir).keep("out_of_fold_predictions", output_df, load_id)


def cv_collect_submodels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = (10, 0.1),
) -> DataFrame:
    """Save the ridge model for every fold and candidate, and return each coefficient with its range across folds."""
    df = read_labelled_rows(spark, data_dir, "y_value")
    search = _open_search(
        "ridge submodels", _ridge_search_spec(penalties), df, data_dir, store_dir
    )
    search.save_models(cross_validate(search, collect_sub_models=True).sub_models)
    weights = F.from_json("setting", "array<array<double>>")[0]
    terms = F.explode(
        F.map_from_arrays(F.lit(["intercept", *FEATURES]), weights)
    ).alias("term", "coefficient")
    window_sql = "OVER (PARTITION BY candidate, term)"
    return (
        reports.saved_model_params(search)
        .filter("param_name = 'weights'")
        .select("candidate", "fold", terms)
        .withColumn(
            "coefficient_range",
            F.expr(f"max(coefficient) {window_sql} - min(coefficient) {window_sql}"),
        )
    )


def best_model_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalties: Penalties = (1, 0.01),
) -> DataFrame:
    """Tune a logistic classifier by log loss, save and reload the result, and score all rows with the best model."""
    classifier = LogisticClassifier(inputCols=FEATURES, labelCol="y_flag")
    spec = _penalty_search_spec(
        classifier, penalties, Evaluation("multiclass", "logLoss", label_col="y_flag")
    )
    df = read_table(spark, data_dir, "training_rows")
    is_labelled = has_finite_features() & has_valid_target("y_flag")
    search = _open_search(
        "logistic scoring", spec, df.filter(is_labelled), data_dir, store_dir
    )
    result = cross_validate(search)
    result.save()

    loaded_result = SearchResult.load(search.tracker.attach_run(result.best_run.run_id))
    scored_df = loaded_result.transform(df).select(
        "row_id",
        F.lit(loaded_result.best_candidate).alias("best_candidate"),
        F.get("probability", 1).alias("probability"),
        (is_labelled & F.col("fold").isin(*range(NUM_FOLDS)))
        .eqNullSafe(True)
        .alias("was_trained_on"),
    )
    return search.tracker.keep("best_model_scores", scored_df, str(search.search_id))


def nested_cross_validation(
    spark: SparkSession, data_dir: str, *, penalties: Penalties = RIDGE_PENALTIES
) -> DataFrame:
    """Estimate generalisation error with nested cross-validation, tuning the ridge penalty for each outer fold."""
    results_df = nested_cross_validate(
        _ridge_search_spec(penalties), read_labelled_rows(spark, data_dir, "y_value")
    )
    return results_df.withColumnsRenamed(
        {"inner_metric": "inner_rmse", "outer_metric": "outer_rmse"}
    )
