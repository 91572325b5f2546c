"""Jobs that train individual models and log them to tracked runs."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.models.boosting import (
    fit_trees,
    staged_predictions,
    train_by_rounds,
    train_tracked,
)
from foldbook.models.features import build_feature_stages
from foldbook.models.linear import RidgeRegressor
from foldbook.operators.curves import ROUND_COUNT_KEY, TRAINING_SET, VALIDATION_SET
from foldbook.operators.folds import filter_valid_fold_rows
from foldbook.operators.params import MODEL
from foldbook.operators.runs import FINISHED
from foldbook.plans.inputs import FEATURES, NUM_FOLDS, read_labelled_rows
from foldbook.sources.tables import read_table
from foldbook.sources.workspace import new_scratch_path
from foldbook.tracking.artifacts import (
    current_artifact,
    load_model,
    log_model,
    metadata_json,
)
from foldbook.tracking.evaluator import TrackedEvaluator
from foldbook.tracking.stages import describe_stages
from foldbook.tracking.tracker import Tracker
from foldbook.tuning.scoring import score_with_latest_models
from foldbook.tuning.trainer import FitRequest, create_trainer

_log = logging.getLogger(__name__)

SEED = 7

_CURVE = "sort_array(collect_list(IF(step IS NULL, NULL, struct(step, metric_value)))).metric_value"


def _with_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def _train_validation_split(
    spark: SparkSession, data_dir: str, target: str
) -> dict[str, DataFrame]:
    """Split the labelled rows into a training set (folds 1 and 2) and a validation set (fold 0)."""
    df = _with_features(read_labelled_rows(spark, data_dir, target))
    return {
        TRAINING_SET: df.filter("fold IN (1, 2)"),
        VALIDATION_SET: df.filter("fold = 0"),
    }


def _metric_value_sql(key: str) -> str:
    return f"max(IF(metric_key = '{key}', metric_value, NULL))"


def evaluate_fitted_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit a Spark ML classifier and evaluate it on the validation fold with tracked evaluators."""
    train_df, validation_df = _train_validation_split(
        spark, data_dir, "y_flag"
    ).values()
    with Tracker(spark, store_dir).start_run() as run:
        model = LogisticRegression(labelCol="y_flag").fit(train_df)
        run.log_stages(MODEL, describe_stages(model))
        for evaluator_class in (
            BinaryClassificationEvaluator,
            MulticlassClassificationEvaluator,
        ):
            evaluator = TrackedEvaluator(
                evaluator_class(labelCol="y_flag"), run, row_keys=["row_id"]
            )
            evaluator.evaluate(model.transform(validation_df))
    return run.metrics().select("metric_key", "metric_value")


def log_staged_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit a classification pipeline, log it as an artifact, and compare its predictions before and after reloading."""
    df = read_labelled_rows(spark, data_dir, "y_flag")
    estimator = Pipeline(
        stages=[
            *build_feature_stages(FEATURES, "channel"),
            LogisticRegression(labelCol="y_flag"),
        ]
    )
    with Tracker(spark, store_dir).start_run("staged") as run:
        fitted_model = estimator.fit(df)
        log_model(run, fitted_model)
    loaded_model: PipelineModel = load_model(run)

    predictions_df = fitted_model.transform(df).select(
        *df.columns, F.col("prediction").alias("fitted_prediction")
    )
    comparison_df = loaded_model.transform(predictions_df).agg(
        F.struct(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(prediction != fitted_prediction) AS changed_rows"),
            F.expr("avg(double(prediction = y_flag)) AS accuracy"),
        )
    )
    return (
        current_artifact(run)
        .withColumns(
            {
                "stage_count": F.array_size("stages"),
                "metadata": metadata_json(),
                "check": comparison_df.scalar(),
            }
        )
        .select(
            "run_id",
            "artifact_name",
            "artifact_type",
            "saved_path",
            "stage_count",
            "metadata",
            "check.*",
        )
    )


def log_single_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit ordinary least squares, log the model as an artifact, and return the reloaded model's coefficients."""
    df = read_labelled_rows(spark, data_dir, "y_value")
    with Tracker(spark, store_dir).start_run("single") as run:
        log_model(
            run,
            LinearRegression(labelCol="y_value", solver="normal").fit(
                _with_features(df)
            ),
        )
    model = load_model(run)
    terms = F.map_from_arrays(
        F.lit(["intercept", *FEATURES]),
        F.lit([model.intercept, *model.coefficients.tolist()]),
    )
    return current_artifact(run).select(
        F.explode(terms).alias("term", "coefficient"),
        "artifact_name",
        "artifact_type",
        F.array_size("stages").alias("stage_count"),
        df.agg(F.count("*")).scalar().alias("row_count"),
    )


def log_and_score_model_folders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log saved models by directory path and score every row with each run's latest model.

    Directory f holds the least-squares model trained without fold f. Run alpha logs directories 0 and 2, and beta
    logs directory 1. Beta and gamma then try to log a missing directory, which is rejected and leaves their
    artifacts unchanged.
    """
    tracker = Tracker(spark, store_dir)
    base_dir = new_scratch_path(spark, "fold-models")
    folds = frozenset(range(NUM_FOLDS))
    df = filter_valid_fold_rows(
        read_labelled_rows(spark, data_dir, "y_value"), NUM_FOLDS
    )
    trainer = create_trainer(
        RidgeRegressor(inputCols=FEATURES, labelCol="y_value"), [{}], df
    )
    for fold, model in enumerate(
        trainer.fit([FitRequest(0, folds - {fold}) for fold in range(NUM_FOLDS)])
    ):
        model.save(f"{base_dir}/{fold}")

    log_requests = [
        ("alpha", 0),
        ("beta", 1),
        ("alpha", 2),
        ("beta", "missing"),
        ("gamma", "missing"),
    ]
    runs_by_id = {run_id: tracker.start_run(run_id) for run_id in dict(log_requests)}
    for run_id, subdir in log_requests:
        try:
            log_model(runs_by_id[run_id], path=f"{base_dir}/{subdir}")
        except FileNotFoundError as error:
            _log.warning("run %s keeps its artifacts as they are: %s", run_id, error)
    for run in runs_by_id.values():
        run.finish()
    scored_df = score_with_latest_models(
        tracker, runs_by_id, read_table(spark, data_dir, "training_rows")
    )
    return scored_df.select(
        "run_id", "row_id", "artifact_name", "artifact_count", "prediction"
    )


def track_boosted_regression(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a GBT regressor for 20 rounds, logging training and validation RMSE and MAE after each round."""
    datasets = _train_validation_split(spark, data_dir, "y_value")
    gbt = GBTRegressor(
        labelCol="y_value", maxIter=20, maxDepth=5, stepSize=0.1, seed=SEED
    )
    with Tracker(spark, store_dir).start_run() as run:
        train_tracked(run, gbt, datasets[TRAINING_SET], datasets)
    train_count, validation_count = (
        df.agg(F.count("*")).scalar() for df in datasets.values()
    )
    return (
        run.metrics()
        .filter("step IS NOT NULL")
        .selectExpr(
            "substring_index(metric_key, '/', 1) AS dataset",
            "substring_index(metric_key, '/', -1) AS metric",
            "step",
            "metric_value",
        )
        .withColumn(
            "row_count",
            F.when(F.col("dataset") == TRAINING_SET, train_count).otherwise(
                validation_count
            ),
        )
    )


def track_boosting_lifecycle(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Execute a successful, a failed and a warm-started boosting run, and return the tracked state of each.

    "base" trains five rounds, "broken" fails before its first round because of a missing label column, and
    "continued" adds five rounds to the "base" model. Each run is started before its training begins.
    """
    train_df, validation_df = _train_validation_split(
        spark, data_dir, "y_value"
    ).values()
    tracker, run_ids = Tracker(spark, store_dir), []

    def train(
        name: str, label_col: str = "y_value", init_model: PipelineModel | None = None
    ) -> PipelineModel:
        gbt = GBTRegressor(
            labelCol=label_col, maxIter=5, maxDepth=5, stepSize=0.1, seed=SEED
        )
        with tracker.start_run(
            name=name, project="boosting", tags=["trees"], notes="nightly"
        ) as run:
            run_ids.append(run.run_id)
            return train_by_rounds(
                run, gbt, train_df, {VALIDATION_SET: validation_df}, start=init_model
            ).model

    base_model = train("base")
    try:
        train("broken", label_col="no_such_label")
    except PySparkException as error:
        _log.warning(
            "the training 'broken' is stored as failed: %s", error.getCondition()
        )
    train("continued", init_model=base_model)

    metrics_df = (
        tracker.metric_log.read()
        .filter(
            F.col("run_id").isin(run_ids)
            & F.col("metric_key").isin(ROUND_COUNT_KEY, f"{VALIDATION_SET}/rmse")
        )
        .groupBy("run_id")
        .agg(
            F.expr(f"int({_metric_value_sql(ROUND_COUNT_KEY)}) AS {ROUND_COUNT_KEY}"),
            F.expr(f"{_CURVE} AS curve"),
        )
    )
    run_states_df = tracker.runs().filter(F.col("run_id").isin(run_ids))
    return run_states_df.join(metrics_df, "run_id", "left").select(
        F.col("name").alias("run_name"),
        "project",
        "tags",
        "notes",
        train_df.agg(F.count("*")).scalar().alias("train_rows"),
        (F.col("status") == FINISHED).alias("is_finished"),
        ROUND_COUNT_KEY,
        F.coalesce("curve", F.array()).alias("valid_rmse"),
    )


def boosted_staged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation MSE per channel and boosting round, alongside a baseline that predicts the training mean."""
    train_df, validation_df = _train_validation_split(
        spark, data_dir, "y_value"
    ).values()
    model = fit_trees(
        GBTRegressor(
            labelCol="y_value", maxIter=10, maxDepth=5, stepSize=0.1, seed=SEED
        ),
        train_df,
    )
    return (
        staged_predictions(model, validation_df)
        .withColumn("baseline", train_df.agg(F.avg("y_value")).scalar())
        .groupBy("channel", "step")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("avg((y_value - prediction) * (y_value - prediction)) AS mse"),
            F.expr("avg((y_value - baseline) * (y_value - baseline)) AS baseline_mse"),
        )
    )


def boosted_classifier_early_stop(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a GBT classifier for up to 30 rounds, stopping early if validation loss does not improve for 3 rounds.

    The model is truncated to its best step and saved as the run's artifact.
    """
    train_df, validation_df = _train_validation_split(
        spark, data_dir, "y_flag"
    ).values()
    gbt = GBTClassifier(
        labelCol="y_flag", maxIter=30, maxDepth=3, stepSize=0.3, seed=SEED
    )
    with Tracker(spark, store_dir).start_run() as run:
        log_model(
            run,
            train_tracked(
                run, gbt, train_df, {VALIDATION_SET: validation_df}, patience=3
            ).model,
        )

    def summarize_labels(df: DataFrame):
        return df.selectExpr(
            "struct(count(*) AS row_count, avg(y_flag) AS share)"
        ).scalar()

    baseline_loss_sql = (
        "-(valid.share * ln(train.share) + (1 - valid.share) * ln(1 - train.share))"
    )
    return (
        run.metrics()
        .selectExpr(
            f"int({_metric_value_sql(ROUND_COUNT_KEY)}) AS {ROUND_COUNT_KEY}",
            f"{_CURVE} AS valid_losses",
            f"bigint({_metric_value_sql('best_step')}) AS best_step",
            f"{_metric_value_sql('best_loss')} AS best_loss",
        )
        .withColumns(
            {
                "train": summarize_labels(train_df),
                "valid": summarize_labels(validation_df),
            }
        )
        .selectExpr(
            "train.row_count AS train_rows",
            "valid.row_count AS validation_rows",
            "* EXCEPT (train, valid)",
            f"{baseline_loss_sql} AS baseline_loss",
        )
    )
